WITH RECURSIVE
-- include messages/decoded
, links AS (
    SELECT 'team_season' AS kind, key_text, 'player_profile' AS next_kind, gender || ':' || nullif(listed, '') AS next_key
    FROM (SELECT *, unnest(doc->>'$.roster[*].person_key') AS listed FROM valid WHERE topic = 'league.team_season.raw')
    UNION
    SELECT 'player_profile', key_text, 'team_season', (e->>'gender') || ':' || (e->>'team_key') || ':' || (e->>'season')
    FROM (SELECT *, unnest(doc->'$.career[*]') AS e FROM valid WHERE topic = 'league.player_profile.raw')
),
reached (kind, key_text, depth) USING KEY (kind, key_text) AS (
    SELECT DISTINCT 'team_season', unnest(['MBB', 'WBB']) || ':' || team_key || ':2025-26', 0 FROM tracked_teams
    UNION ALL
    SELECT DISTINCT next_kind, next_key, depth + 1
    FROM reached JOIN links USING (kind, key_text)
    WHERE next_key IS NOT NULL
      AND NOT EXISTS (FROM recurring.reached seen WHERE seen.kind = next_kind AND seen.key_text = next_key)
)
SELECT *, EXISTS (FROM valid WHERE valid.key_text = reached.key_text AND topic = 'league.' || kind || '.raw') AS scraped
FROM reached
