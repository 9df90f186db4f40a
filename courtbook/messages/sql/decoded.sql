-- Every delivery with its JSON document, scrape time and key; then the valid and the newest ones.
parsed AS (
    SELECT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END::JSON AS doc
    FROM topic_messages
),
fields AS (
    SELECT *,
           doc->>'gender' AS gender, doc->>'team_key' AS team_key, doc->>'season' AS season,
           doc->>'person_key' AS person_key, doc->>'game_id' AS game_id,
           CASE WHEN regexp_full_match(doc->>'scraped_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN TRY_CAST(doc->>'scraped_at' AS TIMESTAMPTZ) END AS scraped_at
    FROM parsed
    WHERE topic IN ('league.team_season.raw', 'league.player_profile.raw', 'league.game.raw')
),
decoded AS (
    SELECT *,
           CASE topic WHEN 'league.team_season.raw' THEN gender || ':' || team_key || ':' || season
                      WHEN 'league.player_profile.raw' THEN gender || ':' || person_key
                      ELSE game_id END AS key_text
    FROM fields
),
valid AS (SELECT * FROM decoded WHERE key_text IS NOT NULL),
newest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY topic, key_text ORDER BY scraped_at DESC NULLS LAST, payload DESC, message_id DESC) = 1
)
