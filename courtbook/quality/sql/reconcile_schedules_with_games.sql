WITH
-- include curate/snapshots
, scheduled AS (
    SELECT team_key, gender, season, display_name,
           try_strptime(regexp_extract(e->>'date_raw', '^[A-Za-z]{3}[\s\p{Z}]+([A-Za-z]{3} \d\d?, \d{4})$', 1),
                        '%b %d, %Y')::DATE AS game_date,
           e->>'opponent_raw' AS opponent_raw, TRY_CAST(e->>'team_score' AS INT) AS team_score,
           TRY_CAST(e->>'opponent_score' AS INT) AS opponent_score,
           [lower(trim(regexp_replace(n, '[\s\p{Z}]+', ' ', 'g'))) FOR n IN [display_name, opponent_raw]] AS names
    FROM (SELECT team_key, gender, season, unnest(doc->'$.schedule[*]') AS e
          FROM newest WHERE topic = 'league.team_season.raw')
    JOIN dim_team USING (team_key, gender)
),
named AS (
    SELECT *, [lower(trim(regexp_replace(n, '[\s\p{Z}]+', ' ', 'g'))) FOR n IN [winner_team_key, loser_team_key]] AS names
    FROM games
    WHERE winner_team_key <> loser_team_key
),
listed AS (
    SELECT game_id, gender, game_date, names, winner_score AS own, loser_score AS other FROM named
    UNION ALL
    SELECT game_id, gender, game_date, list_reverse(names), loser_score, winner_score FROM named
)
SELECT team_key, gender, season, game_date, opponent_raw, team_score, opponent_score,
       coalesce(with_score, with_any) AS game_id,
       CASE WHEN with_score IS NOT NULL THEN 'match' WHEN with_any IS NOT NULL THEN 'differs' ELSE 'unlisted' END AS status
FROM scheduled s, LATERAL (
    SELECT min(game_id) FILTER (own = team_score AND other = opponent_score) AS with_score, min(game_id) AS with_any
    FROM listed l
    WHERE l.gender = s.gender AND l.game_date = s.game_date AND l.names = s.names
)
WHERE game_date IS NOT NULL AND team_score IS NOT NULL AND opponent_score IS NOT NULL
