WITH
-- include messages/decoded
, entries AS (
    SELECT team_key, gender, season, unnest(range(len(schedule))) AS entry_idx, unnest(schedule) AS e
    FROM (SELECT *, doc->'$.schedule[*]' AS schedule FROM newest WHERE topic = 'league.team_season.raw')
),
named AS (
    SELECT *, lower(trim(regexp_replace(e->>'opponent_raw', '[\s\p{Z}]+', ' ', 'g'))) AS name
    FROM entries WHERE json_type(e) = 'OBJECT'
),
opponents AS (
    SELECT gender, nullif(lower(trim(regexp_replace(display_name, '[\s\p{Z}]+', ' ', 'g'))), '') AS name,
           min(team_key) AS opponent_key
    FROM dim_team GROUP BY ALL HAVING count(*) = 1
)
SELECT team_key, gender, season, entry_idx, e->>'section' AS section, e->>'date_raw' AS date_raw,
       try_strptime(regexp_extract(date_raw, '^[A-Za-z]{3}[\s\p{Z}]+([A-Za-z]{3} \d\d?, \d{4})$', 1),
                    '%b %d, %Y')::DATE AS game_date,
       e->>'location' AS location, e->>'opponent_raw' AS opponent_raw, opponent_key, e->>'result' AS result,
       TRY_CAST(e->>'team_score' AS INT) AS team_score, TRY_CAST(e->>'opponent_score' AS INT) AS opponent_score,
       e->>'score_raw' AS score_raw, e->>'comment' AS comment
FROM named LEFT JOIN opponents USING (gender, name)
