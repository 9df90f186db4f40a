WITH sides AS (
    SELECT game_id, gender, unnest(['winner', 'loser']) AS side, unnest([winner_team_key, loser_team_key]) AS team_name
    FROM fact_game
),
named AS (SELECT *, lower(trim(regexp_replace(team_name, '[\s\p{Z}]+', ' ', 'g'))) AS name FROM sides),
teams AS (SELECT *, nullif(lower(trim(regexp_replace(display_name, '[\s\p{Z}]+', ' ', 'g'))), '') AS name FROM dim_team)
SELECT game_id, side, team_name,
       CASE WHEN coalesce(name, '') = '' THEN 'missing' WHEN count(team_key) = 0 THEN 'unknown'
            WHEN count(team_key) = 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
       if(status = 'resolved', min(team_key), NULL) AS team_key, if(status = 'resolved', min(league), NULL) AS league
FROM named LEFT JOIN teams USING (gender, name)
GROUP BY game_id, side, team_name, name
