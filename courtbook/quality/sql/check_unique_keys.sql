WITH
-- include curate/snapshots
SELECT 'fact_roster' AS table_name, concat_ws('|', person_key, gender, team_key, season) AS row_key, count(*) AS n_rows
FROM rosters GROUP BY person_key, gender, team_key, season HAVING count(*) > 1
UNION ALL
SELECT 'fact_player_season_stats', concat_ws('|', person_key, gender, season, stat_type), count(*)
FROM player_stats GROUP BY person_key, gender, season, stat_type HAVING count(*) > 1
