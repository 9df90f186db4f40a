WITH
-- include curate/snapshots
, numbers AS (
    UNPIVOT (SELECT 'fact_team_season' AS table_name, concat_ws('|', team_key, gender, season) AS row_key,
                    conf_pct, overall_pct FROM team_seasons)
    ON conf_pct, overall_pct
    UNION ALL
    UNPIVOT (SELECT 'fact_player_season_stats' AS table_name,
                    concat_ws('|', person_key, gender, season, stat_type) AS row_key,
                    minutes_per_game, rebounds_pg, points_pg, fg_pct, three_pct, ft_pct FROM player_stats)
    ON minutes_per_game, rebounds_pg, points_pg, fg_pct, three_pct, ft_pct
)
SELECT table_name, row_key, name AS column_name, 'range' AS rule
FROM numbers WHERE abs(value) >= if(name LIKE '%pct', 999.9995, 999.995)
UNION ALL
SELECT 'dim_player', person_key || '|' || gender, 'full_name', 'required' FROM players WHERE full_name IS NULL
UNION ALL
SELECT 'dim_player', person_key || '|' || gender, 'gender', 'allowed' FROM players WHERE gender NOT IN ('MBB', 'WBB')
UNION ALL
SELECT 'fact_player_season_stats', concat_ws('|', person_key, gender, season, stat_type), 'stat_type', 'allowed'
FROM player_stats WHERE stat_type NOT IN ('regular', 'playoff', 'national', 'overall')
UNION ALL
SELECT 'fact_game', game_id, 'gender', 'required' FROM games WHERE gender IS NULL
UNION ALL
SELECT 'fact_game', game_id, 'season', 'required' FROM games WHERE season IS NULL
