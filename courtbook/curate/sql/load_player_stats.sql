WITH
-- include curate/snapshots
, accepted AS (
    SELECT * REPLACE (TRY_CAST(minutes_per_game::VARCHAR AS DECIMAL(5, 2)) AS minutes_per_game,
                      TRY_CAST(rebounds_pg::VARCHAR AS DECIMAL(5, 2)) AS rebounds_pg,
                      TRY_CAST(assists_pg::VARCHAR AS DECIMAL(5, 2)) AS assists_pg,
                      TRY_CAST(points_pg::VARCHAR AS DECIMAL(5, 2)) AS points_pg,
                      TRY_CAST(fg_pct::VARCHAR AS DECIMAL(6, 3)) AS fg_pct,
                      TRY_CAST(three_pct::VARCHAR AS DECIMAL(6, 3)) AS three_pct,
                      TRY_CAST(ft_pct::VARCHAR AS DECIMAL(6, 3)) AS ft_pct)
    FROM (SELECT * FROM player_stats QUALIFY count(*) OVER (PARTITION BY person_key, gender, season, stat_type) = 1)
    WHERE stat_type IN ('regular', 'playoff', 'national', 'overall')
      AND greatest(abs(minutes_per_game), abs(rebounds_pg), abs(points_pg), 0) < 999.995
      AND greatest(abs(fg_pct), abs(three_pct), abs(ft_pct), 0) < 999.9995
)
SELECT accepted.*, coalesce(scraped_at, TIMESTAMPTZ '2026-03-08 06:00:00+00') AS scraped_at,
       if(stored.season IS NULL, 'inserted', 'updated') AS action
FROM accepted LEFT JOIN fact_player_season_stats AS stored USING (person_key, gender, season, stat_type)
UNION ALL
SELECT *, 'kept' FROM fact_player_season_stats ANTI JOIN accepted USING (person_key, gender, season, stat_type)
