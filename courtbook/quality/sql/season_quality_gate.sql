WITH seasons AS (SELECT season FROM dim_season UNION SELECT season FROM fact_team_season UNION SELECT '2025-26')
SELECT season, count(team_key) AS n_rows, n_rows > 0 AS passed, season = '2025-26' AS is_current
FROM seasons LEFT JOIN fact_team_season USING (season)
GROUP BY season
