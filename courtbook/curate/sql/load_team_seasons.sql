WITH
-- include curate/snapshots
, accepted AS (
    SELECT * REPLACE (TRY_CAST(conf_pct::VARCHAR AS DECIMAL(6, 3)) AS conf_pct,
                      TRY_CAST(overall_pct::VARCHAR AS DECIMAL(6, 3)) AS overall_pct)
    FROM team_seasons SEMI JOIN dim_season USING (season) SEMI JOIN dim_team USING (team_key, gender)
    WHERE greatest(abs(conf_pct), abs(overall_pct), 0) < 999.9995
)
SELECT accepted.*, coalesce(scraped_at, TIMESTAMPTZ '2026-03-08 06:00:00+00') AS scraped_at,
       if(stored.season IS NULL, 'inserted', 'updated') AS action
FROM accepted LEFT JOIN fact_team_season AS stored USING (team_key, gender, season)
UNION ALL
SELECT *, 'kept' FROM fact_team_season ANTI JOIN accepted USING (team_key, gender, season)
