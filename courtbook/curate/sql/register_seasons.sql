WITH
-- include messages/decoded
, candidates AS (
    SELECT season FROM valid WHERE topic = 'league.team_season.raw' AND regexp_full_match(season, '\d{4}-\d\d')
    UNION
    SELECT '2025-26'
)
SELECT *, 'kept' AS action FROM dim_season
UNION ALL
SELECT season, season[:4]::INT, season[:4]::INT + 1, 'inserted' FROM candidates ANTI JOIN dim_season USING (season)
