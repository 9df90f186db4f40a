WITH
-- include curate/snapshots
, accepted AS (SELECT * FROM games WHERE gender IS NOT NULL AND season IS NOT NULL)
SELECT accepted.*, coalesce(scraped_at, TIMESTAMPTZ '2026-03-08 06:00:00+00') AS scraped_at,
       if(stored.game_id IS NULL, 'inserted', 'updated') AS action
FROM accepted LEFT JOIN fact_game AS stored USING (game_id)
UNION ALL
SELECT *, 'kept' FROM fact_game ANTI JOIN accepted USING (game_id)
