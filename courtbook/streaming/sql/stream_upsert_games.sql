WITH
-- include curate/snapshots
, applied AS (
    SELECT * EXCLUDE (payload) FROM game_versions
    WHERE gender IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY version_at DESC NULLS LAST, payload DESC) = 1
)
SELECT * FROM applied
UNION ALL
SELECT * EXCLUDE (scraped_at), NULL FROM fact_game ANTI JOIN applied USING (game_id)
