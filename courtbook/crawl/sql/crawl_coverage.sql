WITH wanted AS (SELECT DISTINCT team_key, league, unnest(['MBB', 'WBB']) AS gender FROM tracked_teams),
attempts AS (
    SELECT team_key, gender, scraped_at, page_id, coalesce(html, '') <> '' AS fetched
    FROM site_pages WHERE kind = 'team_season' AND season = '2025-26'
)
SELECT team_key, gender, league, count(page_id) AS n_attempts, count(*) FILTER (fetched) AS n_fetched,
       max(scraped_at) FILTER (fetched) AS last_fetched_at,
       CASE WHEN n_attempts = 0 THEN 'never' WHEN n_fetched = 0 THEN 'failed'
            WHEN last(fetched ORDER BY scraped_at, page_id) THEN 'ok' ELSE 'stale' END AS status
FROM wanted LEFT JOIN attempts USING (team_key, gender)
GROUP BY team_key, gender, league
