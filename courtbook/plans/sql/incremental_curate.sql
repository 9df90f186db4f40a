WITH
-- include messages/decoded
, versions AS (
    SELECT date_trunc('week', received_at AT TIME ZONE 'UTC')::DATE AS week_start, topic, key_text,
           dense_rank() OVER (PARTITION BY topic, key_text ORDER BY scraped_at NULLS FIRST, payload) AS version_no
    FROM valid
),
weeks AS (
    SELECT week_start, topic, max(version_no) AS arrived,
           max(max(version_no)) OVER (PARTITION BY topic, key_text ORDER BY week_start
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
    FROM versions
    GROUP BY week_start, topic, key_text
)
SELECT week_start, topic, count(*) FILTER (known IS NULL) AS n_new, count(*) FILTER (arrived > known) AS n_replaced,
       count(*) FILTER (arrived <= known) AS n_ignored,
       (sum(n_new) OVER (PARTITION BY topic ORDER BY week_start))::BIGINT AS n_keys
FROM weeks
GROUP BY week_start, topic
