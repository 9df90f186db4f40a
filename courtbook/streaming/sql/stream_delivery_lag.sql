WITH
-- include messages/decoded
, lags AS (
    SELECT DISTINCT message_id, topic, date_trunc('hour', scraped_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
           epoch_us(received_at) - epoch_us(scraped_at) AS lag_us
    FROM decoded
    WHERE scraped_at IS NOT NULL
)
SELECT topic, window_start, count(*) AS n_messages, count(*) FILTER (lag_us > 90000000) AS n_late, max(lag_us) AS max_lag_us
FROM lags
GROUP BY ALL
