WITH
-- include messages/decoded
SELECT message_id, topic, key_text, scraped_at, payload, n_deliveries
FROM newest
JOIN (SELECT topic, key_text, count(*) AS n_deliveries FROM valid GROUP BY ALL) USING (topic, key_text)
