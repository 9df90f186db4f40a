WITH
-- include messages/decoded
SELECT topic, CASE WHEN json_type(doc->'schema') = 'VARCHAR' THEN doc->>'schema' ELSE 'unknown' END AS kind,
       count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages, count(DISTINCT msg_key) AS n_keys
FROM parsed
GROUP BY ALL
