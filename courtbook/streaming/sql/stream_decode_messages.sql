WITH
-- include messages/decoded
SELECT message_id, topic,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN key_text IS NULL THEN 'keyless' ELSE 'valid' END AS status,
       key_text, TRY_CAST(doc->>'schema_version' AS INT) AS schema_version, scraped_at
FROM decoded
