WITH
-- include messages/landed
SELECT topic, dt, sha256(line) AS line_sha256, strlen(line)::INT AS n_bytes, count(*) AS n_copies
FROM landed
GROUP BY ALL
