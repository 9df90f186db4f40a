WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, source, line, place,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, source, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split)
), spread AS (
    SELECT trimmed, trimmed <> '' AND count(DISTINCT [source]) >= 10 AS is_boilerplate
    FROM lines GROUP BY trimmed
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS text
    FROM lines JOIN spread USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
