"""DuckDB reference queries for the plans that can be expressed in SQL."""

EXACT_COPY_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH pages AS (
    SELECT doc_id, coalesce(source, '') AS host, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY coalesce(source, '')) AS total
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, host, total, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages)
), counted AS (
    SELECT host, trimmed,
           trimmed != '' AND count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / total > 0.02 AS goes
    FROM lines GROUP BY host, trimmed, total
), cleaned AS (
    SELECT doc_id, count(*) FILTER (goes) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
    FROM lines JOIN counted USING (host, trimmed) GROUP BY doc_id
)
SELECT doc_id, source, coalesce(removed, 0) AS n_removed_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
