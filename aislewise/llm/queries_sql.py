"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS MATERIALIZED (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS stripped
    FROM (
        SELECT row_no, doc_id, source, unnest(coalesce(lines, [NULL])) AS line, unnest(range(len(lines))) AS line_no
        FROM split
    )
), boilerplate AS (
    SELECT stripped, true AS removed
    FROM lines WHERE stripped <> '' GROUP BY stripped HAVING count(DISTINCT source) >= 5
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '') END AS text,
       CAST(count(removed) AS INTEGER) AS n_removed
FROM lines LEFT JOIN boilerplate USING (stripped)
GROUP BY row_no, doc_id
"""

EXACT_COPIES = r"""
WITH squeezed AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM squeezed
"""
