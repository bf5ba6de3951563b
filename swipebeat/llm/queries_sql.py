"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
WITH whole AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM whole
WINDOW copies AS (PARTITION BY text)
"""
