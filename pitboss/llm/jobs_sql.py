"""DuckDB reference queries for the expected output of selected jobs."""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS sha FROM pages
), ranked AS (
    SELECT *, unhex(sha)::BIT::VARCHAR AS bits, max(page_id) OVER (PARTITION BY sha) AS original,
        row_number() OVER (PARTITION BY sha ORDER BY page_id DESC NULLS LAST) > 1 AS is_revisit
    FROM hashed
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i:i + 4])::INT] FOR i IN range(1, 161, 5)], ''
    ) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM ranked
"""
