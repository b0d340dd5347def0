"""DuckDB reference SQL for the queries that have an exact result. Runs against views named after the tables."""

EXACT_DUPLICATES = r"""
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, sha256(normalised) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
    WINDOW copies AS (PARTITION BY normalised)"""

WARC_ROUND_TRIP = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    compared AS (
        SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id,
               strlen(payload) >= 100 AND page_id > min(page_id) OVER (PARTITION BY payload) AS is_revisit
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, first_id, NULL) AS refers_to
    FROM compared"""
