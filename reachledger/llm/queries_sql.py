"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), runs AS (
    SELECT doc_id, [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))] AS runs
    FROM texts WHERE len(words) > 0
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (SELECT DISTINCT doc_id, unnest(runs) AS run FROM runs)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (run) WHERE a.doc_id != b.doc_id
    GROUP BY 1, 2, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, class_id, (SELECT count(*) FROM links WHERE links.doc_id = classes.doc_id) AS n_links,
       doc_id = class_id AS kept
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY 1) classes"""
