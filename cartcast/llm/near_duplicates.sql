-- The connected groups of documents that share 85% of their five-word shingles.
-- uses: document_words
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(lowered[i + 1 : i + 5], ' ')
        FOR i IN range(greatest(len(lowered) - 4, least(len(lowered), 1)))
    ]) AS shingles
    FROM document_words
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
