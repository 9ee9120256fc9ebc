"""Brute-force DuckDB reference queries for the output of some corpus jobs. No job runs this SQL."""

# Select the distinct five-word shingles of each text in ``worded``. A text with fewer than five
# words produces one shingle, and a text with no words produces none.
_SHINGLES_SQL = """
    SELECT id, count(*) OVER (PARTITION BY id) AS size, shingle
    FROM (
        SELECT DISTINCT id, string_agg(word, ' ') OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (
            SELECT id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
            FROM worded
        )
        QUALIFY place <= greatest(n - 5, 0)
    )"""

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), cells AS ({_SHINGLES_SQL}
), links AS (
    SELECT a.id AS near, b.id AS far
    FROM cells AS a JOIN cells AS b USING (shingle)
    GROUP BY near, far, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, far FROM reached JOIN links ON near = other
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id,
    min(other) = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT id AS doc_id, size FROM cells) USING (doc_id)
GROUP BY doc_id
"""

COSINE_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS point
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id AS near, b.vec_id AS far
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND len(a.point) = len(b.point)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.point, b.point) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, far FROM reached JOIN links ON near = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE near = vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""

CONTAINED_ITEMS_SQL = rf"""
WITH worded AS (
    SELECT id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words
    FROM (
        SELECT struct_pack(is_item := false, number := doc_id) AS id, text FROM documents
        UNION ALL
        SELECT struct_pack(is_item := true, number := item_id), text FROM benchmark
    )
), cells AS ({_SHINGLES_SQL}
), matches AS (
    SELECT doc.id.number AS doc_id, item.id.number AS item_id, count(*) / item.size AS containment
    FROM cells AS doc JOIN cells AS item USING (shingle)
    WHERE item.id.is_item AND NOT doc.id.is_item
    GROUP BY doc_id, item_id, item.size
    HAVING 100 * count(*) >= 75 * item.size
)
SELECT doc_id, count(item_id) > 0 AS contaminated,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""
