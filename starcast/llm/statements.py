"""Brute-force DuckDB reference queries for validating results on small tables."""

# Connected components: given a symmetric edge table links(a, b), find the smallest ID reachable from each ID.
_COMPONENTS_CTE = """
    reached(id, other) AS (
        SELECT a, b FROM links UNION SELECT id, b FROM reached JOIN links ON other = a
    ),
    components AS (SELECT id, least(id, min(other)) AS smallest FROM reached GROUP BY id)"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE
    usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ),
    links AS MATERIALIZED (
        SELECT l.vec_id AS a, r.vec_id AS b FROM usable l JOIN usable r ON len(l.v) = len(r.v)
        WHERE a != b AND CASE WHEN len(l.v) = len(r.v) THEN list_cosine_similarity(l.v, r.v) >= 0.9 END
    ),{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON vec_id = id
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words FROM documents
    ),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
        )) AS shingle FROM worded WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    common AS (
        SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS n_common
        FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT a, b FROM common JOIN sizes l ON a = l.doc_id JOIN sizes r ON b = r.doc_id
        WHERE 100 * n_common >= 80 * (l.n + r.n - n_common)
    ),{_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON doc_id = id
"""
