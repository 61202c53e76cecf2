"""Brute-force DuckDB SQL reference implementations of some of the corpus queries."""


def _shingles_sql(table: str, key: str, word_pattern: str, shortest: int = 5) -> str:
    return f"""
    SELECT DISTINCT {key}, array_to_string(words[place : place + run - 1], ' ') AS shingle
    FROM (SELECT {key}, regexp_extract_all(lower(text), '{word_pattern}') AS words FROM {table}),
        range({shortest}, 6) AS runs(run),
        unnest(range(1, greatest(len(words) - run + 2, 2))) AS places(place)
    WHERE len(words) > 0"""


def _connected_components_sql(table: str, key: str) -> str:
    return f"""
    reached(id, other) AS (
        SELECT {key}, {key} FROM {table}
        UNION SELECT reached.id, links.b FROM reached JOIN links ON reached.other = links.a
    ),
    classes AS (
        SELECT id, min(other) AS least_id, (SELECT count(*) FROM links WHERE a = id) AS n_links FROM reached GROUP BY id
    )"""


NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE
    shingles AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM ({_shingles_sql("documents", "doc_id", r"[^ \t-\r]+")})
    ),
    links AS (
        SELECT x.doc_id AS a, y.doc_id AS b FROM shingles x JOIN shingles y USING (shingle)
        WHERE x.doc_id != y.doc_id
        GROUP BY a, b, x.n, y.n
        HAVING count(*) / (x.n + y.n - count(*)) >= 0.8
    ),{_connected_components_sql("documents", "doc_id")}
SELECT id AS doc_id, least_id AS class_id, n_links, id = least_id AS kept FROM classes
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
    usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id != y.vec_id
        WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.95 END
    ),{_connected_components_sql("embeddings", "vec_id")}
SELECT id AS vec_id, n_links, least_id AS component_id, id = least_id AS kept FROM classes
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *,
        if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
    original AS refers_to
FROM linked
"""

BENCHMARK_LEAKS = rf"""
WITH held AS ({_shingles_sql("documents", "doc_id", r"[\pL\pM\pN]+", shortest=1)}),
    items AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles
        FROM ({_shingles_sql("benchmark", "item_id", r"[\pL\pM\pN]+")})
    )
SELECT doc_id, item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM held JOIN items USING (shingle)
GROUP BY doc_id, item_id, n_shingles
HAVING containment >= 0.8
"""
