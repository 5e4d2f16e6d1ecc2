"""DuckDB reference queries for the corpus jobs whose exact result can be expressed in plain SQL.

The queries favour clarity over speed, and the tests compare the job output against them.
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 10
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, is_item, doc_id, item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id, text FROM benchmark
    )
), words AS (
    SELECT text_id, is_item, item_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS MATERIALIZED (
    SELECT item_id, run, len(run) AS width FROM runs WHERE is_item AND (len(run) = 10 OR place = 0)
), candidates AS (
    SELECT text_id, place, width, run[1:width] AS run
    FROM runs, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT text_id, item_id, unnest(range(place, place + width)) AS hit
    FROM candidates JOIN windows USING (width, run)
), found AS (
    SELECT text_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY text_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (text_id)
WHERE NOT is_item
"""
