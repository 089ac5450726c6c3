"""Brute-force DuckDB reference implementations of selected corpus queries, used by the tests."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WORDS = f"""
SELECT doc_id, regexp_extract_all(translate(text, '{_UPPER}', '{_LOWER}'), '[^ \\t-\\r]+') AS w
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)"""

# Recursive CTE body for reachability, given "nodes" (id) and bidirectional "links" (a, b).
_TRANSITIVE_CLOSURE = """
SELECT id, id AS other FROM nodes
UNION
SELECT links.a, reached.other FROM links JOIN reached ON reached.id = links.b
WHERE reached.other < links.a"""

TEXT_NEAR_DUPLICATES = f"""
WITH RECURSIVE words AS ({_WORDS}),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', w[i], w[i + 1]) FOR i IN range(1, greatest(len(w), 2))]
    ) AS shingle
    FROM words WHERE len(w) > 0
),
nodes AS (
    SELECT doc_id AS id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)
),
reached AS ({_TRANSITIVE_CLOSURE})
SELECT id AS doc_id, n AS n_shingles, min(other) AS component_id, id = min(other) AS kept
FROM nodes JOIN reached USING (id) GROUP BY id, n
"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON len(x.v) = len(y.v)
    WHERE x.id <> y.id AND list_cosine_similarity(x.v, y.v) >= 0.95
),
reached AS ({_TRANSITIVE_CLOSURE})
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
       min(other) AS component_id, id = min(other) AS kept
FROM reached GROUP BY id
"""

# Bitwise CRC-32 of doc_id cast to a string.
_CRC32 = """xor(4294967295, list_reduce(
    flatten([[(ascii(c) >> i) & 1 FOR i IN range(8)] FOR c IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384), 4294967295))"""

# All output columns of the language model query except the model's own score.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, {_CRC32} % 7 = 2 AS held_out, unnest(list_append(w, ' ')) AS token
    FROM ({_WORDS})
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""
