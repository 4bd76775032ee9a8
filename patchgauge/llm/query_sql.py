"""DuckDB SQL reference implementations of the exact queries, for small tables. Tests compare both sets of results.

The tables must be registered as ``documents`` and ``embeddings``, and have unique ids.
"""

REPEATED_BYTES = """
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(bytes))) AS place, unnest(bytes) AS byte FROM texts
), strings AS (
    SELECT *, string_agg(byte, '') OVER ahead AS digits FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), starts AS (
    SELECT doc_id, place, byte, len(digits) = 2 * 50 AND doc_id > min(doc_id) OVER (PARTITION BY digits) AS repeats
    FROM strings
), judged AS (
    SELECT doc_id, place, byte,
           bool_or(repeats) OVER (text ROWS 49 PRECEDING) AS goes,
           bool_or(repeats) OVER (text ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS previous_goes
    FROM starts
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (goes AND previous_goes IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

REPEATED_WORDS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
           unnest([list_aggregate(words[i + 1 : i + 20], 'string_agg', ' ') FOR i IN range(len(words) - 19)]) AS phrase
    FROM texts
), starts AS (
    SELECT doc_id, place, word,
           phrase IS NOT NULL AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM places
), judged AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [list_aggregate(words[i + 1 : i + 4], 'string_agg', ' ') FOR i IN range(greatest(len(words) - 3, 1))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links ON one = vec_id WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
"""
