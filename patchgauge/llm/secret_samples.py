"""Generate labelled training samples for the secret scanner when a corpus has no hand-labelled data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SQL expressions for common key and token formats, built from ``hex`` (64 random bytes) and ``base64`` (48).
RANDOM_TOKEN_FORMATS = (
    "hex",
    "upper(hex)",
    "base64",
    "translate(base64, '+/', '-_')",
    "translate(base64, '+/', '')",
    "regexp_replace(base64, '[^A-Z0-9]', '')",
    "regexp_replace(base64, '[^a-z0-9]', '')",
)
# SQL expressions for common identifier formats, built from three ``words`` and a ``number``.
IDENTIFIER_FORMATS = (
    "array_join(words, '')",
    "upper(array_join(words, ''))",
    "array_join(words, '_')",
    "upper(array_join(words, '_'))",
    "array_join(words, '-')",
    "concat('/', array_join(words, '/'), '/')",
    "concat(words[0], initcap(words[1]), initcap(words[2]))",
    "concat(initcap(words[0]), initcap(words[1]), initcap(words[2]))",
    "concat(upper(left(words[0], 4)), initcap(words[1]), initcap(words[2]), number % 100)",
    "concat('__', words[0], number % 100, '_', words[1], '__')",
    "concat('--', words[0], '-', words[1], '=', words[2])",
    "concat(words[0], '_', date_add(DATE '2000-01-01', int(number % 10000)), '/', words[1], '-', number % 1000)",
    "string(number)",
    "repeat(substring('+/_=-', int(number % 5) + 1, 1), 8)",
)


def generate_labelled_samples(
    docs_df: DataFrame, max_documents: int = 1000, num_random_strings: int = 50_000
) -> DataFrame:
    """Return ``token`` and ``is_random`` rows for synthetic keys and for identifiers built from corpus words.

    The words are sampled from the ``max_documents`` documents with the smallest id hashes.
    """
    identifiers_df = _generate_identifiers(docs_df, max_documents).withColumn(
        "is_random", F.lit(False)
    )
    return identifiers_df.union(
        _generate_random_strings(docs_df.sparkSession, num_random_strings).withColumn(
            "is_random", F.lit(True)
        )
    )


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    digests_df = spark.range(count).selectExpr(
        "id",
        "sha2(string(id), 512) AS hex",
        "base64(unhex(sha2(string(id), 384))) AS base64",
    )
    return digests_df.selectExpr(
        f"left({_choose_expression_sql(RANDOM_TOKEN_FORMATS, 'id')}, 40) AS token"
    )


def _generate_identifiers(docs_df: DataFrame, max_documents: int) -> DataFrame:
    hashed_df = docs_df.select(F.xxhash64("doc_id").alias("ticket"), "text")
    hash_threshold = (
        hashed_df.select("ticket")
        .orderBy("ticket")
        .limit(max_documents)
        .agg(F.max("ticket"))
        .first()[0]
    )
    # Match only standalone words, so that substrings of real secrets are not labelled as non-random.
    word_pattern = r"(?<![^\s])([A-Za-z][a-z]*)[.,]?(?![^\s])"
    sample_df = hashed_df.filter(F.col("ticket") <= F.lit(hash_threshold))
    words_df = sample_df.select(
        F.regexp_extract_all("text", F.lit(word_pattern)).alias("found")
    ).filter("size(found) >= 3")
    triples_df = words_df.selectExpr(
        "explode(transform(sequence(1, size(found) - 2, 3), at -> transform(slice(found, at, 3), w -> lower(w)))) words"
    )
    numbered_df = triples_df.selectExpr(
        "words", "shiftrightunsigned(xxhash64(words), 1) AS number"
    )
    return numbered_df.selectExpr(
        f"{_choose_expression_sql(IDENTIFIER_FORMATS, 'hash(words)')} AS token"
    )


def _choose_expression_sql(expressions: tuple[str, ...], selector_expr: str) -> str:
    cases = " ".join(
        f"WHEN {index} THEN {expression}"
        for index, expression in enumerate(expressions)
    )
    return f"CASE pmod({selector_expr}, {len(expressions)}) {cases} END"
