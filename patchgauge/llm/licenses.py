"""Detect license texts in documents by diagonal voting, using only DataFrame operations.

Each word n-gram in a document is hashed and joined to the template n-grams. Each hit votes for a *diagonal*: its
position in the document minus its position in the template. A verbatim copy puts all its votes on one diagonal,
and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are merged into
a span, which is verified by the fraction of the template that its hits cover in order.

Only one row per diagonal and one per document are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchgauge.functions.text import to_sql_literal
from patchgauge.llm.license_templates import TEMPLATES, LicenseTemplate
from patchgauge.llm.rows import repeat_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# Caps the broadcast table of template n-grams at about 100 MB.
MAX_TEMPLATE_WORDS = 500_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 4,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the template ``matches``, sorted by start position, for each input row.

    A match has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``label``, ``is_phrase`` and
    ``coverage``, the fraction of template words matched. Every occurrence of a phrase is a match. For a notice,
    diagonals are merged if their gap is at most ``max_drift`` words and less than half the notice length; the span
    must reach ``min_coverage`` and contain the notice's key.

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. A null text has
    no words. Rows are scanned independently, even if their IDs are null or duplicated.
    """
    lengths = [len(_split(template.text)) for template in templates]
    if not lengths or min(lengths) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give templates that all have words, and at most {MAX_TEMPLATE_WORDS} together"
        )
    # A template with fewer than ngram_size words becomes a single, shorter n-gram.
    sizes = sorted({min(length, ngram_size) for length in lengths})
    votes_df = _count_diagonal_votes(
        docs,
        _build_template_ngrams(docs.sparkSession, templates, ngram_size, sizes),
        sizes,
    )
    spans_df = _merge_diagonals(votes_df, max_drift).withColumn(
        "coverage", _ordered_word_coverage("hits") / F.col("about.length")
    )

    missing_key_positions = F.filter(
        "about.key_places", lambda pos: ~F.array_contains("hits.place", pos)
    )
    is_verified = (
        F.col("coverage") >= F.when(F.col("about.is_phrase"), 1).otherwise(min_coverage)
    ) & (F.size(missing_key_positions) == 0)
    match = F.struct(
        F.array_min("hits.at").cast("long").alias("start"),
        (F.array_max("hits.at") + F.col("about.size")).cast("long").alias("end"),
        "about.label",
        "about.is_phrase",
        "coverage",
    )
    matches_df = spans_df.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(is_verified, match))).alias("matches"),
        F.sum(F.when(F.col("template").isNull(), F.col("votes"))).alias("equal_rows"),
    )
    return repeat_rows(matches_df, "equal_rows").select("doc_id", "n_words", "matches")


def _split(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(str.maketrans(UPPER, LOWER)))


def _ngram_hash(start_col: str, sizes: Sequence[int]) -> Column:
    """Hash the ``size`` words starting at ``start_col``. The expression is unrolled so that it supports codegen."""
    args_by_size = {
        size: ", ".join(f"get(words, {start_col} + {i})" for i in range(size))
        for size in sizes
    }
    cases = " ".join(
        f"WHEN {size} THEN xxhash64({size}, {args})"
        for size, args in args_by_size.items()
    )
    return F.expr(f"CASE size {cases} END")


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    sizes: Sequence[int],
) -> DataFrame:
    """Return one row per template and position, with the n-gram's hash and words and template metadata in ``about``."""
    rows = []
    for template_id, template in enumerate(templates):
        words, key = _split(template.text), _split(template.key)
        size = min(ngram_size, len(words))
        key_start = next(
            (i for i in range(len(words)) if words[i : i + len(key)] == key), None
        )
        if key_start is None:
            raise ValueError(
                f"the key of a template for {template.label} is not part of its text"
            )
        key_start = min(key_start, len(words) - size)
        key_positions = range(
            key_start, key_start + max(len(key) - size + 1, bool(key))
        )
        metadata_sql = (
            f"named_struct('label', {to_sql_literal(template.label)}, 'is_phrase', {template.is_phrase}, 'size', {size}, "
            f"'length', {len(words)}, 'key_places', CAST(array({', '.join(map(str, key_positions))}) AS array<int>))"
        )
        rows.append(
            f"({template_id}, {metadata_sql}, {to_sql_literal(' '.join(words))})"
        )
    templates_df = spark.sql(
        f"SELECT * FROM VALUES {', '.join(rows)} AS templates(template, about, text)"
    )
    position_sql = "explode(sequence(0, about.length - about.size)) AS place"
    exploded_df = templates_df.selectExpr(
        "template", "about", "about.size", "split(text, ' ') AS words", position_sql
    )
    ngram = F.slice("words", F.col("place") + 1, F.col("size"))
    return exploded_df.select(
        "template",
        "about",
        "place",
        _ngram_hash("place", sizes).alias("hash"),
        ngram.alias("gram"),
    )


def _count_diagonal_votes(
    docs: DataFrame, ngrams_df: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Aggregate hits by document, template and diagonal. Each input row adds a sentinel vote with a null template."""
    words = F.regexp_extract_all(
        F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(WORD_PATTERN), 0
    )
    # Emit the words from a generator so they are computed once, not inlined into every expression that uses them.
    words_df = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.explode(F.array(words)).alias("words"),
    )
    positions_df = (
        words_df.withColumn("at", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)))
        .withColumn("size", F.explode(F.lit(list(sizes))))
        .filter(f"at >= 0 OR size = {sizes[0]}")
    )
    same_hash = F.when(F.col("at") >= 0, _ngram_hash("at", sizes)) == F.col("hash")
    # Compare the words to rule out hash collisions. A plain equality would become part of the join key.
    same_words = F.expr("array_contains(array(gram), slice(words, at + 1, size))")
    hits_df = positions_df.join(
        F.broadcast(ngrams_df), same_hash & same_words, "left"
    ).filter("template IS NOT NULL OR at < 0")
    diagonals_df = hits_df.withColumns(
        {"diagonal": F.col("at") - F.col("place"), "n_words": F.size("words")}
    )
    votes_df = diagonals_df.groupBy("doc_id", "text_hash", "template", "diagonal").agg(
        F.count("*").alias("votes"),
        F.collect_set(F.struct("at", "place")).alias("hits"),
        F.first("about").alias("about"),
        F.first("n_words").alias("n_words"),
    )
    # Aggregate before repartitioning to avoid skew from heavily duplicated rows. Later steps reuse this partitioning.
    return votes_df.repartition("doc_id", "text_hash")


def _merge_diagonals(votes_df: DataFrame, max_drift: int) -> DataFrame:
    window = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    max_gap = F.expr(
        f"if(about.is_phrase, 0, least({max_drift}, (about.length - 1) DIV 2))"
    )
    is_span_start = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window) > max_gap, F.lit(True)
    )
    spans_df = votes_df.withColumn("opens", is_span_start.cast("int")).withColumn(
        "span", F.sum("opens").over(window)
    )
    return spans_df.groupBy("doc_id", "text_hash", "template", "span").agg(
        F.sum("votes").alias("votes"),
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.first("about").alias("about"),
        F.first("n_words").alias("n_words"),
    )


def _ordered_word_coverage(hits_col: str) -> Column:
    """Count the template words covered by a span's hits in document order, never moving backward in the template."""

    def merge_hit(acc: Column, hit: Column) -> Column:
        end = hit["place"] + F.col("about.size")
        newly_covered = F.greatest(
            F.lit(0), F.least(F.col("about.size"), end - acc["reached"])
        )
        covered = acc["covered"] + newly_covered
        max_end = F.greatest(acc["reached"], end)
        return F.struct(covered.alias("covered"), max_end.alias("reached"))

    return F.aggregate(
        hits_col,
        F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reached")),
        merge_hit,
    )["covered"]
