"""Queries that run the operators on full tables in a data directory. Long outputs are reported as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge.llm.decontamination import find_leaks
from patchgauge.llm.embedding_dedup import find_near_duplicate_vectors
from patchgauge.llm.language import fit_language_model, identify_languages
from patchgauge.llm.licenses import scan_licenses
from patchgauge.llm.minhash import SimilaritySettings
from patchgauge.llm.near_dedup import find_near_duplicates
from patchgauge.llm.piece_sampling import sample_segmentations
from patchgauge.llm.pieces import PieceModel
from patchgauge.llm.secret_samples import generate_labelled_samples
from patchgauge.llm.secret_scan import SECRET_PATTERNS, fit_secret_model, scan_secrets
from patchgauge.llm.substring_dedup import remove_repeated_words
from patchgauge.llm.suffix_dedup import remove_repeated_bytes
from patchgauge.llm.tables import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    get_tokenizer_path,
)

REMOVED_LENGTH_SQL = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), window=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        f"{REMOVED_LENGTH_SQL} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 20-word sequences that occurred earlier."""
    return remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), window=20
    ).selectExpr(
        "doc_id",
        "n_words",
        f"{REMOVED_LENGTH_SQL} AS n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(docs, fit_secret_model(generate_labelled_samples(docs))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from model training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. Base columns cover literal phrase matches; the score is the best match's."""
    license_matches = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return license_matches.withColumn(
        "phrases", F.filter("matches", lambda match: match["is_phrase"])
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.coverage), 0D) AS score",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, linking documents that share at least 80% of their four-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=4, min_percent=80),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and duplicate group, linking vectors with a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, the benchmark items it leaks and its maximum overlap with an item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(array_distinct(leaks.item_id))) AS n_items",
        "array_join(array_distinct(leaks.item_id), ',') AS items",
        "coalesce(array_max(leaks.overlap), 0D) AS overlap",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations of each document as piece ids, and report whether they decode losslessly."""
    model = PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))
    return sample_segmentations(read_corpus_table(spark, data_dir, "documents"), model)
