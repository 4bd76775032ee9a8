"""Training corpus preparation pipeline, from raw documents to sampled SentencePiece token IDs.

Each stage takes (spark, docs, sf_dir): ``docs`` is the previous stage's output and ``sf_dir`` is the data directory.
Every stage except the last preserves its input columns. All stages accept an empty DataFrame.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge.llm.decontamination import drop_contaminated
from patchgauge.llm.language import fit_language_model, filter_by_language_score
from patchgauge.llm.minhash import SimilaritySettings
from patchgauge.llm.near_dedup import drop_near_duplicates
from patchgauge.llm.piece_sampling import sample_segmentations
from patchgauge.llm.pieces import PieceModel
from patchgauge.llm.secret_samples import generate_labelled_samples
from patchgauge.llm.secret_scan import fit_secret_model, redact_secrets
from patchgauge.llm.tables import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    get_tokenizer_path,
)
from patchgauge.session import build_session
from patchgauge.storage.scratch import materialize

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Default the session to small Arrow batches, since executors retain the memory allocated for large ones."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
            spark.conf.set(ARROW_BATCH_BYTES, "4m")
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop texts that are null, have no letters or score too low."""
    return filter_by_language_score(docs, fit_language_model(docs))


@_with_small_arrow_batches
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the row with the smallest ID."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, min_percent=80)
    )


@_with_small_arrow_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table, verbatim or paraphrased."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@_with_small_arrow_batches
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = redact_secrets(
        docs, fit_secret_model(generate_labelled_samples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


@_with_small_arrow_batches
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to three distinct segmentations of each text, returning one row per segmentation."""
    return sample_segmentations(docs, PieceModel(get_tokenizer_path(PIECE_MODEL_FILE)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing intermediate results to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet table for the piece ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
