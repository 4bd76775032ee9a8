"""CLI that runs each operator as a Parquet-to-Parquet job: ``python -m patchgauge.llm JOB INPUT OUTPUT``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge.llm.decontamination import LeakRules, drop_contaminated
from patchgauge.llm.embedding_dedup import find_near_duplicate_vectors
from patchgauge.llm.language import fit_language_model, identify_languages
from patchgauge.llm.licenses import scan_licenses
from patchgauge.llm.minhash import SimilaritySettings
from patchgauge.llm.near_dedup import drop_near_duplicates
from patchgauge.llm.piece_sampling import decode_piece_ids, sample_segmentations
from patchgauge.llm.pieces import PieceModel
from patchgauge.llm.preferences import ChatTemplate, format_preferences
from patchgauge.llm.secret_samples import generate_labelled_samples
from patchgauge.llm.secret_scan import fit_secret_model, redact_secrets
from patchgauge.llm.substring_dedup import (
    remove_repeated_words,
    count_repeats_by_length,
)
from patchgauge.llm.suffix_dedup import remove_repeated_bytes
from patchgauge.llm.tables import (
    CHAT_VOCABULARY_FILE,
    PIECE_MODEL_FILE,
    get_tokenizer_path,
)
from patchgauge.session import build_session
from patchgauge.storage.scratch import scratch_scope

Job = Callable[[DataFrame, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and clean up its scratch tables. Fails if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.job(spark.read.parquet(args.input), args).write.parquet(args.output)


def _run_language_id(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    labelled = (
        docs.sparkSession.read.parquet(args.learn_from) if args.learn_from else docs
    )
    return identify_languages(docs, fit_language_model(labelled))


def _run_decontamination(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    rules = LeakRules(rank=args.rank, min_words=args.min_words)
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark), rules
    )


def _run_redaction(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    samples = (
        docs.sparkSession.read.parquet(args.learn_from)
        if args.learn_from
        else generate_labelled_samples(docs)
    )
    return redact_secrets(docs, fit_secret_model(samples))


def _run_near_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return drop_near_duplicates(
        docs, SimilaritySettings(args.shingle_words, args.min_percent)
    )


def _run_format_preferences(chosen: DataFrame, args: argparse.Namespace) -> DataFrame:
    template = ChatTemplate.from_rank_file(
        args.vocabulary or get_tokenizer_path(CHAT_VOCABULARY_FILE)
    )
    return format_preferences(
        chosen, chosen.sparkSession.read.parquet(args.rejected), template
    )


def _encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return sample_segmentations(
        docs, _load_piece_model(args), args.samples, args.alpha, args.seed
    )


def _run_decode(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    return rows.withColumn(
        "text", decode_piece_ids(F.col("ids"), _load_piece_model(args))
    ).drop("ids")


def _load_piece_model(args: argparse.Namespace) -> PieceModel:
    return PieceModel(args.model or get_tokenizer_path(PIECE_MODEL_FILE))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m patchgauge.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, summary: str, job: Job) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument("input", help="Parquet table")
        command.add_argument("output", help="new Parquet table")
        command.set_defaults(job=job)
        return command

    command = add_job("languages", "name each text's language", _run_language_id)
    command.add_argument(
        "--learn-from", help="table of text and lang; by default the input"
    )

    add_job(
        "licenses",
        "find license phrases and notices",
        lambda docs, _: scan_licenses(docs),
    )

    command = add_job("redact", "replace keys and passwords", _run_redaction)
    command.add_argument(
        "--learn-from",
        help="table of token and is_random; by default made from the input",
    )

    command = add_job(
        "decontaminate",
        "drop texts that give a benchmark item away",
        _run_decontamination,
    )
    command.add_argument(
        "--benchmark", required=True, help="table of item_id, text and perhaps answer"
    )
    command.add_argument(
        "--rank",
        type=int,
        default=LeakRules.rank,
        help="dimensions of the latent space",
    )
    command.add_argument(
        "--min-words",
        type=int,
        default=LeakRules.min_words,
        help="fewest words of a leak",
    )

    command = add_job(
        "near-dedup", "keep one of each group of near duplicates", _run_near_dedup
    )
    command.add_argument(
        "--shingle-words", type=int, default=SimilaritySettings.shingle_words
    )
    command.add_argument(
        "--min-percent", type=int, default=SimilaritySettings.min_percent
    )

    command = add_job(
        "group-vectors",
        "group close embeddings",
        lambda rows, args: find_near_duplicate_vectors(rows, args.min_cosine),
    )
    command.add_argument("--min-cosine", type=float, default=0.9)

    command = add_job(
        "trim-bytes",
        "cut strings of earlier texts",
        lambda docs, args: remove_repeated_bytes(docs, args.window),
    )
    command.add_argument(
        "--window", type=int, default=50, help="fewest bytes of a repeat"
    )

    command = add_job(
        "trim-words",
        "cut repeated word sequences",
        lambda docs, args: remove_repeated_words(docs, args.window),
    )
    command.add_argument(
        "--window", type=int, default=20, help="fewest words of a repeat"
    )

    add_job(
        "repeat-lengths",
        "count repeats of doubling lengths",
        lambda docs, _: count_repeats_by_length(docs),
    )

    command = add_job(
        "preferences",
        "pair the chosen conversations with rejected ones",
        _run_format_preferences,
    )
    command.add_argument(
        "--rejected",
        required=True,
        help="table of conv_id, turn, role and text, like the input",
    )
    command.add_argument("--vocabulary", help="byte-level BPE rank file")

    encode = add_job("encode", "sample piece ids", _encode)
    decode = add_job("decode", "turn piece ids into text", _run_decode)
    encode.add_argument(
        "--samples", type=int, default=3, help="segmentations of each text"
    )
    encode.add_argument(
        "--alpha", type=float, default=0.5, help="the smaller, the more varied"
    )
    encode.add_argument("--seed", type=int, default=0)
    for command in (encode, decode):
        command.add_argument("--model", help="SentencePiece model file")
    return parser
