"""Command-line interface: ``python -m patchgauge <job> ...``. Cluster settings come from the Spark configuration."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patchgauge.ml.forest import FULL_FOREST_SETTINGS
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.operators.drops import DropOptions, select_workbooks
from patchgauge.operators.features import FAMILIES, FeatureRules, account_features
from patchgauge.operators.labels import winning_labels, join_labels
from patchgauge.plans import (
    backfill,
    exports,
    feature_job,
    inventory_jobs,
    training,
    upserts,
)
from patchgauge.plans.history import InventoryHistory
from patchgauge.plans.promotion import promote_if_better
from patchgauge.queries import drops, features, models, reports, steps, streams, upkeep
from patchgauge.schema import (
    OLD_UPTIME_THRESHOLD_DAYS,
    SATURDAY_PATCH_GROUPS,
    TABLE_SCHEMAS,
)
from patchgauge.session import build_session
from patchgauge.sources.folders import read_folder_tree
from patchgauge.sources.stores import create_bucket_store, create_table_store
from patchgauge.sources.tables import read_table, stream_table
from patchgauge.storage.partitioned import publish
from patchgauge.streaming.arrivals import (
    FeaturesOnArrival,
    FleetModelOnArrival,
    RunRequests,
    UploadBursts,
    WorkflowOnArrival,
)
from patchgauge.streaming.inventory import (
    LiveFeatures,
    LiveTrainingTable,
    OfflineAlerts,
    SnapshotRetraining,
)
from patchgauge.streaming.workbooks import DropScoring, UploadFolder, WorkbookIngest

Args = argparse.Namespace

STREAM_NAMES = (
    "drop-features",
    "workflow",
    "fleet-model",
    "requests",
    "bursts",
    "ingest",
    "scores",
    "features",
    "labels",
    "retrain",
    "alerts",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in the ``queries`` package that return a DataFrame, keyed by name."""
    return {
        name: func
        for module in (drops, features, steps, upkeep, reports, models, streams)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and name[0] != "_"
        and func.__annotations__["return"] is DataFrame
    }


ARGUMENTS = {
    "input_dir": {"help": "folder tree of uploaded files"},
    "drop_dir": {"help": "the folder of one drop"},
    "training_dir": {"help": "folder of feature CSV files"},
    "data_dir": {"help": "folder of the input tables, each as <name>.parquet"},
    "inventory": {
        "help": "Parquet table of inventory rows, or the folder of a history"
    },
    "history_dir": {"help": "folder of the inventory history"},
    "reports": {"help": "Parquet table of auditors' reports"},
    "output_dir": {"help": "folder for the job's tables"},
    "model_dir": {"help": "folder of the saved model"},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": STREAM_NAMES},
    "--patch-groups": {
        "nargs": "+",
        "default": SATURDAY_PATCH_GROUPS,
        "help": "patch groups to keep, spelled exactly",
    },
    "--old-after-days": {
        "type": int,
        "default": OLD_UPTIME_THRESHOLD_DAYS,
        "help": "uptime above which a server is old",
    },
    "--stringify": {
        "action": "store_true",
        "help": "legacy mode: read missing cells as the text nan",
    },
    "--late-after-hours": {
        "type": float,
        "default": upserts.LATENESS_THRESHOLD / timedelta(hours=1),
    },
    "--families": {"nargs": "+", "choices": FAMILIES, "default": tuple(FAMILIES)},
    "--start-from": {
        "help": "Parquet table of inventory rows with which a new history begins"
    },
    "--all-columns": {
        "action": "store_true",
        "help": "take every column but the label, id and name as a feature",
    },
    "--trees": {"type": int, "default": FULL_FOREST_SETTINGS.trees},
    "--max-depth": {"type": int, "default": FULL_FOREST_SETTINGS.max_depth},
    "--seed": {"type": int, "default": FULL_FOREST_SETTINGS.seed},
    "--output-dir": {
        "help": "store the result as a table in this folder instead of showing its first rows"
    },
    "--model-dir": {
        "help": "folder of the model or models (default: model in the output folder)"
    },
    "--store": {
        "help": "URI under which announced buckets lie, such as s3a://, in place of the drop_files table"
    },
    "--uploads": {
        "help": "folder tree that ingest and scores watch in place of the drop_files table"
    },
    "--interval": {
        "help": "keep running with this pause between batches, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files of an input table in one batch",
    },
}
RULE_FLAGS = ("--patch-groups", "--old-after-days")
DROP_OPTION_FLAGS = (*RULE_FLAGS, "--stringify")
STREAMING_FLAGS = (
    "--interval",
    "--files-per-batch",
    "--store",
    "--uploads",
    "--model-dir",
)
FOREST_FLAGS = ("--trees", "--max-depth", "--seed")

parser = argparse.ArgumentParser(
    prog="patchgauge", description="Patch-compliance analytics for a server fleet."
)
_subparsers = parser.add_subparsers(required=True, metavar="job")


def job(name: str, *arg_names: str) -> Callable:
    """Register the decorated function as a subcommand that takes the named ``ARGUMENTS``."""

    def register(handler: Callable[[SparkSession, Args], None]) -> Callable:
        subparser = _subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
        subparser.set_defaults(run=handler)
        return handler

    return register


def _rules(args: Args) -> FeatureRules:
    return FeatureRules(tuple(args.patch_groups), args.old_after_days)


def _build_drop_options(args: Args) -> DropOptions:
    return DropOptions(_rules(args), args.stringify)


def _build_tree_settings(args: Args) -> TreeSettings:
    return TreeSettings(args.trees, args.max_depth, args.seed)


def _require_output_outside_input(output_dir: str, input_dir: str) -> None:
    """Reject an output directory inside the input directory, since the next run or batch would read it as input."""

    def normalize_path(path: str) -> str:
        parts = urlsplit(path)
        return f"{parts.netloc}{os.path.abspath(parts.path or '/')}".rstrip("/") + "/"

    if normalize_path(output_dir).startswith(normalize_path(input_dir)):
        raise ValueError(
            f"the output folder {output_dir} must lie outside the input {input_dir}"
        )


def _read_uploads(spark: SparkSession, args: Args) -> DataFrame:
    _require_output_outside_input(args.output_dir, args.input_dir)
    return read_folder_tree(spark, args.input_dir)


def _read_inventory(spark: SparkSession, args: Args) -> DataFrame:
    history = InventoryHistory(spark, args.inventory)
    return history.read() if history.exists() else spark.read.parquet(args.inventory)


@job("list-drops", "input_dir", "output_dir")
def list_drops(spark: SparkSession, args: Args) -> None:
    """List the drop folders and the workbook that each would be read from."""
    publish(select_workbooks(_read_uploads(spark, args)), args.output_dir, "drops")


@job("validate-drops", "input_dir", "output_dir", *DROP_OPTION_FLAGS)
def validate_drops(spark: SparkSession, args: Args) -> None:
    """Report whether each drop can be processed."""
    feature_job.validate_drops(
        _read_uploads(spark, args), args.output_dir, _build_drop_options(args)
    )


@job("ingest", "input_dir", "output_dir")
def ingest(spark: SparkSession, args: Args) -> None:
    """Load all workbooks into one table."""
    feature_job.ingest_workbooks(_read_uploads(spark, args), args.output_dir)


@job("feature-job", "input_dir", "output_dir", *DROP_OPTION_FLAGS)
def run_feature_job(spark: SparkSession, args: Args) -> None:
    """Write every drop's filtered servers and account features."""
    feature_job.run_feature_job(
        _read_uploads(spark, args), args.output_dir, _build_drop_options(args)
    )


@job("single-drop", "drop_dir", "output_dir", *DROP_OPTION_FLAGS)
def single_drop(spark: SparkSession, args: Args) -> None:
    """Run the feature job on one folder; fail if it has no usable workbook."""
    feature_job.run_single_drop(
        spark, args.drop_dir, args.output_dir, _build_drop_options(args)
    )


@job("backfill", "input_dir", "output_dir", *DROP_OPTION_FLAGS)
def run_backfill(spark: SparkSession, args: Args) -> None:
    """Run the feature job on the drops that are new or corrected since the last backfill."""
    backfill.run_backfill(
        _read_uploads(spark, args), args.output_dir, _build_drop_options(args)
    )


@job("export-workbooks", "input_dir", "output_dir", *DROP_OPTION_FLAGS)
def export_workbooks(spark: SparkSession, args: Args) -> None:
    """Write every drop's features as a workbook."""
    exports.export_feature_workbooks(
        _read_uploads(spark, args), args.output_dir, _build_drop_options(args)
    )


@job("load-history", "input_dir", "history_dir", "--start-from")
def load_history(spark: SparkSession, args: Args) -> None:
    """Add the drops to the inventory history, in place of what their folders gave before."""
    _require_output_outside_input(args.history_dir, args.input_dir)
    history = InventoryHistory(spark, args.history_dir)
    if args.start_from:
        history.start_from(spark.read.parquet(args.start_from))
    history.load(read_folder_tree(spark, args.input_dir))


@job("filter-snapshot", "inventory", "output_dir", "--patch-groups")
def filter_snapshot(spark: SparkSession, args: Args) -> None:
    """Store the inventory rows of the chosen patch groups, by snapshot."""
    inventory_jobs.write_filtered_snapshot(
        _read_inventory(spark, args), args.output_dir, args.patch_groups
    )


@job("account-features", "inventory", "output_dir", *RULE_FLAGS)
def write_account_features(spark: SparkSession, args: Args) -> None:
    """Store the features of every snapshot and account of an inventory table."""
    inventory_jobs.write_account_features(
        _read_inventory(spark, args), args.output_dir, _rules(args)
    )


@job("refresh-families", "inventory", "output_dir", "--families", *RULE_FLAGS)
def refresh_families(spark: SparkSession, args: Args) -> None:
    """Rewrite the tables of some or all feature families."""
    inventory_jobs.refresh_families(
        _read_inventory(spark, args), args.output_dir, args.families, _rules(args)
    )


@job("merge-inventory", "inventory", "output_dir", *RULE_FLAGS)
def merge_inventory(spark: SparkSession, args: Args) -> None:
    """Merge whole snapshots into the tables of current servers and current account features."""
    inventory_df = _read_inventory(spark, args)
    upserts.merge_current_features(
        account_features(inventory_df, _rules(args)), args.output_dir
    )
    upserts.merge_current_servers(inventory_df, args.output_dir)


@job("publish-on-time", "inventory", "output_dir", "--late-after-hours", *RULE_FLAGS)
def publish_on_time(spark: SparkSession, args: Args) -> None:
    """Publish the features of the inventory rows that came on time."""
    lateness_threshold = timedelta(hours=args.late_after_hours)
    upserts.publish_on_time_features(
        _read_inventory(spark, args), args.output_dir, lateness_threshold, _rules(args)
    )


@job("merge-late-rows", "inventory", "output_dir", "--late-after-hours", *RULE_FLAGS)
def merge_late_rows(spark: SparkSession, args: Args) -> None:
    """Bring the published features of accounts with late rows up to date."""
    lateness_threshold = timedelta(hours=args.late_after_hours)
    upserts.merge_late_rows(
        _read_inventory(spark, args), args.output_dir, lateness_threshold, _rules(args)
    )


@job("merge-labels", "reports", "output_dir")
def merge_labels(spark: SparkSession, args: Args) -> None:
    """Merge auditors' reports into the label table."""
    upserts.merge_label_reports(spark.read.parquet(args.reports), args.output_dir)


@job("export-csv", "inventory", "reports", "output_dir", *RULE_FLAGS)
def export_csv(spark: SparkSession, args: Args) -> None:
    """Write labelled account features as the CSV files that training reads."""
    features_df = account_features(_read_inventory(spark, args), _rules(args))
    exports.export_training_csv(
        features_df, spark.read.parquet(args.reports), args.output_dir
    )


@job("train", "training_dir", "model_dir", "--all-columns", *FOREST_FLAGS)
def train(spark: SparkSession, args: Args) -> None:
    """Train, evaluate and save the forest on a folder of CSV files."""
    training.run_training_job_on_folder(
        spark,
        args.training_dir,
        args.model_dir,
        _build_tree_settings(args),
        args.all_columns,
    )


@job(
    "workflow",
    "input_dir",
    "reports",
    "output_dir",
    "model_dir",
    *DROP_OPTION_FLAGS,
    *FOREST_FLAGS,
)
def workflow(spark: SparkSession, args: Args) -> None:
    """Run the feature job, then train on what it wrote."""
    files_df = _read_uploads(spark, args)
    labels_df = spark.read.parquet(args.reports)
    training.run_workflow(
        files_df,
        labels_df,
        args.output_dir,
        args.model_dir,
        _build_drop_options(args),
        _build_tree_settings(args),
    )


@job("score", "inventory", "model_dir", "output_dir", *RULE_FLAGS)
def score(spark: SparkSession, args: Args) -> None:
    """Predict the compliance of every account with the saved model."""
    training.score_accounts(
        _read_inventory(spark, args), args.model_dir, args.output_dir, _rules(args)
    )


@job("promote", "inventory", "reports", "model_dir", *RULE_FLAGS, *FOREST_FLAGS)
def promote(spark: SparkSession, args: Args) -> None:
    """Retrain, and put the new forest into service if it predicts the newest audited week better."""
    labels_df = winning_labels(spark.read.parquet(args.reports))
    labelled_df = join_labels(
        account_features(_read_inventory(spark, args), _rules(args)), labels_df
    )
    promote_if_better(labelled_df, args.model_dir, _build_tree_settings(args))


@job(
    "watch",
    "stream",
    "data_dir",
    "output_dir",
    *STREAMING_FLAGS,
    *DROP_OPTION_FLAGS,
    *FOREST_FLAGS,
)
def watch(spark: SparkSession, args: Args) -> None:
    """Run a streaming job from where it last stopped."""
    for table_name in TABLE_SCHEMAS:
        _require_output_outside_input(
            args.output_dir, f"{args.data_dir}/{table_name}.parquet"
        )
    _start_stream(spark, args).awaitTermination()


def _start_stream(spark: SparkSession, args: Args) -> StreamingQuery:
    output_dir = args.output_dir
    model_dir = args.model_dir or f"{args.output_dir}/model"
    read_stream = partial(
        stream_table, spark, args.data_dir, files_per_batch=args.files_per_batch
    )
    store = (
        create_bucket_store(spark, args.store)
        if args.store
        else create_table_store(spark, args.data_dir)
    )
    read_labels = partial(read_table, spark, args.data_dir, "compliance_labels")

    def get_upload_source() -> DataFrame | UploadFolder:
        if not args.uploads:
            return read_stream("drop_files")
        _require_output_outside_input(output_dir, args.uploads)
        return UploadFolder(spark, args.uploads)

    match args.stream:
        case "drop-features":
            return FeaturesOnArrival(
                spark, output_dir, _build_drop_options(args)
            ).start(read_stream("arrival_events"), store, args.interval)
        case "workflow" | "fleet-model":
            job_class = (
                WorkflowOnArrival if args.stream == "workflow" else FleetModelOnArrival
            )
            training_job = job_class(
                spark,
                output_dir,
                model_dir,
                read_labels,
                _build_drop_options(args),
                _build_tree_settings(args),
            )
            return training_job.start(
                read_stream("arrival_events"), store, args.interval
            )
        case "requests":
            return RunRequests(spark, output_dir).start(
                read_stream("arrival_events"), args.interval
            )
        case "bursts":
            return UploadBursts(spark, output_dir).start(
                read_stream("arrival_events"), args.interval
            )
        case "ingest":
            return WorkbookIngest(spark, output_dir).start(
                get_upload_source(), args.interval
            )
        case "scores":
            return DropScoring(
                spark, model_dir, output_dir, _build_drop_options(args)
            ).start(get_upload_source(), args.interval)
        case "features":
            return LiveFeatures(spark, output_dir, _rules(args)).start(
                read_stream("server_inventory"), args.interval
            )
        case "labels":
            training_table = LiveTrainingTable(spark, output_dir, _rules(args))
            return training_table.start(
                read_stream("server_inventory"),
                read_stream("compliance_labels"),
                args.interval,
            )
        case "retrain":
            retraining_job = SnapshotRetraining(
                spark, output_dir, _rules(args), _build_tree_settings(args)
            )
            return retraining_job.start(
                read_stream("server_inventory"), read_labels, args.interval
            )
        case _:
            return OfflineAlerts(
                spark, output_dir, patch_groups=args.patch_groups
            ).start(read_stream("server_inventory"), args.interval)


@job("query", "query", "data_dir", "--output-dir")
def query(spark: SparkSession, args: Args) -> None:
    """Run a report or study by name on a folder of input tables."""
    result_df = discover_queries()[args.query](spark, args.data_dir)
    if args.output_dir:
        publish(result_df, args.output_dir, args.query)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("patchgauge").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
