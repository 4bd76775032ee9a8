"""Jobs that train, evaluate, save and apply the compliance model."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patchgauge.functions.time import utc_date
from patchgauge.ml.examples import to_examples, hold_out
from patchgauge.ml.forest import (
    FULL_FOREST_SETTINGS,
    fit_forest,
    hold_out_metrics,
    predict_held_out,
)
from patchgauge.ml.model import TreeModel
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.operators.drops import DEFAULT_OPTIONS, DROP_KEY, DropOptions
from patchgauge.operators.features import DEFAULT_RULES, FeatureRules, account_features
from patchgauge.operators.labels import winning_labels, join_labels_as_of
from patchgauge.plans.feature_job import run_feature_job
from patchgauge.schema import ACCOUNT_KEY, FEATURES
from patchgauge.session import run_together
from patchgauge.sources.folders import read_csv_folder
from patchgauge.sources.training_csv import (
    get_feature_headers,
    require_label_column,
    scan_named_features,
    scan_records,
)
from patchgauge.storage.partitioned import publish, publish_by_snapshot
from patchgauge.storage.scratch import materialize

log = logging.getLogger(__name__)

RECORD_KEY = ("file_id", "record_no")


class TrainedForest(NamedTuple):
    """A saved random forest and its train/test split, where ``is_test`` marks the held-out examples."""

    model: TreeModel
    split: DataFrame


class Evaluation(NamedTuple):
    predictions: DataFrame
    metrics: DataFrame


def load_records(files: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Parse the training files once, materialize the records, and log the record and column counts."""
    observation = Observation()
    metric_exprs = (
        "count(*) AS records",
        "count_if(status = 'ok') AS usable",
        "coalesce(max(columns), 0) AS columns",
    )
    parsed = scan_named_features(files, features) if features else scan_records(files)
    records = materialize(
        parsed.observe(observation, *map(F.expr, metric_exprs)).drop("columns")
    )
    log.info(
        "training files: %(records)d records of up to %(columns)d columns, %(usable)d usable",
        observation.get,
    )
    return records


def get_valid_examples(records: DataFrame) -> DataFrame:
    return to_examples(
        records.filter("status = 'ok'").drop("status", "account_name"), RECORD_KEY
    )


def load_examples(files: DataFrame) -> DataFrame:
    """Materialize the training records and return the valid ones as examples. Raise if no file has the label column."""
    require_label_column(files)
    return get_valid_examples(load_records(files))


def build_drop_examples(
    features: DataFrame, drop_report: DataFrame, reports: DataFrame
) -> DataFrame:
    """Join each drop's accounts to their latest label as of the workbook upload date, and materialize the examples."""
    with_upload_time = features.join(
        drop_report.select("folder", "modified_at"), "folder"
    )
    labelled_features = join_labels_as_of(
        with_upload_time, winning_labels(reports), utc_date(F.col("modified_at"))
    )
    return materialize(to_examples(labelled_features, DROP_KEY))


def train_forest(
    examples: DataFrame,
    model_dir: str,
    settings: TreeSettings = FULL_FOREST_SETTINGS,
    features: Sequence[str] = FEATURES,
) -> TrainedForest:
    """Hold out 20% of the materialized examples, fit the random forest on the rest and save it."""
    split = hold_out(examples, seed=settings.seed)
    return TrainedForest(
        fit_forest(split.filter("NOT is_test"), settings, model_dir, features), split
    )


def train_from_files(
    files: DataFrame,
    model_dir: str,
    settings: TreeSettings = FULL_FOREST_SETTINGS,
    all_columns: bool = False,
) -> TrainedForest:
    """Run ``train_forest`` on training files, writing invalid records and their status to ``rejected_records``.

    The model uses the 19 standard features or, with ``all_columns``, every column except the label, account ID and
    account name. In that case features keep their original header names and default to 0 in files that lack them.
    """
    require_label_column(files)
    features = get_feature_headers(files) if all_columns else None
    records = load_records(files, features)
    records_with_uri = records.join(files.select("file_id", "file_uri"), "file_id")
    rejected_records = records_with_uri.filter("status != 'ok'").select(
        *RECORD_KEY, "file_uri", "status"
    )
    trained_forest, _ = run_together(
        files.sparkSession,
        [
            lambda: train_forest(
                get_valid_examples(records), model_dir, settings, features or FEATURES
            ),
            lambda: publish(rejected_records, model_dir, "rejected_records"),
        ],
    )
    return trained_forest


def evaluate(trained_forest: TrainedForest, model_dir: str) -> Evaluation:
    """Score the held-out examples, write ``predictions`` and ``metrics`` to ``model_dir`` and log the metrics."""
    predictions = publish(predict_held_out(*trained_forest), model_dir, "predictions")
    metrics = publish(
        hold_out_metrics(trained_forest.model, predictions), model_dir, "metrics"
    )
    log.info(
        "hold-out MAE %(mae).4f, RMSE %(rmse).4f, R2 %(r2).4f",
        metrics.fillna({"r2": math.nan}).first().asDict(),
    )
    return Evaluation(predictions, metrics)


def run_training_job(
    files: DataFrame,
    model_dir: str,
    settings: TreeSettings = FULL_FOREST_SETTINGS,
    all_columns: bool = False,
) -> Evaluation:
    """Train and save a random forest from feature CSV files, then evaluate it on the hold-out set."""
    return evaluate(
        train_from_files(files, model_dir, settings, all_columns), model_dir
    )


def run_training_job_on_folder(
    spark: SparkSession,
    training_dir: str,
    model_dir: str,
    settings: TreeSettings = FULL_FOREST_SETTINGS,
    all_columns: bool = False,
) -> Evaluation:
    """Run ``run_training_job`` on the CSV files in ``training_dir``."""
    return run_training_job(
        read_csv_folder(spark, training_dir), model_dir, settings, all_columns
    )


def run_workflow(
    files: DataFrame,
    reports: DataFrame,
    processed_dir: str,
    model_dir: str,
    options: DropOptions = DEFAULT_OPTIONS,
    settings: TreeSettings = FULL_FOREST_SETTINGS,
) -> Evaluation:
    """Run the feature job and, only if it succeeds, train and evaluate a model on its output."""
    feature_run = run_feature_job(files, processed_dir, options)
    examples = build_drop_examples(feature_run.features, feature_run.report, reports)
    return evaluate(train_forest(examples, model_dir, settings), model_dir)


def score_accounts(
    inventory: DataFrame,
    model_dir: str,
    output_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Score accounts with the saved model and overwrite the inventory's snapshot partitions in ``account_predictions``."""
    scored = TreeModel.load(inventory.sparkSession, model_dir).predict(
        account_features(inventory, rules)
    )
    predictions = scored.select(*ACCOUNT_KEY, "patch_group_instances", "prediction")
    return publish_by_snapshot(
        predictions, output_dir, "account_predictions", inventory
    )
