"""Queries that train, evaluate and apply compliance models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge.ml import (
    attribution,
    challengers,
    metrics,
    profiling,
    segments,
    validation,
)
from patchgauge.ml.examples import (
    SEED,
    TEST_FRACTION,
    to_examples,
    feature_array,
    feature_means,
    hold_out,
)
from patchgauge.ml.forest import importance_report, predict_held_out, tree_report
from patchgauge.ml.model import TreeModel
from patchgauge.operators.features import account_features
from patchgauge.operators.labels import (
    predict_last_week_baseline,
    winning_labels,
    join_labels,
    with_previous_label,
)
from patchgauge.plans import training
from patchgauge.plans.exports import write_training_csv
from patchgauge.plans.promotion import promote_if_better
from patchgauge.plans.training import RECORD_KEY
from patchgauge.schema import ACCOUNT_KEY, LABEL_COLUMN
from patchgauge.sources.folders import read_csv_folder
from patchgauge.sources.tables import read_inventory, read_table
from patchgauge.sources.training_csv import require_label_column, scan_records
from patchgauge.storage.scratch import materialize, new_scratch_path


def _read_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_files")


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.load_examples(_read_training_files(spark, data_dir))


def _compute_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_features(read_inventory(spark, data_dir))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return winning_labels(read_table(spark, data_dir, "compliance_labels"))


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save the random forest the same way as the training job, and return the model directory."""
    model_dir = new_scratch_path(spark, "model")
    training.train_from_files(_read_training_files(spark, data_dir), model_dir)
    return model_dir


def scan_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training CSV files into typed records, each with a validation status."""
    return training.load_records(_read_training_files(spark, data_dir))


def select_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each valid record's label and an array of its 19 features, in feature order."""
    files_df = _read_training_files(spark, data_dir)
    require_label_column(files_df)
    return training.get_valid_examples(scan_records(files_df)).select(
        *RECORD_KEY, "label", feature_array().alias("features")
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each valid record to the training or test set using a reproducible random split of exact size."""
    return hold_out(_load_examples(spark, data_dir), test_fraction, seed).select(
        *RECORD_KEY, "label", "is_test"
    )


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the saved model's hold-out metrics."""
    return training.run_training_job(
        _read_training_files(spark, data_dir), new_scratch_path(spark, "model")
    ).metrics


def features_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end workflow from workbooks to a saved model, and return the labels and hold-out predictions."""
    files_df = read_table(spark, data_dir, "drop_files")
    reports_df = read_table(spark, data_dir, "compliance_labels")
    result = training.run_workflow(
        files_df,
        reports_df,
        new_scratch_path(spark, "processed"),
        new_scratch_path(spark, "model"),
    )
    return result.predictions.select(
        "folder", "account_id", "label", "is_test", "prediction"
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the random forest, and return its feature importances."""
    return importance_report(
        training.train_forest(
            _load_examples(spark, data_dir), new_scratch_path(spark, "model")
        ).model
    )


def predict_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid records, with random forest predictions for those in the test set."""
    training_result = training.train_forest(
        _load_examples(spark, data_dir), new_scratch_path(spark, "model")
    )
    return predict_held_out(*training_result).select(
        *RECORD_KEY, "account_id", "label", "is_test", "prediction"
    )


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the random forest, and summarise each tree of the reloaded model."""
    return tree_report(TreeModel.load(spark, train_and_save_model(spark, data_dir)))


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict compliance for every account and snapshot using the model loaded from storage."""
    return training.score_accounts(
        read_inventory(spark, data_dir),
        train_and_save_model(spark, data_dir),
        new_scratch_path(spark, "scores"),
    )


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the labelled weeks, and promote the candidate if it outperforms the incumbent on the latest week."""
    model_dir = train_and_save_model(spark, data_dir)
    comparison_df = promote_if_better(
        join_labels(
            _compute_account_features(spark, data_dir), _load_labels(spark, data_dir)
        ),
        model_dir,
    )
    output_exprs = (
        "incumbent_prediction",
        "candidate_prediction",
        "promoted",
        "prediction AS served_prediction",
    )
    return (
        TreeModel.load(spark, model_dir)
        .predict(comparison_df)
        .selectExpr(*ACCOUNT_KEY, "label", *output_exprs)
    )


def train_on_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features with the previous week's label as an extra column, and train on all exported features."""
    labels_df = materialize(_load_labels(spark, data_dir))
    model_dir = new_scratch_path(spark, "model")
    labelled_df = with_previous_label(
        join_labels(_compute_account_features(spark, data_dir), labels_df), labels_df
    )
    csv_dir = write_training_csv(
        labelled_df,
        new_scratch_path(spark, "export"),
        {"previous_label": "Previous_Compliance"},
    )
    training_result = training.train_from_files(
        read_csv_folder(spark, csv_dir), model_dir, all_columns=True
    )
    metrics_row = training.evaluate(training_result, model_dir).metrics.first()
    report_df = importance_report(training_result.model).join(
        feature_means(training_result.split, training_result.model.info.features),
        "feature",
    )
    rmse_columns = (
        F.lit(metrics_row[name]).alias(name) for name in ("rmse", "baseline_rmse")
    )
    return report_df.select(
        "feature", "mean_value", "importance", "train_rows", *rmse_columns
    )


def monitor_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error and bias against the audit labels, by snapshot and account size."""
    return metrics.error_by_account_size(
        join_labels(score_accounts(spark, data_dir), _load_labels(spark, data_dir)),
        LABEL_COLUMN,
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each account's prediction into feature contributions, most negative first."""
    model = TreeModel.load(spark, train_and_save_model(spark, data_dir))
    return attribution.explain_predictions(
        model, _compute_account_features(spark, data_dir), ACCOUNT_KEY
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-snapshot error metrics for the naive baseline, which predicts the previous week's label."""
    return metrics.regression_metrics(
        predict_last_week_baseline(_load_labels(spark, data_dir)), ["snapshot_date"]
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from five-fold cross-validation grouped by account."""
    return validation.cross_validate(_load_examples(spark, data_dir)).select(
        *RECORD_KEY, "account_id", "label", "fold", "prediction"
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error for six forest sizes, and the test error for the best one."""
    return validation.tune_forest(
        _load_examples(spark, data_dir), new_scratch_path(spark, "model")
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each test record."""
    intervals_df = validation.prediction_intervals(_load_examples(spark, data_dir))
    return intervals_df.select(
        *RECORD_KEY, "label", "is_test", "prediction", "lower_bound", "upper_bound"
    )


def forecast_next_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-week-ahead compliance forecast on the latest snapshot, training on the earlier ones."""
    labelled_df = join_labels(
        _compute_account_features(spark, data_dir),
        _load_labels(spark, data_dir),
        days_ahead=7,
    )
    forecast_df = validation.backtest_newest_snapshot(
        materialize(to_examples(labelled_df, ACCOUNT_KEY))
    )
    return forecast_df.selectExpr(
        *ACCOUNT_KEY, "label AS next_label", "is_test", "prediction"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in hold-out error when each feature is permuted in turn."""
    return attribution.permutation_importance(_load_examples(spark, data_dir))


def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination and return the test error at each step."""
    return attribution.eliminate_features(_load_examples(spark, data_dir))


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression and return its intercept and standardised coefficients."""
    return challengers.fit_ridge_weights(_load_examples(spark, data_dir))


def boosted_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with early stopping and return the errors after each iteration."""
    return challengers.fit_boosted_trees(
        _load_examples(spark, data_dir), new_scratch_path(spark, "model")
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's nulls, range, mean, standard deviation and correlation with the label."""
    return profiling.feature_profile(
        training.get_valid_examples(scan_records(_read_training_files(spark, data_dir)))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each snapshot's feature drift relative to the training data."""
    examples_df = training.get_valid_examples(
        scan_records(_read_training_files(spark, data_dir))
    )
    return profiling.feature_drift(
        examples_df, _compute_account_features(spark, data_dir)
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by patch health."""
    return segments.account_segments(_compute_account_features(spark, data_dir))
