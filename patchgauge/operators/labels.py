"""Deduplicate auditors' reports to one valid label per snapshot and account, and join the labels to features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchgauge.operators.joins import join_lookup
from patchgauge.operators.ordering import get_latest_per_key, same_weekday_window
from patchgauge.schema import ACCOUNT_KEY, ACCOUNT_KEY_FIELDS, LABEL_COLUMN

LABELS_SCHEMA = f"{ACCOUNT_KEY_FIELDS}, label_id bigint, {LABEL_COLUMN} double, reported_at timestamp"


def _rejection_reason() -> Column:
    return (
        F.when(F.col("account_id").isNull(), "no_account")
        .when(F.col("snapshot_date").isNull(), "no_snapshot_date")
        .when(F.col(LABEL_COLUMN).isNull() | F.isnan(LABEL_COLUMN), "no_percentage")
        .when(~F.col(LABEL_COLUMN).between(0, 100), "percentage_out_of_range")
    )


def find_invalid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that fail label validation, each with its rejection ``reason``."""
    return reports.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def winning_labels(reports: DataFrame) -> DataFrame:
    """Return the latest valid report per snapshot and account. This operation is idempotent."""
    valid_reports = reports.filter(_rejection_reason().isNull()).select(
        *ACCOUNT_KEY, "label_id", LABEL_COLUMN, "reported_at"
    )
    return get_latest_per_key(valid_reports, ACCOUNT_KEY, ("reported_at", "label_id"))


def join_labels(
    features: DataFrame, labels: DataFrame, days_ahead: int = 0
) -> DataFrame:
    """Inner join each feature row to its account's label from ``days_ahead`` days after the snapshot."""
    shifted_labels = labels.select(
        F.date_sub("snapshot_date", days_ahead).alias("snapshot_date"),
        "account_id",
        LABEL_COLUMN,
    )
    return features.join(shifted_labels, list(ACCOUNT_KEY))


def with_previous_label(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``previous_label``: the account's label from exactly one week before the row's snapshot, or null."""
    shifted_labels = labels.select(
        F.date_add("snapshot_date", 7), "account_id", LABEL_COLUMN
    ).toDF(*ACCOUNT_KEY, "previous_label")
    return rows.join(shifted_labels, list(ACCOUNT_KEY), "left")


def join_labels_as_of(
    rows: DataFrame, labels: DataFrame, as_of_date: Column
) -> DataFrame:
    """Join each row to its account's latest label on or before ``as_of_date``, dropping rows that have none.

    Each account's labels are collected into a single array, bounded in size because there is one label per date.
    The join therefore does not fan out, and Spark can split a skewed account across tasks.
    """
    dated_label = F.struct(
        F.col("snapshot_date").alias("date"), F.col(LABEL_COLUMN).alias("value")
    )
    label_histories = labels.groupBy("account_id").agg(
        F.collect_list(dated_label).alias("history")
    )
    latest_label = F.array_max(
        F.filter("history", lambda label: label["date"] <= as_of_date)
    )["value"]
    labelled = (
        join_lookup(rows, label_histories, "account_id")
        .withColumn(LABEL_COLUMN, latest_label)
        .drop("history")
    )
    return labelled.filter(F.col(LABEL_COLUMN).isNotNull())


def predict_last_week_baseline(labels: DataFrame) -> DataFrame:
    """Use the account's label from exactly one week earlier as ``prediction``, dropping labels that have none."""
    weekday_window = same_weekday_window("account_id")
    lagged = labels.select(
        *ACCOUNT_KEY,
        F.col(LABEL_COLUMN).alias("label"),
        F.lag(LABEL_COLUMN).over(weekday_window).alias("prediction"),
        F.datediff("snapshot_date", F.lag("snapshot_date").over(weekday_window)).alias(
            "days_apart"
        ),
    )
    return lagged.filter("days_apart = 7").drop("days_apart")


def compute_label_coverage(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labelled accounts, unlabelled accounts and labels that match no account, per snapshot."""
    has_features = F.col("patch_group_instances").isNotNull()
    has_label = F.col(LABEL_COLUMN).isNotNull()
    return (
        features.join(labels, list(ACCOUNT_KEY), "full")
        .groupBy("snapshot_date")
        .agg(
            F.count_if(has_features & has_label).alias("labelled_accounts"),
            F.count_if(~has_label).alias("unlabelled_accounts"),
            F.count_if(~has_features).alias("orphan_labels"),
            F.sum(F.when(has_label, 0).otherwise(F.col("patch_group_instances"))).alias(
                "unlabelled_instances"
            ),
        )
    )
