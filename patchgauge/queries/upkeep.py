"""Queries that build a stored table incrementally, as it would be in production, and return it."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from patchgauge.operators.features import account_features
from patchgauge.operators.history import build_status_history
from patchgauge.plans import upserts
from patchgauge.sources.tables import read_inventory, read_table, split_by_time
from patchgauge.storage.partitioned import publish
from patchgauge.storage.scratch import new_scratch_path

NUM_BATCHES = 2


def _merge_batches(
    merge_fn: Callable[[DataFrame, str], DataFrame],
    batches: Iterable[DataFrame],
    output_dir: str,
) -> DataFrame:
    for batch_df in batches:
        stored_df = merge_fn(batch_df, output_dir)
    return stored_df


def upsert_current_features(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Upsert features in batches by snapshot date, and return the latest features for each account."""
    batches = split_by_time(
        read_inventory(spark, data_dir), "snapshot_date", num_batches
    )
    return _merge_batches(
        upserts.merge_current_features,
        map(account_features, batches),
        new_scratch_path(spark, "current"),
    )


def upsert_current_servers(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Upsert inventory rows in batches by load time, and return the last known state of each server."""
    batches = split_by_time(read_inventory(spark, data_dir), "loaded_at", num_batches)
    return _merge_batches(
        upserts.merge_current_servers, batches, new_scratch_path(spark, "current")
    ).drop("loaded_at")


def merge_label_reports(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Upsert audit reports in batches by report time, and return one valid label per snapshot and account."""
    batches = split_by_time(
        read_table(spark, data_dir, "compliance_labels"), "reported_at", num_batches
    )
    return _merge_batches(
        upserts.merge_label_reports, batches, new_scratch_path(spark, "labels")
    )


def refresh_features_for_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the on-time features, merge the late-arriving rows, and return the affected accounts."""
    inventory_df = read_inventory(spark, data_dir)
    output_dir = new_scratch_path(spark, "late-rows")
    upserts.publish_on_time_features(inventory_df, output_dir)
    return upserts.merge_late_rows(inventory_df, output_dir)


def server_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change history of each server's account, patch group, EC2 state and SSM ping status."""
    return publish(
        build_status_history(read_inventory(spark, data_dir)),
        new_scratch_path(spark, "history"),
        "server_status_history",
    )
