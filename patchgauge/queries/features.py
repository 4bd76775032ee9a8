"""Queries that derive server-level columns and account features from the loaded inventory."""

from pyspark.sql import DataFrame, SparkSession

from patchgauge.operators import features, inventory
from patchgauge.plans import exports, inventory_jobs
from patchgauge.sources.tables import read_inventory, read_table
from patchgauge.storage.scratch import new_scratch_path


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 19 patch-health features per snapshot and account, and return the stored table."""
    return inventory_jobs.write_account_features(
        read_inventory(spark, data_dir), new_scratch_path(spark, "features")
    )


def write_filtered_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows in the Saturday patch groups with all their columns, and return the stored table."""
    return inventory_jobs.write_filtered_snapshot(
        read_inventory(spark, data_dir), new_scratch_path(spark, "snapshot")
    )


def server_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's normalised statuses, its offline, reboot and platform flags, and its non-compliance score."""
    return inventory.server_flags(read_inventory(spark, data_dir))


def parse_uptime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uptime strings that contain a day count, and flag uptimes longer than a year."""
    return inventory.uptime_in_days(read_inventory(spark, data_dir))


def parse_patch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the three patch lists into one row per inventory row and patch."""
    return inventory.explode_patches(read_inventory(spark, data_dir))


def count_patches_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each row's pending-reboot, failed and missing patches."""
    return inventory.select_open_patch_counts(read_inventory(spark, data_dir), "row_id")


def deduplicated_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account features after deduplicating servers, so that no percentage exceeds 100."""
    return features.compute_deduplicated_features(read_inventory(spark, data_dir))


def features_by_patch_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account features for every patch group, not only the Saturday ones."""
    return features.compute_features_by_patch_group(read_inventory(spark, data_dir))


def null_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature values that change when missing cells are read as the legacy string ``nan`` instead of null."""
    return features.compare_null_policies(read_inventory(spark, data_dir))


def export_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled account features as training CSV files, and read them back."""
    features_df = features.account_features(read_inventory(spark, data_dir))
    return exports.export_training_csv(
        features_df,
        read_table(spark, data_dir, "compliance_labels"),
        new_scratch_path(spark, "export"),
    )
