"""Queries that run individual steps of the feature job, for tracing how an account's feature values are derived."""

from pyspark.sql import DataFrame, SparkSession

from patchgauge.operators import inventory
from patchgauge.operators.features import (
    CORE_FAMILIES,
    OPTIONAL_FAMILIES,
    account_features,
    select_feature_family,
)
from patchgauge.plans import inventory_jobs
from patchgauge.sources.tables import read_inventory, split_by_time
from patchgauge.storage.scratch import new_scratch_path


def _select_server_flags(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return inventory.server_flags(read_inventory(spark, data_dir)).select(
        "row_id", *columns
    )


def _compute_feature_family(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    return select_feature_family(
        account_features(read_inventory(spark, data_dir)), family
    )


def _build_assembled_features(
    spark: SparkSession, data_dir: str, *families: str
) -> DataFrame:
    output_dir = new_scratch_path(spark, "families")
    inventory_jobs.refresh_families(
        read_inventory(spark, data_dir), output_dir, families
    )
    return inventory_jobs.read_assembled_families(spark, output_dir, families)


def filter_patch_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the inventory to the two Saturday-night patch groups."""
    return inventory.filter_patch_groups(read_inventory(spark, data_dir))


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every missing inventory cell with the string ``nan``, as legacy mode does."""
    return inventory.stringify(read_inventory(spark, data_dir))


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase each row's EC2 state and SSM ping status."""
    return _select_server_flags(spark, data_dir, "ec2_state", "ssm_ping_status")


def flag_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows whose SSM agent lost its connection or never reported."""
    return _select_server_flags(spark, data_dir, "is_offline")


def log_noncompliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ln(1 + reported open patch count) for each row."""
    return _select_server_flags(spark, data_dir, "noncompliance_log")


def flag_pending_reboot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each row with 1 if its pending-reboot cell is non-empty, otherwise 0."""
    return _select_server_flags(spark, data_dir, "pending_reboot_flag")


def flag_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Windows and Linux flags from each row's platform details."""
    return _select_server_flags(spark, data_dir, "is_windows", "is_linux")


def instance_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct servers per account. This is the denominator of every percentage feature."""
    return _compute_feature_family(spark, data_dir, "instance_count")


def power_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stopped and running row counts and the stopped percentage per account."""
    return _compute_feature_family(spark, data_dir, "power_state")


def ping_status_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offline and online row counts and the offline percentage per account."""
    return _compute_feature_family(spark, data_dir, "ping_status")


def noncompliance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ln(1 + reported open patch count) per account."""
    return _compute_feature_family(spark, data_dir, "noncompliance_score")


def pending_reboot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pending-reboot row count and percentage per account."""
    return _compute_feature_family(spark, data_dir, "pending_reboot")


def pending_reboot_patch_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patches that are installed but pending a reboot, per account."""
    return _compute_feature_family(spark, data_dir, "pending_patches")


def failed_patch_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed patches per account."""
    return _compute_feature_family(spark, data_dir, "failed_patches")


def missing_patch_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing patches per account."""
    return _compute_feature_family(spark, data_dir, "missing_patches")


def os_mix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Windows and Linux row counts and percentages per account."""
    return _compute_feature_family(spark, data_dir, "platform_mix")


def old_instance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count servers with more than a year of uptime, for each account with at least one uptime given in days."""
    return _compute_feature_family(spark, data_dir, "old_instances")


def join_core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and join the five core feature families, which exist for every account and need no patch-list parsing."""
    return _build_assembled_features(spark, data_dir, *CORE_FAMILIES)


def join_optional_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and join the server counts and the five optional feature families, which may have no row for an account."""
    return _build_assembled_features(
        spark, data_dir, "instance_count", *OPTIONAL_FAMILIES
    )


def join_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten feature families as separate tables and join them into the full feature table."""
    return _build_assembled_features(
        spark, data_dir, *CORE_FAMILIES, *OPTIONAL_FAMILIES
    )


def write_feature_table(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Build the feature table over several runs, each of which overwrites only its own snapshot partitions."""
    output_dir = new_scratch_path(spark, "features")
    for batch_df in split_by_time(
        read_inventory(spark, data_dir), "snapshot_date", num_runs
    ):
        stored_df = inventory_jobs.write_account_features(batch_df, output_dir)
    return stored_df
