"""Data quality, fleet and patch reports."""

from pyspark.sql import DataFrame, SparkSession

from patchgauge.operators import (
    cofailure,
    fleet,
    history,
    labels,
    linkage,
    patches,
    quality,
    sketches,
)
from patchgauge.operators.features import account_features
from patchgauge.sources.tables import read_inventory, read_table
from patchgauge.storage.partitioned import publish, publish_by_snapshot
from patchgauge.storage.scratch import new_scratch_path


def quarantine_patch_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed patch-list cells, which are treated as empty, to a quarantine table and return it."""
    return publish(
        quality.find_malformed_cells(read_inventory(spark, data_dir)),
        new_scratch_path(spark, "quality"),
        "quarantine",
    )


def inventory_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each data quality issue that affects the features, per snapshot."""
    return quality.build_quality_report(read_inventory(spark, data_dir))


def patch_group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's rows excluded by the patch-group filter: misspelled, unassigned or in another group."""
    return quality.compute_patch_group_coverage(read_inventory(spark, data_dir))


def reconcile_noncompliant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose reported open patch count does not match their patch lists."""
    return quality.find_count_mismatches(read_inventory(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unlabelled data excluded from training and the unmatched labels, per snapshot."""
    labels_df = labels.winning_labels(read_table(spark, data_dir, "compliance_labels"))
    return labels.compute_label_coverage(
        account_features(read_inventory(spark, data_dir)), labels_df
    )


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up patch health per snapshot at the fleet, region and region-platform levels."""
    return fleet.compute_fleet_rollup(read_inventory(spark, data_dir))


def worst_servers_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five servers by open patch count for each account and snapshot."""
    return fleet.rank_servers_by_open_patches(read_inventory(spark, data_dir))


def account_feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes between snapshots in each account's server count, offline percentage and missing patches."""
    return history.compute_feature_trends(
        account_features(read_inventory(spark, data_dir))
    )


def fleet_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the servers added, removed and retained in each account between snapshots."""
    return history.fleet_churn(read_inventory(spark, data_dir))


def pending_reboot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers with a pending reboot for three or more consecutive weeks."""
    return history.find_reboot_streaks(read_inventory(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components, linking any two that have ever listed the same server."""
    return linkage.group_linked_accounts(read_inventory(spark, data_dir))


def top_failed_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty patches that failed on the most servers, per snapshot."""
    return patches.rank_failed_patches(read_inventory(spark, data_dir))


def missing_patch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patches still missing from each server, and how long each has been reported missing."""
    return patches.compute_missing_patch_backlog(read_inventory(spark, data_dir))


def patch_remediation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of open patches resolved a week later, per Saturday patch group."""
    return patches.compute_remediation_rate(read_inventory(spark, data_dir))


def patches_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patches that repeatedly fail on the same servers, which suggests a common root cause."""
    return cofailure.find_cofailing_patches(read_inventory(spark, data_dir))


def approx_instance_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct server count per account and snapshot."""
    return sketches.estimate_instances(read_inventory(spark, data_dir))


def approx_rolling_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling four-week counts of distinct and failing servers per region from stored weekly sketches."""
    inventory_df = read_inventory(spark, data_dir)
    output_dir = new_scratch_path(spark, "sketches")
    summaries_df = publish_by_snapshot(
        sketches.region_summaries(inventory_df),
        output_dir,
        "region_summaries",
        inventory_df,
    )
    return sketches.estimate_rolling_servers(summaries_df)


def approx_uptime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of uptime, per snapshot and Saturday patch group."""
    return sketches.estimate_uptime_quantiles(read_inventory(spark, data_dir))


def approx_frequent_missing_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patches most frequently reported missing, with approximate counts."""
    return sketches.find_frequent_missing_patches(read_inventory(spark, data_dir))
