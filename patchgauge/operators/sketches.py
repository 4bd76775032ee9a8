"""Approximate aggregations using mergeable, bounded-size sketches, for cheap profiling of very large snapshots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchgauge.functions import patch_lists, servers
from patchgauge.operators.features import (
    DEFAULT_RULES,
    FeatureRules,
    filter_eligible_rows,
)
from patchgauge.operators.inventory import filter_patch_groups, select_open_patch_counts
from patchgauge.operators.ordering import trailing_days_window
from patchgauge.schema import ACCOUNT_KEY, OPEN_PATCH_STATES, SATURDAY_PATCH_GROUPS

# 2**14 HyperLogLog registers: 0.8% standard error in at most 16 KB, and nearly exact at low cardinality.
HLL_PRECISION = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _server_sketch(condition: Column) -> Column:
    """Build an HLL sketch of the server IDs in matching rows. IDs are hashed because HLL ignores empty strings."""
    return F.hll_sketch_agg(F.when(condition, F.xxhash64("resource_id")), HLL_PRECISION)


def estimate_instances(
    inventory: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact row count and approximate distinct server count per snapshot and account, in one shuffle."""
    approx_count = F.hll_sketch_estimate(
        _server_sketch(F.col("resource_id").isNotNull())
    )
    by_account = filter_eligible_rows(inventory, rules).groupBy(*ACCOUNT_KEY)
    return by_account.agg(
        F.count("*").alias("row_count"), approx_count.alias("approx_instances")
    )


def region_summaries(inventory: DataFrame) -> DataFrame:
    """Build HLL sketches of all servers and of servers with a failed patch, per snapshot and region."""
    server_rows = inventory.filter("resource_id IS NOT NULL").fillna(
        {"cloud_region": ""}
    )
    return (
        select_open_patch_counts(
            server_rows, "snapshot_date", "cloud_region", "resource_id"
        )
        .groupBy("snapshot_date", "cloud_region")
        .agg(
            _server_sketch(F.lit(True)).alias("servers"),
            _server_sketch(F.col("failed_patches") > 0).alias("failing_servers"),
        )
    )


def estimate_rolling_servers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct servers per region over a trailing window by merging the ``region_summaries`` sketches."""
    window = trailing_days_window(days, "cloud_region")
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(
            f"approx_{name}"
        )
        for name in ("servers", "failing_servers")
    )
    return sketches.select("snapshot_date", "cloud_region", *estimates)


def estimate_uptime_quantiles(
    inventory: DataFrame, patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS
) -> DataFrame:
    """Estimate the p50, p90 and p99 uptime in days, per snapshot and patch group."""
    quantiles = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        filter_patch_groups(inventory, patch_groups)
        .withColumn("days", servers.uptime_days())
        .groupBy("snapshot_date", "patch_group")
        .agg(F.count("days").alias("row_count"), quantiles.alias("at"))
        .filter("row_count > 0")
        .selectExpr(
            "snapshot_date",
            "patch_group",
            "row_count",
            "at[0] p50_days",
            "at[1] p90_days",
            "at[2] p99_days",
        )
    )


def find_frequent_missing_patches(
    inventory: DataFrame,
    min_share: float = 0.005,
    patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS,
) -> DataFrame:
    """Return the patches that account for at least ``min_share`` of all missing-patch occurrences.

    The result is approximate, but never includes a patch below ``0.8 * min_share``. A frequent-items sketch
    avoids shuffling the long tail. With n counters its error is at most 3.5/n of all occurrences, so n is
    chosen to keep the error within a tenth of ``min_share``.
    """
    tolerance = min_share / 10
    max_results = math.ceil(1 / (min_share - 2 * tolerance))
    num_counters = math.ceil(3.5 / tolerance)
    missing_kb_ids = patch_lists.kb_ids_in_state(
        "missing_patch", OPEN_PATCH_STATES["missing_patch"]
    )
    return (
        filter_patch_groups(inventory, patch_groups)
        .select(F.explode(missing_kb_ids).alias("kb_id"))
        .selectExpr(
            f"approx_top_k(kb_id, {max_results}, {num_counters}) AS top",
            "count(*) AS total_mentions",
        )
        .selectExpr("inline(top) AS (kb_id, approx_mentions)", "total_mentions")
        .filter(
            F.col("approx_mentions")
            >= (min_share - tolerance) * F.col("total_mentions")
        )
    )
