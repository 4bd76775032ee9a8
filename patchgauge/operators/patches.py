"""Patch-level reports: top failed patches, missing patch backlog and remediation rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchgauge.functions.patch_lists import kb_ids_in_state
from patchgauge.operators.inventory import (
    filter_identified_servers,
    filter_patch_groups,
)
from patchgauge.operators.ordering import (
    LOAD_ORDER,
    top_n_per_key,
    get_latest_per_key,
    same_weekday_window,
)
from patchgauge.schema import OPEN_PATCH_STATES, SATURDAY_PATCH_GROUPS

SCAN_KEY = ["snapshot_date", "resource_id"]


def open_kb_ids(*columns: str) -> Column:
    """Return the distinct KB IDs of open patches in the given list columns, or null if any list is malformed."""
    return F.array_distinct(
        F.concat(
            *(kb_ids_in_state(column, OPEN_PATCH_STATES[column]) for column in columns)
        )
    )


def rank_failed_patches(
    inventory: DataFrame,
    top_n: int = 20,
    patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS,
) -> DataFrame:
    """Return the top N failed patches per snapshot, ranked by the number of distinct servers affected."""
    failure_counts = (
        filter_identified_servers(inventory, patch_groups)
        .select(
            *SCAN_KEY,
            "account_id",
            F.explode(open_kb_ids("failed_patch")).alias("kb_id")
        )
        .groupBy("snapshot_date", "kb_id")
        .agg(
            F.count_distinct("resource_id").alias("servers"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
    ranked = top_n_per_key(
        failure_counts, ["snapshot_date"], [F.desc("servers"), F.asc("kb_id")], top_n
    )
    return ranked.select("snapshot_date", "place", "kb_id", "servers", "accounts")


def compute_missing_patch_backlog(
    inventory: DataFrame, patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS
) -> DataFrame:
    """Return the missing patches in each server's latest row, with the date each was first reported missing."""
    server_rows = filter_identified_servers(inventory, patch_groups)
    order_cols = ("snapshot_date", *LOAD_ORDER)
    latest_rows = get_latest_per_key(
        server_rows.select("resource_id", "account_id", *order_cols),
        ["resource_id"],
        order_cols,
    )
    missing_history = (
        server_rows.select(
            "resource_id",
            *order_cols,
            F.explode(open_kb_ids("missing_patch")).alias("kb_id")
        )
        .groupBy("resource_id", "kb_id")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max(F.struct(*order_cols))["row_id"].alias("row_id"),
        )
    )
    # A patch is still missing if the latest row reporting it as missing is also the server's latest row.
    return missing_history.join(latest_rows, ["resource_id", "row_id"]).select(
        "resource_id",
        "kb_id",
        "account_id",
        "first_date",
        F.col("snapshot_date").alias("last_date"),
        F.datediff("snapshot_date", "first_date").alias("days_open"),
    )


def compute_remediation_rate(
    inventory: DataFrame, patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS
) -> DataFrame:
    """Compute the fraction of open patches resolved one week later, per snapshot and patch group.

    A server is included only if its latest row in each of the two snapshots has well-formed patch lists.
    """
    server_rows = inventory.filter("resource_id IS NOT NULL").select(
        *SCAN_KEY,
        *LOAD_ORDER,
        "patch_group",
        open_kb_ids(*OPEN_PATCH_STATES).alias("open_now")
    )
    weekly_window = same_weekday_window("resource_id")
    is_next_week = (
        F.datediff(F.lead("snapshot_date").over(weekly_window), "snapshot_date") == 7
    )
    with_next_week = get_latest_per_key(server_rows, SCAN_KEY, LOAD_ORDER).withColumn(
        "open_later", F.when(is_next_week, F.lead("open_now").over(weekly_window))
    )
    return (
        filter_patch_groups(with_next_week, patch_groups)
        .filter("array_size(open_now) > 0 AND open_later IS NOT NULL")
        .groupBy("snapshot_date", "patch_group")
        .agg(
            F.sum(F.array_size("open_now")).alias("open_patches"),
            F.sum(F.array_size(F.array_except("open_now", "open_later"))).alias(
                "resolved_patches"
            ),
        )
        .withColumn("resolved_share", F.col("resolved_patches") / F.col("open_patches"))
    )
