"""Fleet-wide rollups and server rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.functions import servers
from patchgauge.operators.inventory import (
    OPEN_COUNT_SOURCE_COLUMNS,
    filter_identified_servers,
    filter_patch_groups,
    select_open_patch_counts,
)
from patchgauge.operators.ordering import LOAD_ORDER, top_n_per_key, get_latest_per_key
from patchgauge.schema import ACCOUNT_KEY, SATURDAY_PATCH_GROUPS


def compute_fleet_rollup(
    inventory: DataFrame, patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS
) -> DataFrame:
    """Aggregate patch health per snapshot at three grains: fleet, region, and platform within region."""
    platform = (
        F.when(
            servers.is_windows(),
            F.when(servers.is_linux(), "both").otherwise("windows"),
        )
        .when(servers.is_linux(), "linux")
        .otherwise("neither")
    )
    enriched = filter_patch_groups(inventory, patch_groups).withColumns(
        {
            "cloud_region": F.coalesce("cloud_region", F.lit("")),
            "platform": platform,
            "offline_rows": servers.is_offline().cast("long"),
        }
    )
    dimensions = ["snapshot_date", "cloud_region", "platform"]
    measures = ("offline_rows", "failed_patches", "missing_patches")
    # Two distinct counts would triple the rows of each grain. Stacking account and server ids in one column needs only one.
    measures_sql = ", ".join(measures)
    stack_expr = f"stack(2, true, resource_id, {measures_sql}, false, account_id, 0L, 0L, 0L) AS (is_server, id, {measures_sql})"
    stacked_ids = select_open_patch_counts(
        enriched, *dimensions, "account_id", "resource_id", "offline_rows"
    ).selectExpr(*dimensions, stack_expr)
    grouping_sets = [[*dimensions[:depth], "is_server", "id"] for depth in (1, 2, 3)]
    sum_aggs = [F.sum(name).alias(name) for name in measures]
    count_exprs = (
        "count_if(id IS NOT NULL AND NOT is_server) accounts",
        "count_if(id IS NOT NULL AND is_server) servers",
    )
    totals = (
        stacked_ids.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(*sum_aggs)
        .groupBy(*dimensions)
        .agg(*map(F.expr, count_exprs), *sum_aggs)
    )
    return totals.selectExpr(
        "snapshot_date",
        "CASE WHEN cloud_region IS NULL THEN 'fleet' WHEN platform IS NULL THEN 'region' ELSE 'platform' END AS grain",
        "coalesce(cloud_region, 'ALL') AS cloud_region",
        "coalesce(platform, 'ALL') AS platform",
        *totals.columns[len(dimensions) :],
    )


def rank_servers_by_open_patches(
    inventory: DataFrame,
    top_n: int = 5,
    patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS,
) -> DataFrame:
    """Return the ``top_n`` servers per snapshot and account, ranked by the open patch count of their latest row."""
    server_key = (*ACCOUNT_KEY, "resource_id")
    rows = filter_identified_servers(inventory, patch_groups).filter(
        "account_id IS NOT NULL"
    )
    patch_counts = select_open_patch_counts(rows, *server_key, *LOAD_ORDER).selectExpr(
        *server_key,
        *LOAD_ORDER,
        f"{' + '.join(OPEN_COUNT_SOURCE_COLUMNS)} AS open_patches",
    )
    unpatched_servers = get_latest_per_key(patch_counts, server_key, LOAD_ORDER).filter(
        "open_patches > 0"
    )
    ranked = top_n_per_key(
        unpatched_servers,
        ACCOUNT_KEY,
        [F.desc("open_patches"), F.asc("resource_id")],
        top_n,
    )
    return ranked.select(*ACCOUNT_KEY, "place", "resource_id", "open_patches")
