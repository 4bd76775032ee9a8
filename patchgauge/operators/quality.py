"""Data quality checks for inventory issues that distort the features without failing any job."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.functions import patch_lists, servers
from patchgauge.functions.text import is_blank, is_one_of
from patchgauge.operators.inventory import unpivot_patch_lists
from patchgauge.schema import ACCOUNT_KEY, OPEN_PATCH_STATES, SATURDAY_PATCH_GROUPS

KNOWN_PING_STATUSES = ("online", "connectionlost", "inactive", "")


def find_malformed_cells(inventory: DataFrame) -> DataFrame:
    """Return the patch-list cells that cannot be parsed and are therefore treated as empty lists."""
    malformed_cells = unpivot_patch_lists(inventory, "row_id", *ACCOUNT_KEY).filter(
        patch_lists.is_malformed("cell_text")
    )
    return malformed_cells.select("row_id", "list_column", *ACCOUNT_KEY, "cell_text")


def build_quality_report(inventory: DataFrame) -> DataFrame:
    """Count the rows failing each quality check and the servers with duplicate rows, per snapshot."""
    has_valid_count = F.coalesce(
        servers.reported_open_patches() >= 0,
        is_blank(F.col("total_noncompliant_count")),
    )
    null_id_checks = {
        "null_account_rows": F.col("account_id").isNull(),
        "null_resource_rows": F.col("resource_id").isNull(),
    }
    invalid_value_checks = {
        "unknown_ping_rows": ~is_one_of(F.col("ssm_ping_status"), *KNOWN_PING_STATUSES),
        "bad_count_rows": ~has_valid_count,
        "bad_uptime_rows": servers.uptime_contains_days()
        & servers.uptime_days().isNull(),
        "malformed_list_rows": reduce(
            operator.or_, map(patch_lists.is_malformed, OPEN_PATCH_STATES)
        ),
    }
    checks = null_id_checks | invalid_value_checks
    server_counts = (
        inventory.withColumns(checks)
        .groupBy("snapshot_date", "resource_id")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )
    return server_counts.groupBy("snapshot_date").agg(
        *(F.sum(name).alias(name) for name in ("row_count", *null_id_checks)),
        F.expr("count_if(resource_id IS NOT NULL AND row_count > 1)").alias(
            "repeated_servers"
        ),
        *(F.sum(name).alias(name) for name in invalid_value_checks),
    )


def compute_patch_group_coverage(
    inventory: DataFrame, patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS
) -> DataFrame:
    """Count rows matching the exact patch-group filter, and excluded rows by reason, per snapshot and account."""
    patch_group = F.col("patch_group")
    match_category = (
        F.when(patch_group.isin(list(patch_groups)), "saturday")
        .when(is_one_of(patch_group, *patch_groups), "near_miss")
        .when(is_blank(patch_group), "unassigned")
        .otherwise("other")
    )
    count_exprs = (
        F.count_if(F.col("kind") == k).alias(f"{k}_rows")
        for k in ("saturday", "near_miss", "unassigned", "other")
    )
    categorized = inventory.filter("account_id IS NOT NULL").withColumn(
        "kind", match_category
    )
    return categorized.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("row_count"), *count_exprs
    )


def find_count_mismatches(inventory: DataFrame) -> DataFrame:
    """Return the rows whose reported open patch count differs from the count in their patch lists.

    Rows with an unparseable count or a malformed list are excluded because one side of the comparison is null.
    """
    listed_count = reduce(
        operator.add,
        (
            patch_lists.count_in_state(column, state)
            for column, state in OPEN_PATCH_STATES.items()
        ),
    )
    # The inline() generator blocks predicate pushdown, which would duplicate the parsing expressions.
    counts = F.array(
        F.struct(
            servers.reported_open_patches().alias("reported"),
            listed_count.alias("listed"),
        )
    )
    return inventory.select(
        "row_id", *ACCOUNT_KEY, "resource_id", F.inline(counts)
    ).filter("reported != listed")
