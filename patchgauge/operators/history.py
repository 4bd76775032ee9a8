"""Track changes to servers and accounts across snapshots.

Rows are first reduced to one per key and date, so a window partition never holds more rows than there are
snapshots, no matter how many duplicates a key has.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchgauge.operators.inventory import (
    normalize_statuses,
    filter_identified_servers,
    select_open_patch_counts,
)
from patchgauge.operators.ordering import (
    LOAD_ORDER,
    get_latest_per_key,
    same_weekday_window,
    trailing_days_window,
)
from patchgauge.schema import ACCOUNT_KEY, SATURDAY_PATCH_GROUPS
from patchgauge.session import create_local_dataframe

TRACKED_COLUMNS = ("account_id", "patch_group", "ec2_state", "ssm_ping_status")


def build_status_history(inventory: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each server's tracked columns. The current version has a null ``valid_to``."""
    rows = inventory.filter("resource_id IS NOT NULL").select(
        "resource_id", "snapshot_date", *LOAD_ORDER, *TRACKED_COLUMNS
    )
    states = normalize_statuses(
        get_latest_per_key(rows, ("resource_id", "snapshot_date"), LOAD_ORDER)
    )

    date_window = Window.partitionBy("resource_id").orderBy("snapshot_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct(*TRACKED_COLUMNS)
    change_rows = states.withColumns(
        {
            "is_change": ~state.eqNullSafe(F.lag(state).over(date_window)),
            "dates_left": F.count("*").over(unbounded_window)
            - F.row_number().over(date_window)
            + 1,
        }
    ).filter("is_change")
    return change_rows.select(
        "resource_id",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(date_window).alias("valid_to"),
        *TRACKED_COLUMNS,
        (F.col("dates_left") - F.lead("dates_left", default=0).over(date_window)).alias(
            "snapshots"
        ),
    )


def compute_feature_trends(features: DataFrame) -> DataFrame:
    """Compute each account's deltas from its previous snapshot and its 28-day rolling mean of missing patches."""
    date_window = Window.partitionBy("account_id").orderBy(F.unix_date("snapshot_date"))
    delta_source_cols = {
        "instances_change": "patch_group_instances",
        "offline_percentage_change": "offline_instances_percentage",
        "missing_patches_change": "total_missing_patch_count",
    }
    return features.select(
        *ACCOUNT_KEY,
        F.lag("snapshot_date").over(date_window).alias("previous_date"),
        *(
            (F.col(feature) - F.lag(feature).over(date_window)).alias(name)
            for name, feature in delta_source_cols.items()
        ),
        F.avg("total_missing_patch_count")
        .over(trailing_days_window(28, "account_id"))
        .alias("missing_patches_28d_mean"),
    )


def fleet_churn(
    inventory: DataFrame, patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS
) -> DataFrame:
    """Count the servers added, removed and retained per account between consecutive snapshots of the table.

    Each row is compared with both the previous and the next snapshot. The table of date pairs is broadcast: it has
    two entries per snapshot date, so its size depends on the number of dates rather than the size of the fleet.
    """
    dates = sorted(
        row.snapshot_date
        for row in inventory.select("snapshot_date").distinct().collect()
    )
    date_pair_rows = [
        (date, earlier, later)
        for earlier, later in pairwise(dates)
        for date in (earlier, later)
    ]
    date_pairs = create_local_dataframe(
        inventory.sparkSession,
        date_pair_rows,
        "seen_on date, previous_date date, snapshot_date date",
    )

    rows = filter_identified_servers(inventory, patch_groups).filter(
        "account_id IS NOT NULL"
    )
    presence = (
        rows.withColumnRenamed("snapshot_date", "seen_on")
        .join(F.broadcast(date_pairs), "seen_on")
        .groupBy(*ACCOUNT_KEY, "previous_date", "resource_id")
        .agg(
            F.expr("bool_or(seen_on = previous_date) AS was_there"),
            F.expr("bool_or(seen_on = snapshot_date) AS is_there"),
        )
    )
    return presence.groupBy(*ACCOUNT_KEY, "previous_date").agg(
        F.expr("count_if(NOT was_there) AS added_servers"),
        F.expr("count_if(NOT is_there) AS removed_servers"),
        F.expr("count_if(was_there AND is_there) AS kept_servers"),
    )


def find_reboot_streaks(
    inventory: DataFrame,
    min_weeks: int = 3,
    patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS,
) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive weeks in which a server had patches pending a reboot."""
    candidate_rows = filter_identified_servers(inventory, patch_groups).filter(
        "installed_pending_reboot != '[]'"
    )
    pending_counts = (
        select_open_patch_counts(candidate_rows, "resource_id", "snapshot_date")
        .groupBy("resource_id", "snapshot_date")
        .agg(F.max("pending_patches").alias("patches"))
        .filter("patches > 0")
    )
    # Gaps and islands: the date minus one week per row number is constant within a streak.
    streak_id = F.unix_date("snapshot_date") - 7 * F.row_number().over(
        same_weekday_window("resource_id")
    )
    return (
        pending_counts.withColumn("run", streak_id)
        .groupBy("resource_id", "run")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("weeks"),
            F.max("patches").alias("peak_patches"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .drop("run")
    )
