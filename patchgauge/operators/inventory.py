"""Row-level transformations of the inventory. None of them triggers a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from patchgauge.functions import patch_lists, servers
from patchgauge.functions.text import normalize_text
from patchgauge.schema import (
    OLD_UPTIME_THRESHOLD_DAYS,
    OPEN_PATCH_STATES,
    SATURDAY_PATCH_GROUPS,
    SHEET_COLUMNS,
)

LEGACY_MISSING_TEXT = "nan"

# Per-row open patch count column -> its source patch-list column.
OPEN_COUNT_SOURCE_COLUMNS = {
    "pending_patches": "installed_pending_reboot",
    "failed_patches": "failed_patch",
    "missing_patches": "missing_patch",
}


def filter_patch_groups(
    inventory: DataFrame, patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS
) -> DataFrame:
    """Return the rows in the given patch groups. Matching is exact, including case and whitespace."""
    return inventory.filter(F.col("patch_group").isin(list(patch_groups)))


def filter_identified_servers(
    inventory: DataFrame, patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS
) -> DataFrame:
    """Return the rows in the given patch groups that have a non-null resource_id."""
    return filter_patch_groups(inventory, patch_groups).filter(
        "resource_id IS NOT NULL"
    )


def stringify(inventory: DataFrame) -> DataFrame:
    """Cast every sheet cell to string and replace nulls with ``nan``, matching the legacy reports."""

    def stringify_cell(cell: Column) -> Column:
        return F.coalesce(cell.cast("string"), F.lit(LEGACY_MISSING_TEXT))

    string_cols = {
        name: stringify_cell(F.col(name))
        for name in inventory.columns
        if name in SHEET_COLUMNS
    }
    if "other_cells" in inventory.columns:
        string_cols["other_cells"] = F.transform_values(
            "other_cells", lambda _, cell: stringify_cell(cell)
        )
    return inventory.withColumns(string_cols)


def normalize_statuses(inventory: DataFrame) -> DataFrame:
    """Trim and lowercase the power state and the agent status. A null agent status becomes an empty string."""
    return inventory.withColumns(
        {
            "ec2_state": normalize_text(F.col("ec2_state")),
            "ssm_ping_status": F.coalesce(
                normalize_text(F.col("ssm_ping_status")), F.lit("")
            ),
        }
    )


def server_flags(inventory: DataFrame) -> DataFrame:
    """Return each row's normalized statuses and the values that are summed into account features."""
    flags = inventory.select(
        "row_id",
        "ec2_state",
        "ssm_ping_status",
        servers.is_offline().alias("is_offline"),
        servers.noncompliance_log().alias("noncompliance_log"),
        servers.is_pending_reboot().cast("bigint").alias("pending_reboot_flag"),
        servers.is_windows().alias("is_windows"),
        servers.is_linux().alias("is_linux"),
    )
    return normalize_statuses(flags)


def uptime_in_days(
    inventory: DataFrame, old_after_days: int = OLD_UPTIME_THRESHOLD_DAYS
) -> DataFrame:
    """Return the rows whose uptime mentions days, with the day count (null if unparseable) and an old-instance flag."""
    uptimes = inventory.filter(servers.uptime_contains_days()).select(
        "row_id", servers.uptime_days().alias("uptime_days")
    )
    return uptimes.withColumn(
        "old_instance_flag", F.col("uptime_days") > old_after_days
    )


def parse_patch_lists(inventory: DataFrame) -> DataFrame:
    """Parse the three patch-list string columns into arrays of patches. A malformed cell becomes null."""
    return inventory.withColumns(
        {column: patch_lists.parse_patches(column) for column in OPEN_PATCH_STATES}
    )


def unpivot_patch_lists(inventory: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot the patch lists into ``passthrough_cols``, list_column and cell_text, skipping null and ``[]`` cells."""
    stack_args = ", ".join(f"'{column}', {column}" for column in OPEN_PATCH_STATES)
    stacked = inventory.selectExpr(
        *passthrough_cols,
        f"stack({len(OPEN_PATCH_STATES)}, {stack_args}) AS (list_column, cell_text)",
    )
    return stacked.filter("cell_text != '[]'")


def explode_patches(inventory: DataFrame) -> DataFrame:
    """Explode the three patch lists into one row per patch, regardless of its state."""
    return unpivot_patch_lists(inventory, "row_id").select(
        "row_id", "list_column", F.inline(patch_lists.parse_patches("cell_text"))
    )


def is_parsed(inventory: DataFrame, column: str) -> bool:
    """Return whether a patch-list column has been parsed into an array by ``parse_patch_lists``."""
    return isinstance(inventory.schema[column].dataType, ArrayType)


def count_open_patches(inventory: DataFrame, column: str) -> Column:
    """Count the open patches in a raw or parsed patch-list column of ``inventory``. A malformed list counts as zero."""
    count_fn = (
        patch_lists.count_parsed_in_state
        if is_parsed(inventory, column)
        else patch_lists.count_in_state
    )
    return F.coalesce(count_fn(column, OPEN_PATCH_STATES[column]), F.lit(0))


def select_open_patch_counts(inventory: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and each row's pending, failed and missing patch counts."""
    return inventory.select(
        *passthrough_cols,
        *(
            count_open_patches(inventory, column).alias(name)
            for name, column in OPEN_COUNT_SOURCE_COLUMNS.items()
        ),
    )
