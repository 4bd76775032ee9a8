"""Process drops, the folders that teams upload to. Each is an independent snapshot, read from one workbook."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.functions.uris import parent_folder, is_workbook
from patchgauge.operators.features import (
    DEFAULT_RULES,
    FeatureRules,
    compute_features_by_key,
)
from patchgauge.operators.inventory import filter_patch_groups, stringify
from patchgauge.operators.joins import semi_join_keys
from patchgauge.sources.workbooks import decode_workbooks, sheet_rows

DROP_KEY = ("folder", "account_id")


@dataclass(frozen=True)
class DropOptions:
    """Drop processing options. ``stringify`` enables the legacy mode, which reads null cells as the string ``nan``."""

    rules: FeatureRules = DEFAULT_RULES
    stringify: bool = False


DEFAULT_OPTIONS = DropOptions()


def select_workbooks(files: DataFrame) -> DataFrame:
    """Return each folder's file_count, workbook_count, and the chosen_uri and modified_at of its first workbook by name.

    Selection uses file names only, so no file content is read.
    """
    workbook_uri = F.when(is_workbook(F.col("file_uri")), F.col("file_uri"))
    return files.groupBy(parent_folder(F.col("file_uri")).alias("folder")).agg(
        F.count("*").alias("file_count"),
        F.count(workbook_uri).alias("workbook_count"),
        F.min(workbook_uri).alias("chosen_uri"),
        F.min_by("modified_at", workbook_uri).alias("modified_at"),
    )


def decode_selected_workbooks(files: DataFrame, drops: DataFrame) -> DataFrame:
    """Decode only the selected workbook of each drop in ``drops``."""
    return decode_workbooks(
        semi_join_keys(files, drops.selectExpr("chosen_uri AS file_uri"), ["file_uri"])
    )


def filter_drop_servers(
    decoded: DataFrame, options: DropOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each drop's rows in the configured patch groups, with the drop's folder and all their cells."""
    rows = filter_patch_groups(sheet_rows(decoded), options.rules.patch_groups)
    rows = rows.select(parent_folder(F.col("file_uri")).alias("folder"), "*")
    return stringify(rows) if options.stringify else rows


def compute_drop_features(
    servers: DataFrame, options: DropOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute one feature row per folder and account from the output of ``filter_drop_servers``."""
    return compute_features_by_key(
        servers.filter("account_id IS NOT NULL"), DROP_KEY, options.rules
    )


def drop_report(
    drops: DataFrame, decoded: DataFrame, options: DropOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Report each drop's status: ``ok``, ``no_workbook``, ``unreadable`` or ``missing_columns``.

    An ``ok`` drop includes its total row count and its row count in the configured patch groups. ``account_rows``
    is the number of feature rows that the drop produces.
    """
    in_patch_groups = F.col("patch_group").isin(list(options.rules.patch_groups))
    rows = stringify(decoded) if options.stringify else decoded
    workbook_stats = rows.groupBy(F.col("file_uri").alias("chosen_uri")).agg(
        *(
            F.first(name, ignorenulls=True).alias(name)
            for name in ("status", "missing_headers", "error")
        ),
        F.count("sheet_row").alias("row_count"),
        F.count_if(in_patch_groups).alias("kept_rows"),
        F.count_distinct(F.when(in_patch_groups, F.col("account_id"))).alias(
            "account_rows"
        ),
    )
    return drops.join(workbook_stats, "chosen_uri", "left").selectExpr(
        "folder",
        "chosen_uri",
        "modified_at",
        "coalesce(status, 'no_workbook') AS status",
        "missing_headers",
        "error",
        "if(status = 'ok', row_count, NULL) AS row_count",
        "if(status = 'ok', kept_rows, NULL) AS kept_rows",
        "coalesce(account_rows, 0) AS account_rows",
    )


def summarize_workbooks(
    rows: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Count each ingested workbook's total rows, rows in the configured patch groups, and distinct accounts."""
    return rows.groupBy("file_uri").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("patch_group").isin(list(rules.patch_groups))).alias(
            "kept_rows"
        ),
        F.count_distinct("account_id").alias("accounts"),
    )
