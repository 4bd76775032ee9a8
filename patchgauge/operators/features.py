"""The 19 patch-health features of an account.

Batch and streaming jobs share the same three steps. ``compute_row_measures`` reduces the wide text columns to a
dozen numeric measures before any shuffle. ``server_totals`` sums these per server, which distributes even the
largest account across all tasks. ``aggregate_server_totals`` sums the server totals and gets an exact distinct
server count in the same pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.functions import servers
from patchgauge.operators.inventory import (
    filter_patch_groups,
    is_parsed,
    count_open_patches,
    stringify,
)
from patchgauge.operators.ordering import LOAD_ORDER, get_latest_per_key
from patchgauge.schema import (
    ACCOUNT_KEY,
    FEATURE_TYPES,
    FEATURES,
    OLD_UPTIME_THRESHOLD_DAYS,
    REQUIRED_COLUMNS,
    SATURDAY_PATCH_GROUPS,
    require_columns,
)

SERVER_COUNT = "patch_group_instances"

# Percentage feature -> its numerator, a row count. The denominator is the account's distinct server count.
PERCENTAGE_NUMERATORS = {
    "stopped_instances_percentage": "stopped_instances",
    "offline_instances_percentage": "offline_instances",
    "pending_reboot_percentage": "pending_reboot_instances",
    "windows_percentage": "windows_count",
    "linux_percentage": "linux_count",
    "old_instance_percentage": "old_instance_count",
}
ADDITIVE_FEATURES = tuple(
    name
    for name in FEATURES
    if name != SERVER_COUNT and name not in PERCENTAGE_NUMERATORS
)
ADDITIVE_FEATURE_FIELDS = ", ".join(
    f"{name} {FEATURE_TYPES[name]}" for name in ADDITIVE_FEATURES
)

# Feature families. An account must be present in every core family but may be missing from optional ones.
CORE_FAMILIES = {
    "instance_count": (SERVER_COUNT,),
    "power_state": (
        "stopped_instances",
        "running_instances",
        "stopped_instances_percentage",
    ),
    "ping_status": (
        "offline_instances",
        "online_instances",
        "offline_instances_percentage",
    ),
    "noncompliance_score": ("total_noncompliance_log_score",),
    "pending_reboot": ("pending_reboot_instances", "pending_reboot_percentage"),
}
OPTIONAL_FAMILIES = {
    "pending_patches": ("total_pending_reboot_patch_count",),
    "failed_patches": ("total_failed_patch_patch_count",),
    "missing_patches": ("total_missing_patch_count",),
    "platform_mix": (
        "windows_count",
        "linux_count",
        "windows_percentage",
        "linux_percentage",
    ),
    "old_instances": ("old_instance_count", "old_instance_percentage"),
}
FAMILIES = CORE_FAMILIES | OPTIONAL_FAMILIES


@dataclass(frozen=True)
class FeatureRules:
    """The patch groups to include, and the uptime threshold in days above which a server is considered old."""

    patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS
    old_after_days: int = OLD_UPTIME_THRESHOLD_DAYS


DEFAULT_RULES = FeatureRules()


def filter_eligible_rows(
    inventory: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return the input rows for account features: those in the configured patch groups with a non-null account_id."""
    require_columns(inventory, REQUIRED_COLUMNS, "the inventory")
    return filter_patch_groups(inventory, rules.patch_groups).filter(
        "account_id IS NOT NULL"
    )


def compute_row_measures(
    rows: DataFrame,
    passthrough_cols: Sequence[str],
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``passthrough_cols``, resource_id and each row's contribution to the additive features."""
    require_columns(rows, (*passthrough_cols, *REQUIRED_COLUMNS), "the inventory")
    flags = {
        "stopped_instances": servers.is_stopped(),
        "running_instances": servers.is_running(),
        "offline_instances": servers.is_offline(),
        "online_instances": servers.is_online(),
        "pending_reboot_instances": servers.is_pending_reboot(
            is_parsed(rows, "installed_pending_reboot")
        ),
        "windows_count": servers.is_windows(),
        "linux_count": servers.is_linux(),
        "old_instance_count": servers.uptime_days() > rules.old_after_days,
    }
    patch_list_cols = {
        "total_pending_reboot_patch_count": "installed_pending_reboot",
        "total_failed_patch_patch_count": "failed_patch",
        "total_missing_patch_count": "missing_patch",
    }
    return rows.select(
        *passthrough_cols,
        "resource_id",
        *(flag.cast("bigint").alias(name) for name, flag in flags.items()),
        *(
            count_open_patches(rows, column).alias(name)
            for name, column in patch_list_cols.items()
        ),
        servers.noncompliance_log().alias("total_noncompliance_log_score"),
    )


def server_totals(measures: DataFrame, key: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Sum the measures per key and server. Totals from separate batches can be merged by applying this again."""
    return (
        measures.groupBy(*key, "resource_id")
        .sum(*ADDITIVE_FEATURES)
        .toDF(*key, "resource_id", *ADDITIVE_FEATURES)
    )


def aggregate_server_totals(
    totals: DataFrame, key: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Aggregate one row per key and server into the features of each key.

    Counts are row counts, but percentages divide by distinct servers, so duplicate rows can push them above 100.
    Percentages are rounded half to even at two decimals, and are null for an account without server ids. The
    old-instance features are null for an account without any uptime in days.
    """
    flagged = totals.withColumn(SERVER_COUNT, F.expr("int(resource_id IS NOT NULL)"))
    sums = (
        flagged.groupBy(*key)
        .sum(SERVER_COUNT, *ADDITIVE_FEATURES)
        .toDF(*key, SERVER_COUNT, *ADDITIVE_FEATURES)
    )
    feature_exprs = {
        name: f"rint(try_divide({numerator}, {SERVER_COUNT}) * 100 * 100) / 100"
        for name, numerator in PERCENTAGE_NUMERATORS.items()
    }
    feature_exprs["total_noncompliance_log_score"] = (
        "coalesce(total_noncompliance_log_score, 0D)"
    )
    return sums.selectExpr(
        *key, *(f"{feature_exprs.get(name, name)} AS {name}" for name in FEATURES)
    )


def compute_features_by_key(
    rows: DataFrame, key: Sequence[str], rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute features per key over all ``rows``, using one scan, two shuffles of numeric measures and no join."""
    return aggregate_server_totals(
        server_totals(compute_row_measures(rows, key, rules), key), key
    )


def account_features(
    inventory: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute one feature row per snapshot and account."""
    return compute_features_by_key(
        filter_eligible_rows(inventory, rules), ACCOUNT_KEY, rules
    )


def compute_features_by_patch_group(
    inventory: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute features per snapshot, patch group and account for all patch groups, without normalizing their names."""
    rows = inventory.filter("account_id IS NOT NULL AND patch_group IS NOT NULL")
    return compute_features_by_key(
        rows, ("snapshot_date", "patch_group", "account_id"), rules
    )


def compute_deduplicated_features(
    inventory: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute account features from only the latest row of each server, which also determines its patch group."""
    rows = inventory.filter("account_id IS NOT NULL AND resource_id IS NOT NULL")
    measures = compute_row_measures(
        rows, (*ACCOUNT_KEY, *LOAD_ORDER, "patch_group"), rules
    )
    return aggregate_server_totals(
        filter_patch_groups(
            get_latest_per_key(measures, (*ACCOUNT_KEY, "resource_id"), LOAD_ORDER),
            rules.patch_groups,
        )
    )


def select_feature_family(features: DataFrame, family: str) -> DataFrame:
    """Select one family's columns, dropping accounts that have no value for it.

    When applied to ``account_features``, column pruning means Spark reads and parses only what this family needs.
    """
    return features.select(*ACCOUNT_KEY, *FAMILIES[family]).filter(
        F.col(FAMILIES[family][0]).isNotNull()
    )


def join_feature_families(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join family tables on the account key. At least one must be a core family. All joins share one partitioning."""
    base_family, *other_families = (family for family in FAMILIES if family in tables)
    features = tables[base_family]
    for family in other_families:
        features = features.join(
            tables[family],
            list(ACCOUNT_KEY),
            "inner" if family in CORE_FAMILIES else "left",
        )
    return features


def compare_null_policies(
    inventory: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return the feature values that change when null cells are read as the string ``nan``.

    That string counts as a server id, an agent status and a non-empty reboot cell, and has no other effect,
    so only the features that depend on these three are computed and no patch list is parsed.
    """
    null_sensitive_features = (
        SERVER_COUNT,
        "offline_instances",
        "pending_reboot_instances",
        *PERCENTAGE_NUMERATORS,
    )
    values_expr = (
        f"array({', '.join(f'double({name})' for name in null_sensitive_features)})"
    )
    rows = filter_eligible_rows(inventory, rules)
    with_nulls = compute_features_by_key(rows, ACCOUNT_KEY, rules).selectExpr(
        *ACCOUNT_KEY, f"{values_expr} AS value_with_nulls"
    )
    stringified = compute_features_by_key(
        stringify(rows), ACCOUNT_KEY, rules
    ).selectExpr(*ACCOUNT_KEY, f"{values_expr} AS value_stringified")
    return (
        with_nulls.join(stringified, list(ACCOUNT_KEY))
        .withColumn("feature", F.lit(list(null_sensitive_features)))
        .select(
            *ACCOUNT_KEY,
            F.inline(F.arrays_zip("feature", "value_with_nulls", "value_stringified")),
        )
        .filter("NOT value_with_nulls <=> value_stringified")
    )
