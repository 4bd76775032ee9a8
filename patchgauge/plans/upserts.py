"""Upsert jobs that merge batches into stored tables.

Every merge either keeps the top row per key under a fixed ordering or recomputes the key from all its rows.
Merges are therefore idempotent and independent of batch order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge.functions.time import seconds_since_utc_midnight
from patchgauge.operators.features import (
    DEFAULT_RULES,
    FeatureRules,
    account_features,
    filter_eligible_rows,
    compute_features_by_key,
)
from patchgauge.operators.joins import semi_join_keys
from patchgauge.operators.labels import (
    LABELS_SCHEMA,
    find_invalid_reports,
    winning_labels,
)
from patchgauge.operators.ordering import LOAD_ORDER, get_latest_per_key
from patchgauge.schema import (
    ACCOUNT_FEATURES_SCHEMA,
    ACCOUNT_KEY,
    FEATURE_FIELDS,
    FEATURES,
    TABLE_SCHEMAS,
)
from patchgauge.session import run_together
from patchgauge.storage.batches import VersionedTable
from patchgauge.storage.keyed import UpsertTable
from patchgauge.storage.scratch import materialize

LATENESS_THRESHOLD = timedelta(hours=48)

_SERVER_STATE_COLUMNS = (
    "account_id",
    "patch_group",
    "ec2_state",
    "ssm_ping_status",
    "uptime",
)
_CURRENT_SERVERS_SCHEMA = (
    "resource_id string, row_id bigint, snapshot_date date, first_snapshot_date date, "
    f"{', '.join(f'{name} string' for name in _SERVER_STATE_COLUMNS)}, loaded_at timestamp"
)
_CURRENT_FEATURES_SCHEMA = (
    f"account_id string, snapshot_date date, first_snapshot_date date, {FEATURE_FIELDS}"
)


def _upsert_latest(
    table: VersionedTable, df: DataFrame, key_column: str, order_columns: Sequence[str]
) -> DataFrame:
    first_seen = F.min("first_snapshot_date")
    updates_df = df.withColumn("first_snapshot_date", F.col("snapshot_date"))
    table.merge(
        updates_df,
        lambda candidates_df: get_latest_per_key(
            candidates_df, [key_column], order_columns, first_snapshot_date=first_seen
        ),
    )
    return table.read()


def merge_current_features(features: DataFrame, output_dir: str) -> DataFrame:
    """Upsert account features into ``current_features``, which holds each account's latest snapshot.

    Incoming features with the same snapshot date as the stored row are treated as a correction and overwrite it.
    """
    table = VersionedTable(
        features.sparkSession,
        f"{output_dir}/current_features",
        _CURRENT_FEATURES_SCHEMA,
    )
    return _upsert_latest(table, features, "account_id", ("snapshot_date", "is_change"))


def merge_current_servers(inventory: DataFrame, output_dir: str) -> DataFrame:
    """Upsert inventory rows into ``current_servers``, which holds the last known state of every server."""
    table = VersionedTable(
        inventory.sparkSession, f"{output_dir}/current_servers", _CURRENT_SERVERS_SCHEMA
    )
    order_columns = ("snapshot_date", *LOAD_ORDER)
    servers_df = inventory.filter("resource_id IS NOT NULL").select(
        "resource_id", *order_columns, *_SERVER_STATE_COLUMNS
    )
    return _upsert_latest(table, servers_df, "resource_id", order_columns)


def merge_label_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Upsert audit reports into ``labels``. Invalid reports go to ``invalid_reports`` and never overwrite a label."""
    spark = reports.sparkSession
    labels_table = VersionedTable(spark, f"{output_dir}/labels", LABELS_SCHEMA)
    invalid_table = VersionedTable(
        spark,
        f"{output_dir}/invalid_reports",
        f"{TABLE_SCHEMAS['compliance_labels']}, reason string",
    )
    run_together(
        spark,
        [
            lambda: labels_table.merge(reports.drop("account_name"), winning_labels),
            lambda: invalid_table.merge(
                find_invalid_reports(reports),
                lambda df: df.dropDuplicates(["label_id"]),
            ),
        ],
    )
    return labels_table.read()


def _is_late(lateness_threshold: timedelta) -> Column:
    return (
        seconds_since_utc_midnight(F.col("loaded_at"), F.col("snapshot_date"))
        >= lateness_threshold.total_seconds()
    )


def published_features(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output_dir}/published_features", ACCOUNT_FEATURES_SCHEMA, ACCOUNT_KEY
    )


def publish_on_time_features(
    inventory: DataFrame,
    output_dir: str,
    lateness_threshold: timedelta = LATENESS_THRESHOLD,
    rules: FeatureRules = DEFAULT_RULES,
) -> None:
    """Publish features from rows loaded less than ``lateness_threshold`` after midnight UTC on their snapshot date."""
    table = published_features(inventory.sparkSession, output_dir)
    table.upsert(
        account_features(inventory.filter(~_is_late(lateness_threshold)), rules),
        table.next_batch(),
    )


def merge_late_rows(
    inventory: DataFrame,
    output_dir: str,
    lateness_threshold: timedelta = LATENESS_THRESHOLD,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert features for accounts with late-arriving rows, and return them with ``action`` and ``late_rows``.

    Distinct server counts are not additive, so affected accounts are recomputed from all their rows.
    Other accounts are not rewritten.
    """
    key_columns = list(ACCOUNT_KEY)
    table = published_features(inventory.sparkSession, output_dir)
    eligible_df = filter_eligible_rows(inventory, rules)
    late_counts_df = materialize(
        eligible_df.filter(_is_late(lateness_threshold))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("late_rows"))
    )
    existing_keys_df = table.read().select(
        *key_columns, F.lit("update").alias("action")
    )

    recomputed_df = compute_features_by_key(
        semi_join_keys(eligible_df, late_counts_df, key_columns), key_columns, rules
    )
    stored_df = table.upsert(recomputed_df, table.next_batch())
    changes_df = (
        stored_df.join(late_counts_df, key_columns)
        .join(existing_keys_df, key_columns, "left")
        .fillna({"action": "insert"})
    )
    return changes_df.select(*key_columns, "action", "late_rows", *FEATURES)
