"""Streaming jobs that consume inventory rows."""

import math
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchgauge.functions import servers
from patchgauge.ml.examples import to_examples
from patchgauge.ml.forest import (
    FULL_FOREST_SETTINGS,
    HOLD_OUT_METRICS_SCHEMA,
    hold_out_metrics,
)
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.operators.features import (
    DEFAULT_RULES,
    ADDITIVE_FEATURE_FIELDS,
    FeatureRules,
    filter_eligible_rows,
    compute_row_measures,
    aggregate_server_totals,
    server_totals,
)
from patchgauge.operators.inventory import filter_identified_servers
from patchgauge.operators.joins import semi_join_keys
from patchgauge.operators.labels import LABELS_SCHEMA, winning_labels, join_labels
from patchgauge.plans.training import train_forest
from patchgauge.schema import (
    ACCOUNT_FEATURES_SCHEMA,
    ACCOUNT_KEY,
    ACCOUNT_KEY_FIELDS,
    LABEL_COLUMN,
    SATURDAY_PATCH_GROUPS,
)
from patchgauge.session import core_count, run_together, create_local_dataframe
from patchgauge.storage.keyed import KeyedTable, UpsertTable
from patchgauge.storage.scratch import cached, materialize
from patchgauge.streaming.runner import start_batches

KEY_COLUMNS = list(ACCOUNT_KEY)
TOTALS_PER_TASK = 200_000


def _compute_measures(inventory: DataFrame, rules: FeatureRules) -> DataFrame:
    return compute_row_measures(
        filter_eligible_rows(inventory, rules), KEY_COLUMNS, rules
    )


def _get_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that stores each batch's per-server totals.

    A streaming aggregation cannot compute an exact distinct count of servers. These partial aggregates allow any
    account to be re-aggregated without re-reading or re-parsing its earlier rows.
    """
    schema = f"{ACCOUNT_KEY_FIELDS}, resource_id string, {ADDITIVE_FEATURE_FIELDS}"
    return KeyedTable(
        spark, f"{output_dir}/server_totals", schema, KEY_COLUMNS, combine=server_totals
    )


def _recompute_changed_features(
    changes_df: DataFrame, totals_table: KeyedTable
) -> DataFrame:
    """Recompute features for the changed accounts from their stored totals, reading only the affected snapshots.

    Totals compress so well that partitions sized by bytes would hold millions of servers, so size them by row count.
    """
    totals_df = totals_table.read(near=changes_df)
    num_partitions = max(
        core_count(changes_df.sparkSession),
        math.ceil(totals_df.count() / TOTALS_PER_TASK),
    )
    return aggregate_server_totals(
        server_totals(
            semi_join_keys(totals_df, changes_df, KEY_COLUMNS).repartition(
                num_partitions, *KEY_COLUMNS, "resource_id"
            )
        )
    )


class LiveFeatures:
    """Incrementally maintains the account feature table. Each batch upserts only the accounts that it has rows for."""

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: FeatureRules = DEFAULT_RULES
    ):
        self.output_dir, self.rules = output_dir, rules
        self.totals = _get_totals_table(spark, output_dir)
        self.features = UpsertTable(
            spark,
            f"{output_dir}/account_features",
            ACCOUNT_FEATURES_SCHEMA,
            KEY_COLUMNS,
        )

    def start(
        self, inventory: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_batches(
            _compute_measures(inventory, self.rules),
            self.output_dir,
            self._process,
            interval,
        )

    def read(self) -> DataFrame:
        return self.features.read()

    def _process(self, measures_df: DataFrame, batch_id: int) -> None:
        new_totals_df = self.totals.add(server_totals(measures_df), batch_id)
        self.features.upsert(
            _recompute_changed_features(new_totals_df, self.totals), batch_id
        )


class LiveTrainingTable:
    """Maintains account features joined with their labels as inventory rows and reports arrive independently.

    Both streams are unioned into one query, so they share a checkpoint and the table has a single writer.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: FeatureRules = DEFAULT_RULES
    ):
        self.output_dir, self.rules = output_dir, rules
        self.totals = _get_totals_table(spark, output_dir)
        self.labels = KeyedTable(
            spark,
            f"{output_dir}/labels",
            LABELS_SCHEMA,
            KEY_COLUMNS,
            combine=winning_labels,
        )
        schema = f"{ACCOUNT_FEATURES_SCHEMA}, label_id bigint, {LABEL_COLUMN} double"
        self.training = UpsertTable(
            spark, f"{output_dir}/training_table", schema, KEY_COLUMNS
        )

    def start(
        self, inventory: DataFrame, reports: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        combined_df = _compute_measures(inventory, self.rules).unionByName(
            reports.drop("account_name"), allowMissingColumns=True
        )
        return start_batches(combined_df, self.output_dir, self._process, interval)

    def read(self) -> DataFrame:
        return self.training.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            new_totals_df = self.totals.add(
                server_totals(cached_df.filter("label_id IS NULL")), batch_id
            )
            new_labels_df = self.labels.add(
                winning_labels(cached_df.filter("label_id IS NOT NULL")), batch_id
            )
        changed_keys_df = new_totals_df.select(*KEY_COLUMNS).union(
            new_labels_df.select(*KEY_COLUMNS)
        )
        reports = semi_join_keys(
            self.labels.read(near=changed_keys_df), changed_keys_df, KEY_COLUMNS
        )
        labelled_df = _recompute_changed_features(changed_keys_df, self.totals).join(
            winning_labels(reports), KEY_COLUMNS, "left"
        )
        self.training.upsert(labelled_df.drop("reported_at"), batch_id)


class SnapshotRetraining:
    """Maintains features, a forest and metrics per snapshot, recomputing them whenever the snapshot gets new rows."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: FeatureRules = DEFAULT_RULES,
        settings: TreeSettings = FULL_FOREST_SETTINGS,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.rules = rules
        self.settings = settings
        self.totals = _get_totals_table(spark, output_dir)
        self.features = UpsertTable(
            spark,
            f"{output_dir}/account_features",
            ACCOUNT_FEATURES_SCHEMA,
            KEY_COLUMNS,
        )
        self.metrics_schema = f"snapshot_date date, {HOLD_OUT_METRICS_SCHEMA}"
        self.metrics = UpsertTable(
            spark,
            f"{output_dir}/snapshot_metrics",
            self.metrics_schema,
            ["snapshot_date"],
        )

    def start(
        self,
        inventory: DataFrame,
        read_reports: Callable[[], DataFrame],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. ``read_reports`` is called per batch and returns the auditor reports received so far."""

        def process_batch(measures_df: DataFrame, batch_id: int) -> None:
            self._process(measures_df, read_reports(), batch_id)

        return start_batches(
            _compute_measures(inventory, self.rules),
            self.output_dir,
            process_batch,
            interval,
        )

    def read(self) -> DataFrame:
        return self.metrics.read()

    def model_dir(self, snapshot_date: date) -> str:
        return f"{self.output_dir}/models/{snapshot_date}"

    def _process(
        self, measures_df: DataFrame, reports: DataFrame, batch_id: int
    ) -> None:
        new_totals_df = self.totals.add(server_totals(measures_df), batch_id)
        features_df = self.features.upsert(
            aggregate_server_totals(
                server_totals(self.totals.read(near=new_totals_df))
            ),
            batch_id,
        )
        labels_df = winning_labels(
            semi_join_keys(reports, new_totals_df, ["snapshot_date"])
        )
        examples_df = materialize(
            to_examples(join_labels(features_df, labels_df), KEY_COLUMNS)
        )
        trainable_snapshots = (
            examples_df.groupBy("snapshot_date").count().filter("count >= 2").collect()
        )
        metrics = run_together(
            self.spark,
            (
                partial(self._retrain, examples_df, row.snapshot_date)
                for row in trainable_snapshots
            ),
        )
        self.metrics.upsert(
            create_local_dataframe(self.spark, metrics, self.metrics_schema), batch_id
        )

    def _retrain(self, examples_df: DataFrame, snapshot_date: date) -> tuple:
        snapshot_df = examples_df.filter(F.col("snapshot_date") == snapshot_date)
        model, split_df = train_forest(
            snapshot_df, self.model_dir(snapshot_date), self.settings
        )
        return (
            snapshot_date,
            *hold_out_metrics(model, model.predict(split_df.filter("is_test"))).first(),
        )


class OfflineAlerts:
    """Appends one alert for each snapshot in which a running server has been offline for ``weeks`` weeks in a row."""

    SCHEMA = "resource_id string, snapshot_date date"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        weeks: int = 3,
        patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS,
    ):
        self.output_dir = output_dir
        self.weeks = weeks
        self.patch_groups = patch_groups
        self.alerts = KeyedTable(
            spark,
            f"{output_dir}/offline_alerts",
            self.SCHEMA,
            ["resource_id", "snapshot_date"],
        )

    def start(
        self, inventory: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Each offline week counts towards an alert on its own date and in the following weeks.

        The state of a candidate alert is a bitmask with one bit per required week, so weeks may arrive out of order.
        """
        alerts_df = (
            filter_identified_servers(inventory, self.patch_groups)
            .filter(servers.is_running() & servers.is_offline())
            .withColumn("weeks_ahead", F.explode(F.lit(list(range(self.weeks)))))
            .groupBy(
                "resource_id",
                F.expr("date_add(snapshot_date, 7 * weeks_ahead) AS snapshot_date"),
            )
            .agg(F.expr("bit_or(shiftleft(1L, weeks_ahead)) AS weeks_seen"))
            .filter(F.bit_count("weeks_seen") == self.weeks)
            .drop("weeks_seen")
        )
        return start_batches(
            alerts_df, self.output_dir, self._append_new, interval, output_mode="update"
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _append_new(self, alerts_df: DataFrame, batch_id: int) -> None:
        """Append only alerts that are not stored yet, since a duplicate input row makes Spark re-emit an alert."""
        alerts_df = materialize(alerts_df)
        self.alerts.add(
            alerts_df.join(
                self.alerts.read(batch_id, near=alerts_df), self.alerts.key, "left_anti"
            ),
            batch_id,
        )
