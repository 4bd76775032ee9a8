"""Streaming jobs that consume storage notifications."""

from collections.abc import Callable
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchgauge.functions.uris import model_folder, output_folder_name, processed_folder
from patchgauge.ml.examples import hold_out_by_key
from patchgauge.ml.forest import (
    FULL_FOREST_SETTINGS,
    HOLD_OUT_METRICS_SCHEMA,
    fit_many_forests,
)
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.operators.arrivals import (
    BURST_GAP,
    BURSTS_SCHEMA,
    get_announced_drops,
    upload_bursts,
)
from patchgauge.operators.drops import DEFAULT_OPTIONS, DropOptions
from patchgauge.operators.joins import semi_join_keys
from patchgauge.plans.feature_job import REPORT_SCHEMA, DropOutputs, FeatureRun
from patchgauge.plans.training import build_drop_examples, evaluate, train_forest
from patchgauge.schema import FEATURES
from patchgauge.sources.notifications import get_valid_records
from patchgauge.sources.stores import FileStore
from patchgauge.storage.batches import AppendTable
from patchgauge.storage.keyed import KeyedTable, UpsertTable
from patchgauge.storage.paths import qualify_path
from patchgauge.storage.scratch import cached, materialize
from patchgauge.streaming.runner import start_batches


class FeaturesOnArrival:
    """Runs the feature job for every folder referenced by a notification.

    A notification only identifies the folder, which is processed from the store's current contents. Duplicate,
    late and out-of-order notifications therefore all produce the same rows. ``report`` records each folder's status,
    including ``no_processed_path`` and ``not_stored`` for skipped folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        options: DropOptions = DEFAULT_OPTIONS,
    ):
        self.output_dir = output_dir
        self.options = options
        self.outputs = DropOutputs(spark, output_dir)
        self.report = UpsertTable(
            spark, f"{output_dir}/arrival_report", REPORT_SCHEMA, ["folder"]
        )

    def start(
        self, events_df: DataFrame, store: FileStore, interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(records: DataFrame, batch_id: int) -> None:
            with cached(records.distinct()) as input_paths_df:
                self._process(input_paths_df, store(input_paths_df), batch_id)

        return start_batches(
            get_valid_records(events_df).select("input_path"),
            self.output_dir,
            process_batch,
            interval,
        )

    def read(self) -> DataFrame:
        processed_path = processed_folder(F.col("folder")).alias("processed_path")
        return self.outputs.all_features.read().select(
            "folder", "account_id", processed_path, *FEATURES
        )

    def _process(
        self, input_paths_df: DataFrame, files_df: DataFrame, batch_id: int
    ) -> None:
        drops_df = materialize(get_announced_drops(input_paths_df, files_df))
        pending_df = drops_df.filter("skipped_as IS NULL")
        skipped_df = drops_df.filter("skipped_as IS NOT NULL")
        # When a folder is deleted from the store, its previously written rows must be removed too.
        deleted_df = skipped_df.join(
            self.report.read(batch_id, near=skipped_df).filter("kept_rows > 0"),
            "folder",
            "left_semi",
        )
        run = self.outputs.update(
            files_df, pending_df.unionByName(deleted_df), self.options
        )

        processed_report_df = run.report.join(pending_df, "folder", "left_semi")
        skipped_report_df = skipped_df.selectExpr(
            "folder", "skipped_as AS status", "0L AS account_rows"
        )
        self.report.upsert(
            processed_report_df.unionByName(
                skipped_report_df, allowMissingColumns=True
            ),
            batch_id,
        )
        self._follow_up(run, batch_id)

    def _follow_up(self, run: FeatureRun, batch_id: int) -> None:
        """Hook for subclasses to post-process the drops of a batch. No-op by default."""


class _TrainingOnArrival(FeaturesOnArrival):
    """Base class for training jobs. ``read_reports`` is called per batch and returns the auditor reports so far."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model_dir: str,
        read_reports: Callable[[], DataFrame],
        options: DropOptions = DEFAULT_OPTIONS,
        settings: TreeSettings = FULL_FOREST_SETTINGS,
    ):
        super().__init__(spark, output_dir, options)
        self.spark = spark
        self.model_dir = model_dir
        self.read_reports = read_reports
        self.settings = settings


class WorkflowOnArrival(_TrainingOnArrival):
    """Runs ``FeaturesOnArrival``, then trains one forest per processed drop with at least two labelled accounts.

    Each forest is saved in a subdirectory of ``model_dir`` derived from the drop's model path, with the batch ID as
    its version. Drops that are not in the batch are not retrained.
    """

    @cached_property
    def _models(self) -> UpsertTable:
        schema = f"folder string, model_path string, model_dir string, {HOLD_OUT_METRICS_SCHEMA}"
        return UpsertTable(
            self.spark, f"{self.output_dir}/drop_models", schema, ["folder"]
        )

    def read_models(self) -> DataFrame:
        """Return the model location and hold-out metrics for each drop that has a current model."""
        return self._models.read().filter("train_rows IS NOT NULL")

    def _follow_up(self, run: FeatureRun, batch_id: int) -> None:
        folder = F.col("folder")
        model_dir = F.concat_ws(
            "/",
            F.lit(qualify_path(self.spark, self.model_dir)),
            output_folder_name(model_folder(folder)),
        )
        examples_df = build_drop_examples(run.features, run.report, self.read_reports())
        split_df = hold_out_by_key(
            examples_df.withColumn("model_dir", model_dir),
            "model_dir",
            seed=self.settings.seed,
        )
        metrics_df = materialize(fit_many_forests(split_df, batch_id, self.settings))
        drops_df = run.report.select(
            "folder",
            model_folder(folder).alias("model_path"),
            model_dir.alias("model_dir"),
        )
        self._models.upsert(drops_df.join(metrics_df, "model_dir", "left"), batch_id)


class FleetModelOnArrival(_TrainingOnArrival):
    """Runs ``FeaturesOnArrival``, then retrains a single model on the features of all drops in every batch.

    Each batch saves a new version of the forest in ``model_dir`` and appends its hold-out ``metrics``. Training
    is skipped until at least two accounts have a label.
    """

    @property
    def metrics(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.output_dir}/model_metrics", HOLD_OUT_METRICS_SCHEMA
        )

    def _follow_up(self, run: FeatureRun, batch_id: int) -> None:
        examples_df = build_drop_examples(
            self.outputs.all_features.read(), self.report.read(), self.read_reports()
        )
        if examples_df.count() >= 2:
            training_result = train_forest(examples_df, self.model_dir, self.settings)
            self.metrics.append(
                evaluate(training_result, self.model_dir).metrics, batch_id
            )


class RunRequests:
    """Appends each storage event exactly once, however many times or however late it is redelivered or resent."""

    SALTS = 32

    def __init__(self, spark: SparkSession, output_dir: str):
        self.output_dir = output_dir
        self.requests = AppendTable(
            spark,
            f"{output_dir}/run_requests",
            "file_uri string, sequencer string, input_path string",
        )

    def start(
        self, events_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # Stateful deduplication has no map-side combine. To limit skew, a salted first pass lets at most SALTS
        # copies of an event reach the task that performs the final deduplication.
        deduplicated_df = (
            get_valid_records(events_df)
            .select(
                "file_uri",
                "sequencer",
                "input_path",
                (F.spark_partition_id() % self.SALTS).alias("salt"),
            )
            .dropDuplicates(["file_uri", "sequencer", "salt"])
            .dropDuplicates(["file_uri", "sequencer"])
            .drop("salt")
        )
        return start_batches(
            deduplicated_df, self.output_dir, self.requests.append, interval
        )

    def read(self) -> DataFrame:
        return self.requests.read()


class UploadBursts:
    """Sessionizes each folder's notifications into upload bursts.

    A late record can merge two bursts of any age, so all records are retained and bursts are recomputed for only
    the folders in each batch.
    """

    RECORDS_SCHEMA = "input_path string, message_id bigint, record_no int, file_uri string, sent_at timestamp"

    def __init__(
        self, spark: SparkSession, output_dir: str, gap: timedelta = BURST_GAP
    ):
        self.output_dir, self.gap = output_dir, gap
        self.records = KeyedTable(
            spark, f"{output_dir}/records", self.RECORDS_SCHEMA, ["input_path"]
        )
        self.bursts = UpsertTable(
            spark, f"{output_dir}/bursts", BURSTS_SCHEMA, ["input_path"]
        )

    def start(
        self, events_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_batches(
            get_valid_records(events_df).drop("sequencer"),
            self.output_dir,
            self._process,
            interval,
        )

    def read(self) -> DataFrame:
        return self.bursts.read()

    def _process(self, records: DataFrame, batch_id: int) -> None:
        new_records_df = self.records.add(records, batch_id)
        history_df = semi_join_keys(
            self.records.read(near=new_records_df), new_records_df, ["input_path"]
        )
        self.bursts.upsert(upload_bursts(history_df, self.gap), batch_id)
