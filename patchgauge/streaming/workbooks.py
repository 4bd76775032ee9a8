"""Streaming jobs that consume uploaded files."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchgauge.ml.model import TreeModel
from patchgauge.operators.drops import (
    DEFAULT_OPTIONS,
    DROP_KEY,
    DropOptions,
    select_workbooks,
    decode_selected_workbooks,
    compute_drop_features,
    filter_drop_servers,
)
from patchgauge.sources.folders import LISTED_FILES_SCHEMA, read_folder_tree
from patchgauge.sources.workbooks import (
    SHEET_ROWS_SCHEMA,
    WORKBOOK_STATUS_SCHEMA,
    decode_workbooks,
    sheet_rows,
    get_workbook_statuses,
)
from patchgauge.storage.batches import AppendTable
from patchgauge.storage.keyed import DropAccountTable, KeyedTable, UpsertTable
from patchgauge.storage.scratch import cached, materialize
from patchgauge.streaming.runner import start_batches


class UploadFolder(NamedTuple):
    """A directory tree to poll for new files, as an alternative to a stream of ``drop_files`` rows.

    Each file is ingested once, regardless of its name, size or date. A corrected upload therefore needs a new name.
    """

    spark: SparkSession
    root: str


def _start_file_stream(
    source: DataFrame | UploadFolder,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    if isinstance(source, DataFrame):
        return start_batches(source, output_dir, process_batch, interval)
    seen_files = KeyedTable(
        source.spark,
        f"{output_dir}/seen_files",
        f"{LISTED_FILES_SCHEMA}, seen_in bigint",
        ["file_uri"],
    )

    def process_new_files(trigger_df: DataFrame, batch_id: int) -> None:
        """Record the batch's files before processing them, so that a replay gets the same files."""
        if seen_files.next_batch() <= batch_id:
            new_files_df = read_folder_tree(*source).join(
                seen_files.read(), "file_uri", "left_anti"
            )
            batch_files_df = seen_files.add(
                new_files_df.withColumn("seen_in", F.lit(batch_id).cast("bigint")),
                batch_id,
            )
        else:
            batch_files_df = seen_files.read().filter(F.col("seen_in") == batch_id)
        process_batch(batch_files_df.drop("seen_in"), batch_id)

    # Spark's file source would skip empty and hidden files, so use a rate source just to trigger each listing.
    trigger_stream = (
        source.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_batches(trigger_stream, output_dir, process_new_files, interval)


class WorkbookIngest:
    """Appends the rows of each new workbook to one inventory table, and records rejected workbooks separately."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.output_dir = output_dir
        self.rows = AppendTable(spark, f"{output_dir}/sheet_rows", SHEET_ROWS_SCHEMA)
        self.rejected = AppendTable(
            spark, f"{output_dir}/rejected_workbooks", WORKBOOK_STATUS_SCHEMA
        )

    def start(
        self, source: DataFrame | UploadFolder, interval: str | None = None
    ) -> StreamingQuery:
        return _start_file_stream(source, self.output_dir, self._process, interval)

    def read(self) -> DataFrame:
        return self.rows.read()

    def _process(self, files_df: DataFrame, batch_id: int) -> None:
        decoded_df = materialize(decode_workbooks(files_df))
        self.rows.append(sheet_rows(decoded_df), batch_id)
        self.rejected.append(
            get_workbook_statuses(decoded_df).filter("status != 'ok'"), batch_id
        )


class DropScoring:
    """Predicts the compliance of a drop's accounts with the saved model as soon as its workbook lands.

    A later workbook replaces the folder's selected workbook if its name sorts first, even if it has no rows.
    """

    PREDICTION_FIELDS = "patch_group_instances bigint, prediction double"

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        output_dir: str,
        options: DropOptions = DEFAULT_OPTIONS,
    ):
        self.output_dir = output_dir
        self.options = options
        self.model = TreeModel.load(spark, model_dir)
        self.scored = UpsertTable(
            spark,
            f"{output_dir}/scored_workbooks",
            "folder string, scored_uri string",
            ["folder"],
        )
        self.predictions = DropAccountTable(
            spark, f"{output_dir}/drop_predictions", self.PREDICTION_FIELDS
        )

    def start(
        self, source: DataFrame | UploadFolder, interval: str | None = None
    ) -> StreamingQuery:
        return _start_file_stream(source, self.output_dir, self._process, interval)

    def read(self) -> DataFrame:
        return self.predictions.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as files_df:
            drops_df = select_workbooks(files_df)
            candidates_df = drops_df.join(
                self.scored.read(batch_id, near=drops_df), "folder", "left"
            )
            changed_df = materialize(
                candidates_df.filter(
                    "chosen_uri IS NOT NULL AND coalesce(chosen_uri < scored_uri, true)"
                )
            )
            features_df = compute_drop_features(
                filter_drop_servers(
                    decode_selected_workbooks(files_df, changed_df), self.options
                ),
                self.options,
            )
            predictions_df = self.model.predict(features_df).select(
                *DROP_KEY, "patch_group_instances", "prediction"
            )
            self.predictions.replace_drops(predictions_df, changed_df, batch_id)
        self.scored.upsert(
            changed_df.select("folder", F.col("chosen_uri").alias("scored_uri")),
            batch_id,
        )
