"""Plain Parquet tables that a rerun overwrites in full, by snapshot or by drop."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patchgauge import arrays
from patchgauge.functions.uris import output_folder_name
from patchgauge.session import get_cpu_bound_partition_count
from patchgauge.storage.files import list_folder, resolve_location, written_file
from patchgauge.storage.paths import create_text, glob_paths, path_exists, qualify_path
from patchgauge.storage.scratch import materialize

DROP_FILE_NAME = "part-00000.parquet"
# Below this row count, dictionary encoding, per-column statistics and the stored Arrow schema cost more than they save.
SMALL_DROP_ROWS = 128
_SMALL_FILE_WRITE_OPTIONS = {
    "use_dictionary": False,
    "write_statistics": ["folder"],
    "store_schema": False,
}
# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``output_dir`` with ``rows`` and return the stored rows."""
    path = f"{output_dir}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_by_snapshot(
    rows: DataFrame, output_dir: str, name: str, source_df: DataFrame
) -> DataFrame:
    """Like ``publish``, but overwrite only the snapshot partitions in ``source_df``. Return all stored snapshots.

    ``rows`` must derive from ``source_df``; a source snapshot with no remaining rows is truncated. Rows are not
    repartitioned by date before writing, because that would send a whole snapshot through one task.
    """
    spark = rows.sparkSession
    path = f"{output_dir}/{name}"
    observation = Observation()
    existing_dates = {
        folder.rpartition("=")[2]
        for folder in glob_paths(spark, f"{path}/snapshot_date=*")
    }
    dates_agg = F.collect_set(
        F.coalesce(F.col("snapshot_date").cast("string"), F.lit(NULL_PARTITION))
    ).alias("dates")
    writer = (
        rows.observe(observation, dates_agg)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("snapshot_date").parquet(path)
    if unwritten_dates := existing_dates and existing_dates - set(
        observation.get["dates"]
    ):
        empty_df = spark.createDataFrame([], rows.drop("snapshot_date").schema).limit(0)
        for snapshot_date in unwritten_dates & set(source_df.agg(dates_agg).first()[0]):
            empty_df.write.mode("overwrite").parquet(
                f"{path}/snapshot_date={snapshot_date}"
            )
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*(f"`{c}`" for c in rows.columns))
    )


@dataclass(frozen=True)
class DropTable:
    """A table with a ``folder`` column and one partition directory per drop.

    A drop comes from one sheet, so it has at most 1,048,575 rows and is stored as a single file. Each task commits
    its own files atomically; Spark's writer would move the directories of all drops in a single process.

    A drop with no rows gets an empty file or a placeholder row in which ``filled_column`` is null. ``read`` filters
    out the placeholders.
    """

    spark: SparkSession
    path: str
    fields: str
    filled_column: str

    def read(self) -> DataFrame:
        stored_df = self.spark.read.schema(
            f"folder string, {self.fields}, drop string"
        ).parquet(self.path)
        return stored_df.drop("drop").filter(F.col(self.filled_column).isNotNull())

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        stored_df = self.read() if path_exists(self.spark, self.path) else rows.limit(0)
        stale_df = (
            stored_df.select("folder")
            .distinct()
            .join(rows.select("folder").distinct(), "folder", "left_anti")
        )
        self.replace_drops(rows, materialize(stale_df))

    def replace_drops(self, rows: DataFrame, cleared_drops_df: DataFrame) -> None:
        """Overwrite the drops in ``rows``, clear those in ``cleared_drops_df``, and leave other drops unchanged."""
        with_placeholders_df = rows.unionByName(
            cleared_drops_df.select("folder"), allowMissingColumns=True
        )
        keyed_df = with_placeholders_df.withColumn(
            "drop",
            F.coalesce(output_folder_name(F.col("folder")), F.lit(NULL_PARTITION)),
        )
        partitioned_df = keyed_df.repartition(
            get_cpu_bound_partition_count(self.spark), "drop"
        ).sortWithinPartitions("drop", self.filled_column)
        write_partition = partial(
            _write_drops, qualify_path(self.spark, self.path), self.filled_column
        )
        skipped_df = materialize(
            partitioned_df.mapInArrow(write_partition, "drop string")
        )
        if not skipped_df.isEmpty():
            fallback_df = partitioned_df.join(
                skipped_df, "drop", "left_semi"
            ).sortWithinPartitions("drop", self.filled_column)
            fallback_df.write.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite", "drop"
            )
        if not path_exists(self.spark, f"{self.path}/_SUCCESS"):
            create_text(self.spark, f"{self.path}/_SUCCESS", "")


def _write_drops(
    root: str, non_null_column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per drop. Skip and yield the drops that already have data files under other names."""

    def split_by_drop() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            data = batch.drop_columns("drop")
            drops = batch["drop"]
            starts, sizes = arrays.find_runs(
                drops.dictionary_encode().indices.to_numpy()
            )
            yield from zip(
                drops.take(starts).to_pylist(),
                map(data.slice, starts.tolist(), sizes.tolist()),
            )

    file_system, path = resolve_location(root)
    for drop, drop_slices in groupby(split_by_drop(), itemgetter(0)):
        folder = f"{path}/drop={drop}"
        file_names = (entry.base_name for entry in list_folder(folder, file_system))
        if any(name != DROP_FILE_NAME and name[0] not in "._" for name in file_names):
            yield pa.record_batch({"drop": [drop]})
            continue
        chunks = map(
            pa.Table.from_batches,
            arrays.batch_by_size(map(itemgetter(1), drop_slices), SMALL_DROP_ROWS),
        )
        first_chunk = next(chunks)
        with (
            written_file(f"{folder}/{DROP_FILE_NAME}", file_system) as sink,
            pq.ParquetWriter(
                sink,
                first_chunk.schema,
                **(
                    _SMALL_FILE_WRITE_OPTIONS
                    if len(first_chunk) < SMALL_DROP_ROWS
                    else {}
                ),
            ) as writer,
        ):
            for chunk in chain([first_chunk], chunks):
                writer.write(
                    chunk.filter(chunk[non_null_column].is_valid())
                    if chunk[non_null_column].null_count
                    else chunk
                )
