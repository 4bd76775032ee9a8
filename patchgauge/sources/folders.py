"""Read directory trees as DataFrames shaped like the ``drop_files`` and ``training_files`` tables.

Directories are listed on executors because Spark's file index hides names that start with a dot or an underscore,
skips empty files and holds every path on the driver. Each listed file has a ``location`` that a task can open in
place of its bytes, so content is read only where it is needed and is never shuffled.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patchgauge.session import create_local_dataframe, get_cpu_bound_partition_count
from patchgauge.storage.files import list_folder, read_file
from patchgauge.storage.paths import path_exists, qualify_path
from patchgauge.storage.scratch import materialize

LISTED_FILES_SCHEMA = (
    "file_uri string, modified_at timestamp, size_bytes bigint, location string"
)

_ENTRY_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000


def read_folder_tree(
    spark: SparkSession, root: str, recursive: bool = True
) -> DataFrame:
    """Return one row per file under ``root``, including hidden and empty files. One job lists each tree level."""
    if not path_exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    level_dfs = [
        _entries(
            create_local_dataframe(
                spark,
                [(qualify_path(spark, root).removesuffix("/") + "/",)],
                "location string",
            )
        )
    ]
    while recursive and not (folders_df := level_dfs[-1].where("is_folder")).isEmpty():
        level_dfs.append(
            _entries(folders_df.repartition(get_cpu_bound_partition_count(spark)))
        )
    return _select_files(reduce(DataFrame.union, level_dfs))


def read_folders(folders_df: DataFrame) -> DataFrame:
    """List the files directly under each ``location``, a URI with a trailing slash. Missing folders yield no rows."""
    return _select_files(
        _entries(
            folders_df.repartition(
                get_cpu_bound_partition_count(folders_df.sparkSession), "location"
            )
        )
    )


def read_csv_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per ``.csv`` file under ``root``: file_id (URI hash), file_uri, modified_at and csv_text."""

    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array([read_file(location)])
            for batch in batches
            for location in batch.to_pylist()
        )

    files_df = read_folder_tree(spark, root).where(F.col("file_uri").endswith(".csv"))
    return files_df.repartition(
        get_cpu_bound_partition_count(spark), "file_uri"
    ).select(
        F.xxhash64("file_uri").alias("file_id"),
        "file_uri",
        "modified_at",
        read_content("location").cast("string").alias("csv_text"),
    )


def _entries(folders_df: DataFrame) -> DataFrame:
    """List the folders and materialize the result, so downstream steps see the same files during ongoing uploads."""
    return materialize(
        folders_df.select("location").mapInArrow(
            _list_entries, from_arrow_schema(_ENTRY_SCHEMA)
        )
    )


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        (
            folder + entry.base_name + ("" if entry.is_file else "/"),
            not entry.is_file,
            entry.mtime,
            entry.size,
        )
        for batch in batches
        for folder in batch["location"].to_pylist()
        for entry in list_folder(folder)
        if entry.type in (FileType.File, FileType.Directory)
    )
    return (
        pa.record_batch(list(zip(*chunk)), _ENTRY_SCHEMA)
        for chunk in batched(entries, _ENTRIES_PER_BATCH)
    )


def _select_files(entries_df: DataFrame) -> DataFrame:
    return entries_df.where("NOT is_folder").selectExpr(
        "location AS file_uri", "modified_at", "size_bytes", "location"
    )
