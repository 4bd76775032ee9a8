"""Batch and streaming readers for the five input tables, each stored as ``<name>.parquet`` in a data directory."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from patchgauge.schema import TABLE_SCHEMAS
from patchgauge.storage.scratch import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory with an inferred schema, since an explicit one would fill missing columns with nulls."""
    return spark.read.parquet(f"{data_dir}/server_inventory.parquet")


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that accepts old files.

    By default, Spark skips files more than a week older than the newest file it has seen.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once, oldest first."""
    # Use a glob so that the path can be either a directory or a single file.
    return create_file_stream_reader(
        spark, TABLE_SCHEMAS[name], files_per_batch
    ).parquet(f"{data_dir}/{{{name}.parquet}}")


def replay_table(
    spark: SparkSession, data_dir: str, name: str, min_batches: int
) -> DataFrame:
    """Replay a stored table as a stream of at least ``min_batches`` micro-batches.

    File streams consume whole files, so a table with too few files is first repartitioned into scratch space.
    """
    table_df = read_table(spark, data_dir, name)
    file_count = len(table_df.inputFiles())
    if file_count < min_batches:
        data_dir = new_scratch_path(spark, "replay")
        file_count = min_batches * spark.sparkContext.defaultParallelism
        table_df.repartition(file_count, table_df.columns[0]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return stream_table(
        spark, data_dir, name, files_per_batch=file_count // min_batches
    )


def split_by_time(df: DataFrame, time_column: str, num_periods: int) -> list[DataFrame]:
    """Split ``df`` into equal-length periods of a non-null time column, for processing in chronological order."""
    epoch_micros = F.unix_micros(F.col(time_column).cast("timestamp"))
    min_micros, max_micros = df.agg(F.min(epoch_micros), F.max(epoch_micros)).first()
    if min_micros is None:
        return [df]
    boundary_micros = [
        min_micros + (max_micros + 1 - min_micros) * period // num_periods
        for period in range(num_periods + 1)
    ]
    event_time = F.col(time_column)
    boundaries = [F.timestamp_micros(F.lit(micros)) for micros in boundary_micros]
    return [
        df.filter((event_time >= start) & (event_time < end))
        for start, end in pairwise(boundaries)
    ]
