"""Parquet tables written in numbered batches, so that failures and replays cannot corrupt them.

Each batch is written to its own ``batch=N`` folder and is committed once Spark writes the ``_SUCCESS`` marker.
Earlier batches are never modified or deleted; expiring superseded ones is left to the storage retention policy.
Each table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge.session import create_local_dataframe
from patchgauge.storage.paths import glob_paths, path_exists


def finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Return the IDs of the committed batches under ``path`` in ascending order."""
    success_markers = glob_paths(spark, f"{path}/batch=*/_SUCCESS")
    return sorted(
        int(marker.split("/")[-2].removeprefix("batch=")) for marker in success_markers
    )


def next_batch(spark: SparkSession, path: str) -> int:
    return max(finished_batches(spark, path), default=-1) + 1


def allocate_batch_folder(spark: SparkSession, path: str) -> str:
    """Return the next unused batch folder for tasks to write to directly, skipping any left by failed writes."""
    folders = (
        f"{path}/batch={batch_id}" for batch_id in count(next_batch(spark, path))
    )
    return next(folder for folder in folders if not path_exists(spark, folder))


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write a batch, overwriting any previous attempt with the same ID, and return its folder."""
    folder = f"{path}/batch={batch_id}"
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.mode("overwrite").options(**options).parquet(folder)
    return folder


class AppendTable:
    """An append-only table that is the union of its committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[int]:
        return finished_batches(self.spark, self.path)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the given batch and return it as read back from storage."""
        write_batch(df, self.path, batch_id)
        return self.scan([batch_id]).drop("batch")

    def read(self) -> DataFrame:
        return self.scan(self.batches()).drop("batch")

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        )


class VersionedTable:
    """A table that stores a full copy per batch. Suited to merges that update most keys, such as snapshot loads."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._versions = AppendTable(spark, path, schema)

    def read(self) -> DataFrame:
        return self._versions.scan(self._versions.batches()[-1:]).drop("batch")

    def merge(
        self, changes_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write a new version by applying ``resolve`` to the union of the current rows and ``changes_df``.

        The ``is_change`` column passed to ``resolve`` is true for incoming rows.
        """
        current_df = self.read().withColumn("is_change", F.lit(False))
        candidates_df = current_df.unionByName(
            changes_df.withColumn("is_change", F.lit(True))
        )
        version = next_batch(self._versions.spark, self._versions.path)
        write_batch(
            resolve(candidates_df).drop("is_change"), self._versions.path, version
        )
