"""Keyed tables for streaming jobs: each batch reads and writes only the partitions that it has rows for.

A table is partitioned by snapshot date if that is part of its key, and otherwise by a hash of the key. Each batch
appends a *layer* (a directory of delta files) to the partitions that it touches, and compacts those that exceed the
layer limit. It commits by writing the manifest ``batch=N/_SUCCESS``, which lists the layers of all partitions. As a
result, an interrupted batch leaves the previous version intact, a replayed batch overwrites its earlier attempt, and
readers open a bounded number of layers however long the stream has run.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchgauge.session import create_local_dataframe, get_cpu_bound_partition_count
from patchgauge.storage.batches import finished_batches
from patchgauge.storage.paths import create_text, glob_paths, path_exists, read_text


class _TableManifest(NamedTuple):
    buckets: int
    layers: dict[str, list[str]]


class KeyedTable:
    """A table that accumulates the rows of all batches. ``combine`` may reduce a partition's rows during compaction.

    The first batch fixes the number of hash buckets at the session's CPU-bound partition count.
    """

    MAX_LAYERS = 4

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._combine = combine
        self._written_last = -1

    def next_batch(self) -> int:
        return self._last_batch() + 1

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version, or the last one before batch ``before``, pruned to the partitions of ``near``."""
        manifest = self._contents(before)
        parts = (
            manifest.layers.keys()
            if near is None or not manifest.layers
            else self._parts(near, manifest)
        )
        return self._current([manifest.layers.get(part, []) for part in parts])

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append ``rows`` as the given batch and return the stored copy."""
        return self._commit(rows, batch_id, self._contents(before=batch_id))

    def replace(self, rows: DataFrame, near: DataFrame | None = None) -> DataFrame:
        """Overwrite the partitions of ``near`` (default: all) with ``rows`` in a new batch; return the stored copy."""
        manifest = self._contents()
        replaced_parts = (
            manifest.layers.keys() if near is None else self._parts(near, manifest)
        )
        retained_layers = {
            part: layers
            for part, layers in manifest.layers.items()
            if part not in replaced_parts
        }
        return self._commit(
            rows, self.next_batch(), manifest._replace(layers=retained_layers)
        )

    def _commit(
        self, rows: DataFrame, batch_id: int, manifest: _TableManifest
    ) -> DataFrame:
        self._write(
            rows.withColumn("layer", F.lit("new")),
            f"batch={batch_id}",
            manifest,
            "layer",
        )
        new_layers = self._written(f"batch={batch_id}/layer=new")
        layers = manifest.layers | {
            part: [*manifest.layers.get(part, []), layer]
            for part, layer in new_layers.items()
        }
        if to_compact := [
            layers.pop(part)
            for part in new_layers
            if len(layers[part]) > self.MAX_LAYERS
        ]:
            self._write(
                self._combine(self._current(to_compact)),
                f"batch={batch_id}/layer=merged",
                manifest,
            )
            layers |= {
                part: [layer]
                for part, layer in self._written(
                    f"batch={batch_id}/layer=merged"
                ).items()
            }
        create_text(
            self.spark,
            self._mark(batch_id),
            json.dumps(manifest._replace(layers=layers)._asdict()),
        )
        self._written_last = batch_id
        return self._scan(new_layers.values()).drop("batch")

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        manifest: _TableManifest,
        *partition_cols: str,
    ) -> None:
        """Write ``rows`` to ``folder``, rebalanced so that small partitions get one file and large ones are split."""
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        writer = (
            self._with_part(rows, manifest)
            .hint("rebalance", "part")
            .write.mode("overwrite")
            .options(**options)
        )
        writer.partitionBy(*partition_cols, "part").parquet(f"{self.path}/{folder}")

    def _written(self, folder: str) -> dict[str, str]:
        parts = (
            path.rpartition("=")[2]
            for path in glob_paths(self.spark, f"{self.path}/{folder}/part=*")
        )
        return {part: f"{folder}/part={part}" for part in parts}

    def _with_part(self, rows: DataFrame, manifest: _TableManifest) -> DataFrame:
        part = (
            F.col("snapshot_date")
            if "snapshot_date" in self.key
            else F.pmod(F.hash(*self.key), manifest.buckets)
        )
        return rows.withColumn("part", F.coalesce(part.cast("string"), F.lit("none")))

    def _parts(self, rows: DataFrame, manifest: _TableManifest) -> set[str]:
        """Collect the partition values of ``rows``. The result is small: at most one value per day or bucket."""
        return {
            part
            for (part,) in self._with_part(rows, manifest)
            .select("part")
            .distinct()
            .collect()
        }

    def _current(self, partitions: Collection[list[str]]) -> DataFrame:
        return self._scan(layer for layers in partitions for layer in layers).drop(
            "batch"
        )

    def _scan(self, layers: Iterable[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        layer_paths = [f"{self.path}/{layer}" for layer in layers]
        if not layer_paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, layer string, part string").option(
            "basePath", self.path
        )
        return reader.parquet(*layer_paths).drop("layer", "part")

    def _contents(self, before: int | None = None) -> _TableManifest:
        if (batch_id := self._last_batch(before)) < 0:
            return _TableManifest(get_cpu_bound_partition_count(self.spark), {})
        return _TableManifest(**json.loads(read_text(self.spark, self._mark(batch_id))))

    def _last_batch(self, before: int | None = None) -> int:
        """Return the last committed batch ID, or -1. Tries the expected ID first to avoid listing all batches."""
        expected_id = self._written_last if before is None else before - 1
        if self._is_finished(expected_id) and (
            before is not None or not self._is_finished(expected_id + 1)
        ):
            return expected_id
        return max(
            (
                b
                for b in finished_batches(self.spark, self.path)
                if before is None or b < before
            ),
            default=-1,
        )

    def _is_finished(self, batch_id: int) -> bool:
        return batch_id >= 0 and path_exists(self.spark, self._mark(batch_id))

    def _mark(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}/_SUCCESS"


class UpsertTable(KeyedTable):
    """A keyed table that returns only the rows from each key's latest batch. A key may have multiple rows."""

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Replace the stored rows of every key in ``rows``, and return a stored copy of ``rows``."""
        return self.add(rows, batch_id)

    def _current(self, partitions: Collection[list[str]]) -> DataFrame:
        if all(len(layers) < 2 for layers in partitions):
            return super()._current(partitions)
        rows = self._scan(layer for layers in partitions for layer in layers)
        recency_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        )
        return (
            rows.withColumn("age", recency_rank).filter("age = 1").drop("age", "batch")
        )


class DropAccountTable(UpsertTable):
    """A table of rows per folder and account, in which a batch replaces whole folders, possibly with no rows.

    Every replaced folder gets a tombstone row with a null account ID, which supersedes the earlier rows and is
    filtered out on read.
    """

    def __init__(self, spark: SparkSession, path: str, fields: str):
        super().__init__(
            spark, path, f"folder string, account_id string, {fields}", ["folder"]
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        return super().read(before, near).filter("account_id IS NOT NULL")

    def replace_drops(
        self, rows: DataFrame, drops_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Replace all stored rows for the folders in ``drops_df`` with ``rows``, and return the stored copy."""
        with_tombstones_df = rows.unionByName(
            drops_df.select("folder"), allowMissingColumns=True
        )
        return self.upsert(with_tombstones_df, batch_id).filter(
            "account_id IS NOT NULL"
        )
