"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from patchgauge.session import is_single_machine
from patchgauge.storage.paths import resolve_hadoop_path

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that all machines share, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="patchgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return (
        f"{get_scratch_root(spark).rstrip('/')}/patchgauge/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back, truncating its lineage.

    Uses Parquet rather than ``checkpoint()`` so that downstream steps can prune columns and Spark can
    plan joins from the actual size instead of an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    _scoped_scratch_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created within the block."""
    token = _scoped_scratch_paths.set(created_paths := [])
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context so that multiple actions can reuse it. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
