"""Path and small-file utilities backed by Spark's configured Hadoop file systems."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, which is the same on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub(
        r"\Afile:/+", "file:///", file_system.makeQualified(hadoop_path).toString()
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a glob pattern, or an empty list if there are none."""
    file_system, glob = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
