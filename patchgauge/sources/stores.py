"""File stores for looking up the files referenced by storage notifications.

A store is a function that takes a DataFrame of ``input_path`` values from notifications. It returns the currently
stored files, covering at least those folders, as rows of the ``drop_files`` table or of a folder listing.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge.sources.folders import read_folders
from patchgauge.sources.notifications import NOTIFICATION_URI_SCHEME
from patchgauge.sources.tables import read_table

FileStore = Callable[[DataFrame], DataFrame]

# File systems resolve an empty, "." or ".." path segment to another folder, whose files would be listed twice.
# No file system accepts a NUL character.
_INVALID_FOLDER_PATTERN = r"(^|/)\.{0,2}/|\x00"


def create_table_store(spark: SparkSession, data_dir: str) -> FileStore:
    """Create a store backed by the ``drop_files`` table in ``data_dir``."""
    return lambda input_paths_df: read_table(spark, data_dir, "drop_files")


def create_bucket_store(spark: SparkSession, root: str) -> FileStore:
    """Create a file-system-backed store that maps ``s3://bucket/key`` to ``root`` followed by ``bucket/key``.

    ``root`` is ``s3a://`` for the object store itself, or the URI of a mirror, such as ``file:///mnt/buckets/``.
    """
    if not re.fullmatch(r"\w+://(.*/)?", root):
        raise ValueError(
            f"the store's root must be a URI that ends in a slash, not {root}"
        )

    def list_files(input_paths_df: DataFrame) -> DataFrame:
        relative_path = F.substr("input_path", F.lit(len(NOTIFICATION_URI_SCHEME) + 1))
        folders_df = input_paths_df.filter(
            ~relative_path.rlike(_INVALID_FOLDER_PATTERN)
        ).select(F.concat(F.lit(root), relative_path))
        notification_uri = F.concat(
            F.lit(NOTIFICATION_URI_SCHEME), F.substr("location", F.lit(len(root) + 1))
        )
        return read_folders(folders_df.toDF("location").distinct()).withColumn(
            "file_uri", notification_uri
        )

    return list_files
