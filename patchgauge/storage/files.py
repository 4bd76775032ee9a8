"""Direct file I/O from Spark tasks through PyArrow file systems. Locations use Spark's URI format."""

import errno
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem

# Buffer output because Parquet issues a separate write for every page and header.
_BUFFER_BYTES = 1 << 16


def list_folder(location: str, filesystem: FileSystem | None = None) -> list[FileInfo]:
    """List a folder's direct children by name, including hidden ones. Return an empty list if it does not exist."""
    filesystem, path = resolve_location(location, filesystem)
    try:
        return sorted(
            filesystem.get_file_info(FileSelector(path)),
            key=lambda entry: entry.base_name,
        )
    except OSError as error:
        if error.errno in (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG):
            return []
        raise


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = resolve_location(location)
    return filesystem.open_input_file(path)


def read_file(location: str) -> bytes:
    with open_file(location) as source:
        return source.readall()


@contextmanager
def written_file(
    location: str, filesystem: FileSystem | None = None
) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is moved to ``location`` on success.

    This prevents failed or retried tasks from leaving a partial file at ``location``.
    """
    filesystem, path = resolve_location(location, filesystem)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as target:
        yield target
    filesystem.move(temp_path, path)


def resolve_location(
    location: str, filesystem: FileSystem | None = None
) -> tuple[FileSystem, str]:
    """Resolve ``location`` to a file system and a path within it.

    Pass ``filesystem`` to reuse one across calls; ``location`` must then already be a path within it.
    Spark URIs are not percent-encoded and use the ``s3a`` scheme, while PyArrow expects encoded URIs and ``s3``.
    """
    if filesystem is not None:
        return filesystem, location
    return FileSystem.from_uri(
        location
        if os.path.isabs(location)
        else quote(re.sub("^s3a:", "s3:", location), ":/@")
    )
