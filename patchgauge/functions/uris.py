"""Path conventions for the object store that teams upload to."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_AND_BUCKET = r"\A\w+://[^/]*+"
_RAW_PATH_SEGMENT = "(?<=/)raw(?=/)"
_INVALID_PERCENT_ESCAPE = r"%(?!\p{XDigit}{2})"
_MAX_READABLE_NAME_LENGTH = 120


def parent_folder(file_uri: Column) -> Column:
    """Return the URI up to and including its last slash. Each folder corresponds to one drop."""
    return F.regexp_extract(file_uri, r"(?s)\A.*/", 0)


def is_workbook(file_uri: Column) -> Column:
    """Check whether the URI ends in ``.xlsx`` (case-sensitive)."""
    return file_uri.endswith(".xlsx")


def url_decode_key(key: Column) -> Column:
    """URL-decode ``+`` and ``%XX`` in an object key; null if it contains an invalid percent escape."""
    return F.when(~key.rlike(_INVALID_PERCENT_ESCAPE), F.try_url_decode(key))


def processed_folder(folder: Column) -> Column:
    """Replace every ``raw`` path segment with ``processed``, leaving the bucket unchanged; null if there is none."""
    path = F.regexp_replace(folder, _SCHEME_AND_BUCKET, "")
    processed_uri = F.concat(
        F.regexp_extract(folder, _SCHEME_AND_BUCKET, 0),
        F.regexp_replace(path, _RAW_PATH_SEGMENT, "processed"),
    )
    return F.when(path.rlike(_RAW_PATH_SEGMENT), processed_uri)


def model_folder(folder: Column) -> Column:
    """Return the folder for a drop's model."""
    return F.concat(folder, F.lit("model/"))


def output_folder_name(folder: Column) -> Column:
    """Build the name of a drop's output folder, used in place of its processed path.

    The processed path (or ``folder``, if there is none) is sanitized to filesystem-safe characters. The MD5
    suffix prevents collisions between drops whose paths are identical before or after sanitizing.
    """
    sanitized_path = F.regexp_replace(
        F.coalesce(processed_folder(folder), folder), "[^A-Za-z0-9.-]+", "_"
    )
    return F.concat(
        F.right(sanitized_path, F.lit(_MAX_READABLE_NAME_LENGTH)), F.md5(folder)
    )
