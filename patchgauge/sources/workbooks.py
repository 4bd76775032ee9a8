"""Decode inventory workbooks in parallel into rows of strings."""

import math
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patchgauge.functions.uris import is_workbook
from patchgauge.schema import (
    REQUIRED_COLUMNS,
    SHEET_COLUMNS,
    SHEET_FIELDS,
    SHEET_HEADERS,
)
from patchgauge.session import core_count, get_cpu_bound_partition_count
from patchgauge.sources.xlsx import UnreadableWorkbookError, stream_first_sheet
from patchgauge.storage.files import read_file

# Strings that spreadsheets and data tools use for missing values.
NA_VALUES = frozenset(
    ["NA", "N/A", "n/a", "#N/A", "#NA", "#N/A N/A", "<NA>", "NULL", "null", "None"]
    + ["NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
)

SHEET_ROWS_SCHEMA = (
    f"file_uri string, sheet_row int, {SHEET_FIELDS}, other_cells map<string,string>"
)
WORKBOOK_STATUS_SCHEMA = (
    "file_uri string, status string, missing_headers array<string>, error string"
)

_DECODED_SCHEMA = pa.schema(
    {
        "file_uri": pa.string(),
        "status": pa.string(),
        "missing_headers": pa.list_(pa.string()),
        "error": pa.string(),
        "sheet_row": pa.int32(),
        **dict.fromkeys(SHEET_COLUMNS, pa.string()),
        "other_cells": pa.map_(pa.string(), pa.string()),
    }
)
_BATCH_ROWS = 2048
_HELD_ROWS = 20_000
# Compressed size; this much data takes about a minute to decode.
_BYTES_PER_TASK = 1 << 25


def decode_workbooks(
    files_df: DataFrame, missing_texts: Collection[str] = NA_VALUES
) -> DataFrame:
    """Decode every ``.xlsx`` file once. Split the result with ``sheet_rows`` and ``get_workbook_statuses``.

    A zipped sheet is not splittable, but the format limits its size, so the unit of work is one file. The partition
    count scales with total file size. Files from a listing are opened only in the decoding task, while files from a
    table are shuffled with their bytes.
    """
    workbooks_df = files_df.where(is_workbook(F.col("file_uri")))
    file_count, total_bytes = (
        workbooks_df.agg(F.count("*"), F.sum(F.col("size_bytes").cast("double")))
        .fillna(0)
        .first()
    )
    cores = core_count(files_df.sparkSession)
    # Round up to a multiple of the core count so that no cores are idle during the last wave of tasks.
    num_partitions = max(
        get_cpu_bound_partition_count(files_df.sparkSession),
        min(file_count, cores * math.ceil(total_bytes / _BYTES_PER_TASK / cores)),
    )
    sources_df = workbooks_df.select(
        "file_uri", "location" if "location" in files_df.columns else "file_bytes"
    )
    repartitioned_df = sources_df.repartition(num_partitions, "file_uri")
    na_values = frozenset(missing_texts)
    return repartitioned_df.mapInArrow(
        lambda batches: _decode_files(batches, na_values),
        from_arrow_schema(_DECODED_SCHEMA),
    )


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the data rows of valid workbooks. ``other_cells`` holds any extra columns, keyed by header."""
    return decoded_df.where("sheet_row IS NOT NULL").drop(
        "status", "missing_headers", "error"
    )


def get_workbook_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return one row per workbook, with status ``ok``, ``unreadable`` or ``missing_columns``."""
    return decoded_df.where("status IS NOT NULL").select(
        "file_uri", "status", "missing_headers", "error"
    )


def _decode_files(
    batches: Iterator[pa.RecordBatch], missing_texts: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    records = []
    for batch in batches:
        for file_uri, source in zip(
            batch["file_uri"].to_pylist(), batch[1], strict=True
        ):
            for record in _iter_workbook_records(source.as_py(), missing_texts):
                records.append((file_uri, *record))
                if len(records) == _BATCH_ROWS:
                    yield _to_record_batch(records)
                    records = []
    if records:
        yield _to_record_batch(records)


def _to_record_batch(records: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*records, strict=True)), schema=_DECODED_SCHEMA)


def _make_status_record(
    status: str, missing_headers: list[str] | None = None, error: str | None = None
) -> tuple:
    return status, missing_headers, error, None, *(None for _ in SHEET_COLUMNS), None


def _read_validated_sheet(
    content: bytes,
) -> tuple[dict[int, str], Iterable[tuple[int, dict[int, str]]]]:
    """Check that the whole sheet is readable and return its header and rows.

    Large sheets are read twice instead of being buffered in memory.
    """
    buffered_rows = {}
    for row_number, cells in stream_first_sheet(content)[1]:
        if len(buffered_rows) <= _HELD_ROWS or row_number == 1:
            buffered_rows[row_number] = cells
    return buffered_rows.get(1, {}), (
        buffered_rows.items()
        if len(buffered_rows) <= _HELD_ROWS
        else stream_first_sheet(content)[1]
    )


def _iter_workbook_records(
    source: bytes | str, missing_texts: frozenset[str]
) -> Iterator[tuple]:
    """Yield a workbook's status record and, if it is valid, each data row with a value in any required column.

    ``source`` is the workbook's bytes or location. All records have the ``_DECODED_SCHEMA`` fields after ``file_uri``.
    """
    try:
        headers, rows = _read_validated_sheet(
            read_file(source) if isinstance(source, str) else source
        )
    except (UnreadableWorkbookError, FileNotFoundError) as error:
        yield _make_status_record("unreadable", error=str(error))
        return

    header_positions = {}
    for position, header in sorted(headers.items()):
        header_positions.setdefault(header, position)
    column_positions = {
        name: header_positions.pop(header, None)
        for name, header in SHEET_HEADERS.items()
    }
    missing_headers = sorted(
        SHEET_HEADERS[name]
        for name in REQUIRED_COLUMNS
        if column_positions[name] is None
    )
    yield _make_status_record(
        "missing_columns" if missing_headers else "ok", missing_headers
    )
    if missing_headers:
        return

    required_positions = {column_positions[name] for name in REQUIRED_COLUMNS}
    output_positions = [column_positions[name] for name in SHEET_COLUMNS]
    for row_number, cells in rows:
        if not missing_texts.isdisjoint(cells.values()):
            cells = {
                position: text
                for position, text in cells.items()
                if text not in missing_texts
            }
        if row_number > 1 and not required_positions.isdisjoint(cells):
            other_cells = [
                (header, cells.get(position))
                for header, position in header_positions.items()
            ]
            yield None, None, None, row_number, *map(
                cells.get, output_positions
            ), other_cells
