"""Parse training CSV files into typed records, each with a validation status.

Spark's CSV reader applies one column order to all files and reports neither record numbers nor error reasons for
malformed records. Here every file has its own header, so the text is parsed with regular expressions in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchgauge.functions.text import parse_decimal, is_blank
from patchgauge.schema import (
    FEATURE_HEADERS,
    FEATURE_MAP_COLUMN,
    FEATURES,
    LABEL_COLUMN,
    LABEL_HEADER,
    SHEET_HEADERS,
)
from patchgauge.session import get_cpu_bound_partition_count

_TEXT_COLUMNS = ("account_id", "account_name")
_TEXT_HEADERS = tuple(SHEET_HEADERS[name] for name in _TEXT_COLUMNS)
# Models store feature indices as 16-bit integers.
MAX_FEATURES = 32_767

# A quote is special only at the start of a field. Quoted fields may contain commas, line breaks and doubled quotes.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_BYTE_ORDER_MARK = r"\x{FEFF}"
_FIRST_RECORD_PATTERN = rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+{_RECORD_PATTERN}"
_TERMINATED_RECORD_PATTERN = rf"(?:\A{_BYTE_ORDER_MARK})?+{_RECORD_PATTERN}(?:\r?\n|\z)"
# Matches an empty cell or a number with too few digits to overflow to infinity.
_PLAIN_NUMBER_PATTERN = r"(?:-?[0-9]{1,18}+(?:\.[0-9]*+)?+)?+"


def scan_records(files_df: DataFrame) -> DataFrame:
    """Return one row per data record: file_id, record_no, status, the typed values and ``columns``.

    The status is the first match among ``no_label_column``, ``field_count``, ``bad_number``, ``no_label``
    and ``ok``. Values are populated only for the last two. ``columns`` is the number of fields in the file's header.
    """
    column_exprs = {
        name: f"nullif(cells[{i}], '')" for i, name in enumerate(_TEXT_COLUMNS)
    }
    column_exprs |= {
        name: f"numbers[{i}]" for i, name in enumerate((*FEATURES, LABEL_COLUMN))
    }
    return _select_typed_columns(
        _parse_and_validate_records(files_df, FEATURE_HEADERS), column_exprs
    )


def scan_named_features(
    files_df: DataFrame, feature_headers: Sequence[str]
) -> DataFrame:
    """Like ``scan_records``, but return the label and a ``FEATURE_MAP_COLUMN`` map from feature header to value."""
    validated_df = _parse_and_validate_records(files_df, feature_headers).withColumn(
        "names", F.lit(list(feature_headers))
    )
    feature_map_expr = "map_from_arrays(names, slice(numbers, 1, size(names)))"
    return _select_typed_columns(
        validated_df,
        {FEATURE_MAP_COLUMN: feature_map_expr, LABEL_COLUMN: "element_at(numbers, -1)"},
    )


def get_feature_headers(files_df: DataFrame) -> list[str]:
    """Return the distinct headers of files with a label column, ordered by leftmost position.

    The label, account ID and account name headers are excluded.
    """
    headers_df = files_df.select(_parse_header().alias("header")).filter(
        F.array_contains("header", LABEL_HEADER)
    )
    positions_df = (
        headers_df.select(F.posexplode("header").alias("place", "name"))
        .groupBy("name")
        .agg(F.min("place"))
    )
    feature_rows = positions_df.filter(
        ~F.col("name").isin(*_TEXT_HEADERS, LABEL_HEADER)
    ).take(MAX_FEATURES + 1)
    if not 0 < len(feature_rows) <= MAX_FEATURES:
        raise ValueError(
            f"the training files must have from 1 to {MAX_FEATURES} feature columns"
        )
    return [
        name for _, name in sorted((position, name) for name, position in feature_rows)
    ]


def _select_typed_columns(
    validated_df: DataFrame, column_exprs: dict[str, str]
) -> DataFrame:
    typed_exprs = (
        f"if(status IN ('ok', 'no_label'), {expr}, NULL) AS {name}"
        for name, expr in column_exprs.items()
    )
    return validated_df.selectExpr(
        "file_id", "record_no", "status", *typed_exprs, "columns"
    )


def _parse_and_validate_records(
    files_df: DataFrame, feature_headers: Sequence[str]
) -> DataFrame:
    """Return each record's status, raw ``cells`` (ID, name, features, label) and parsed ``numbers``."""
    records_df = _split_records(
        files_df, [*_TEXT_HEADERS, *feature_headers, LABEL_HEADER]
    ).withColumn("fields", _split_fields(F.col("record")))
    cells_df = records_df.selectExpr(
        "file_id",
        "record_no",
        "columns",
        "element_at(places, -1) > 0 AS has_label_column",
        "size(fields) AS field_count",
        "transform(places, place -> get(fields, place - 1)) AS cells",
    )
    numbers = _parse_numbers(
        F.slice("cells", len(_TEXT_COLUMNS) + 1, len(feature_headers) + 1),
        len(feature_headers) + 1,
    )
    # The explode emits one row per record. It blocks predicate pushdown of filters on the status, which would
    # duplicate all the parsing above.
    return cells_df.withColumn("numbers", numbers).selectExpr(
        "*",
        """explode(array(CASE
            WHEN NOT has_label_column THEN 'no_label_column'
            WHEN field_count != columns THEN 'field_count'
            WHEN array_contains(numbers, double('NaN')) THEN 'bad_number'
            WHEN element_at(numbers, -1) IS NULL THEN 'no_label'
            ELSE 'ok' END)) AS status""",
    )


def require_label_column(files_df: DataFrame) -> None:
    """Raise ``ValueError`` if no file has a label column. The scan stops at the first match."""
    if files_df.filter(F.array_contains(_parse_header(), LABEL_HEADER)).isEmpty():
        raise ValueError(f"no training file has a {LABEL_HEADER} column")


def _parse_header() -> Column:
    return _split_fields(F.regexp_extract("csv_text", _FIRST_RECORD_PATTERN, 1))


def _split_records(files_df: DataFrame, headers: list[str]) -> DataFrame:
    """Return each record's text with the 1-based positions of ``headers`` in its file (0 if missing).

    Only record boundary detection is sequential within a file. The records are then repartitioned across tasks.
    """
    lines = F.array_remove(
        F.regexp_extract_all("csv_text", F.lit(_TERMINATED_RECORD_PATTERN)), ""
    )
    lines_df = files_df.withColumns(
        {"header": _parse_header(), "lines": lines, "wanted": F.lit(headers)}
    ).selectExpr(
        "file_id",
        "size(header) AS columns",
        "transform(wanted, name -> int(array_position(header, name))) AS places",
        "lines",
    )
    records_df = lines_df.selectExpr(
        "file_id", "columns", "places", "posexplode_outer(lines) AS (record_no, record)"
    )
    return records_df.filter("record_no > 0").repartition(
        get_cpu_bound_partition_count(files_df.sparkSession), "file_id", "record_no"
    )


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_text = F.replace(
            F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        trailing_text = F.regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
        return F.when(
            field.startswith('"'), F.concat(quoted_text, trailing_text)
        ).otherwise(field)

    unquoted_fields = F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
        ),
        unquote,
    )
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _parse_numbers(cells: Column, cell_count: int) -> Column:
    """Parse an array of ``cell_count`` cells with ``_parse_number_or_nan``.

    As a fast path, a single regex match identifies records with only plain numbers and empty cells.
    """
    is_plain = F.array_join(cells, ",", "").rlike(
        rf"\A{_PLAIN_NUMBER_PATTERN}(?:,{_PLAIN_NUMBER_PATTERN}){{{cell_count - 1}}}+\z"
    )
    plain_numbers = F.transform(
        cells, lambda cell: F.when(cell != "", cell).try_cast("double")
    )
    return F.when(is_plain, plain_numbers).otherwise(
        F.transform(cells, _parse_number_or_nan)
    )


def _parse_number_or_nan(cell: Column) -> Column:
    """Parse a cell as a number, returning null if it is blank and NaN if it is invalid. No decimal parses to NaN."""
    return F.coalesce(parse_decimal(cell), F.when(~is_blank(cell), float("nan")))
