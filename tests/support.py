"""Helpers for building small test inputs and comparing results."""

import io
import itertools
import json
import math
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from patchgauge.queries.sql import load_duckdb_sql
from patchgauge.schema import SHEET_COLUMNS, SHEET_HEADERS, TABLE_SCHEMAS

FIRST_SUNDAY = date(2025, 2, 2)
BASE_TIMESTAMP = datetime(2025, 2, 2, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = itertools.count(1)


def week_date(week_offset):
    return FIRST_SUNDAY + timedelta(weeks=week_offset)


def make_patch_list(*patches):
    """Build a patch list cell in the scanner's standard format from (kb_id, state) pairs."""
    entries = (
        f"{{'Title': 'Fix {kb_id}', 'KBId': '{kb_id}', 'Classification': 'Security', 'Severity': 'Low', "
        f"'State': '{state}', 'InstalledTime': datetime.datetime(2025, 2, 1, 22, 0, tzinfo=tzlocal())}}"
        for kb_id, state in patches
    )
    return f"[{', '.join(entries)}]"


def make_server_row(**cells):
    """Build an inventory row for a healthy server, overriding the defaults with `cells`."""
    return {
        "row_id": next(_ids),
        "snapshot_date": FIRST_SUNDAY,
        "loaded_at": BASE_TIMESTAMP,
        "account_id": "A",
        "account_name": "alpha",
        "cloud_region": "north-1",
        "resource_id": "i-1",
        "patch_group": "sat_22:00",
        "ec2_state": "running",
        "ssm_ping_status": "Online",
        "total_noncompliant_count": "0",
        "installed_pending_reboot": "[]",
        "failed_patch": "[]",
        "missing_patch": "[]",
        "platform_details": "Linux/UNIX",
        "uptime": "10 days",
        **cells,
    }


def report(
    account_id, percentage, snapshot_date=FIRST_SUNDAY, reported_at=BASE_TIMESTAMP
):
    return {
        "label_id": next(_ids),
        "account_id": account_id,
        "snapshot_date": snapshot_date,
        "compliance_percentage": percentage,
        "reported_at": reported_at,
    }


def make_upload_row(file_uri, content, modified_at=BASE_TIMESTAMP):
    return {
        "file_uri": file_uri,
        "modified_at": modified_at,
        "size_bytes": len(content),
        "file_bytes": content,
    }


def csv_file(text):
    file_id = next(_ids)
    return {
        "file_id": file_id,
        "file_uri": f"s3://b/{file_id}.csv",
        "modified_at": BASE_TIMESTAMP,
        "csv_text": text,
    }


def record(key, bucket="b", sequencer="01"):
    return {
        "eventName": "Put",
        "s3": {
            "bucket": {"name": bucket},
            "object": {"key": key, "sequencer": sequencer},
        },
    }


def make_message_row(*records, sent_at=BASE_TIMESTAMP, **overrides):
    return {
        "message_id": next(_ids),
        "sent_at": sent_at,
        "payload": json.dumps({"Records": records}),
        **overrides,
    }


def make_workbook_from_xml(sheet_data, shared_strings=""):
    """Build a workbook whose first sheet has the given XML rows. A decoy sheet is stored first but ordered second."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships_xml(*relationships):
        elements = (
            f'<Relationship Id="r{i}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(relationships)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return (
            f'<Relationships xmlns="{package_ns}">{"".join(elements)}</Relationships>'
        )

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "sheets/a.xml"),
            ("worksheet", "/xl/sheets/b.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets><sheet name="Servers" sheetId="2" r:id="r1"/>'
        '<sheet name="Decoy" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/sheets/a.xml": f"<worksheet {main_xmlns}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/sheets/b.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_inventory_workbook(servers, columns=SHEET_COLUMNS):
    """Build an inventory workbook with one row of inline strings per server."""

    def build_cell_xml(text):
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    sheet_rows = [
        [SHEET_HEADERS.get(name, name) for name in columns],
        *([server.get(name) for name in columns] for server in servers),
    ]
    return make_workbook_from_xml(
        "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in sheet_rows)
    )


def make_arrow_table(name, records):
    fields = (field.split() for field in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(records),
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields}),
    )


def make_table_df(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def add_to_table(data_dir, name, records):
    """Append the rows to a table as one Parquet file, atomically so a running stream never sees a partial file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, records), table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"{next(_ids)}.parquet")


def read_parquet_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_file_tree(root, files):
    for name, content in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def run_duckdb_query(data_dir, name):
    """Run one of the library's DuckDB queries and return the result as an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in TABLE_SCHEMAS:
            connection.register(path.stem, pq.read_table(path))
    return connection.sql(load_duckdb_sql(name)).to_arrow_table()


def rows(result, *columns):
    """Convert a DataFrame, Arrow table or list to a list of dicts, or to sorted tuples if columns are given."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    records = result.to_pylist() if isinstance(result, pa.Table) else list(result)
    return (
        sorted((tuple(r[name] for name in columns) for r in records), key=repr)
        if columns
        else records
    )


def assert_same_rows(actual, expected):
    """Assert that both results have the same rows, ignoring order and floating-point rounding."""

    def sort_rows(result):
        return sorted(
            rows(result),
            key=lambda r: repr(
                [v for _, v in sorted(r.items()) if not isinstance(v, float)]
            ),
        )

    def values_match(a, b):
        are_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if are_floats else a == b

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
