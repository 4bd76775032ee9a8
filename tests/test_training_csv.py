"""Compare the CSV scan with Python's csv module. The malformed records are synthetic test data."""

import csv
import io
import logging
import math
import re

import pytest

from patchgauge.operators.features import account_features
from patchgauge.plans import exports, training
from patchgauge.queries import models
from patchgauge.schema import FEATURE_HEADERS, FEATURES, LABEL_COLUMN, LABEL_HEADER
from patchgauge.sources.folders import read_csv_folder
from patchgauge.sources.training_csv import scan_records
from tests.support import (
    add_to_table,
    assert_same_rows,
    csv_file,
    report,
    rows,
    make_server_row,
    read_parquet_rows,
    make_table_df,
    week_date,
)

NUMERIC_COLUMN_HEADERS = dict(
    zip((*FEATURES, LABEL_COLUMN), (*FEATURE_HEADERS, LABEL_HEADER), strict=True)
)
NULL_CELLS = dict.fromkeys(("account_id", "account_name", *NUMERIC_COLUMN_HEADERS))


def build_expected_record(header, fields):
    cells = dict(reversed(list(zip(header, fields, strict=False))))
    numeric_cells = {
        name: cells.get(header_name, "").strip()
        for name, header_name in NUMERIC_COLUMN_HEADERS.items()
    }
    if LABEL_HEADER not in header:
        return {"status": "no_label_column", **NULL_CELLS}
    if len(fields) != len(header):
        return {"status": "field_count", **NULL_CELLS}
    if not all(
        re.fullmatch("[0-9.eE+-]+", text) and math.isfinite(float(text))
        for text in numeric_cells.values()
        if text
    ):
        return {"status": "bad_number", **NULL_CELLS}
    return {
        "status": "ok" if numeric_cells[LABEL_COLUMN] else "no_label",
        "account_id": cells.get("AccountId") or None,
        "account_name": cells.get("AccountName") or None,
        **{name: float(text) if text else None for name, text in numeric_cells.items()},
    }


def parse_records_with_python(files):
    for file in files:
        csv_rows = [
            row
            for row in csv.reader(
                io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="")
            )
            if row
        ]
        for record_no, fields in enumerate(csv_rows[1:], 1):
            yield {
                "file_id": file["file_id"],
                "record_no": record_no,
                **build_expected_record(csv_rows[0], fields),
            }


@pytest.mark.parametrize("tables", ["medium_dir", "messy_dir"])
def test_scan_matches_python_csv_module(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        models.scan_feature_csv(spark, data_dir),
        parse_records_with_python(read_parquet_rows(data_dir, "training_files")),
    )


def test_scan_handles_quoting_edge_cases(spark):
    csv_texts = [
        f'\ufeff"AccountId","{LABEL_HEADER}",AccountId\r\n"a\r\nb","1",x\r\n\r\n"""",2,\n \n""\n"a"b""c,3,\n,\xa0,',
        f'{LABEL_HEADER},AccountName\n1e999,a\n1,"never closed\n2,b\n',
        f'{LABEL_HEADER},AccountName\n1,"{"a""," * 20_000}"\n',
        "\ufeff",
    ]
    files = [csv_file(text) for text in csv_texts]
    assert_same_rows(
        scan_records(make_table_df(spark, "training_files", files)).drop("columns"),
        parse_records_with_python(files),
    )


def test_training_columns_preserve_feature_order_and_fill_nulls_with_zero(
    spark, messy_dir
):
    expected = [
        {
            "file_id": row["file_id"],
            "record_no": row["record_no"],
            "label": row[LABEL_COLUMN],
            "features": [row[feature] or 0.0 for feature in FEATURES],
        }
        for row in parse_records_with_python(
            read_parquet_rows(messy_dir, "training_files")
        )
        if row["status"] == "ok"
    ]
    assert_same_rows(models.select_training_columns(spark, messy_dir), expected)


def test_requires_label_column_in_at_least_one_file(spark, tmp_path):
    add_to_table(
        tmp_path,
        "training_files",
        [csv_file(f"AccountId,Linux_Count\n{LABEL_HEADER},1\n")],
    )
    with pytest.raises(ValueError, match=LABEL_HEADER):
        models.select_training_columns(spark, str(tmp_path))
    add_to_table(tmp_path, "training_files", [csv_file(LABEL_HEADER)])
    assert models.select_training_columns(spark, str(tmp_path)).count() == 0


def test_exported_csv_round_trips_edge_case_account_ids(spark, out, caplog):
    accounts = ["007", "", " a ", "#x", 'q"\\', "a\r\nb", "a\rb", "null", "\ufeffz"]
    servers = [make_server_row(account_id=account, uptime=None) for account in accounts]
    features_df = account_features(
        make_table_df(
            spark,
            "server_inventory",
            [*servers, make_server_row(snapshot_date=week_date(1))],
        )
    )
    exports.export_training_csv(
        features_df,
        make_table_df(spark, "compliance_labels", [report("A", 1.0, week_date(1))]),
        out,
    )
    reports_df = make_table_df(
        spark, "compliance_labels", [report(account, 1e-7 / 3) for account in accounts]
    )
    exported_df = exports.export_training_csv(features_df, reports_df, out)
    assert set(rows(exported_df, "account_id", "old_instance_count", LABEL_COLUMN)) == {
        (a, None, 1e-7 / 3) for a in accounts
    }

    with caplog.at_level(logging.INFO, "patchgauge"):
        records_df = training.load_records(read_csv_folder(spark, out))
    assert set(rows(records_df, "account_id", "status")) == {
        (account or None, "ok") for account in accounts
    }
    assert "9 records of up to 21 columns" in caplog.text


def test_scan_handles_numeric_parsing_edge_cases(spark):
    cells = [
        "7",
        "-0.5",
        "7.",
        ".5",
        "",
        "-",
        ".",
        "1.2.3",
        '"1,5"',
        '","',
        "9" * 18,
        "9" * 400,
        " 7",
        "7d",
    ]
    files = [
        csv_file(
            "\n".join(
                [
                    f"{FEATURE_HEADERS[0]},{LABEL_HEADER}",
                    *(f"{cell},1" for cell in cells),
                ]
            )
        )
    ]
    expected = [("ok", value) for value in (7, -0.5, 7, 0.5, None)] + 5 * [
        ("bad_number", None)
    ]
    expected += [("ok", 1e18), ("bad_number", None), ("ok", 7), ("bad_number", None)]
    actual = rows(
        scan_records(make_table_df(spark, "training_files", files)),
        "record_no",
        "status",
        FEATURES[0],
    )
    assert sorted(actual) == [
        (record_no, *status_and_value)
        for record_no, status_and_value in enumerate(expected, 1)
    ]
