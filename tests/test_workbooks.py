"""Test reading and writing workbooks. The corrupt files are synthetic test data."""

import io
from contextlib import suppress
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patchgauge.plans import exports
from patchgauge.plans.feature_job import ingest_workbooks
from patchgauge.queries import drops, streams
from patchgauge.schema import (
    FEATURE_HEADERS,
    FEATURES,
    REQUIRED_COLUMNS,
    SATURDAY_PATCH_GROUPS,
    SHEET_COLUMNS,
    SHEET_HEADERS,
)
from patchgauge.sources import workbooks, xlsx
from patchgauge.sources.workbooks import NA_VALUES, decode_workbooks, sheet_rows
from patchgauge.sources.xlsx import (
    UnreadableWorkbookError,
    read_first_sheet,
    write_sheet,
)
from tests.support import (
    assert_same_rows,
    rows,
    make_server_row,
    read_parquet_rows,
    make_table_df,
    make_upload_row,
    make_inventory_workbook,
    make_workbook_from_xml,
)


def test_reads_all_cell_types():
    content = make_workbook_from_xml(
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>0.10</v></c><c t="b"><v>1</v></c><c t="b"><v>0</v></c>'
        '<c t="e"><v>#REF!</v></c><c/><c t="str"><f>A1</f><v>x</v></c><c t="s"><v>0</v></c>'
        '<c r="AB3" t="inlineStr"><is><t xml:space="preserve"> a\n</t></is></c></row><row><c><v>7</v></c></row>',
        "<si><t/></si><si><r><rPr><b/></rPr><t>On</t></r><r><t>line</t></r><rPh><t>guide</t></rPh></si>",
    )
    expected_cells = {1: "Online", 3: "0.10", 4: "True", 5: "False", 8: "x", 28: " a\n"}
    assert read_first_sheet(content) == ("Servers", {3: expected_cells, 4: {1: "7"}})


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"notes",
        make_inventory_workbook([make_server_row()])[:-40],
        make_workbook_from_xml("<row>"),
        make_workbook_from_xml('<row><c t="s"><v>9</v></c></row>'),
    ],
    ids=["empty", "text", "cut short", "broken xml", "unknown string"],
)
def test_corrupt_workbook_raises_unreadable_error(content):
    with pytest.raises(UnreadableWorkbookError):
        read_first_sheet(content)


def test_single_byte_corruption_raises_only_unreadable_error():
    content = make_inventory_workbook([make_server_row()])
    for offset, xor_mask in product(range(len(content)), (1, 4, 255)):
        with suppress(UnreadableWorkbookError):
            read_first_sheet(
                content[:offset]
                + bytes([content[offset] ^ xor_mask])
                + content[offset + 1 :]
            )


def test_written_sheet_round_trips():
    buffer = io.BytesIO()
    write_sheet(
        buffer,
        "A & B",
        [["007", " <é>\r\n", None, 1, 0.1 + 0.2], [None] * 30 + ["far"]],
    )
    first_row = {1: "007", 2: " <é>\r\n", 4: "1", 5: "0.30000000000000004"}
    assert read_first_sheet(buffer.getvalue()) == (
        "A & B",
        {1: first_row, 2: {31: "far"}},
    )


@given(
    st.lists(
        st.sampled_from(
            ["_", "x", "_x0041", "_x005F_", "\x0b", "\x00", "\uffff", "🙂", "12"]
        ),
        min_size=1,
    )
)
def test_control_characters_and_escape_like_sequences_round_trip(fragments):
    write_sheet(buffer := io.BytesIO(), "Sheet", [["".join(fragments)]])
    assert read_first_sheet(buffer.getvalue()).rows == {1: {1: "".join(fragments)}}


def test_long_sheet_is_streamed_and_yields_no_rows_if_its_end_is_corrupt(
    spark, monkeypatch
):
    monkeypatch.setattr(workbooks, "_HELD_ROWS", 3)
    row_xml = (
        "<row>"
        + "".join(
            f'<c t="str"><v>{header}</v></c>' for header in SHEET_HEADERS.values()
        )
        + "</row>"
    )
    contents_by_name = {
        "sound": make_workbook_from_xml(9 * row_xml),
        "damaged": make_workbook_from_xml(9 * row_xml + "<row>"),
    }
    decoded_df = decode_workbooks(
        make_table_df(
            spark,
            "drop_files",
            [
                make_upload_row(f"s3://b/{name}.xlsx", content)
                for name, content in contents_by_name.items()
            ],
        )
    )
    assert rows(sheet_rows(decoded_df), "file_uri", "sheet_row") == [
        ("s3://b/sound.xlsx", n) for n in range(2, 10)
    ]


def test_ingest_preserves_cell_values(spark, messy_dir, out):
    servers = read_parquet_rows(messy_dir, "server_inventory")
    files_df = make_table_df(
        spark,
        "drop_files",
        [
            make_upload_row(
                "s3://b/a.xlsx", make_inventory_workbook(servers, SHEET_COLUMNS[::-1])
            )
        ],
    )
    expected = [
        {
            "sheet_row": row_number,
            **{
                name: None if row[name] in NA_VALUES else row[name] or None
                for name in SHEET_COLUMNS
            },
        }
        for row_number, row in enumerate(servers, 2)
    ]
    assert_same_rows(
        ingest_workbooks(files_df, out).drop("file_uri", "other_cells"), expected
    )


def test_na_values_are_configurable(spark):
    files_df = make_table_df(
        spark,
        "drop_files",
        [
            make_upload_row(
                "s3://b/a.xlsx",
                make_inventory_workbook(
                    [make_server_row(cloud_region="NA", uptime="-")]
                ),
            )
        ],
    )
    assert rows(
        sheet_rows(decode_workbooks(files_df, missing_texts={"-"})),
        "cloud_region",
        "uptime",
    ) == [("NA", None)]


def test_ingest_maps_headers_skips_empty_rows_and_rejects_invalid_workbooks(spark, out):
    records = [
        make_server_row(Owner="ops", AccountId="second"),
        {"Owner": "only", "uptime": "N/A"},
        make_server_row(account_id="B"),
    ]
    uploads = [
        make_upload_row(
            "s3://b/wide.xlsx",
            make_inventory_workbook(records, [*REQUIRED_COLUMNS, "Owner", "AccountId"]),
        ),
        make_upload_row(
            "s3://b/narrow.xlsx",
            make_inventory_workbook(records, REQUIRED_COLUMNS[1:-1]),
        ),
        make_upload_row("s3://b/empty.xlsx", b""),
        make_upload_row("s3://b/other.XLSX", make_inventory_workbook(records)),
    ]
    ingested_df = ingest_workbooks(make_table_df(spark, "drop_files", uploads), out)
    assert rows(
        ingested_df, "sheet_row", "account_id", "account_name", "other_cells"
    ) == [
        (2, "A", None, [("Owner", "ops")]),
        (4, "B", None, [("Owner", None)]),
    ]
    assert rows(
        spark.read.parquet(f"{out}/rejected_workbooks"),
        "file_uri",
        "status",
        "missing_headers",
    ) == [
        ("s3://b/empty.xlsx", "unreadable", None),
        ("s3://b/narrow.xlsx", "missing_columns", ["AccountId", "Uptime"]),
    ]


def test_streaming_ingest_summary_matches_batch_ingest(spark, messy_dir):
    ingested_rows = rows(drops.ingest_workbooks(spark, messy_dir))
    expected = [
        {
            "file_uri": uri,
            "row_count": len(
                file_rows := [row for row in ingested_rows if row["file_uri"] == uri]
            ),
            "kept_rows": sum(
                row["patch_group"] in SATURDAY_PATCH_GROUPS for row in file_rows
            ),
            "accounts": len({row["account_id"] for row in file_rows} - {None}),
        }
        for uri in {row["file_uri"] for row in ingested_rows}
    ]
    assert_same_rows(streams.stream_workbook_ingest(spark, messy_dir), expected)


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_export_summary_matches_feature_job_output(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    feature_rows = rows(drops.feature_job(spark, data_dir))
    expected = []
    for (folder,) in rows(
        drops.validate_drops(spark, data_dir).filter("status = 'ok'"), "folder"
    ):
        folder_rows = [row for row in feature_rows if row["folder"] == folder]
        expected.append(
            {
                "folder": folder,
                "sheet_name": "Feature_Data",
                "account_rows": len(folder_rows),
                "first_account_id": min(
                    (row["account_id"] for row in folder_rows), default=None
                ),
                "last_account_id": max(
                    (row["account_id"] for row in folder_rows), default=None
                ),
                "empty_cells": sum(
                    row[name] is None for row in folder_rows for name in FEATURES
                ),
                "instances": sum(row["patch_group_instances"] for row in folder_rows),
            }
        )
    assert_same_rows(drops.export_feature_workbooks(spark, data_dir), expected)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_reexport_overwrites_workbook(spark, tmp_path, scheme):
    output_dir = tmp_path / "100% odd"
    for account_ids in (["X"], ["9", "007"]):
        workbook = make_inventory_workbook(
            [make_server_row(account_id=account_id) for account_id in account_ids]
        )
        files_df = make_table_df(
            spark, "drop_files", [make_upload_row("s3://b/raw/a.xlsx", workbook)]
        )
        (export_summary,) = rows(
            exports.export_feature_workbooks(files_df, f"{scheme}{output_dir}")
        )
    (path,) = (
        path for path in (output_dir / "feature_workbooks").rglob("*") if path.is_file()
    )
    assert (
        f"file://{path}" == export_summary["workbook_uri"]
        and path.name == "features_data.xlsx"
    )
    header, *data_rows = read_first_sheet(path.read_bytes()).rows.values()
    assert list(header.values()) == ["AccountId", *FEATURE_HEADERS]
    assert [row[1] for row in data_rows] == ["007", "9"]


def test_exported_workbook_is_withdrawn_when_drop_is_corrupt_or_removed(
    spark, tmp_path
):
    workbook = make_inventory_workbook([make_server_row(account_id="12_x000B_")])
    for contents_by_folder in (
        {"stays": workbook, "breaks": workbook, "goes": workbook},
        {"stays": workbook, "breaks": b""},
    ):
        files_df = make_table_df(
            spark,
            "drop_files",
            [
                make_upload_row(f"s3://b/{folder}/a.xlsx", content)
                for folder, content in contents_by_folder.items()
            ],
        )
        export_summary_df = exports.export_feature_workbooks(files_df, str(tmp_path))
    assert rows(export_summary_df, "folder", "first_account_id") == [
        ("s3://b/stays/", "12\x0b")
    ]
    sheets = [
        read_first_sheet(path.read_bytes()) for path in sorted(tmp_path.rglob("*.xlsx"))
    ]
    assert [(sheet.name, len(sheet.rows)) for sheet in sheets] == [
        *2 * [("Withdrawn", 1)],
        ("Feature_Data", 2),
    ]


@pytest.mark.parametrize("step", ["_local", "_column_number"])
def test_tags_and_column_letters_are_not_reparsed_per_row(monkeypatch, step):
    original_fn, calls = getattr(xlsx, step), []
    monkeypatch.setattr(
        xlsx, step, lambda text: calls[-1].append(text) or original_fn(text)
    )
    for num_rows in (1, 300):
        calls.append([])
        assert (
            len(
                read_first_sheet(
                    make_inventory_workbook([make_server_row()] * num_rows)
                ).rows
            )
            == num_rows + 1
        )
    assert calls[0] == calls[1]


def test_decode_partition_count_is_a_multiple_of_core_count(spark, monkeypatch):
    workbook = make_inventory_workbook([make_server_row()])
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(workbooks, "_BYTES_PER_TASK", 3 * len(workbook))
    files_df = make_table_df(
        spark,
        "drop_files",
        [
            make_upload_row(f"s3://b/{n}.xlsx", workbook)
            for n in range(3 * (num_cores + 1))
        ],
    )
    decoded_df = decode_workbooks(files_df)
    assert decoded_df.rdd.getNumPartitions() == 2 * num_cores
    assert sheet_rows(decoded_df).count() == 3 * (num_cores + 1)


def test_fast_path_reads_typical_sheet_without_building_row_elements(monkeypatch):
    write_sheet(buffer := io.BytesIO(), "Sheet", [["a & b", None, 7]] * 30)
    content = buffer.getvalue()
    parsed_tags = []
    original_elements = xlsx._elements
    monkeypatch.setattr(
        xlsx,
        "_elements",
        lambda *args: parsed_tags.append(args[2]) or original_elements(*args),
    )
    fast_path_result = read_first_sheet(content)
    assert "row" not in parsed_tags
    monkeypatch.setattr(xlsx, "_WHOLE_PART_BYTES", 100)
    assert read_first_sheet(content) == fast_path_result
    assert "row" in parsed_tags


def templated_strings(templates, content_strategy):
    return st.builds(str.format, st.sampled_from(templates), content_strategy)


def concatenated_strings(part_strategy):
    return st.lists(part_strategy, max_size=3).map("".join)


XML_TEXTS = st.sampled_from(
    [
        "0",
        "1",
        "",
        "true",
        " é\r\n\r",
        "&amp;lt;&#13;",
        "&#49;",
        "_x0041_",
        "&no;",
        "\x01",
        "<![CDATA[</row></si>]]>",
    ]
)
XML_STRINGS = templated_strings(
    [
        "<t>{}</t>",
        '<r><rPr><sz val="9"/></rPr><t>{0}</t></r><r><t>{0}</t></r>',
        "<t>{}</t><rPh/>",
    ],
    XML_TEXTS,
)
XML_CELLS = templated_strings(
    [
        '<c r="A1">{}</c>',
        '<c r="B1" s="2" t="s">{}</c>',
        '<c r="AB1" t="b">{}</c>',
        '<c r="A1" t="e">{}</c>',
        "<c/>",
    ],
    templated_strings(["<v>{}</v>"], XML_TEXTS)
    | templated_strings(["<is>{}</is>"], XML_STRINGS),
)
XML_ROWS = templated_strings(
    [
        '<row r="1">{}</row>',
        '<row r="3" s="9">{}</row>',
        '<row r="2"/>',
        '<!--<row r="4">{}</row>-->',
        "<row>{}</row>",
    ],
    concatenated_strings(XML_CELLS),
)


@given(
    concatenated_strings(XML_ROWS),
    concatenated_strings(templated_strings(["<si>{}</si>"], XML_STRINGS)),
)
def test_fast_path_and_streaming_parser_produce_same_cells_and_errors(
    sheet_data, shared_strings
):
    def read_sheet_or_error():
        try:
            return read_first_sheet(make_workbook_from_xml(sheet_data, shared_strings))
        except UnreadableWorkbookError as error:
            return str(error)

    fast_path_result = read_sheet_or_error()
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(xlsx, "_WHOLE_PART_BYTES", 0)
        assert read_sheet_or_error() == fast_path_result
