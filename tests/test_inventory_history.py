"""Tests for loading drop files into the inventory history. The corrupt file is synthetic."""

from datetime import timedelta

import pytest

from patchgauge.cli import main
from patchgauge.plans.history import InventoryHistory
from patchgauge.queries import drops
from patchgauge.storage import keyed
from tests.support import (
    BASE_TIMESTAMP,
    add_to_table,
    assert_same_rows,
    rows,
    make_server_row,
    run_duckdb_query,
    read_parquet_rows,
    make_table_df,
    make_upload_row,
    week_date,
    make_inventory_workbook,
    write_file_tree,
)


def make_drop_files_df(spark, name, account_ids, days=0.0):
    content = (
        make_inventory_workbook(
            [make_server_row(account_id=account_id) for account_id in account_ids]
        )
        if account_ids
        else b"junk"
    )
    return make_table_df(
        spark,
        "drop_files",
        [
            make_upload_row(
                f"s3://b/{name}.xlsx", content, BASE_TIMESTAMP + timedelta(days)
            )
        ],
    )


@pytest.fixture
def history(spark, out):
    history = InventoryHistory(spark, out)
    history.start_from(
        make_table_df(spark, "server_inventory", [make_server_row(row_id=2**63 - 1)])
    )
    return history


def test_history_is_union_of_inventory_and_selected_workbooks(spark, messy_dir):
    selected_uris = {
        uri
        for (uri,) in rows(
            run_duckdb_query(messy_dir, "select_input_files"), "chosen_uri"
        )
    }
    modified_at_by_uri = dict(
        rows(read_parquet_rows(messy_dir, "drop_files"), "file_uri", "modified_at")
    )
    inventory_rows = read_parquet_rows(messy_dir, "server_inventory")
    expected = [
        {"source": "server_inventory", "source_row": row.pop("row_id"), **row}
        for row in inventory_rows
    ]
    for row in rows(drops.ingest_workbooks(spark, messy_dir)):
        if (source := row.pop("file_uri")) in selected_uris:
            upload_date = modified_at_by_uri[source].date()
            time_fields = {
                "loaded_at": modified_at_by_uri[source],
                "snapshot_date": upload_date - timedelta(upload_date.isoweekday() % 7),
            }
            expected.append(
                {
                    "source": source,
                    "source_row": row.pop("sheet_row"),
                    **time_fields,
                    **row,
                }
            )
    history_df = drops.load_drops_into_history(spark, messy_dir)
    assert_same_rows(history_df.drop("row_id"), expected)
    assert len(set(rows(history_df, "row_id")) - {(None,)}) == len(expected)


def test_reloading_folder_replaces_only_its_rows(spark, history):
    initial_files = history.read().inputFiles()
    history.load(make_drop_files_df(spark, "one/a", "BB", days=13.49))
    history.load(make_drop_files_df(spark, "two/a", "C", days=13.5))
    loaded_rows = rows(history.read())
    assert rows(loaded_rows, "account_id", "snapshot_date") == [
        ("A", week_date(0)),
        *2 * [("B", week_date(1))],
        ("C", week_date(2)),
    ]
    assert len(set(rows(loaded_rows, "row_id"))) == 4

    history.load(make_drop_files_df(spark, "one/a", "BB", days=13.49))
    assert_same_rows(history.read(), loaded_rows)
    load_report = history.load(
        make_drop_files_df(spark, "one/b", "D", days=21).union(
            make_drop_files_df(spark, "two/a", "")
        )
    )
    assert rows(load_report, "status") == [("ok",), ("unreadable",)]
    assert rows(history.read(), "account_id", "snapshot_date") == [
        ("A", week_date(0)),
        ("D", week_date(3)),
    ]
    assert set(initial_files) < set(history.read().inputFiles())


def test_failure_before_commit_leaves_history_unchanged(
    spark, history, out, monkeypatch
):
    monkeypatch.setattr(keyed, "create_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        history.load(make_drop_files_df(spark, "a", "B"))
    assert rows(InventoryHistory(spark, out).read(), "account_id") == [("A",)]


def test_cli_jobs_read_history_loaded_from_disk(spark, tmp_path, out):
    add_to_table(tmp_path, "server_inventory", [make_server_row()])
    uploads_dir = write_file_tree(
        tmp_path / "in",
        {"team/a.xlsx": make_inventory_workbook([make_server_row(account_id="B")])},
    )
    main(
        [
            "load-history",
            uploads_dir,
            f"{out}/history",
            "--start-from",
            f"{tmp_path}/server_inventory.parquet",
        ]
    )
    main(["account-features", f"{out}/history", out])
    assert rows(spark.read.parquet(f"{out}/account_features"), "account_id") == [
        ("A",),
        ("B",),
    ]
