"""Tests for the feature job and its backfill. The corrupt files are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest

from patchgauge.operators.drops import DropOptions, select_workbooks
from patchgauge.plans import feature_job
from patchgauge.plans.backfill import run_backfill
from patchgauge.queries import drops
from patchgauge.schema import SHEET_COLUMNS
from patchgauge.sources.folders import read_folder_tree
from patchgauge.storage.keyed import UpsertTable
from tests.support import (
    BASE_TIMESTAMP,
    add_to_table,
    assert_same_rows,
    rows,
    make_server_row,
    run_duckdb_query,
    make_table_df,
    make_upload_row,
    week_date,
    make_inventory_workbook,
    write_file_tree,
)


def make_accounts_workbook(*account_ids):
    return make_inventory_workbook(
        [make_server_row(account_id=account_id) for account_id in account_ids]
    )


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
@pytest.mark.parametrize(
    "query, missing",
    [(drops.feature_job, None), (drops.feature_job_stringified, "nan")],
)
def test_drop_features_match_equivalent_snapshot_features(
    spark, request, tmp_path, tables, query, missing
):
    data_dir = request.getfixturevalue(tables)
    selected_drops = rows(run_duckdb_query(data_dir, "select_input_files"))
    date_by_uri = {
        drop["chosen_uri"]: week_date(i) for i, drop in enumerate(selected_drops)
    }
    folder_by_date = {
        week_date(i): drop["folder"] for i, drop in enumerate(selected_drops)
    }
    servers = [
        make_server_row(
            snapshot_date=date_by_uri[row["file_uri"]],
            **{name: row[name] or missing for name in SHEET_COLUMNS},
        )
        for row in rows(drops.ingest_workbooks(spark, data_dir))
        if row["file_uri"] in date_by_uri
    ]
    add_to_table(tmp_path, "server_inventory", servers)
    expected = [
        {"folder": folder_by_date[row.pop("snapshot_date")], **row}
        for row in rows(run_duckdb_query(tmp_path, "account_features"))
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_every_drop_gets_a_validation_status(spark, messy_dir):
    results_by_folder = {
        row.pop("folder").removeprefix("s3://raw/t/raw/"): tuple(row.values())
        for row in rows(drops.validate_drops(spark, messy_dir))
    }
    assert results_by_folder["notes/"] == ("no_workbook", None, None, None)
    assert (
        results_by_folder["cut/"]
        == results_by_folder["empty/"]
        == ("unreadable", None, None, None)
    )
    assert results_by_folder["narrow/"] == (
        "missing_columns",
        ["PlatformDetails", "Uptime"],
        None,
        None,
    )
    assert results_by_folder["headers/"] == ("ok", [], 0, 0)
    assert results_by_folder["1/"][:3] == ("ok", [], 30)


def test_feature_job_on_local_directory_tree(spark, tmp_path, out):
    extra_column_workbook = make_inventory_workbook(
        [
            make_server_row(Owner="ops"),
            make_server_row(patch_group="manual"),
            make_server_row(account_id=None),
        ],
        [*SHEET_COLUMNS, "Owner"],
    )
    tree = {
        "a+b 100%/x.xlsx": extra_column_workbook,
        "a+b 100%/y.xlsx": make_accounts_workbook("Y"),
        "bad/a.xlsx": b"",
        "bad/b.xlsx": make_accounts_workbook("B"),
        "none/n.txt": b"n",
    }
    root = write_file_tree(tmp_path / "in", tree)
    assert rows(
        select_workbooks(read_folder_tree(spark, root)), "file_count", "chosen_uri"
    ) == [
        (1, None),
        (2, f"file://{root}/a+b 100%/x.xlsx"),
        (2, f"file://{root}/bad/a.xlsx"),
    ]

    result = feature_job.run_feature_job_on_tree(spark, root, out)
    outputs = feature_job.DropOutputs(spark, out)
    assert rows(result.report, "status", "row_count", "kept_rows", "account_rows") == [
        ("no_workbook", None, None, 0),
        ("ok", 3, 2, 1),
        ("unreadable", None, None, 0),
    ]
    assert rows(outputs.servers.read(), "sheet_row", "other_cells") == [
        (2, [("Owner", "ops")]),
        (4, [("Owner", None)]),
    ]
    assert rows(outputs.features.read(), "folder", "account_id") == [
        (f"file://{root}/a+b 100%/", "A")
    ]

    feature_job.run_feature_job_on_tree(spark, root, out, DropOptions(stringify=True))
    assert rows(outputs.servers.read(), "account_id", "other_cells")[1] == (
        "nan",
        [("Owner", "nan")],
    )


def test_directory_and_table_sources_handle_hidden_and_empty_files_identically(
    spark, tmp_path, out
):
    tree = {
        "a/_inv.xlsx": make_accounts_workbook("A"),
        "a/b.xlsx": make_accounts_workbook("B"),
        "c/.only.xlsx": make_accounts_workbook("C"),
        "_team/raw/x.xlsx": make_accounts_workbook("D"),
    }
    tree |= {
        "e/a.xlsx": b"",
        "e/b.xlsx": make_accounts_workbook("E"),
        ".f/_SUCCESS": b"",
    }
    root = write_file_tree(tmp_path / "in", tree)
    listing_df = read_folder_tree(spark, root)
    table_df = make_table_df(
        spark,
        "drop_files",
        [
            make_upload_row(f"file://{root}/{name}", content)
            for name, content in tree.items()
        ],
    )
    assert_same_rows(
        *(
            select_workbooks(files_df).drop("modified_at")
            for files_df in (listing_df, table_df)
        )
    )
    actual = feature_job.run_feature_job(listing_df, out)
    expected = feature_job.run_feature_job(table_df, f"{out}2")
    assert_same_rows(actual.features, expected.features)
    assert_same_rows(
        actual.report.drop("modified_at"), expected.report.drop("modified_at")
    )
    assert rows(actual.features, "account_id") == list(zip("ACD"))
    assert "binary" not in listing_df.schema.simpleString()


def test_only_selected_workbooks_are_opened(spark, tmp_path):
    files_df = read_folder_tree(
        spark,
        write_file_tree(
            tmp_path,
            {
                "a.xlsx": make_accounts_workbook("A"),
                "b.xlsx": make_accounts_workbook("B"),
            },
        ),
    )
    (tmp_path / "b.xlsx").unlink()
    (tmp_path / "b.xlsx").mkdir()
    assert rows(
        feature_job.process_drops(files_df, select_workbooks(files_df)).servers,
        "account_id",
    ) == [("A",)]


def test_rerun_overwrites_previous_output(spark, out):
    initial_uploads = [
        make_upload_row("s3://b/raw/1/a.xlsx", make_accounts_workbook("A")),
        make_upload_row("s3://b/raw/2/a.xlsx", make_accounts_workbook("B")),
    ]
    feature_job.run_feature_job(
        make_table_df(spark, "drop_files", initial_uploads), out
    )
    assert len(list(Path(out, "features").glob("drop=s3_b_processed_*"))) == 2
    result = feature_job.run_feature_job(
        make_table_df(
            spark,
            "drop_files",
            [make_upload_row("s3://b/raw/1/a.xlsx", make_accounts_workbook("C"))],
        ),
        out,
    )
    outputs = feature_job.DropOutputs(spark, out)
    for output_df in (result.features, outputs.features.read(), outputs.servers.read()):
        assert rows(output_df, "account_id") == [("C",)]


def test_single_drop_requires_a_valid_workbook(spark, tmp_path, out):
    root = write_file_tree(
        tmp_path / "in",
        {
            "notes.txt": b"n",
            "good/a.xlsx": make_accounts_workbook("A"),
            "bad/a.xlsx": b"junk",
        },
    )
    with pytest.raises(FileNotFoundError):
        feature_job.run_single_drop(spark, root, out)
    with pytest.raises(ValueError, match="unreadable"):
        feature_job.run_single_drop(spark, f"{root}/bad", out)
    assert rows(
        feature_job.run_single_drop(spark, f"{root}/good", out),
        "status",
        "account_rows",
    ) == [("ok", 1)]


def test_backfill_processes_only_new_and_changed_drops(spark, tmp_path, out):
    next_day = BASE_TIMESTAMP + timedelta(days=1)
    initial_uploads = [
        make_upload_row(f"s3://b/{name}/m.xlsx", make_accounts_workbook("A", "B"))
        for name in ("same", "fixed", "broken")
    ]
    initial_uploads += [
        make_upload_row("s3://b/late/n.txt", b""),
        make_upload_row("s3://b/none/n.txt", b""),
    ]
    late_uploads = [
        make_upload_row("s3://b/same/z.xlsx", make_accounts_workbook("Z"), next_day),
        make_upload_row("s3://b/fixed/a.xlsx", make_accounts_workbook("C"), next_day),
        make_upload_row("s3://b/broken/a.xlsx", b"", next_day),
        make_upload_row("s3://b/late/a.xlsx", make_accounts_workbook("L"), next_day),
        make_upload_row(
            "s3://b/it's ${new}\\/a.xlsx", make_accounts_workbook("N"), next_day
        ),
    ]
    run_backfill(make_table_df(spark, "drop_files", initial_uploads), out)
    for _ in range(2):
        ledger_df = run_backfill(
            make_table_df(spark, "drop_files", initial_uploads + late_uploads), out
        )
        assert set(rows(ledger_df, "folder", "last_run", "status", "account_rows")) == {
            ("s3://b/broken/", 2, "unreadable", 0),
            ("s3://b/fixed/", 2, "ok", 1),
            ("s3://b/late/", 2, "ok", 1),
            ("s3://b/it's ${new}\\/", 2, "ok", 1),
            ("s3://b/none/", 1, "no_workbook", 0),
            ("s3://b/same/", 1, "ok", 2),
        }
    add_to_table(tmp_path, "drop_files", initial_uploads + late_uploads)
    outputs = feature_job.DropOutputs(spark, out)
    full_run_df = drops.feature_job(spark, str(tmp_path))
    assert_same_rows(outputs.features.read(), full_run_df)
    assert_same_rows(outputs.all_features.read(), full_run_df)
    resumed_df = drops.resume_feature_backfill(spark, str(tmp_path), cutoff=next_day)
    assert_same_rows(resumed_df, ledger_df.select(resumed_df.columns))


def test_backfill_reprocesses_drops_after_failure_before_ledger_upsert(
    spark, out, monkeypatch
):
    files_df = make_table_df(
        spark,
        "drop_files",
        [make_upload_row("s3://b/a.xlsx", make_accounts_workbook("A"))],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "upsert", lambda *_: 1 / 0)
        run_backfill(files_df, out)
    assert rows(run_backfill(files_df, out), "last_run", "account_rows") == [(1, 1)]
    assert feature_job.DropOutputs(spark, out).features.read().count() == 1
