import re
from pathlib import Path

import pytest

from patchgauge.cli import STREAM_NAMES, main, discover_queries
from patchgauge.storage.batches import finished_batches
from tests.support import (
    add_to_table,
    make_message_row,
    record,
    report,
    rows,
    make_server_row,
    make_inventory_workbook,
    write_file_tree,
)

TINY_FOREST_ARGS = ["--trees", "2", "--max-depth", "3"]


@pytest.fixture
def uploads(tmp_path):
    servers = [
        make_server_row(account_id=account_id, patch_group="manual")
        for account_id in ("A", "B", None)
    ]
    return write_file_tree(
        tmp_path / "in", {"a.xlsx": make_inventory_workbook(servers)}
    )


@pytest.mark.parametrize(
    "job, written, count",
    [
        ("list-drops", "drops", 1),
        ("ingest", "sheet_rows", 3),
        ("validate-drops", "drop_report", 1),
        ("export-workbooks", "workbook_deliveries", 1),
        ("feature-job --patch-groups manual --stringify", "features", 3),
        ("single-drop --patch-groups manual", "features", 2),
        ("backfill --patch-groups manual", "servers", 3),
    ],
)
def test_jobs_on_uploaded_files(spark, uploads, out, job, written, count):
    job_name, *options = job.split()
    main([job_name, uploads, out, *options])
    assert spark.read.parquet(f"{out}/{written}").count() == count


def test_workflow(spark, uploads, tmp_path, out):
    add_to_table(tmp_path, "compliance_labels", [report("A", 10.0), report("B", 30.0)])
    main(
        [
            "workflow",
            uploads,
            f"{tmp_path}/compliance_labels.parquet",
            out,
            f"{out}/model",
            "--patch-groups",
            "manual",
        ]
    )
    assert rows(spark.read.parquet(f"{out}/model/metrics"), "mae") == [(20.0,)]


def test_csv_export_training_and_scoring_end_to_end(spark, small_dir, out):
    inventory_path = f"{small_dir}/server_inventory.parquet"
    labels_path = f"{small_dir}/compliance_labels.parquet"
    main(["account-features", inventory_path, out])
    main(["export-csv", inventory_path, labels_path, out])
    main(["train", f"{out}/training_csv", f"{out}/model", *TINY_FOREST_ARGS])
    main(["score", inventory_path, f"{out}/model", out])
    predictions_df, features_df = (
        spark.read.parquet(f"{out}/account_{name}")
        for name in ("predictions", "features")
    )
    assert predictions_df.count() == features_df.count() > 0


@pytest.mark.parametrize(
    "command, written",
    [
        ("filter-snapshot {data}/server_inventory.parquet {out}", "filtered_snapshot"),
        (
            "refresh-families {data}/server_inventory.parquet {out} --families power_state",
            "power_state",
        ),
        ("merge-inventory {data}/server_inventory.parquet {out}", "current_servers"),
        ("publish-on-time {data}/server_inventory.parquet {out}", "published_features"),
        (
            "merge-late-rows {data}/server_inventory.parquet {out} --late-after-hours 72",
            "published_features",
        ),
        ("merge-labels {data}/compliance_labels.parquet {out}", "labels"),
        ("query fleet_churn {data} --output-dir {out}", "fleet_churn"),
    ],
)
def test_jobs_on_tables(spark, small_dir, out, command, written):
    main([arg.format(data=small_dir, out=out) for arg in command.split()])
    assert not spark.read.parquet(f"{out}/{written}").isEmpty()


def test_streams_on_local_files(spark, tmp_path, out):
    buckets_dir = write_file_tree(
        tmp_path / "buckets",
        {"b/raw/a.xlsx": make_inventory_workbook([make_server_row()])},
    )
    add_to_table(tmp_path, "arrival_events", [make_message_row(record("raw/a.xlsx"))])
    main(
        [
            "watch",
            "drop-features",
            str(tmp_path),
            f"{out}/drops",
            "--store",
            f"file://{buckets_dir}/",
        ]
    )
    main(["watch", "ingest", str(tmp_path), f"{out}/ingest", "--uploads", buckets_dir])
    for output_table in ("drops/features", "ingest/sheet_rows"):
        assert rows(spark.read.parquet(f"{out}/{output_table}"), "account_id") == [
            ("A",)
        ]


def test_docs_list_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        discover_queries()
    )


def test_every_stream_starts_and_writes_a_batch(spark, small_dir, tmp_path):
    for stream in STREAM_NAMES:
        main(
            [
                "watch",
                stream,
                small_dir,
                f"{tmp_path}/{stream}",
                "--model-dir",
                f"{tmp_path}/model",
                *TINY_FOREST_ARGS,
            ]
        )
        assert finished_batches(spark, f"{tmp_path}/{stream}/*")


@pytest.mark.parametrize(
    "command",
    [
        "feature-job {0} {0}/out",
        "watch drop-features {0} file://{0}/arrival_events.parquet/x",
    ],
)
def test_rejects_output_path_inside_input_path(spark, tmp_path, command):
    with pytest.raises(ValueError, match="outside"):
        main(command.format(tmp_path).split())
