"""Compare streaming jobs with their batch results under out-of-order input and failures before commit."""

import os
import random
from functools import partial
from urllib.parse import quote_plus

import pytest
from pyspark.errors import StreamingQueryException

from patchgauge.ml.model import TreeModel
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.plans.training import train_from_files
from patchgauge.queries import drops, streams
from patchgauge.sources import stores
from patchgauge.sources.tables import read_table, replay_table, stream_table
from patchgauge.storage.batches import finished_batches
from patchgauge.storage.keyed import KeyedTable
from patchgauge.streaming import arrivals, inventory, runner, workbooks
from tests.support import (
    add_to_table,
    assert_same_rows,
    make_message_row,
    get_physical_plan,
    record,
    report,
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

SMALL_FOREST_SETTINGS = TreeSettings(trees=4, max_depth=4)


class IncrementalDataSource:
    """A data directory whose tables can be appended to between job runs."""

    def __init__(self, spark, folder, monkeypatch):
        self.add = partial(add_to_table, folder)
        self.stream = partial(stream_table, spark, str(folder))
        self.monkeypatch = monkeypatch

    def crash_then_resume(self, start_query):
        """Fail the next micro-batch after its writes but before its commit, then restart the query to replay it."""

        def start_failing_query(stream_df, output_dir, process_batch, *args, **kwargs):
            return runner.start_batches(
                stream_df,
                output_dir,
                lambda *batch_args: (process_batch(*batch_args), 1 / 0),
                *args,
                **kwargs,
            )

        with self.monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="ZeroDivisionError"
        ):
            for module in (arrivals, inventory, workbooks):
                # The patched name must match the name under which each module imports runner.start_batches.
                patcher.setattr(module, "start_batches", start_failing_query)
            start_query().awaitTermination()
        start_query().awaitTermination()

    def deliver(self, source_dir, table_names, start_query):
        """Append the tables in three shuffled chunks, restarting the query for each and failing once on the second."""
        records_by_table = {
            table_name: read_parquet_rows(source_dir, table_name)
            for table_name in table_names
        }
        for records in records_by_table.values():
            random.Random(2).shuffle(records)
        for chunk_index in range(3):
            for table_name, records in records_by_table.items():
                self.add(table_name, records[chunk_index::3])
            start_with_sources = partial(start_query, *map(self.stream, table_names))
            if chunk_index == 1:
                self.crash_then_resume(start_with_sources)
            else:
                start_with_sources().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return IncrementalDataSource(spark, tmp_path / "data", monkeypatch)


@pytest.mark.parametrize(
    "job, names, statement",
    [
        (inventory.LiveFeatures, ["server_inventory"], "account_features"),
        (
            inventory.LiveTrainingTable,
            ["server_inventory", "compliance_labels"],
            "training_table",
        ),
        (inventory.OfflineAlerts, ["server_inventory"], "offline_alerts"),
        (arrivals.RunRequests, ["arrival_events"], "run_requests"),
        (arrivals.UploadBursts, ["arrival_events"], "upload_bursts"),
    ],
)
def test_streaming_result_matches_batch_result(
    spark, feed, messy_dir, out, job, names, statement
):
    feed.deliver(messy_dir, names, lambda *sources: job(spark, out).start(*sources))
    assert_same_rows(job(spark, out).read(), run_duckdb_query(messy_dir, statement))


def test_replays_single_file_as_multiple_micro_batches(spark, messy_dir, out):
    job = inventory.LiveFeatures(spark, out)
    job.start(replay_table(spark, messy_dir, "server_inventory", 2)).awaitTermination()
    assert finished_batches(spark, job.totals.path) == [0, 1]


def test_processing_time_trigger_keeps_running_during_compaction(
    spark, feed, out, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_LAYERS", 1)
    job = inventory.LiveFeatures(spark, out)
    feed.add("server_inventory", [make_server_row(patch_group="manual")])
    query = job.start(feed.stream("server_inventory"), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        for account in "ABA":
            feed.add("server_inventory", [make_server_row(account_id=account)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(
        job.read(), "account_id", "patch_group_instances", "running_instances"
    ) == [("A", 1, 2), ("B", 1, 1)]


def test_handles_early_labels_and_label_only_updates(spark, feed, out):
    job = inventory.LiveTrainingTable(spark, out)
    for servers, label_values, expected in (
        ([], [10.0], []),
        ([make_server_row()], [], [(10.0,)]),
        ([], [20.0, -1.0], [(20.0,)]),
    ):
        feed.add("server_inventory", servers)
        feed.add("compliance_labels", [report("A", value) for value in label_values])
        job.start(
            feed.stream("server_inventory"), feed.stream("compliance_labels")
        ).awaitTermination()
        assert rows(job.read(), "compliance_percentage") == expected


def test_workbooks_are_ingested_exactly_once(spark, feed, messy_dir, out):
    job = workbooks.WorkbookIngest(spark, out)
    feed.deliver(messy_dir, ["drop_files"], job.start)
    assert_same_rows(
        job.read().drop("other_cells"), drops.ingest_workbooks(spark, messy_dir)
    )
    assert rows(job.rejected.read(), "status") == [
        ("missing_columns",),
        ("unreadable",),
        ("unreadable",),
    ]


def test_files_are_ingested_once_regardless_of_modification_time(spark, tmp_path, out):
    job = workbooks.WorkbookIngest(spark, out)
    for account, mtime in (("A", 2e9), ("B", 1e9)):
        root = write_file_tree(
            tmp_path / "in",
            {
                f"{account}/a.xlsx": make_inventory_workbook(
                    [make_server_row(account_id=account)]
                )
            },
        )
        os.utime(f"{root}/{account}/a.xlsx", (mtime, mtime))
        job.start(workbooks.UploadFolder(spark, root)).awaitTermination()
    assert rows(job.read(), "file_uri", "account_id") == [
        (f"file://{root}/{a}/a.xlsx", a) for a in "AB"
    ]


def test_hidden_and_empty_files_are_processed_once_after_failure(
    spark, feed, tmp_path, out
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    spark.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    job = workbooks.WorkbookIngest(spark, out)
    workbook_bytes = make_inventory_workbook([make_server_row()])
    for files in (
        {"_a.xlsx": workbook_bytes, "empty.xlsx": b""},
        {".b.xlsx": workbook_bytes, "_team/c.xlsx": workbook_bytes},
    ):
        root = write_file_tree(tmp_path / "in", files)
        feed.crash_then_resume(partial(job.start, workbooks.UploadFolder(spark, root)))
    assert rows(job.read(), "file_uri") == [
        (f"file://{root}/{name}",) for name in (".b.xlsx", "_a.xlsx", "_team/c.xlsx")
    ]
    assert rows(job.rejected.read(), "file_uri", "status") == [
        (f"file://{root}/empty.xlsx", "unreadable")
    ]
    assert list((tmp_path / "shared" / "patchgauge").iterdir()) == []


def test_arrival_events_trigger_feature_computation(spark, feed, messy_dir, out):
    job = arrivals.FeaturesOnArrival(spark, out)
    feed.deliver(
        messy_dir,
        ["arrival_events"],
        lambda events_df: job.start(
            events_df, stores.create_table_store(spark, messy_dir)
        ),
    )
    routes = dict(
        rows(
            run_duckdb_query(messy_dir, "route_arrivals"),
            "input_path",
            "processed_path",
        )
    )
    features = rows(drops.feature_job(spark, messy_dir))
    expected = [
        row | {"processed_path": routes[row["folder"]]}
        for row in features
        if routes.get(row["folder"])
    ]
    assert_same_rows(job.read(), expected)
    assert_same_rows(streams.features_on_arrival(spark, messy_dir), expected)
    status_by_folder = dict(rows(job.report.read(), "folder", "status"))
    assert status_by_folder.keys() == routes.keys()
    assert [
        status_by_folder[f"s3://raw/t/{name}/"]
        for name in ("incoming", "raw/gone", "raw/cut", "raw/notes")
    ] == [*("no_processed_path", "not_stored", "unreadable", "no_workbook")]


@pytest.mark.parametrize("absent_folders", [0, 2500])
def test_bucket_store_reads_event_folders_in_small_and_large_batches(
    spark, feed, tmp_path, out, absent_folders
):
    keys = [
        "_team/raw/.a.xlsx",
        "raw/a.xlsx",
        "raw/day=1/a.xlsx",
        "raw/22:00/a.xlsx",
        "raw/[x] {y}*+%/a.xlsx",
    ]
    keys += ["raw/quiet/a.xlsx"]
    missing_keys = [f"raw/{i}/a.xlsx" for i in range(absent_folders)]
    missing_keys += [
        "raw/a.xlsx/b.xlsx",
        f"raw/{'long' * 100}/a.xlsx",
        "raw/\x00/a.xlsx",
    ]
    root = write_file_tree(
        tmp_path / "buckets",
        {
            f"b/{key}": make_inventory_workbook([make_server_row(account_id=key)])
            for key in keys
        },
    )
    job = arrivals.FeaturesOnArrival(spark, out)
    for event_keys in (
        ["raw/gone/a.xlsx"],
        [*keys[:-1], "raw/quiet/../a.xlsx", "raw//a.xlsx", *missing_keys],
    ):
        feed.add(
            "arrival_events",
            [make_message_row(*(record(quote_plus(key)) for key in event_keys))],
        )
        job.start(
            feed.stream("arrival_events"),
            stores.create_bucket_store(spark, f"file://{root}/"),
        ).awaitTermination()
    assert rows(job.read(), "account_id", "running_instances") == sorted(
        (key, 1) for key in keys[:-1]
    )


def test_fleet_model_job_reflects_current_store_contents(spark, feed, tmp_path, out):
    reports_df = make_table_df(
        spark, "compliance_labels", [report(account, 50.0) for account in "ABC"]
    )
    job = arrivals.FleetModelOnArrival(
        spark, out, f"{out}/model", lambda: reports_df, settings=SMALL_FOREST_SETTINGS
    )
    for accounts, expected_model_count in (("A", 0), ("BC", 1), ("", 1)):
        uploads = (
            [
                make_upload_row(
                    "s3://b/raw/a.xlsx",
                    make_inventory_workbook(
                        [make_server_row(account_id=a) for a in accounts]
                    ),
                )
            ]
            if accounts
            else []
        )
        feed.add("arrival_events", [make_message_row(record("raw/a.xlsx"))])
        add_to_table(
            store_dir := tmp_path / f"store of {accounts}", "drop_files", uploads
        )
        job.start(
            feed.stream("arrival_events"),
            stores.create_table_store(spark, str(store_dir)),
        ).awaitTermination()
        assert (
            rows(job.read(), "account_id")
            == rows(job.outputs.servers.read(), "account_id")
            == list(zip(accounts))
        )
        assert (
            job.metrics.read().count()
            == len(finished_batches(spark, f"{out}/model"))
            == expected_model_count
        )


def test_trains_one_model_per_folder_and_retrains_only_updated_folders(
    spark, feed, tmp_path, out
):
    reports_df = make_table_df(
        spark,
        "compliance_labels",
        [report(account, 10.0 * i) for i, account in enumerate("ABCDEF")],
    )
    job = arrivals.WorkflowOnArrival(
        spark, out, f"{out}/models", lambda: reports_df, settings=SMALL_FOREST_SETTINGS
    )
    initial_uploads = {"same": "AB", "grows": "ABC", "shrinks": "DEF", "single": "AX"}
    for uploads in (initial_uploads, {"grows": "ABCDEF", "shrinks": "D"}):
        workbooks_by_key = {
            f"raw/{name}/a.xlsx": make_inventory_workbook(
                [make_server_row(account_id=a) for a in accounts]
            )
            for name, accounts in uploads.items()
        }
        write_file_tree(tmp_path / "buckets" / "b", workbooks_by_key)
        feed.add("arrival_events", [make_message_row(*map(record, workbooks_by_key))])
        store = stores.create_bucket_store(spark, f"file://{tmp_path}/buckets/")
        feed.crash_then_resume(partial(job.start, feed.stream("arrival_events"), store))
    assert rows(job.read_models(), "model_path", "train_rows", "test_rows") == [
        ("s3://b/raw/grows/model/", 4, 2),
        ("s3://b/raw/same/model/", 1, 1),
    ]
    (_, retrained_model_dir), (_, unchanged_model_dir) = rows(
        job.read_models(), "folder", "model_dir"
    )
    assert (
        finished_batches(spark, retrained_model_dir),
        finished_batches(spark, unchanged_model_dir),
    ) == ([0, 1], [0])
    assert TreeModel.load(spark, retrained_model_dir).info.train_rows == 4


@pytest.fixture(scope="module")
def model_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("model"))
    train_from_files(read_table(spark, small_dir, "training_files"), output_dir)
    return output_dir


def compute_batch_scores(spark, data_dir, model_dir):
    scored_df = TreeModel.load(spark, model_dir).predict(
        drops.feature_job(spark, data_dir)
    )
    return scored_df.select(
        "folder", "account_id", "patch_group_instances", "prediction"
    )


def test_streaming_scores_match_batch_scores(
    spark, feed, small_dir, messy_dir, model_dir, out
):
    job = workbooks.DropScoring(spark, model_dir, out)
    feed.deliver(messy_dir, ["drop_files"], job.start)
    assert_same_rows(job.read(), compute_batch_scores(spark, messy_dir, model_dir))
    assert_same_rows(
        streams.stream_scoring(spark, small_dir),
        compute_batch_scores(spark, small_dir, model_dir),
    )


def test_newly_selected_workbook_overwrites_scores_even_when_empty(
    spark, feed, model_dir, out
):
    job = workbooks.DropScoring(spark, model_dir, out)
    for name, accounts, expected in (
        ("m", "AB", "AB"),
        ("z", "Z", "AB"),
        ("f", "C", "C"),
        ("a", "", ""),
    ):
        feed.add(
            "drop_files",
            [
                make_upload_row(
                    f"s3://b/{name}.xlsx",
                    make_inventory_workbook(
                        [make_server_row(account_id=a) for a in accounts]
                    ),
                )
            ],
        )
        job.start(feed.stream("drop_files")).awaitTermination()
        assert rows(job.read(), "account_id") == list(zip(expected))


def test_selected_zero_byte_file_clears_scores(spark, tmp_path, model_dir, out):
    job = workbooks.DropScoring(spark, model_dir, out)
    for files, expected in (
        ({"m.xlsx": make_inventory_workbook([make_server_row()])}, [("A",)]),
        ({"_a.xlsx": b""}, []),
    ):
        job.start(
            workbooks.UploadFolder(spark, write_file_tree(tmp_path / "in", files))
        ).awaitTermination()
        assert rows(job.read(), "account_id") == expected


def test_only_snapshots_with_new_rows_are_retrained(spark, feed, out):
    job = inventory.SnapshotRetraining(spark, out, settings=SMALL_FOREST_SETTINGS)
    reports_df = make_table_df(
        spark,
        "compliance_labels",
        [
            report(a, 10.0 * i, week_date(week))
            for i, a in enumerate("ABCDEF")
            for week in range(3)
        ],
    )

    def start_query():
        return job.start(feed.stream("server_inventory"), lambda: reports_df)

    feed.add(
        "server_inventory",
        [
            make_server_row(account_id=a, snapshot_date=week_date(week))
            for week, accounts in enumerate(["ABC", "AB", "A"])
            for a in accounts
        ],
    )
    start_query().awaitTermination()
    feed.add(
        "server_inventory", [make_server_row(account_id=account) for account in "CDEFG"]
    )
    feed.crash_then_resume(start_query)
    assert rows(job.read(), "snapshot_date", "train_rows", "test_rows") == [
        (week_date(0), 4, 2),
        (week_date(1), 1, 1),
    ]
    assert TreeModel.load(spark, job.model_dir(week_date(0))).info.train_rows == 4
    assert [
        finished_batches(spark, job.model_dir(week_date(week))) for week in (1, 2)
    ] == [[0], []]


def test_stored_totals_are_repartitioned_to_limit_rows_per_task(
    spark, feed, out, monkeypatch
):
    monkeypatch.setattr(inventory, "TOTALS_PER_TASK", 3)
    job = inventory.LiveTrainingTable(spark, out)
    feed.add(
        "server_inventory", [make_server_row(resource_id=f"i-{i}") for i in range(33)]
    )
    feed.add("compliance_labels", [report("A", 50.0)])
    job.start(
        feed.stream("server_inventory"), feed.stream("compliance_labels")
    ).awaitTermination()
    assert rows(job.read(), "patch_group_instances", "compliance_percentage") == [
        (33, 50.0)
    ]
    assert ", 11), REPARTITION_BY_NUM" in get_physical_plan(
        inventory._recompute_changed_features(job.read(), job.totals)
    )
