import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from patchgauge.operators.features import account_features
from patchgauge.plans import inventory_jobs, upserts
from patchgauge.session import create_local_dataframe
from patchgauge.sources.tables import read_inventory, read_table, split_by_time
from patchgauge.storage import keyed
from patchgauge.storage.scratch import get_scratch_root
from tests.support import (
    assert_same_rows,
    report,
    rows,
    make_server_row,
    run_duckdb_query,
    make_table_df,
    week_date,
)


def merge_in_reverse_with_replay(merge_fn, batches, output_dir):
    for batch in (*reversed(batches), batches[1]):
        merged_df = merge_fn(batch, output_dir)
    return merged_df


def test_server_merges_are_commutative_and_idempotent(spark, messy_dir, out):
    batches = split_by_time(read_inventory(spark, messy_dir), "loaded_at", 3)
    merged_df = merge_in_reverse_with_replay(
        upserts.merge_current_servers, batches, out
    )
    assert_same_rows(
        merged_df.drop("loaded_at"),
        run_duckdb_query(messy_dir, "upsert_current_servers"),
    )


def test_feature_merges_are_commutative_and_idempotent(spark, messy_dir, out):
    batches = [
        account_features(batch_df)
        for batch_df in split_by_time(
            read_inventory(spark, messy_dir), "snapshot_date", 3
        )
    ]
    merged_df = merge_in_reverse_with_replay(
        upserts.merge_current_features, batches, out
    )
    assert_same_rows(merged_df, run_duckdb_query(messy_dir, "upsert_current_features"))


def test_label_merges_are_commutative_and_idempotent(spark, messy_dir, out):
    batches = split_by_time(
        read_table(spark, messy_dir, "compliance_labels"), "reported_at", 2
    )
    merged_df = merge_in_reverse_with_replay(upserts.merge_label_reports, batches, out)
    assert_same_rows(merged_df, run_duckdb_query(messy_dir, "merge_label_reports"))


def test_invalid_reports_are_quarantined_once(spark, out):
    reports = [
        report("A", 5.0),
        report("A", 101.0),
        report("A", float("nan")),
        report(None, 1.0),
        report("A", 1.0, None),
    ]
    for _ in range(2):
        assert rows(
            upserts.merge_label_reports(
                make_table_df(spark, "compliance_labels", reports), out
            ),
            "compliance_percentage",
        ) == [(5.0,)]
    reasons = rows(spark.read.parquet(f"{out}/invalid_reports/batch=1"), "reason")
    assert reasons == [
        ("no_account",),
        ("no_percentage",),
        ("no_snapshot_date",),
        ("percentage_out_of_range",),
    ]


def test_corrected_features_overwrite_the_same_snapshot(spark, out):
    for state in ("running", "stopped"):
        merged_df = upserts.merge_current_features(
            account_features(
                make_table_df(
                    spark, "server_inventory", [make_server_row(ec2_state=state)]
                )
            ),
            out,
        )
    assert rows(merged_df, "stopped_instances") == [(1,)]


def test_failed_merge_leaves_table_unchanged(spark, messy_dir, out):
    upserts.merge_current_servers(
        make_table_df(spark, "server_inventory", [make_server_row()]), out
    )
    failing_df = read_inventory(spark, messy_dir).withColumn(
        "uptime", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(PySparkException):
        upserts.merge_current_servers(failing_df, out)
    assert rows(
        upserts.merge_current_servers(
            make_table_df(spark, "server_inventory", []), out
        ),
        "resource_id",
    ) == [("i-1",)]


def test_late_rows_backfill_published_features_idempotently(spark, messy_dir, out):
    inventory_df = read_inventory(spark, messy_dir)
    upserts.publish_on_time_features(inventory_df, out)
    for _ in range(2):
        changes_df = upserts.merge_late_rows(inventory_df, out)
        assert_same_rows(
            upserts.published_features(spark, out).read(),
            run_duckdb_query(messy_dir, "account_features"),
        )
    assert (
        spark.read.parquet(f"{out}/published_features/batch=2").count()
        == changes_df.count()
    )


def test_upserts_match_dict_semantics_with_bounded_read_amplification(
    spark, out, monkeypatch
):
    rng = random.Random(1)
    expected = {}
    table = keyed.UpsertTable(spark, out, "key int, value int", ["key"])
    hot_key_df = create_local_dataframe(spark, [(0,)], "key int")
    file_counts = []
    for batch_id in range(41):
        changes = dict.fromkeys([0, *rng.sample(range(30), batch_id % 4)], batch_id)
        file_counts.append(
            len(table.read(before=batch_id, near=hot_key_df).inputFiles())
        )
        if batch_id % 7 == 0:
            assert rows(table.read(before=batch_id), "key", "value") == sorted(
                expected.items(), key=repr
            )
        table.upsert(
            create_local_dataframe(spark, changes.items(), "key int, value int"),
            batch_id,
        )
        expected |= changes
        monkeypatch.setattr(
            keyed, "finished_batches", lambda *_: pytest.fail("all batches were listed")
        )
    assert rows(table.read(), "key", "value") == sorted(expected.items(), key=repr)
    assert max(file_counts) == max(file_counts[:6]) == table.MAX_LAYERS


def test_batch_does_not_read_or_rewrite_other_snapshots(spark, out, monkeypatch):
    monkeypatch.setattr(keyed.KeyedTable, "MAX_LAYERS", 1)
    table = keyed.KeyedTable(spark, out, "snapshot_date date", ["snapshot_date"])
    old_df, new_df = (
        create_local_dataframe(spark, [(day,)], "snapshot_date date")
        for day in (None, week_date(1))
    )
    initial_files = table.add(old_df, 0).inputFiles()
    for batch_id in (1, 2, 2, 3):
        table.add(new_df, batch_id)
    table.add(new_df.limit(0), 4)
    assert table.read(near=old_df).inputFiles() == initial_files
    assert len(table.read(near=new_df).inputFiles()) == 1
    assert rows(table.read(), "snapshot_date") == [(None,), *3 * [(week_date(1),)]]


@pytest.mark.parametrize(
    "write",
    [inventory_jobs.write_filtered_snapshot, inventory_jobs.write_account_features],
)
def test_snapshot_is_cleared_when_all_its_rows_are_filtered_out(spark, out, write):
    write(
        make_table_df(
            spark,
            "server_inventory",
            [make_server_row(snapshot_date=week_date(week)) for week in range(3)],
        ),
        out,
    )
    cleared_df = write(
        make_table_df(
            spark, "server_inventory", [make_server_row(patch_group="manual")]
        ),
        out,
    )
    assert set(rows(cleared_df, "snapshot_date")) == {(week_date(1),), (week_date(2),)}
    rewritten_df = write(
        make_table_df(
            spark,
            "server_inventory",
            [
                make_server_row(),
                make_server_row(snapshot_date=week_date(1), patch_group=None),
            ],
        ),
        out,
    )
    assert sorted(rows(rewritten_df, "snapshot_date")) == [
        (week_date(0),),
        (week_date(2),),
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
