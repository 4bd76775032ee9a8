"""Tests for code paths that only large or skewed inputs trigger."""

import random
from collections import Counter
from itertools import combinations

import pytest

from patchgauge.functions.text import to_sql_literal
from patchgauge.operators import joins
from patchgauge.operators.cofailure import find_cofailing_patches
from patchgauge.operators.linkage import group_linked_accounts
from patchgauge.queries import streams, upkeep
from patchgauge.sources.tables import read_inventory
from tests.support import (
    assert_same_rows,
    make_patch_list,
    get_physical_plan,
    rows,
    make_server_row,
    run_duckdb_query,
    make_table_df,
)


def test_long_chain_and_hub_each_form_one_connected_component(spark):
    chain_accounts = [f"c{i:03}" for i in range(200)]
    random.Random(1).shuffle(chain_accounts)
    edges = [
        (account, f"i-{i + offset}")
        for i, account in enumerate(chain_accounts)
        for offset in (0, 1)
    ]
    edges += [(f"h{i:03}", "i-hub") for i in range(150)] + [
        ("x", "unknown"),
        ("y", "unknown"),
    ]
    inventory_df = make_table_df(
        spark,
        "server_inventory",
        [make_server_row(account_id=a, resource_id=r) for a, r in edges],
    )
    assert set(rows(group_linked_accounts(inventory_df), "group_id", "group_size")) == {
        ("c000", 200),
        ("h000", 150),
        ("x", 1),
        ("y", 1),
    }


def test_tiling_does_not_change_pair_counts(spark, messy_dir):
    tiled_df = find_cofailing_patches(read_inventory(spark, messy_dir), tile_size=2)
    assert_same_rows(tiled_df, run_duckdb_query(messy_dir, "patches_failing_together"))


def test_oversized_scans_are_counted_without_exploding_all_pairs(spark):
    """Two scans fail all 40,000 patches (800 million pairs each); the remaining scans fail two patches each."""
    inventory_df = spark.range(20_000).selectExpr(
        "date'2025-02-02' AS snapshot_date",
        "'sat_22:00' AS patch_group",
        "explode(array('unknown', '', string(id))) AS resource_id",
        f"replace({to_sql_literal(make_patch_list(('a#', 'Failed'), ('b#', 'Failed')))}, '#', string(id)) AS failed_patch",
    )
    assert (
        rows(find_cofailing_patches(inventory_df), "scans_both", "jaccard")
        == [(3, 1.0)] * 20_000
    )


def test_pair_counts_are_exact_for_many_oversized_scans(spark):
    rng = random.Random(1)
    scans = [
        sorted(f"KB{i:03}" for i in rng.sample(range(600), 300)) for _ in range(16)
    ]
    patch_lists = (
        make_patch_list(*((kb_id, "Failed") for kb_id in scan)) for scan in scans
    )
    inventory_rows = [
        make_server_row(resource_id=f"i-{i}", failed_patch=cell)
        for i, cell in enumerate(patch_lists)
    ]
    pair_counts = Counter(pair for scan in scans for pair in combinations(scan, 2))
    result_df = find_cofailing_patches(
        make_table_df(spark, "server_inventory", inventory_rows), tile_size=32
    )
    assert set(rows(result_df, "kb_a", "kb_b", "scans_both")) == {
        (*pair, n) for pair, n in pair_counts.items() if n >= 3
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (upkeep.refresh_features_for_late_rows, "refresh_features_for_late_rows"),
        (streams.stream_account_features, "account_features"),
        (streams.stream_label_join, "training_table"),
    ],
)
def test_results_match_sql_when_keys_exceed_broadcast_limit(
    spark, messy_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    assert_same_rows(query(spark, messy_dir), run_duckdb_query(messy_dir, statement))


def test_aqe_splits_skewed_partition_in_lookup_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS key"
    )
    joined_df = joins.join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(joined_df)
