from collections import Counter

import pytest

from patchgauge.ml import examples as examples_module
from patchgauge.ml.examples import hold_out, with_account_folds, with_random_rank
from patchgauge.ml.metrics import regression_metrics
from patchgauge.session import create_local_dataframe
from tests.support import get_physical_plan, rows


def make_examples_df(spark, count, num_partitions=3):
    return spark.range(count, numPartitions=num_partitions).selectExpr(
        "id", "string(id) AS example_id"
    )


def held_out(split_df):
    return rows(split_df.filter("is_test"), "id")


@pytest.mark.parametrize(
    "count, share, expected",
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (16, 0.2, 4), (100, 0.07, 7)],
)
def test_holdout_size_is_exact(spark, count, share, expected):
    assert len(held_out(hold_out(make_examples_df(spark, count), share))) == expected


def test_split_depends_only_on_seed(spark):
    split_df = hold_out(make_examples_df(spark, 500))
    assert "Exchange" not in get_physical_plan(split_df)
    assert held_out(
        hold_out(make_examples_df(spark, 500, 1).repartition(7))
    ) == held_out(split_df)
    assert held_out(hold_out(make_examples_df(spark, 500), seed=1)) != held_out(
        split_df
    )


@pytest.mark.parametrize("limit", [1000, 1])
def test_count_based_selection_matches_direct_sort(spark, monkeypatch, limit):
    expected_ids = held_out(hold_out(make_examples_df(spark, 30_000)))
    monkeypatch.setattr(examples_module, "MAX_SORTED_TICKETS", limit)
    assert held_out(hold_out(make_examples_df(spark, 30_000))) == expected_ids


def test_random_rank_is_a_different_permutation_per_group(spark):
    two_groups_df = make_examples_df(spark, 2000).selectExpr(
        "*", "explode(array('x', 'y')) AS side"
    )
    ranked_rows = rows(
        with_random_rank(two_groups_df, "example_id", 1, ["side"]),
        "side",
        "id",
        "place",
    )
    x_ranks, y_ranks = (
        [rank for side, _, rank in ranked_rows if side == group] for group in "xy"
    )
    assert sorted(x_ranks) == sorted(y_ranks) == list(range(1, 2001))
    assert x_ranks != y_ranks


def test_folds_are_grouped_by_account_and_balanced(spark):
    examples_df = make_examples_df(spark, 200).selectExpr(
        "*", "if(id < 10, NULL, string(id % 13)) AS account_id"
    )
    fold_assignments = {
        (account_id or -row_id, fold)
        for row_id, account_id, fold in rows(
            with_account_folds(examples_df, 5), "id", "account_id", "fold"
        )
    }
    assert Counter(fold for _, fold in fold_assignments) == {
        1: 5,
        2: 5,
        3: 5,
        4: 4,
        5: 4,
    }


def test_regression_metrics_match_hand_computed_values(spark):
    pairs_by_case = {
        "plain": [(10, 12), (20, 18), (30, 33), (40, None)],
        "single": [(1, 3)],
        "constant and right": [(0.1, 0.1)] * 3,
        "constant and wrong": [(5, 5), (5, 7)],
    }
    predictions_df = create_local_dataframe(
        spark,
        [(case, *pair) for case in pairs_by_case for pair in pairs_by_case[case]],
        "case string, y double, guess double",
    )
    metrics = {
        row.pop("case"): tuple(row.values())
        for row in rows(
            regression_metrics(predictions_df, ["case"], label="y", prediction="guess")
        )
    }
    assert metrics == {
        "plain": pytest.approx((3, 7 / 3, (17 / 3) ** 0.5, 0.915)),
        "single": (1, 2, 2, None),
        "constant and right": (3, 0, 0, 1),
        "constant and wrong": (2, 1, 2**0.5, 0),
    }
