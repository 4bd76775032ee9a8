"""Test model analyses against NumPy where an exact result exists, and by holdout accuracy otherwise."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from patchgauge.ml import attribution, challengers, validation
from patchgauge.ml.examples import hold_out
from patchgauge.ml.model import TreeModel
from patchgauge.plans.training import load_examples
from patchgauge.queries import models
from patchgauge.schema import FEATURES
from patchgauge.sources.tables import read_table
from tests.support import (
    add_to_table,
    assert_same_rows,
    report,
    rows,
    make_server_row,
    run_duckdb_query,
    week_date,
)


def load_training_examples(spark, data_dir):
    return load_examples(read_table(spark, data_dir, "training_files"))


def to_numpy_matrix(records, *columns):
    return np.array(
        [[row[name] for name in columns] for row in rows(records)], dtype=float
    )


@pytest.fixture(scope="module")
def label_spread(spark, medium_dir):
    return to_numpy_matrix(load_training_examples(spark, medium_dir), "label").std()


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ridge_weights_solve_the_normal_equations(spark, data_dir):
    matrix = np.nan_to_num(
        to_numpy_matrix(load_training_examples(spark, data_dir), *FEATURES, "label")
    )
    x, y = matrix[:, :-1], matrix[:, -1]
    z = (x - x.mean(0)) / np.where(np.ptp(x, axis=0) > 0, x.std(0), np.inf)
    weights = np.linalg.solve(
        z.T @ z / len(y) + 0.1 * np.eye(len(FEATURES)), z.T @ (y - y.mean()) / len(y)
    )
    expected = {"intercept": y.mean(), **dict(zip(FEATURES, weights, strict=True))}
    assert dict(
        rows(models.linear_baseline(spark, data_dir), "term", "weight")
    ) == pytest.approx(expected, abs=1e-9)


def test_feature_profile_excludes_nulls_from_statistics(spark, data_dir):
    examples = rows(load_training_examples(spark, data_dir))
    expected = []
    for feature in FEATURES:
        x, y = to_numpy_matrix(
            [row for row in examples if row[feature] is not None], feature, "label"
        ).T
        stats = {
            "min_value": x.min(),
            "max_value": x.max(),
            "mean_value": x.mean(),
            "std_value": x.std(ddof=1),
        }
        correlation = np.corrcoef(x, y)[0, 1] if np.ptp(x) else None
        expected.append(
            {
                "feature": feature,
                "null_count": len(examples) - len(x),
                **stats,
                "label_correlation": correlation,
            }
        )
    assert_same_rows(models.feature_profile(spark, data_dir), expected)


def test_feature_drift_matches_numpy_psi(spark, data_dir):
    examples = rows(load_training_examples(spark, data_dir))
    features = rows(run_duckdb_query(data_dir, "account_features"))
    expected = []

    def get_sorted_values(records, feature):
        return np.sort(
            np.nan_to_num(to_numpy_matrix(records, feature)).round(6).ravel()
        )

    def compute_bin_proportions(sample, bin_edges):
        return (
            np.bincount(
                np.searchsorted(bin_edges, sample), minlength=len(bin_edges) + 1
            )
            + 0.5
        ) / (len(sample) + 0.5 * (len(bin_edges) + 1))

    for feature in FEATURES:
        train_values = get_sorted_values(examples, feature)
        bin_edges = np.unique(
            [
                train_values[math.ceil(k * len(train_values) / 10) - 1]
                for k in range(1, 10)
            ]
        )
        for snapshot_date in {row["snapshot_date"] for row in features}:
            current_values = get_sorted_values(
                [row for row in features if row["snapshot_date"] == snapshot_date],
                feature,
            )
            p = compute_bin_proportions(current_values, bin_edges)
            q = compute_bin_proportions(train_values, bin_edges)
            expected.append(
                {
                    "snapshot_date": snapshot_date,
                    "feature": feature,
                    "bins": len(q),
                    "psi": np.sum((p - q) * np.log(p / q)),
                }
            )
    assert_same_rows(models.feature_drift(spark, data_dir), expected)


def test_segment_clustering_converges(spark, data_dir):
    results = rows(models.account_segments(spark, data_dir))
    points = np.array([row["point"] for row in results])
    segments = np.array([row["segment"] for row in results])
    centroids = np.array(
        [
            centroid
            for _, centroid in sorted(
                {(row["segment"], tuple(row["centre"])) for row in results}
            )
        ]
    )
    assert len(results) == sum(
        row["patch_group_instances"] > 0
        for row in rows(run_duckdb_query(data_dir, "account_features"))
    )
    assert len(centroids) == 5
    assert (
        np.abs([points[segments == i + 1].mean(0) for i in range(5)] - centroids).max()
        < 0.01
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) + 1 == segments).all()
    assert squared_distances.min(1).sum() < 0.7 * ((points - points.mean(0)) ** 2).sum()


def test_one_segment_per_distinct_point_when_fewer_than_k(spark, tmp_path):
    add_to_table(
        tmp_path,
        "server_inventory",
        [
            make_server_row(),
            make_server_row(account_id="B"),
            make_server_row(account_id="C", ec2_state="stopped"),
        ],
    )
    assert rows(
        models.account_segments(spark, str(tmp_path)), "account_id", "segment"
    ) == [
        ("A", 1),
        ("B", 1),
        ("C", 2),
    ]


def test_cross_validation_predicts_unseen_accounts(spark, medium_dir, label_spread):
    results = rows(models.cross_validate_forest(spark, medium_dir))
    account_folds = {
        (row["account_id"], row["fold"])
        for row in results
        if row["account_id"] is not None
    }
    assert len(account_folds) == len(dict(account_folds)) and {
        fold for _, fold in account_folds
    } == {1, 2, 3, 4, 5}
    assert (
        np.sqrt(np.mean(np.diff(to_numpy_matrix(results, "label", "prediction")) ** 2))
        < 0.65 * label_spread
    )


@pytest.mark.parametrize(
    "study, held_out",
    [
        (validation.cross_validate, "fold = 2"),
        (validation.prediction_intervals, "is_test"),
        (validation.backtest_newest_snapshot, "is_test"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, small_dir, study, held_out):
    synthetic_date = F.date_add(F.lit(week_date(0)), F.col("record_no") % 3)
    examples_df = load_training_examples(spark, small_dir).withColumn(
        "snapshot_date", synthetic_date
    )
    original_predictions = rows(study(examples_df).filter(held_out).drop("label"))
    is_held_out = F.col("example_id").isin(
        [row["example_id"] for row in original_predictions]
    )
    perturbed_df = examples_df.withColumn(
        "label", F.when(is_held_out, 1000 - F.col("label")).otherwise(F.col("label"))
    )
    assert len(original_predictions) > 10
    assert_same_rows(
        study(perturbed_df).filter(held_out).drop("label"), original_predictions
    )


def test_tuning_saves_and_evaluates_only_the_best_model(
    spark, medium_dir, label_spread, out
):
    results = rows(
        validation.tune_forest(load_training_examples(spark, medium_dir), out)
    )
    best = min(
        results,
        key=lambda row: (row["validation_rmse"], row["trees"], row["max_depth"]),
    )
    assert len({row["validation_rmse"] for row in results}) == 6
    assert [
        row for row in results if row["is_best"] or row["test_rmse"] is not None
    ] == [best]
    assert best["validation_rows"] == math.ceil(
        (best["validation_rows"] + best["train_rows"]) / 5
    )
    assert best["test_rmse"] < label_spread
    model_info = TreeModel.load(spark, out).info
    assert (model_info.trees, model_info.max_depth) == (
        best["trees"],
        best["max_depth"],
    )


def test_prediction_intervals_have_90_percent_coverage(spark, medium_dir, label_spread):
    results = rows(models.prediction_intervals(spark, medium_dir))
    assert all(row["lower_bound"] is None for row in results if not row["is_test"])
    lower, prediction, upper, label = to_numpy_matrix(
        [row for row in results if row["is_test"]],
        "lower_bound",
        "prediction",
        "upper_bound",
        "label",
    ).T
    assert ((lower <= prediction) & (prediction <= upper)).all()
    assert 0.82 <= np.mean((lower <= label) & (label <= upper)) <= 0.98
    assert np.mean(upper - lower) < 2.5 * label_spread


def test_permutation_importance_ranks_informative_feature_first(spark, medium_dir):
    top_feature = max(
        rows(models.permutation_importance(spark, medium_dir)),
        key=lambda row: row["rmse_increase"],
    )
    assert top_feature["rmse_increase"] > 1 and not top_feature["feature"].startswith(
        ("windows", "linux", "old")
    )


def test_constant_feature_has_zero_permutation_importance(spark, messy_dir):
    examples_df = load_training_examples(spark, messy_dir).withColumn(
        "label", F.coalesce("windows_count", F.lit(0.0))
    )
    rmse_increase = dict(
        rows(
            attribution.permutation_importance(examples_df), "feature", "rmse_increase"
        )
    )
    assert set(rmse_increase) == set(FEATURES)
    assert (
        rmse_increase["linux_count"] == 0
        and max(rmse_increase, key=rmse_increase.get) == "windows_count"
    )


def test_feature_elimination_preserves_accuracy_with_eight_features(spark, medium_dir):
    by_feature_count = {
        row["feature_count"]: row
        for row in rows(models.eliminate_features(spark, medium_dir))
    }
    assert sorted(
        row["dropped_feature"] for row in by_feature_count.values()
    ) == sorted(FEATURES)
    assert (
        by_feature_count[8]["test_rmse"]
        <= 1.2 * by_feature_count[19]["test_rmse"]
        < by_feature_count[1]["test_rmse"]
    )


def test_boosting_reduces_error_over_rounds(spark, medium_dir):
    rounds = sorted(
        rows(models.boosted_challenger(spark, medium_dir)),
        key=lambda row: row["round_no"],
    )
    train_rmse, validation_rmse = to_numpy_matrix(
        rounds, "train_rmse", "validation_rmse"
    ).T
    assert len(rounds) <= 51 and (np.diff(train_rmse) <= 0).all()
    assert [row["round_no"] for row in rounds if row["is_best"]] == [
        validation_rmse.argmin()
    ]
    assert validation_rmse.min() < 0.6 * validation_rmse[0]


def test_boosting_stops_early_on_noise_and_saves_best_round(spark, messy_dir, out):
    examples_df = load_training_examples(spark, messy_dir)
    rounds = rows(challengers.fit_boosted_trees(examples_df, out))
    (best,) = (row for row in rounds if row["is_best"])
    assert len(rounds) == best["round_no"] + 6
    validation_df = hold_out(examples_df, flag="is_validation").filter("is_validation")
    assert validation.measure_rmse(
        TreeModel.load(spark, out), validation_df
    ) == pytest.approx(best["validation_rmse"])


def test_forecast_is_null_without_an_earlier_week(spark, tmp_path):
    add_to_table(tmp_path, "server_inventory", [make_server_row()])
    add_to_table(tmp_path, "compliance_labels", [report("A", 50.0, week_date(1))])
    forecast_df = models.forecast_next_snapshot(spark, str(tmp_path))
    assert rows(forecast_df, "next_label", "is_test", "prediction") == [
        (50.0, True, None)
    ]


def test_boosting_does_not_recompute_earlier_tree_predictions(
    spark, small_dir, out, monkeypatch
):
    original_fit = challengers.DecisionTreeRegressor.fit
    plans = []
    cached_rdd_ids_per_round = []

    def fit_spy(estimator, train_df):
        plans.append(
            train_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .partition("InMemoryRelation")[0]
        )
        cached_rdd_ids_per_round.append(
            set(spark.sparkContext._jsc.getPersistentRDDs()) - initial_rdd_ids
        )
        return original_fit(estimator, train_df)

    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(challengers.DecisionTreeRegressor, "fit", fit_spy)
    challengers.fit_boosted_trees(
        load_training_examples(spark, small_dir), out, max_rounds=3
    )
    assert [plan.count("UDF") for plan in plans] == [0, 0, 0]
    assert list(map(len, cached_rdd_ids_per_round)) == [1, 1, 1]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
