"""Test the jobs that train the full-size random forest by their accuracy on holdout data."""

import logging
import math
import re
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from patchgauge.ml.examples import to_examples
from patchgauge.ml.forest import fit_forest
from patchgauge.ml.model import TreeModel
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.plans import training
from patchgauge.plans.promotion import promote_if_better
from patchgauge.queries import models, streams
from patchgauge.schema import (
    ACCOUNT_KEY,
    FEATURE_HEADERS,
    FEATURES,
    LABEL_COLUMN,
    LABEL_HEADER,
)
from patchgauge.sources.tables import read_table
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    csv_file,
    report,
    rows,
    make_server_row,
    run_duckdb_query,
    make_table_df,
    make_upload_row,
    week_date,
    make_inventory_workbook,
)


def compute_relative_rmse(predictions, label_col="label"):
    """Return the test RMSE divided by the RMSE of a baseline that predicts the mean training label.

    Also assert that exactly the test rows have predictions, all within the range of the training labels.
    """
    train_labels = [row[label_col] for row in predictions if not row["is_test"]]
    y_true, y_pred = np.array(
        [(row[label_col], row["prediction"]) for row in predictions if row["is_test"]]
    ).T
    assert all((row["prediction"] is not None) == row["is_test"] for row in predictions)
    assert min(train_labels) <= y_pred.min() and y_pred.max() <= max(train_labels)
    return np.linalg.norm(y_true - y_pred) / np.linalg.norm(
        y_true - np.mean(train_labels)
    )


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return {
        (row["snapshot_date"], row["account_id"]): row
        for row in rows(models.score_accounts(spark, medium_dir))
    }


@pytest.fixture(scope="module")
def labels(medium_dir):
    return {
        (snapshot_date, account): value
        for snapshot_date, account, value in rows(
            run_duckdb_query(medium_dir, "merge_label_reports"),
            *ACCOUNT_KEY,
            LABEL_COLUMN,
        )
    }


def test_training_job_metrics_match_holdout_predictions(spark, medium_dir):
    (metrics,), predictions = rows(models.train_job(spark, medium_dir)), rows(
        models.predict_compliance(spark, medium_dir)
    )
    assert (
        metrics["test_rows"]
        == math.ceil(len(predictions) / 5)
        == len(predictions) - metrics["train_rows"]
    )
    assert metrics["mae"] <= metrics["rmse"] < 0.6 * metrics["baseline_rmse"]
    assert metrics["rmse"] / metrics["baseline_rmse"] == pytest.approx(
        compute_relative_rmse(predictions)
    )
    split_columns = ("file_id", "record_no", "label", "is_test")
    assert rows(predictions, *split_columns) == rows(
        models.train_test_split(spark, medium_dir), *split_columns
    )


def test_training_job_saves_model_logs_metrics_and_quarantines_invalid_records(
    spark, messy_dir, out, caplog
):
    with caplog.at_level(logging.INFO, "patchgauge"):
        training.run_training_job(read_table(spark, messy_dir, "training_files"), out)
    assert re.search(r"MAE \d+\.\d{4}, RMSE \d+\.\d{4}, R2 -?\d+\.\d{4}\n", caplog.text)
    model_info = TreeModel.load(spark, out).info
    assert (
        model_info.features,
        model_info.trees,
        model_info.max_depth,
        model_info.seed,
    ) == (list(FEATURES), 300, 20, 42)
    rejection_reasons = {
        status
        for (status,) in rows(spark.read.parquet(f"{out}/rejected_records"), "status")
    }
    assert rejection_reasons == {
        "no_label_column",
        "field_count",
        "bad_number",
        "no_label",
    }


def test_training_requires_at_least_two_records(spark, out):
    def make_files_df(*labels):
        return make_table_df(
            spark, "training_files", [csv_file("\n".join([LABEL_HEADER, *labels]))]
        )

    metrics_df = training.run_training_job(make_files_df("10", "30"), out).metrics
    assert rows(metrics_df, "train_rows", "rmse", "r2") == [(1, 20.0, None)]
    for insufficient_df in (make_files_df("10"), make_files_df()):
        with pytest.raises(ValueError, match="at least two"):
            training.run_training_job(insufficient_df, out)


def test_holdout_labels_do_not_leak_into_model(spark, messy_dir, out):
    original_result = training.train_forest(
        training.load_examples(read_table(spark, messy_dir, "training_files")), out
    )
    perturbed_df = original_result.split.withColumn(
        "label", F.expr("if(is_test, 1000, label)")
    ).drop("is_test")
    assert_same_rows(
        training.train_forest(perturbed_df, out).model.nodes,
        original_result.model.nodes,
    )


def test_feature_importances_and_saved_tree_structure(spark, medium_dir):
    importances = dict(
        rows(models.fit_random_forest(spark, medium_dir), "feature", "importance")
    )
    assert set(importances) == set(FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert all(
        importances["total_noncompliance_log_score"] > importances[feature] >= 0
        for feature in FEATURES
        if feature.startswith(("win", "lin"))
    )
    trees = rows(models.persist_model(spark, medium_dir))
    assert sorted(tree["tree"] for tree in trees) == list(range(300))
    assert all(
        tree["nodes"] == 2 * tree["leaves"] - 1 and 10 < tree["depth"] <= 20
        for tree in trees
    )


def test_scores_cover_all_accounts_and_correlate_with_labels(
    medium_dir, scores, labels
):
    columns = (*ACCOUNT_KEY, "patch_group_instances")
    assert rows(scores.values(), *columns) == rows(
        run_duckdb_query(medium_dir, "account_features"), *columns
    )
    prediction_label_pairs = np.array(
        [
            (row["prediction"], labels[key])
            for key, row in scores.items()
            if key in labels
        ]
    )
    assert np.corrcoef(prediction_label_pairs.T)[0, 1] > 0.6


def test_monitoring_aggregates_errors_by_snapshot_and_size_band(
    spark, medium_dir, scores, labels
):
    groups = defaultdict(list)
    for key in scores.keys() & labels.keys():
        instance_count = scores[key]["patch_group_instances"]
        groups[
            key[0],
            ["small", "medium", "large"][
                (instance_count >= 5) + (instance_count >= 50)
            ],
        ].append(key)
    expected = []
    for (snapshot_date, size_band), keys in groups.items():
        errors = np.array([scores[key]["prediction"] - labels[key] for key in keys])
        metrics = {
            "mean_label": np.mean([labels[key] for key in keys]),
            "bias": errors.mean(),
            "mae": abs(errors).mean(),
        }
        expected.append(
            {
                "snapshot_date": snapshot_date,
                "size_band": size_band,
                "accounts": len(keys),
                **metrics,
                "rmse": np.mean(errors**2) ** 0.5,
            }
        )
    assert_same_rows(models.monitor_model_error(spark, medium_dir), expected)


def test_base_value_and_feature_contributions_sum_to_prediction(
    spark, medium_dir, scores
):
    explanations = defaultdict(list)
    for row in sorted(
        rows(models.explain_predictions(spark, medium_dir)),
        key=lambda row: row["fix_order"],
    ):
        explanations[row["snapshot_date"], row["account_id"]].append(row)
    assert explanations.keys() == scores.keys()
    for key, account_rows in explanations.items():
        contributions = [row["contribution"] for row in account_rows]
        assert len(account_rows) == len(FEATURES) and contributions == sorted(
            contributions
        )
        assert account_rows[0]["base_value"] + sum(contributions) == pytest.approx(
            scores[key]["prediction"]
        )


def test_workflow_outperforms_mean_baseline(spark, medium_dir):
    predictions = rows(models.features_to_model(spark, medium_dir))
    assert sum(row["is_test"] for row in predictions) == math.ceil(len(predictions) / 5)
    assert compute_relative_rmse(predictions) < 1


def test_workflow_uses_latest_label_as_of_utc_upload_date(spark, out):
    just_before_week_2 = BASE_TIMESTAMP + timedelta(days=13, hours=11, minutes=59)
    files = [
        make_upload_row(
            "s3://b/raw/a.xlsx",
            make_inventory_workbook(
                [make_server_row(account_id=account) for account in "ABCD"]
            ),
            just_before_week_2,
        )
    ]
    reports = [
        report("A", value, week_date(week))
        for week, value in enumerate([10.0, 20.0, 30.0])
    ]
    reports += [
        report("B", 40.0, just_before_week_2.date()),
        report("C", 50.0, week_date(2)),
    ]
    result = training.run_workflow(
        make_table_df(spark, "drop_files", files),
        make_table_df(spark, "compliance_labels", reports),
        out,
        f"{out}/m",
    )
    assert rows(result.predictions, "account_id", "label") == [("A", 20.0), ("B", 40.0)]


def test_workflow_does_not_save_model_without_features(spark, out):
    files_df = make_table_df(
        spark, "drop_files", [make_upload_row("s3://b/raw/a.xlsx", b"")]
    )
    with pytest.raises(ValueError):
        training.run_workflow(
            files_df,
            make_table_df(spark, "compliance_labels", [report("A", 1.0)]),
            out,
            f"{out}/m",
        )
    with pytest.raises(FileNotFoundError):
        TreeModel.load(spark, f"{out}/m")


def test_forecast_is_backtested_on_latest_week(spark, medium_dir, scores, labels):
    forecast = rows(models.forecast_next_snapshot(spark, medium_dir))
    next_week_labels = {
        (snapshot_date, account): labels.get((snapshot_date + timedelta(7), account))
        for snapshot_date, account in scores
    }
    assert set(rows(forecast, *ACCOUNT_KEY, "next_label")) == {
        (*key, value) for key, value in next_week_labels.items() if value is not None
    }
    latest_date = max(row["snapshot_date"] for row in forecast)
    assert all(
        row["is_test"] == (row["snapshot_date"] == latest_date) for row in forecast
    )
    assert compute_relative_rmse(forecast, "next_label") < 1


def test_forests_trained_on_arrival_outperform_mean_baseline(spark, medium_dir):
    metrics = rows(streams.retrain_on_arrival(spark, medium_dir))
    labelled_dates = rows(
        run_duckdb_query(medium_dir, "labelled_features"), "snapshot_date"
    )
    assert {
        (row["snapshot_date"], row["train_rows"] + row["test_rows"]) for row in metrics
    } == {(*date_row, labelled_dates.count(date_row)) for date_row in labelled_dates}
    assert sum(row["rmse"] for row in metrics) < sum(
        row["baseline_rmse"] for row in metrics
    )
    (fleet_metrics,) = rows(streams.fleet_model_on_arrival(spark, medium_dir))
    assert fleet_metrics["rmse"] < fleet_metrics["baseline_rmse"]
    folder_metrics = [
        row
        for row in rows(streams.workflow_on_arrival(spark, medium_dir))
        if row["train_rows"] > 1
    ]
    assert sum(row["rmse"] for row in folder_metrics) < sum(
        row["baseline_rmse"] for row in folder_metrics
    )


def test_all_columns_training_uses_lagged_label_feature(spark, medium_dir, labels):
    results_by_feature = {
        row["feature"]: row
        for row in rows(models.train_on_all_columns(spark, medium_dir))
    }
    keys = rows(run_duckdb_query(medium_dir, "labelled_features"), *ACCOUNT_KEY)
    lag_feature = results_by_feature.pop("Previous_Compliance")
    assert set(results_by_feature) == set(FEATURE_HEADERS)
    assert lag_feature["mean_value"] == pytest.approx(
        np.mean([labels.get((d - timedelta(7), a), 0) for d, a in keys])
    )
    assert (
        lag_feature["importance"] > 0.1
        and lag_feature["rmse"] < 0.6 * lag_feature["baseline_rmse"]
    )


def test_all_columns_training_supports_arbitrary_column_names_and_order(spark, out):
    first_csv = (
        f"label,AccountId,a.`b`,{LABEL_HEADER}\n"
        + "1,A,,10\n2,B,,90\n" * 20
        + "x,C,1,50\n1,D,1,\n"
    )
    csv_texts = [
        first_csv,
        f"{LABEL_HEADER},AccountName,it's\n10,n,\n",
        "unlabelled\n1\n",
    ]
    training.run_training_job(
        make_table_df(spark, "training_files", map(csv_file, csv_texts)),
        out,
        all_columns=True,
    )
    model = TreeModel.load(spark, out)
    assert model.info.features == ["label", "a.`b`", "it's"]
    inference_df = spark.createDataFrame(
        [(5, 5, 1), (5, 5, 2)], ["it's", "a.`b`", "label"]
    )
    assert rows(model.predict(inference_df), "label", "prediction") == [
        (1, pytest.approx(10)),
        (2, pytest.approx(90)),
    ]
    rejection_reasons = rows(spark.read.parquet(f"{out}/rejected_records"), "status")
    assert rejection_reasons == [("bad_number",), ("no_label",), ("no_label_column",)]


def test_serves_model_with_lower_rmse_on_latest_week(spark, medium_dir, scores):
    results = rows(models.promote_model(spark, medium_dir))
    columns = (
        "label",
        "incumbent_prediction",
        "candidate_prediction",
        "served_prediction",
    )
    label, incumbent, candidate, served = np.array(
        [[row[name] for name in columns] for row in results]
    ).T
    incumbent_rmse, candidate_rmse = (
        np.sqrt(np.mean((prediction - label) ** 2))
        for prediction in (incumbent, candidate)
    )
    assert incumbent.tolist() == [
        scores[row["snapshot_date"], row["account_id"]]["prediction"] for row in results
    ]
    assert {row["promoted"] for row in results} == {candidate_rmse < incumbent_rmse}
    assert (
        served == (candidate if candidate_rmse < incumbent_rmse else incumbent)
    ).all()
    assert max(incumbent_rmse, candidate_rmse) < 0.7 * label.std()


def test_keeps_incumbent_on_tie_or_without_an_earlier_week(spark, out):
    def make_labelled_df(*values):
        reports_df = make_table_df(
            spark,
            "compliance_labels",
            [report("A", value, week_date(week)) for week, value in enumerate(values)],
        )
        return reports_df.withColumns(dict.fromkeys(FEATURES, F.lit(0)))

    settings = TreeSettings(trees=2, max_depth=1)
    fit_forest(to_examples(make_labelled_df(10.0), ACCOUNT_KEY), settings, out)
    for weekly_labels, expected in (
        ([20.0], (None, False)),
        ([30.0, 20.0], (30.0, False)),
        ([25.0, 20.0], (25.0, True)),
    ):
        assert rows(
            promote_if_better(make_labelled_df(*weekly_labels), out, settings),
            "candidate_prediction",
            "promoted",
        ) == [expected]
    assert [
        TreeModel.load(spark, out, version).info.mean_label for version in (0, None)
    ] == [10, 25]
    decision = rows(
        spark.read.parquet(f"{out}/decisions/batch=2"), "model", "rmse", "promoted"
    )
    assert decision == [("candidate", 5.0, True), ("incumbent", 10.0, True)]
