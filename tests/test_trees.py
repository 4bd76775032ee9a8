"""Test tree training and prediction against a brute-force reference on small random datasets."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from patchgauge import arrays
from patchgauge import session as session_module
from patchgauge.ml import model as model_module
from patchgauge.ml import splits, subtrees, tree_growth
from patchgauge.ml.binning import Binning, Summary
from patchgauge.ml.examples import hold_out, hold_out_by_key
from patchgauge.ml.forest import (
    fit_forest,
    fit_many_forests,
    hold_out_metrics,
    tree_report,
)
from patchgauge.ml.model import TreeModel
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.ml.trees import (
    TREES_SCHEMA,
    PackedTree,
    sum_leaf_values,
    read_trees,
    write_trees,
)
from patchgauge.ml.validation import measure_rmse
from patchgauge.schema import FEATURES
from patchgauge.session import create_local_dataframe
from tests.support import assert_same_rows, get_physical_plan, rows

FEATURE_NAMES = ["a", "b", "flat"]
SMALL_FOREST_SETTINGS = TreeSettings(trees=6, max_depth=6)


def make_random_dataset(num_rows, seed=3):
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [
            rng.integers(0, 30, num_rows),
            rng.integers(-4, 4, num_rows) / 3,
            np.full(num_rows, 7),
        ]
    )
    return features, features[:, 0] + 20 * (features[:, 1] > 0) + rng.normal(
        size=num_rows
    )


def make_training_df(spark, features, labels):
    records = [
        (f"{i:05}", *values, label)
        for i, (values, label) in enumerate(
            zip(features.tolist(), labels.tolist(), strict=True)
        )
    ]
    return create_local_dataframe(
        spark,
        records,
        "example_id string, a double, b double, flat double, label double",
    )


def predictions(model, examples):
    return [
        prediction
        for _, prediction in rows(model.predict(examples), "example_id", "prediction")
    ]


def brute_force_fit(features, labels, depth):
    """Fit a regression tree by exhaustive split search and return the fitted value for each row."""
    split_masks = [
        column <= value for column in features.T for value in np.unique(column)[:-1]
    ]
    if depth == 0 or not split_masks:
        return np.full(len(labels), labels.mean())
    left_mask = min(
        split_masks,
        key=lambda mask: labels[mask].var() * mask.sum()
        + labels[~mask].var() * (~mask).sum(),
    )
    fitted = np.empty(len(labels))
    for mask in (left_mask, ~left_mask):
        fitted[mask] = brute_force_fit(features[mask], labels[mask], depth - 1)
    return fitted


@pytest.fixture(scope="module")
def examples(spark):
    return make_training_df(spark, *make_random_dataset(300))


@pytest.fixture(scope="module")
def forest(examples):
    return fit_forest(examples, SMALL_FOREST_SETTINGS, features=FEATURE_NAMES)


@pytest.mark.parametrize(
    "max_task_rows", [1000, 100, 1], ids=["in tasks", "mixed", "by aggregation"]
)
def test_single_tree_matches_brute_force_across_split_strategies(spark, max_task_rows):
    features, labels = make_random_dataset(300)
    features[:100] = features[0]
    train_df = make_training_df(spark, features, labels)
    model = fit_forest(
        train_df,
        TreeSettings(1, 4, bootstrap=False, max_task_rows=max_task_rows),
        features=FEATURE_NAMES,
    )
    expected = brute_force_fit(features, labels, 4)
    assert predictions(model, train_df) == pytest.approx(expected.tolist())
    assert tree_report(model).first().error_removed == pytest.approx(
        len(labels) * labels.var() - ((labels - expected) ** 2).sum()
    )


def test_bootstrapped_trees_are_identical_across_split_strategies(spark):
    features, labels = make_random_dataset(600)
    features[:, 0] += np.random.default_rng(1).random(600)
    train_df = make_training_df(spark, features, labels)
    nodes_per_run = []
    for max_task_rows in (1, 200, 600):
        model = fit_forest(
            train_df,
            TreeSettings(trees=3, max_depth=9, max_task_rows=max_task_rows),
            features=FEATURE_NAMES,
        )
        nodes_per_run.append(sorted(model.nodes.collect()))
    assert len(nodes_per_run[0]) > 900
    assert nodes_per_run[0] == nodes_per_run[1] == nodes_per_run[2]


def test_broadcast_limit_and_block_size_do_not_change_forest(examples, monkeypatch):
    settings = TreeSettings(trees=2, max_depth=4, max_task_rows=70)
    baseline = fit_forest(examples, settings, features=FEATURE_NAMES)
    monkeypatch.setattr(tree_growth, "MAX_BROADCAST_SPLITS", 2)
    monkeypatch.setattr(tree_growth, "BLOCK_ROWS", 50)
    assert sorted(
        fit_forest(examples, settings, features=FEATURE_NAMES).nodes.collect()
    ) == sorted(baseline.nodes.collect())


def test_fit_many_forests_matches_fitting_each_group_separately(spark, examples, out):
    model_dir = F.concat(
        F.lit(f"file://{out}/"), F.expr("if(example_id < '00003', 'tiny', 'other')")
    )
    features_df = examples.withColumns(
        {name: F.col(FEATURE_NAMES[i % 3]) for i, name in enumerate(FEATURES)}
    )
    split_df = hold_out_by_key(
        features_df.withColumn("model_dir", model_dir), "model_dir"
    )
    for metrics in rows(
        fit_many_forests(split_df, 0, settings := TreeSettings(trees=20, max_depth=4))
    ):
        group_df = hold_out(split_df.filter(F.col("model_dir") == metrics["model_dir"]))
        group_model = fit_forest(group_df.filter("NOT is_test"), settings)
        assert_same_rows(
            TreeModel.load(spark, metrics.pop("model_dir")).nodes, group_model.nodes
        )
        assert_same_rows(
            [metrics],
            hold_out_metrics(
                group_model, group_model.predict(group_df.filter("is_test"))
            ),
        )


def test_forest_split_by_aggregation_generalizes_to_unseen_rows(
    spark, examples, forest
):
    test_df = make_training_df(spark, *make_random_dataset(300, seed=4))
    distributed_forest = fit_forest(
        examples,
        replace(SMALL_FOREST_SETTINGS, max_task_rows=60),
        features=FEATURE_NAMES,
    )
    assert (
        len(set(rows(distributed_forest.nodes.filter("node = 1"), "value")))
        == SMALL_FOREST_SETTINGS.trees
    )
    assert measure_rmse(forest, test_df) < 1.4
    assert measure_rmse(distributed_forest, test_df) < 1.4


def test_single_tree_matches_mllib(examples):
    vectors_df = VectorAssembler(
        inputCols=FEATURE_NAMES, outputCol="features"
    ).transform(examples)
    mllib_model = DecisionTreeRegressor(maxDepth=4).fit(vectors_df)
    model = fit_forest(
        examples, TreeSettings(1, 4, bootstrap=False), features=FEATURE_NAMES
    )
    expected = [
        prediction
        for _, prediction in rows(
            mllib_model.transform(vectors_df).drop("features"),
            "example_id",
            "prediction",
        )
    ]
    assert predictions(model, examples) == pytest.approx(expected)
    assert list(model.importances().values()) == pytest.approx(
        mllib_model.featureImportances.toArray().tolist()
    )


def test_fitting_depends_on_the_seed_but_not_on_partitioning(examples, forest):
    assert_same_rows(
        fit_forest(
            examples.repartition(3, "b"), SMALL_FOREST_SETTINGS, features=FEATURE_NAMES
        ).nodes,
        forest.nodes,
    )
    reseeded = fit_forest(
        examples, replace(SMALL_FOREST_SETTINGS, seed=1), features=FEATURE_NAMES
    )
    assert predictions(reseeded, examples) != predictions(forest, examples)


def test_truncated_forest_matches_forest_fitted_with_smaller_settings(examples, forest):
    fitted = fit_forest(
        examples, TreeSettings(trees=2, max_depth=3), features=FEATURE_NAMES
    )
    truncated = forest.smaller_forest(2, 3)
    assert truncated.info == fitted.info
    assert_same_rows(truncated.nodes, fitted.nodes)


def test_scoring_is_single_pass_regardless_of_batch_size(
    spark, examples, forest, monkeypatch
):
    expected = predictions(forest, examples)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(model_module, "ROWS_PER_READING", 30)
    monkeypatch.setattr(model_module, "ROWS_AT_ONCE", 7)
    assert (
        predictions(forest, make_training_df(session, *make_random_dataset(300)))
        == expected
    )
    plan = get_physical_plan(forest.predict(examples))
    assert (
        plan.count("Scan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_predict_raises_when_executors_cannot_find_model_files(
    spark, examples, forest, out
):
    with pytest.raises(PythonException, match="only 0 of 6 trees"):
        TreeModel(spark, out, forest.info).predict(examples).collect()


def test_latest_saved_model_loads_with_identical_predictions(
    spark, examples, forest, out
):
    with pytest.raises(FileNotFoundError):
        TreeModel.load(spark, out)
    forest.smaller_forest(1, 1).save(out)
    forest.save(out)
    loaded = TreeModel.load(spark, out)
    assert loaded.info == forest.info
    assert predictions(
        loaded, examples.select("flat", "b", "a", "example_id")
    ) == predictions(forest, examples)


def test_predict_treats_null_as_zero_and_raises_on_missing_feature_column(
    examples, forest
):
    with_nulls_df = examples.selectExpr(
        "example_id", "nullif(a, 0) AS a", "nullif(b, 0) AS b", "flat"
    )
    assert predictions(forest, with_nulls_df) == predictions(forest, examples)
    with pytest.raises(ValueError, match="flat"):
        forest.predict(examples.drop("flat"))


def test_contributions_sum_to_prediction_and_are_zero_for_constant_feature(
    examples, forest
):
    explanations = rows(
        forest.explain(examples), "example_id", "b", "base_value", "contributions"
    )
    assert [
        base + sum(contributions) for _, _, base, contributions in explanations
    ] == pytest.approx(predictions(forest, examples))
    assert all(
        (contributions[1] > 0) == (b > 0) and contributions[2] == 0
        for _, b, _, contributions in explanations
    )
    assert sum(forest.importances().values()) == pytest.approx(1)
    assert forest.importances()["flat"] == 0


@pytest.mark.parametrize("count, max_task_rows", [(1, 100), (40, 100), (40, 5)])
def test_constant_labels_produce_no_splits(spark, count, max_task_rows):
    train_df = make_training_df(
        spark, make_random_dataset(count)[0], np.full(count, 0.1)
    )
    model = fit_forest(
        train_df,
        replace(SMALL_FOREST_SETTINGS, max_task_rows=max_task_rows),
        features=FEATURE_NAMES,
    )
    assert set(predictions(model, train_df)) == {0.1}
    assert set(model.importances().values()) == {0}


def test_deep_tree_builds_histograms_only_for_smaller_child(monkeypatch):
    (features, labels), row_counts, original_add = (
        make_random_dataset(2000),
        [],
        splits.BinnedRows._add,
    )
    monkeypatch.setattr(
        splits.BinnedRows,
        "_add",
        lambda *args: (row_counts.append(len(args[2])), original_add(*args)),
    )
    monkeypatch.setattr(splits, "TABLE_CELLS", 300)
    train_table = pa.table(
        {
            "id": np.arange(2000),
            "features": arrays.to_list_array(features),
            "label": labels,
        }
    )
    (tree_batch,) = tree_growth.train_trees_in_task(
        train_table, Summary.of_table(train_table), TreeSettings(1, 7, bootstrap=False)
    )
    (tree,) = tree_batch.to_pylist()
    leaf_values = [
        value
        for value, feature in zip(tree["value"], tree["feature"], strict=True)
        if feature == splits.LEAF
    ]
    assert sorted(leaf_values) == pytest.approx(
        np.unique(brute_force_fit(features, labels, 7)).tolist()
    )
    assert sum(row_counts) <= 2000 + 6 * 1000


def test_scoring_large_model_on_cluster_uses_one_partition_per_core(
    spark, examples, monkeypatch
):
    large_model = fit_forest(examples, TreeSettings(trees=50), features=FEATURE_NAMES)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    monkeypatch.setattr(session_module, "is_single_machine", lambda _: False)
    scored_df = large_model.predict(
        make_training_df(session, *make_random_dataset(300))
    )
    assert scored_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_scoring_deduplicates_rows_and_preserves_per_row_contributions(
    examples, forest
):
    def count_rows(tree, features, sums):
        sums[:] = len(features)

    single_partition_df = examples.coalesce(1)
    row_counts_df = forest._sum_over_trees(
        single_partition_df, count_rows, 1
    ).selectExpr("sums[0] AS walked")
    assert (
        rows(row_counts_df, "walked")
        == [(examples.select(FEATURE_NAMES).distinct().count(),)] * 300
    )
    explanations = forest.explain(single_partition_df).collect()
    for row in (explanations[0], explanations[-1]):
        assert forest.explain(
            examples.filter(F.col("example_id") == row.example_id)
        ).collect() == [row]


def test_truncated_forest_is_saved_without_shuffling_individual_nodes(
    forest, out, monkeypatch
):
    truncated = forest.smaller_forest(4, 3)
    saved = truncated.save(out)
    assert_same_rows(
        TreeModel(saved.spark, saved.folder, forest.info).nodes, truncated.nodes
    )
    monkeypatch.setattr(
        TreeModel,
        "assemble",
        lambda _, fragments_df, *args: get_physical_plan(fragments_df),
    )
    assert "Exchange" not in truncated.save(out)


def test_scoring_task_buffers_a_bounded_number_of_values(spark, forest, monkeypatch):
    def count_values(tree, features, sums):
        sums[:] = features.size + sums.size

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    monkeypatch.setattr(model_module, "VALUES_PER_READING", 80)
    value_counts_df = forest._sum_over_trees(
        make_training_df(session, *make_random_dataset(300)).coalesce(1),
        count_values,
        1,
    )
    row_count, max_buffered_values = value_counts_df.selectExpr(
        "count(*)", "max(sums[0])"
    ).first()
    assert row_count == 300
    assert max_buffered_values <= 80


def test_task_size_exceeds_partition_target_by_at_most_one_node():
    node_sizes = np.random.default_rng(0).integers(1, tree_growth.PARTITION_BYTES, 600)
    task_ids = tree_growth.assign_tasks_by_size(node_sizes, cores=12)
    assert (
        np.bincount(task_ids, node_sizes).max()
        < tree_growth.PARTITION_BYTES + node_sizes.max()
    )
    assert (
        len(set(tree_growth.assign_tasks_by_size(np.full(600, 1000), cores=12))) == 12
    )


def test_small_forest_is_traversed_in_one_step_per_level(out, monkeypatch):
    (features, labels), expected, step_calls, original_step = (
        make_random_dataset(30),
        np.zeros((30, 1)),
        [],
        PackedTree.step,
    )
    train_table = pa.table(
        {
            "id": np.arange(30),
            "features": arrays.to_list_array(features),
            "label": labels,
        }
    )
    write_trees(
        out,
        tree_growth.train_trees_in_task(
            train_table, Summary.of_table(train_table), TreeSettings(300, 4)
        ),
        "{}",
    )
    for tree in read_trees(out, 300):
        tree.add_leaves(features, expected)
    monkeypatch.setattr(
        PackedTree, "step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    assert sum_leaf_values(out, features).tolist() == expected[:, 0].tolist()
    assert len(step_calls) == 4


def test_rows_with_identical_bins_are_merged_before_building_histograms(monkeypatch):
    (features, labels), row_counts, original_add = (
        make_random_dataset(2000),
        [],
        splits.BinnedRows._add,
    )
    monkeypatch.setattr(
        splits.BinnedRows,
        "_add",
        lambda *args: (row_counts.append(len(args[2])), original_add(*args)),
    )
    train_table = pa.table(
        {
            "id": np.arange(2000),
            "features": arrays.to_list_array(features),
            "label": labels,
        }
    )
    (tree_batch,) = tree_growth.train_trees_in_task(
        train_table, Summary.of_table(train_table), TreeSettings(1, 1, bootstrap=False)
    )
    assert sorted(tree_batch["value"][0].as_py()[1:]) == pytest.approx(
        np.unique(brute_force_fit(features, labels, 1))
    )
    assert row_counts == [len(np.unique(features, axis=0))]


def test_rows_with_identical_bins_are_contiguous_in_shuffle_output():
    features, labels = make_random_dataset(2000)
    train_table = pa.table(
        {
            "id": np.arange(2000),
            "features": arrays.to_list_array(features),
            "label": labels,
        }
    )
    binning = Binning.of_cells(
        (summary := Summary.of_table(train_table)).cells(train_table), summary
    )
    growth = tree_growth._Growth.at_roots((0,), binning, SMALL_FOREST_SETTINGS)
    ((_, _, _, sent_samples),) = growth.send_samples(train_table.to_batches(500))
    samples = binning.samples(train_table)
    (samples["weight"],) = growth.bootstrap(np.arange(2000), np.array([0]))
    assert sorted(row.tobytes() for row in sent_samples) == sorted(
        row.tobytes() for row in samples[samples["weight"] > 0]
    )
    assert len(arrays.find_runs(*sent_samples["bins"].T)[0]) == len(
        np.unique(sent_samples["bins"], axis=0)
    )


def test_trees_are_stored_in_traversal_order(spark, forest, out):
    def make_fragment(node, feature):
        return 0, [node], [feature], [0.5], [float(node)], [0.0]

    fragments_df = spark.createDataFrame(
        [
            make_fragment(3, splits.LEAF),
            make_fragment(2, splits.LEAF),
            make_fragment(1, 0),
        ],
        TREES_SCHEMA,
    )
    model = TreeModel.assemble(fragments_df, replace(forest.info, trees=2), out)
    stored_table = pq.read_table(model.folder)
    assert stored_table["node"].to_pylist() == [[1, 2, 3], [1]]
    assert stored_table["value"].to_pylist() == [
        [1.0, 2.0, 3.0],
        [forest.info.mean_label],
    ]


def test_files_from_interrupted_save_are_excluded_from_all_versions(spark, forest, out):
    Path(forest.save(out).folder, "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        TreeModel.load(spark, out)
    truncated = forest.smaller_forest(2, 3)
    assert pq.read_table(truncated.save(out).folder)["tree"].to_pylist() == [0, 1]
    assert_same_rows(TreeModel.load(spark, out).nodes, truncated.nodes)


def test_regrouping_rows_of_large_nodes_does_not_change_trees(monkeypatch):
    (features, labels), keep_calls, original_keep = (
        make_random_dataset(2000),
        [],
        splits.BinnedRows.keep,
    )
    monkeypatch.setattr(
        splits.BinnedRows,
        "keep",
        lambda *args: (keep_calls.append(args), original_keep(*args)),
    )
    train_table = pa.table(
        {
            "id": np.arange(2000),
            "features": arrays.to_list_array(features),
            "label": labels,
        }
    )
    train_args = (train_table, Summary.of_table(train_table), TreeSettings(3, 20))
    baseline = list(tree_growth.train_trees_in_task(*train_args))
    assert not keep_calls
    monkeypatch.setattr(subtrees, "SCATTERED_ROWS", 1)
    assert list(tree_growth.train_trees_in_task(*train_args)) == baseline
    assert len(keep_calls) == len(subtrees.REGROUPED_LEVELS)
