"""The random forest that predicts compliance."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patchgauge import arrays
from patchgauge.ml.binning import Summary
from patchgauge.ml.examples import model_inputs
from patchgauge.ml.metrics import regression_metrics, rmse
from patchgauge.ml.model import ModelInfo, Predictor, TreeModel
from patchgauge.ml.splits import LEAF
from patchgauge.ml.tree_growth import TreeSettings, train_trees, train_trees_in_task
from patchgauge.ml.trees import (
    TREES_ARROW_SCHEMA,
    sum_leaf_values,
    make_single_leaf_tree,
    write_trees,
)
from patchgauge.schema import FEATURES
from patchgauge.session import create_local_dataframe, get_cpu_bound_partition_count
from patchgauge.storage.scratch import new_scratch_path

FULL_FOREST_SETTINGS = TreeSettings(trees=300, max_depth=20)

HOLD_OUT_METRICS_SCHEMA = "train_rows bigint, test_rows bigint, mae double, rmse double, r2 double, baseline_rmse double"
TOO_FEW_EXAMPLES_MESSAGE = (
    "no examples are left to train on: at least two are needed, as one is held out"
)
_HELD_OUT_SCHEMA = pa.schema(
    {
        "model_dir": pa.string(),
        "label": pa.float64(),
        "prediction": pa.float64(),
        "baseline": pa.float64(),
        "train_rows": pa.int64(),
    }
)


def fit_forest(
    train_df: DataFrame,
    settings: TreeSettings = FULL_FOREST_SETTINGS,
    model_dir: str | None = None,
    features: Sequence[str] = FEATURES,
) -> TreeModel:
    """Fit a forest on materialized or cached examples. Tasks write it directly to ``model_dir``, or to scratch space."""
    input_df = _select_training_columns(train_df, features)
    summary = Summary.of_frame(input_df, len(features))
    if summary.rows == 0:
        raise ValueError(TOO_FEW_EXAMPLES_MESSAGE)
    model_dir = model_dir or new_scratch_path(train_df.sparkSession, "forest")
    return TreeModel.assemble(
        train_trees(input_df, summary, settings),
        _build_model_info(features, summary, settings),
        model_dir,
    )


def fit_many_forests(
    split_df: DataFrame, version: int, settings: TreeSettings = FULL_FOREST_SETTINGS
) -> DataFrame:
    """Fit one forest per ``model_dir`` on that group's non-test examples, and save it there as ``version``.

    Intended for a large number of training sets of bounded size. Each is fitted in a single task and yields the same
    forest as ``fit_forest``. Returns one row per fitted ``model_dir``, with the ``HOLD_OUT_METRICS_SCHEMA`` columns.
    """

    def fit_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        train = table.filter(pc.invert(table["is_test"]))
        test = table.filter(table["is_test"])
        if not len(train):
            return _HELD_OUT_SCHEMA.empty_table()
        summary = Summary.of_table(train)
        folder = f"{key[0].as_py()}/batch={version}"
        trees = _fill_missing_trees(
            train_trees_in_task(train, summary, settings),
            settings.trees,
            summary.mean_label,
        )
        write_trees(
            folder, trees, _build_model_info(FEATURES, summary, settings).as_json()
        )
        leaf_sums = sum_leaf_values(folder, arrays.to_matrix(test["features"]))
        predictions = (leaf_sums / settings.trees).clip(*summary.label_range)
        constant_columns = (
            np.full(len(test), value) for value in (summary.mean_label, summary.rows)
        )
        return pa.table(
            [test["model_dir"], test["label"], predictions, *constant_columns],
            schema=_HELD_OUT_SCHEMA,
        )

    input_df = _select_training_columns(
        split_df, FEATURES, "model_dir", "is_test"
    ).repartition(get_cpu_bound_partition_count(split_df.sparkSession), "model_dir")
    scored_df = input_df.groupBy("model_dir").applyInArrow(
        fit_group, from_arrow_schema(_HELD_OUT_SCHEMA)
    )
    metrics_df = regression_metrics(
        scored_df,
        ["model_dir", "train_rows"],
        [rmse(F.col("baseline")).alias("baseline_rmse")],
    )
    return metrics_df.withColumnRenamed("pairs", "test_rows")


def _select_training_columns(
    examples: DataFrame, features: Sequence[str], *extra_columns: str
) -> DataFrame:
    inputs = model_inputs(examples, features).alias("features")
    return examples.select(
        F.xxhash64("example_id").alias("id"),
        inputs,
        F.col("label").cast("double"),
        *extra_columns,
    )


def _build_model_info(
    features: Sequence[str], summary: Summary, settings: TreeSettings
) -> ModelInfo:
    return ModelInfo(
        features=list(features),
        trees=settings.trees,
        max_depth=settings.max_depth,
        seed=settings.seed,
        train_rows=summary.rows,
        mean_label=summary.mean_label,
        offset=0.0,
        tree_weight=1 / settings.trees,
        bounds=summary.label_range,
    )


def _fill_missing_trees(
    batches: Iterable[pa.RecordBatch], num_trees: int, mean_label: float
) -> Iterator[pa.RecordBatch]:
    """Yield all trees in order, filling in a single leaf with the mean label for any tree whose sample was empty."""

    def make_leaf_batch(tree_ids: Iterable[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [make_single_leaf_tree(tree_id, mean_label) for tree_id in tree_ids],
            TREES_ARROW_SCHEMA,
        )

    next_id = 0
    for batch in batches:
        tree_ids = batch["tree"].to_numpy().tolist()
        missing_ids = set(range(next_id, tree_ids[-1])).difference(tree_ids)
        next_id = tree_ids[-1] + 1
        yield (
            pa.concat_batches([batch, make_leaf_batch(missing_ids)]).sort_by("tree")
            if missing_ids
            else batch
        )
    if next_id < num_trees:
        yield make_leaf_batch(range(next_id, num_trees))


def predict_held_out(model: Predictor, split_df: DataFrame) -> DataFrame:
    """Return all rows of ``split_df``, with a ``prediction`` where ``is_test`` is true and null elsewhere."""
    return model.predict(split_df.where("is_test")).unionByName(
        split_df.where("NOT is_test"), allowMissingColumns=True
    )


def hold_out_metrics(model: TreeModel, scored_df: DataFrame) -> DataFrame:
    """Return one row of metrics over the rows that have a prediction.

    ``baseline_rmse`` is the RMSE of always predicting the mean training label.
    """
    baseline_rmse = rmse(F.lit(model.info.mean_label)).alias("baseline_rmse")
    return regression_metrics(scored_df, also=[baseline_rmse]).selectExpr(
        f"{model.info.train_rows}L AS train_rows",
        "pairs AS test_rows",
        "mae",
        "rmse",
        "r2",
        "baseline_rmse",
    )


def tree_report(model: TreeModel) -> DataFrame:
    """Return each tree's node count, leaf count, depth and total split gain (reduction in squared error)."""
    return model.nodes.groupBy("tree").agg(
        F.count("*").alias("nodes"),
        F.count_if(F.col("feature") == LEAF).alias("leaves"),
        (F.length(F.bin(F.max("node"))) - 1).alias("depth"),
        F.sum("gain").alias("error_removed"),
    )


def importance_report(model: TreeModel) -> DataFrame:
    """Return one row per feature with its importance: its share of the model's total reduction in squared error."""
    rows = [
        (name, importance, model.info.trees, model.info.train_rows)
        for name, importance in model.importances().items()
    ]
    return create_local_dataframe(
        model.spark,
        rows,
        "feature string, importance double, trees int, train_rows bigint",
    )
