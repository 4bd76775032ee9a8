"""Forest evaluation: cross-validation by account, one-week backtesting, hyperparameter tuning and prediction intervals.

The input examples are scanned several times, so they should be materialized or cached.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.ml.examples import hold_out, with_account_folds
from patchgauge.ml.forest import FULL_FOREST_SETTINGS, fit_forest, predict_held_out
from patchgauge.ml.metrics import regression_metrics, rmse
from patchgauge.ml.mllib import STUDY_FOREST_SETTINGS, StudyForest
from patchgauge.ml.model import Predictor
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.session import run_together, create_local_dataframe
from patchgauge.storage.scratch import materialize

log = logging.getLogger(__name__)

TUNING_SCHEMA = (
    "trees int, max_depth int, train_rows bigint, validation_rows bigint, "
    "validation_rmse double, is_best boolean, test_rmse double"
)


def measure_rmse(model: Predictor, examples: DataFrame) -> float | None:
    return model.predict(examples).agg(rmse(F.col("prediction"))).first()[0]


def cross_validate(
    examples: DataFrame,
    num_folds: int = 5,
    settings: TreeSettings = STUDY_FOREST_SETTINGS,
) -> DataFrame:
    """Run k-fold cross-validation grouped by account, adding each example's ``fold`` and out-of-fold ``prediction``."""
    folds_df = materialize(with_account_folds(examples, num_folds, settings.seed))

    def predict_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        return StudyForest(folds_df.filter(~in_fold), settings).predict(
            folds_df.filter(in_fold)
        )

    fold_predictions = run_together(
        examples.sparkSession,
        (partial(predict_fold, fold + 1) for fold in range(num_folds)),
    )
    scored_df = materialize(reduce(DataFrame.unionByName, fold_predictions))
    for metrics in sorted(
        regression_metrics(scored_df, ["fold"]).fillna(math.nan).collect()
    ):
        log.info(
            "fold %d: MAE %.4f, RMSE %.4f, R2 %.4f",
            metrics.fold,
            metrics.mae,
            metrics.rmse,
            metrics.r2,
        )
    return scored_df


def tune_forest(
    examples: DataFrame,
    model_dir: str,
    tree_counts: Sequence[int] = (30, 300),
    depths: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Grid-search tree count and depth on a validation set, then save the best model and evaluate only it on the test set.

    Only the largest forest is trained, since it contains all the others. Ties favour fewer trees, then lower depth.
    """
    spark = examples.sparkSession
    split_df = hold_out(examples)
    train_validation_df = hold_out(split_df.filter("NOT is_test"), flag="is_validation")
    validation_df = train_validation_df.filter("is_validation")
    largest_forest = fit_forest(
        train_validation_df.filter("NOT is_validation"),
        replace(FULL_FOREST_SETTINGS, trees=max(tree_counts), max_depth=max(depths)),
    )

    forests = {
        params: largest_forest.smaller_forest(*params)
        for params in sorted(product(tree_counts, depths))
    }
    rmse_values = run_together(
        spark,
        (partial(measure_rmse, forest, validation_df) for forest in forests.values()),
    )
    rmse_by_params = dict(zip(forests, rmse_values, strict=True))
    best_params = min(rmse_by_params, key=rmse_by_params.get)
    forests[best_params].save(model_dir)
    test_rmse = measure_rmse(forests[best_params], split_df.filter("is_test"))
    validation_rows = validation_df.count()
    rows = [
        (
            *params,
            largest_forest.info.train_rows,
            validation_rows,
            error,
            params == best_params,
            test_rmse if params == best_params else None,
        )
        for params, error in rmse_by_params.items()
    ]
    return create_local_dataframe(spark, rows, TUNING_SCHEMA)


def prediction_intervals(
    examples: DataFrame,
    coverage: float = 0.9,
    settings: TreeSettings = STUDY_FOREST_SETTINGS,
) -> DataFrame:
    """Add ``is_test`` to each example and, for test examples, a prediction and an interval with the given ``coverage``.

    Uses split conformal prediction. A quarter of the non-test examples is held out for calibration, and a quantile
    of the absolute residuals on that set gives the interval's half-width.
    """
    split_df = hold_out(examples, seed=settings.seed)
    train_calibration_df = hold_out(
        split_df.filter("NOT is_test"), 0.25, settings.seed, "is_calibration"
    )
    model = StudyForest(train_calibration_df.filter("NOT is_calibration"), settings)
    calibration_df = train_calibration_df.filter("is_calibration")
    quantile = min(1.0, coverage * (1 + 1 / calibration_df.count()))
    margin = (
        model.predict(calibration_df)
        .agg(F.percentile_approx(F.expr("abs(prediction - label)"), quantile))
        .first()[0]
    )
    bounds = {
        "lower_bound": F.col("prediction") - margin,
        "upper_bound": F.col("prediction") + margin,
    }
    return predict_held_out(model, split_df).withColumns(bounds)


def backtest_newest_snapshot(
    examples: DataFrame, settings: TreeSettings = STUDY_FOREST_SETTINGS
) -> DataFrame:
    """Flag the latest snapshot as ``is_test`` and predict it with a model trained on earlier snapshots, if any exist."""
    min_date, max_date = examples.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    split_df = examples.withColumn("is_test", F.col("snapshot_date") == F.lit(max_date))
    if min_date == max_date:
        return split_df.withColumn("prediction", F.lit(None).cast("double"))
    return predict_held_out(
        StudyForest(split_df.filter("NOT is_test"), settings), split_df
    )
