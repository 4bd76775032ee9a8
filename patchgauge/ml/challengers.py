"""Challenger models to benchmark the forest against: interpretable ridge regression and gradient-boosted trees."""

from contextlib import ExitStack

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.ml.examples import SEED, feature_array, hold_out
from patchgauge.ml.forest import TOO_FEW_EXAMPLES_MESSAGE
from patchgauge.ml.metrics import rmse
from patchgauge.ml.mllib import (
    repartition_deterministically,
    feature_vector,
    tree_to_row,
)
from patchgauge.ml.model import ModelInfo, TreeModel
from patchgauge.ml.trees import TREES_ARROW_SCHEMA, TREES_SCHEMA
from patchgauge.schema import FEATURES
from patchgauge.session import create_local_dataframe
from patchgauge.storage.scratch import cached, materialize

TREES_PER_CHECKPOINT = 8
# Each file is read by a single task and Spark packs small files together, so small files keep all cores busy.
ROWS_PER_FILE = 1 << 15
BOOSTING_SCHEMA = "round_no int, validation_rows bigint, train_rmse double, validation_rmse double, is_best boolean"


def fit_ridge_weights(examples: DataFrame, l2_penalty: float = 0.1) -> DataFrame:
    """Return the intercept and weights that minimise the MSE plus ``l2_penalty`` times the sum of squared weights.

    Features are standardised by their population standard deviation, so the weights are comparable. Constant
    features get weight 0.
    """
    exploded_values = F.posexplode(
        F.array_append(feature_array(), F.col("label"))
    ).alias("place", "value")
    stddev_expr = F.expr("if(min(value) < max(value), stddev_pop(value), 0D)")
    moments = sorted(
        examples.select(exploded_values)
        .groupBy("place")
        .agg(F.avg("value"), stddev_expr)
        .collect()
    )
    if not moments:
        raise ValueError("there are no examples to train on")
    *feature_moments, (_, mean_label, label_stddev) = moments
    standardised = {
        FEATURES[index]: f"(coalesce({FEATURES[index]}, 0) - {mean!r}D) / {stddev!r}D"
        for index, mean, stddev in feature_moments
        if stddev > 0
    }

    weights = dict.fromkeys(FEATURES, 0.0)
    if standardised and label_stddev > 0:
        vectors = array_to_vector(
            F.expr(f"array({', '.join(standardised.values())})")
        ).alias("features")
        # MLlib divides regParam by the label's standard deviation, so scale it up to compensate.
        ridge = LinearRegression(
            solver="normal", standardization=False, regParam=l2_penalty * label_stddev
        )
        model = ridge.fit(examples.select(vectors, "label"))
        weights.update(zip(standardised, model.coefficients.tolist(), strict=True))
    terms = [("intercept", mean_label), *weights.items()]
    return create_local_dataframe(
        examples.sparkSession, terms, "term string, weight double"
    )


def fit_boosted_trees(
    examples: DataFrame,
    model_dir: str,
    max_rounds: int = 50,
    patience: int = 5,
    learning_rate: float = 0.1,
    max_depth: int = 5,
) -> DataFrame:
    """Fit gradient-boosted trees, save the model with the lowest validation RMSE, and return each round's errors.

    Boosting starts from the mean label and stops early after ``patience`` rounds without a lower validation error.
    Each example has a running prediction, and MLlib fits the next tree to the residuals. That takes several passes
    over the examples, so they are cached after each round to avoid re-evaluating the earlier trees.
    """
    spark = examples.sparkSession
    is_validation = F.col("is_validation")
    split_df = hold_out(examples, flag="is_validation")
    train_count, validation_count, mean_label = split_df.agg(
        F.count_if(~is_validation),
        F.count_if(is_validation),
        F.avg(F.when(~is_validation, F.col("label"))),
    ).first()
    if train_count == 0:
        raise ValueError(TOO_FEW_EXAMPLES_MESSAGE)
    rmse_aggs = [
        rmse(F.when(condition, F.col("prediction")))
        for condition in (~is_validation, is_validation)
    ]
    learner = DecisionTreeRegressor(
        labelCol="residual", predictionCol="step", maxDepth=max_depth, seed=SEED
    )
    initial_prediction = F.lit(mean_label).alias("prediction")
    repartitioned_df = repartition_deterministically(
        split_df, train_count, ROWS_PER_FILE
    )
    scored_df = materialize(
        repartitioned_df.select(
            feature_vector(), "label", is_validation, initial_prediction
        )
    )

    with ExitStack() as caches:
        trees, errors, best_round = (
            [],
            [caches.enter_context(cached(scored_df)).agg(*rmse_aggs).first()],
            0,
        )
        while len(trees) < min(max_rounds, best_round + patience):
            trees.append(
                learner.fit(
                    scored_df.filter(~is_validation).withColumn(
                        "residual", F.expr("label - prediction")
                    )
                )
            )
            previous_df, updated_prediction = scored_df, F.col(
                "prediction"
            ) + learning_rate * F.col("step")
            scored_df = (
                trees[-1]
                .transform(previous_df)
                .withColumn("prediction", updated_prediction)
                .drop("step")
            )
            if len(trees) % TREES_PER_CHECKPOINT == 0:
                scored_df = materialize(scored_df)
            errors.append(
                caches.enter_context(cached(scored_df)).agg(*rmse_aggs).first()
            )
            previous_df.unpersist()
            best_round = min(
                range(len(errors)), key=lambda round_no: errors[round_no][1]
            )

    best_trees = pa.Table.from_pylist(
        [tree_to_row(*item) for item in enumerate(trees[:best_round])],
        TREES_ARROW_SCHEMA,
    )
    info = ModelInfo(
        list(FEATURES),
        best_round,
        max_depth,
        SEED,
        train_count,
        mean_label,
        mean_label,
        learning_rate,
        None,
    )
    TreeModel.assemble(spark.createDataFrame(best_trees, TREES_SCHEMA), info, model_dir)
    history = [
        (round_no, validation_count, *rmses, round_no == best_round)
        for round_no, rmses in enumerate(errors)
    ]
    return create_local_dataframe(spark, history, BOOSTING_SCHEMA)
