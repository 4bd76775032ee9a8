"""Feature attribution: global feature importance and per-account prediction explanations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.ml.examples import feature_array, hold_out, with_random_rank
from patchgauge.ml.mllib import STUDY_FOREST_SETTINGS, StudyForest, partition_count
from patchgauge.ml.model import TreeModel
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.ml.validation import measure_rmse
from patchgauge.schema import FEATURES
from patchgauge.session import core_count, run_together, create_local_dataframe
from patchgauge.storage.scratch import materialize


def permutation_importance(
    examples: DataFrame, settings: TreeSettings = STUDY_FOREST_SETTINGS
) -> DataFrame:
    """Return each feature's hold-out RMSE before and after permuting its values across all held-out examples.

    The permutation is implemented as a join: the examples and each feature's values are ranked independently in
    random order, then joined on rank. All features are then scored in one pass.
    """
    split_df = hold_out(examples, seed=settings.seed)
    model = StudyForest(split_df.filter("NOT is_test"), settings)
    squared_error = F.expr("(prediction - label) * (prediction - label)")
    scored_df = model.predict(split_df.filter("is_test"))
    test_df = materialize(
        scored_df.select(
            "example_id", "label", *FEATURES, squared_error.alias("base_error")
        )
    )
    test_count, base_mse = test_df.agg(F.count("*"), F.avg("base_error")).first()

    feature_map = F.map_from_arrays(F.lit(list(FEATURES)), feature_array())
    values_df = test_df.select(
        "example_id", F.explode(feature_map).alias("feature", "value")
    )
    shuffled_df = with_random_rank(
        values_df, "example_id", settings.seed, within=["feature"]
    ).drop("example_id")
    permuted_df = (
        with_random_rank(test_df, "example_id", settings.seed)
        .join(shuffled_df, "place")
        .selectExpr(
            "feature",
            "label",
            "base_error",
            *(f"if(feature = '{f}', value, {f}) AS {f}" for f in FEATURES),
        )
    )
    # Average the change in error, not the new error, so the increase is exactly zero when no prediction changes.
    permuted_mse = F.greatest(
        base_mse + F.avg(squared_error - F.col("base_error")), F.lit(0.0)
    )
    return (
        model.predict(permuted_df)
        .groupBy("feature")
        .agg(
            F.lit(test_count).cast("bigint").alias("test_rows"),
            F.sqrt(F.lit(base_mse)).alias("base_rmse"),
            F.sqrt(permuted_mse).alias("permuted_rmse"),
        )
        .withColumn("rmse_increase", F.col("permuted_rmse") - F.col("base_rmse"))
    )


def eliminate_features(
    examples: DataFrame, settings: TreeSettings = STUDY_FOREST_SETTINGS
) -> DataFrame:
    """Run recursive feature elimination and return the test RMSE for each feature count.

    Each step fits a forest and drops its least important feature. Idle cores speculatively fit the next forests on
    the features that are likely to remain. A speculative fit is used only if exactly those features do remain, so
    the result does not depend on the number of cores.
    """
    spark = examples.sparkSession
    split_df = hold_out(examples, seed=settings.seed)
    train_df = materialize(split_df.filter("NOT is_test"))
    test_df = materialize(split_df.filter("is_test"))

    max_parallel_fits = max(1, core_count(spark) // partition_count(train_df.count()))
    remaining, drop_order, models, dropped = list(FEATURES), [], [], []
    while remaining:
        lookahead = range(1, min(max_parallel_fits, len(drop_order)))
        candidates = [
            remaining,
            *(
                [name for name in remaining if name not in drop_order[:n]]
                for n in lookahead
            ),
        ]
        for model in run_together(
            spark,
            (partial(StudyForest, train_df, settings, names) for names in candidates),
        ):
            if model.features == remaining:
                least_important, *drop_order = sorted(
                    remaining, key=model.importances().get
                )
                models.append(model)
                dropped.append(least_important)
                remaining = [name for name in remaining if name != least_important]

    test_count, *errors = run_together(
        spark,
        [test_df.count, *(partial(measure_rmse, model, test_df) for model in models)],
    )
    rows = [
        (len(m.features), test_count, name, error)
        for m, name, error in zip(models, dropped, errors, strict=True)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature_count int, test_rows bigint, dropped_feature string, test_rmse double",
    )


def explain_predictions(
    model: TreeModel, features: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key and feature with the feature's contribution, in compliance percentage points.

    A key's ``prediction`` equals ``base_value`` plus the sum of its contributions. ``fix_order`` is 1 for the
    feature that lowers the prediction the most.
    """
    feature_names = model.info.features
    explained_df = model.explain(features).select(
        *key,
        F.aggregate("contributions", F.col("base_value"), lambda acc, x: acc + x).alias(
            "prediction"
        ),
        "base_value",
        F.col("contributions").alias("contribution"),
        F.lit(feature_names).alias("feature"),
        feature_array(feature_names).alias("feature_value"),
    )
    sorted_contributions = F.sort_array(
        F.arrays_zip("contribution", "feature", "feature_value")
    )
    exploded_df = explained_df.select(
        "*", F.posexplode(sorted_contributions).alias("place", "part")
    )
    contribution_columns = (
        "part.feature",
        "part.feature_value",
        "part.contribution",
        "place + 1 AS fix_order",
    )
    return exploded_df.selectExpr(
        *key, *contribution_columns, "base_value", "prediction"
    )
