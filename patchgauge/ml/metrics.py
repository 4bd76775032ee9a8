"""Regression metrics for any DataFrame of labels and predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rmse(prediction: Column, label: str = "label") -> Column:
    """Return an aggregate expression for the root mean squared error. Rows with a null prediction are skipped."""
    error = prediction - F.col(label)
    return F.sqrt(F.avg(error * error))


def regression_metrics(
    scored_df: DataFrame,
    group_by: Sequence[str] = (),
    also: Sequence[Column] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``pairs``, ``mae``, ``rmse``, ``r2`` and the extra aggregates in ``also`` per group, in one pass.

    Only rows with both a label and a prediction are included, and ``pairs`` is their count. R2 is null for fewer
    than two such rows. If all labels are equal, it is 1 for a perfect fit and 0 otherwise.
    """
    error = F.col(prediction) - F.col(label)
    r2 = (
        F.when(F.count("*") < 2, F.lit(None))
        .when(F.min(label) == F.max(label), (F.max(F.abs(error)) == 0).cast("double"))
        .otherwise(1 - F.try_divide(F.avg(error * error), F.var_pop(label)))
    )
    grouped = scored_df.filter(error.isNotNull()).groupBy(*group_by)
    return grouped.agg(
        F.count("*").alias("pairs"),
        F.avg(F.abs(error)).alias("mae"),
        rmse(F.col(prediction), label).alias("rmse"),
        r2.alias("r2"),
        *also,
    )


def error_by_account_size(scored_df: DataFrame, label: str = "label") -> DataFrame:
    """Return error and bias per snapshot for small (under 5 servers), medium (under 50) and large accounts."""
    server_count = F.col("patch_group_instances")
    banded_df = scored_df.withColumn(
        "size_band",
        F.when(server_count < 5, "small")
        .when(server_count < 50, "medium")
        .otherwise("large"),
    )
    extra_aggs = (
        F.avg(label).alias("mean_label"),
        F.avg(F.col("prediction") - F.col(label)).alias("bias"),
    )
    metrics_df = regression_metrics(
        banded_df, ("snapshot_date", "size_band"), extra_aggs, label
    )
    return metrics_df.selectExpr(
        "snapshot_date",
        "size_band",
        "pairs AS accounts",
        "mean_label",
        "bias",
        "mae",
        "rmse",
    )
