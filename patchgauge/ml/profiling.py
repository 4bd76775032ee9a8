"""Feature profiling and drift detection against the training examples."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.operators.ordering import with_running_total
from patchgauge.schema import FEATURES
from patchgauge.session import create_local_dataframe
from patchgauge.storage.scratch import materialize

DRIFT_BINS = 10
# Round before binning: sums of logarithms differ in their last digits between runs, and CSV exports keep six decimals.
DRIFT_DECIMALS = 6


def _unpivot_features(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``id_columns``, ``feature`` and ``value``."""
    return df.unpivot(list(id_columns), list(FEATURES), "feature", "value")


def feature_profile(examples: DataFrame) -> DataFrame:
    """Return each feature's null count and the range, mean, stddev and label correlation of its non-null values."""
    values_df = _unpivot_features(examples, "label").withColumn(
        "label", F.expr("if(value IS NULL, NULL, label)")
    )
    correlation = (
        "try_divide(covar_samp(value, label), stddev_samp(value) * stddev_samp(label))"
    )
    profile_df = values_df.groupBy("feature").agg(
        F.expr("count_if(value IS NULL) AS null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.expr(
            f"if(min(value) < max(value) AND min(label) < max(label), {correlation}, NULL) AS label_correlation"
        ),
    )
    feature_names_df = create_local_dataframe(
        examples.sparkSession, zip(FEATURES), "feature string"
    )
    return feature_names_df.join(profile_df, "feature", "left").fillna(
        {"null_count": 0}
    )


def feature_drift(examples: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return the population stability index (PSI) per snapshot and feature, against the examples' decile bins.

    Additive smoothing of 0.5 per bin is applied to both distributions, so empty bins keep the PSI finite. The bins
    are broadcast because they have only one row per feature.
    """
    rounded_value = F.expr(
        f"rint(coalesce(value, 0) * 1e{DRIFT_DECIMALS}) / 1e{DRIFT_DECIMALS}"
    )
    deciles_df = _compute_decile_bins(
        _unpivot_features(examples).withColumn("value", rounded_value)
    )
    bin_index = " + ".join(
        f"if(get(cuts, {i}) < value, 1, 0)" for i in range(DRIFT_BINS - 1)
    )
    bin_counts = ", ".join(f"count_if(bin = {i})" for i in range(DRIFT_BINS))
    observed_df = (
        _unpivot_features(features_df, "snapshot_date")
        .withColumn("value", rounded_value)
        .join(F.broadcast(deciles_df), "feature")
        .withColumn("bin", F.expr(bin_index))
        .groupBy("snapshot_date", "feature")
        .agg(F.expr(f"array({bin_counts}) AS counts"), F.count("*").alias("total"))
    )
    proportions = "transform(slice(counts, 1, size(expected)), n -> (n + 0.5D) / (total + 0.5D * size(expected)))"
    psi_terms = f"zip_with({proportions}, expected, (p, q) -> (p - q) * ln(p / q))"
    return observed_df.join(F.broadcast(deciles_df), "feature").selectExpr(
        "snapshot_date",
        "feature",
        "size(expected) AS bins",
        f"aggregate({psi_terms}, 0D, (psi, term) -> psi + term) AS psi",
    )


def _compute_decile_bins(values_df: DataFrame) -> DataFrame:
    """Return one row per feature, with its distinct exact deciles as ``cuts`` and bin proportions as ``expected``.

    Ranks come from a running total over range-partitioned distinct values, so no feature is sorted in a single task.
    """
    counts_df = values_df.groupBy("feature", "value").agg(F.count("*").alias("rows"))
    partitioned_df = materialize(
        counts_df.repartitionByRange("feature", "value").withColumn(
            "range", F.spark_partition_id()
        )
    )
    total = (partitioned_df.agg(F.sum("rows")).first()[0] or 0) // len(FEATURES)
    decile_ranks = [-(-k * total // DRIFT_BINS) for k in range(1, DRIFT_BINS)]
    ranked_df = with_running_total(
        partitioned_df, "last_rank", F.col("rows"), ["feature"], "range", ["value"]
    )
    cuts = ranked_df.filter(
        " OR ".join(
            f"{rank} BETWEEN last_rank - rows + 1 AND last_rank"
            for rank in decile_ranks
        )
    ).collect()

    def build_bins(feature: str) -> tuple[str, list[float], list[float]]:
        feature_cuts = sorted(
            (cut.value, cut.last_rank) for cut in cuts if cut.feature == feature
        )
        boundaries = [0, *(last_rank for _, last_rank in feature_cuts), total]
        proportions = [
            (end - start + 0.5) / (total + 0.5 * (len(feature_cuts) + 1))
            for start, end in pairwise(boundaries)
        ]
        return feature, [value for value, _ in feature_cuts], proportions

    schema = "feature string, cuts array<double>, expected array<double>"
    return create_local_dataframe(
        values_df.sparkSession, map(build_bins, FEATURES), schema
    )
