"""Labelled examples, with exact and reproducible random splits and rankings.

An example is a row with the feature columns, a ``label`` and a unique ``example_id``. All randomness comes from
hashing a seed with that id, so results do not depend on row order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchgauge.operators.ordering import with_running_total
from patchgauge.schema import (
    FEATURE_MAP_COLUMN,
    FEATURES,
    LABEL_COLUMN,
    require_columns,
)

SEED = 42
TEST_FRACTION = 0.2

# Maximum number of random sort keys (the ``ticket`` column) to sort in a single task.
MAX_SORTED_TICKETS = 20_000


def to_examples(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert rows to examples. The rows must have a compliance percentage and be unique on ``key``."""
    require_columns(rows, (*key, LABEL_COLUMN), "the training table")
    return rows.withColumnRenamed(LABEL_COLUMN, "label").withColumn(
        "example_id", F.md5(F.to_json(F.struct(*key)))
    )


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Return the named features as an array of doubles, with nulls replaced by 0."""
    value_exprs = (
        f"coalesce(double(`{name.replace('`', '``')}`), 0D)" for name in features
    )
    return F.expr(f"array({', '.join(value_exprs)})")


def model_inputs(rows: DataFrame, features: Sequence[str]) -> Column:
    """Return the ``feature_array`` for ``rows``, raising an error if a feature column is missing.

    Features with arbitrary names, which could collide with other columns, may instead be supplied in the map column
    ``FEATURE_MAP_COLUMN``.
    """
    if FEATURE_MAP_COLUMN in rows.columns:
        return F.transform(
            F.lit(list(features)),
            lambda name: F.coalesce(F.col(FEATURE_MAP_COLUMN)[name], F.lit(0.0)),
        )
    require_columns(rows, features, "the table of features")
    return feature_array(features)


def feature_means(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each ``feature`` with the ``mean_value`` of its model inputs, in which nulls count as 0."""
    feature_map = F.map_from_arrays(F.lit(list(features)), model_inputs(rows, features))
    values_df = rows.select(F.explode(feature_map).alias("feature", "value"))
    return values_df.groupBy("feature").agg(F.avg("value").alias("mean_value"))


def _random_sort_key(seed: int, *id_columns: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *id_columns))


def hold_out(
    examples: DataFrame,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
    flag: str = "is_test",
) -> DataFrame:
    """Add a boolean ``flag`` column that is true for exactly ceil(fraction * n) randomly chosen examples.

    Each flag name gives an independent sample. Every example gets a random sort key, and those with the smallest
    keys are held out. Only the cutoff key is computed, so the examples are neither sorted nor shuffled. They are
    scanned several times and should be materialized or cached.
    """
    if not 0 < fraction < 1:
        raise ValueError(f"the held-out share must lie between 0 and 1, not {fraction}")
    sort_key = _hold_out_sort_key(seed, flag)
    total = examples.count()
    if total == 0:
        return examples.withColumn(flag, F.lit(False))
    hold_out_count = math.ceil(Fraction(str(fraction)) * total)
    return examples.withColumn(
        flag,
        sort_key
        <= _find_nth_smallest(
            examples.select(sort_key.alias("ticket")), hold_out_count, total
        ),
    )


def hold_out_by_key(
    examples: DataFrame, key: str, fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Apply ``hold_out`` separately to each value of ``key``. Each group must be small enough to sort in one task."""
    window = Window.partitionBy(key)
    ratio = Fraction(str(fraction))
    row_index = (
        F.row_number()
        .over(window.orderBy(_hold_out_sort_key(seed, "is_test")))
        .cast("long")
        - 1
    )
    return examples.withColumn(
        "is_test",
        row_index * ratio.denominator < F.count("*").over(window) * ratio.numerator,
    )


def _hold_out_sort_key(seed: int, flag: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:{flag}:"), "example_id"))


def _find_nth_smallest(keys_df: DataFrame, rank: int, count: int) -> str:
    """Find the ``rank``-th smallest hex key by radix selection, three digits per pass, until few enough remain to sort."""
    prefix_length = 0
    while count > MAX_SORTED_TICKETS and prefix_length < 32:
        prefix_length += 3
        for prefix, count in sorted(
            keys_df.groupBy(F.left("ticket", F.lit(prefix_length))).count().collect()
        ):
            if rank <= count:
                keys_df = keys_df.filter(F.col("ticket").startswith(prefix))
                break
            rank -= count
    if count > MAX_SORTED_TICKETS:
        raise ValueError("example ids are not unique")
    return keys_df.orderBy("ticket").limit(rank).agg(F.max("ticket")).first()[0]


def with_random_rank(
    rows: DataFrame, id_column: str, seed: int, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a 1-based rank in a random order of ``id_column``, independent for each ``within`` group."""
    keyed_df = rows.withColumn(
        "ticket", _random_sort_key(seed, *within, id_column)
    ).withColumn("bucket", F.left("ticket", F.lit(4)))
    return with_running_total(
        keyed_df, "place", F.lit(1), within, "bucket", ["ticket"]
    ).drop("ticket", "bucket")


def with_account_folds(
    examples: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` by assigning accounts to folds round-robin, in random order.

    An example without an account forms its own group.
    """
    keyed_df = examples.withColumn(
        "owner", F.expr("coalesce('account ' || account_id, 'example ' || example_id)")
    )
    ranked_df = with_random_rank(keyed_df.select("owner").distinct(), "owner", seed)
    return keyed_df.join(
        ranked_df.selectExpr("owner", f"int((place - 1) % {num_folds} + 1) AS fold"),
        "owner",
    ).drop("owner")
