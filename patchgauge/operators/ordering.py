"""Latest-row, top-N and running-total helpers that avoid shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Sort columns for deduplicating inventory rows: the row with the greatest values is the latest.
LOAD_ORDER = ("loaded_at", "row_id")


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, plus ``extra_aggs`` over all of the key's rows.

    Partial aggregation runs before the shuffle, so a hot key sends only one row per input partition.
    """
    value_cols = [
        name for name in rows.columns if name not in key and name not in extra_aggs
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("winner")
    aggregates = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    return (
        rows.groupBy(*key)
        .agg(latest_row, *aggregates)
        .select(*key, "winner.*", *extra_aggs)
    )


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Spark limits each partition before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)


def with_running_total(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    key: Sequence[str],
    bucket_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the running total of ``amount`` per key, sorted by ``order_by``.

    ``bucket_col`` must have bounded cardinality and be non-decreasing in that sort order. Each bucket is
    summed independently and then offset by the totals of the preceding buckets.
    """
    preceding_buckets_window = (
        Window.partitionBy(*key)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(*key, bucket_col)
        .agg(F.sum(amount).alias("bucket_total"))
        .select(
            *key,
            bucket_col,
            F.coalesce(
                F.sum("bucket_total").over(preceding_buckets_window), F.lit(0)
            ).alias("bucket_offset")
        )
    )
    running_window = (
        Window.partitionBy(*key, bucket_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_totals = rows.withColumn(
        output_col, F.sum(amount).over(running_window)
    ).join(offsets, [*key, bucket_col])
    return partial_totals.withColumn(
        output_col, F.col(output_col) + F.col("bucket_offset")
    ).drop("bucket_offset")


def same_weekday_window(*key: str) -> WindowSpec:
    """Return a date-ordered window per key and weekday. Expects one row per key and date, which bounds partition size."""
    return Window.partitionBy(*key, F.weekday("snapshot_date")).orderBy("snapshot_date")


def trailing_days_window(days: int, *key: str) -> WindowSpec:
    """Return a window over a key's last ``days`` days, including the current date. Expects one row per key and date."""
    return (
        Window.partitionBy(*key)
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(1 - days, 0)
    )
