"""Skew-tolerant joins for matching a large table against a set of keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At a few dozen bytes per key, this is a broadcast of about 50 MB.
MAX_BROADCAST_KEYS = 500_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with few rows per key, so that adaptive query execution can split a hot key.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate on the join key does
    not, because it is already partitioned by that key. Rebalancing the small lookup side restores the shuffle.
    """
    return rows.join(lookup.hint("rebalance"), key, how)


def semi_join_keys(rows: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``wanted``, which is read twice and should be materialized."""
    return rows.join(_prepare_join_keys(wanted, key), list(key), "left_semi")


def anti_join_keys(
    rows: DataFrame, excluded: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``excluded``, which is read twice and should be materialized."""
    return rows.join(_prepare_join_keys(excluded, key), list(key), "left_anti").to(
        rows.schema
    )


def _prepare_join_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys, broadcast if there are few enough and otherwise rebalanced so a hot key can be split."""
    keys = rows.select(*key).distinct()
    can_broadcast = (
        rows.count() <= MAX_BROADCAST_KEYS or keys.count() <= MAX_BROADCAST_KEYS
    )
    return F.broadcast(keys) if can_broadcast else keys.hint("rebalance")
