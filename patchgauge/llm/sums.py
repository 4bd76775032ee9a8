"""Sum fixed-size arrays over all rows of a DataFrame. Used to aggregate training statistics for the models."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patchgauge.arrays import to_binary_array, flatten_bytes

STRIPE_CELLS = 2048
STRIPE_SCHEMA = "stripe long, cells binary"


def aggregate_array(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Aggregate ``df`` into a zero-initialized array of the given shape; ``accumulate`` adds each batch in place.

    Each task computes a partial sum. The partial sums are split into stripes and merged in a shuffle, so the driver
    collects exactly one array regardless of the number of tasks.
    """
    size = math.prod(shape)
    stripe_count = math.ceil(size / STRIPE_CELLS)

    def to_record_batch(stripe_ids: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(stripe_ids) + 1) * STRIPE_CELLS * cells.itemsize
        return pa.record_batch(
            {"stripe": stripe_ids, "cells": to_binary_array(cells.ravel(), offsets)}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((stripe_count, STRIPE_CELLS))
        for batch in batches:
            accumulate(batch, cells.ravel()[:size].reshape(shape))
        nonzero_stripes = np.flatnonzero(cells.any(axis=1))
        yield to_record_batch(nonzero_stripes, cells[nonzero_stripes])

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(
            np.array([key[0].as_py()]),
            sum(_unpack_stripes(batch).sum(axis=0) for batch in batches),
        )

    stripes = (
        df.mapInArrow(sum_partition, STRIPE_SCHEMA)
        .groupBy("stripe")
        .applyInArrow(sum_stripe, STRIPE_SCHEMA)
        .toArrow()
    )
    total = np.zeros((stripe_count, STRIPE_CELLS))
    total[stripes["stripe"].to_numpy()] = _unpack_stripes(stripes)
    return total.ravel()[:size].reshape(shape)


def _unpack_stripes(stripes: pa.RecordBatch | pa.Table) -> np.ndarray:
    return flatten_bytes(stripes["cells"])[0].view(np.float64).reshape(-1, STRIPE_CELLS)
