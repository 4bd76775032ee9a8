"""Quantization of examples: a one-byte bin index per feature and a fixed-point label.

Integer sums are order-independent, so a fitted tree is identical regardless of how its rows are partitioned or
where its node splits are computed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge import arrays

NUM_BINS = 256
LABEL_BITS = 30
CELL_SCHEMA = "feature long, cell long, rows long, low double, high double"


def sample_dtype(feature_count: int) -> np.dtype:
    """Return the dtype of a binned example. ``weight`` is the number of times it occurs in a tree's sample."""
    return np.dtype(
        [("weight", "u1"), ("label", "u4"), ("bins", "u1", (feature_count,))]
    )


@dataclass(frozen=True)
class Summary:
    """Row count, mean label and value ranges of a dataset with ``features`` (an array) and ``label`` columns."""

    rows: int
    mean_label: float
    label_range: list[float]
    minima: list[float]
    maxima: list[float]

    @classmethod
    def of_frame(cls, df: DataFrame, feature_count: int) -> "Summary":
        feature_aggs = (
            ", ".join(f"{agg}(features[{i}])" for i in range(feature_count))
            for agg in ("min", "max")
        )
        range_exprs = (
            f"array({aggs})" for aggs in ("min(label), max(label)", *feature_aggs)
        )
        return cls(*df.selectExpr("count(*)", "avg(label)", *range_exprs).first())

    @classmethod
    def of_table(cls, table: pa.Table) -> "Summary":
        values = arrays.to_matrix(table["features"])
        labels = table["label"].to_numpy()
        return cls(
            len(labels),
            labels.mean(),
            [labels.min(), labels.max()],
            values.min(axis=0),
            values.max(axis=0),
        )

    def cells(self, batch: pa.Table | pa.RecordBatch) -> pa.Table:
        """Build a histogram of at most 3,585 cells per feature, as rows of ``CELL_SCHEMA``.

        Cells combine a linear and a log scale, for fine resolution both across the range and near the minimum.
        """
        values = arrays.to_matrix(batch["features"])
        half_minima = np.divide(self.minima, 2)
        scaled = (values / 2 - half_minima) / np.maximum(
            np.divide(self.maxima, 2) - half_minima, np.finfo(float).tiny
        )
        mantissas, exponents = np.frexp(1 + scaled * 2**40)
        cell_ids = (
            (1024 * scaled).astype(int) + 64 * exponents + (128 * mantissas).astype(int)
        )
        feature_indices = np.tile(np.arange(values.shape[1]), len(values))
        cell_values = pa.table(
            {
                "feature": feature_indices,
                "cell": cell_ids.ravel(),
                "value": values.ravel(),
            }
        )
        histogram = cell_values.group_by(["feature", "cell"], use_threads=False)
        histogram = histogram.aggregate(
            [("value", "count"), ("value", "min"), ("value", "max")]
        )
        return histogram.rename_columns(["feature", "cell", "rows", "low", "high"])


@dataclass(frozen=True)
class Binning:
    """The minimum and maximum value of each feature's bins. Quantized label n decodes to ``origin + n * step``."""

    lows: np.ndarray
    highs: np.ndarray
    origin: float
    step: float

    @classmethod
    def of_frame(cls, df: DataFrame, summary: Summary) -> "Binning":
        def build_histograms(batches):
            return (
                histogram
                for batch in batches
                for histogram in summary.cells(batch).to_batches()
            )

        grouped_cells = (
            df.select("features")
            .mapInArrow(build_histograms, CELL_SCHEMA)
            .groupBy("feature", "cell")
        )
        totals_df = grouped_cells.agg(
            *map(F.expr, ("sum(rows) AS rows", "min(low) AS low", "max(high) AS high"))
        )
        return cls.of_cells(totals_df.toArrow(), summary)

    @classmethod
    def of_cells(cls, cells: pa.Table, summary: Summary) -> "Binning":
        """Build bins from histogram cells, with one bin per cell if a feature has at most ``NUM_BINS`` cells.

        Otherwise merge adjacent cells, giving equal weight to row count and cell count when placing bin boundaries.
        """
        cells = cells.sort_by([("feature", "ascending"), ("cell", "ascending")])
        lows, highs = np.full((2, len(summary.minima), NUM_BINS), np.inf)
        for feature, (start, count) in enumerate(
            zip(*arrays.find_runs(cells["feature"].to_numpy()))
        ):
            row_counts, low, high = (
                cells[name].slice(start, count).to_numpy()
                for name in ("rows", "low", "high")
            )
            positions = (
                arrays.lengths_to_offsets(row_counts)[:-1] / summary.rows
                + np.arange(count) / count
            ) / 2
            offsets, sizes = arrays.find_runs(
                (positions * NUM_BINS).astype(int)
                if count > NUM_BINS
                else np.arange(count)
            )
            lows[feature, : len(offsets)], highs[feature, : len(offsets)] = (
                low[offsets],
                high[offsets + sizes - 1],
            )
        min_label, max_label = summary.label_range
        return cls(
            lows,
            highs,
            min_label,
            math.ldexp(1, math.frexp(max_label - min_label)[1] + 1 - LABEL_BITS),
        )

    def samples(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        samples = np.ones(len(batch), sample_dtype(len(self.highs)))
        samples["label"] = np.rint(
            (batch["label"].to_numpy() - self.origin) / self.step
        )
        for feature, values in enumerate(arrays.to_matrix(batch["features"]).T):
            samples["bins"][:, feature] = np.searchsorted(self.highs[feature], values)
        return samples

    def thresholds(
        self, features: np.ndarray, left_bins: np.ndarray, right_bins: np.ndarray
    ) -> np.ndarray:
        """Return the split threshold midway between each pair of bins, always strictly below the right bin."""
        left_max = self.highs[features, left_bins]
        right_min = self.lows[features, right_bins]
        midpoint = left_max / 2 + right_min / 2
        return np.where(midpoint < right_min, midpoint, left_max)
