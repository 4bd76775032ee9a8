"""Histogram construction and best-split search, shared by distributed and task-local tree training.

Node IDs use binary heap numbering. The root is 1 and the children of n are 2n, for values up to the threshold,
and 2n + 1. Tree fragments trained in different tasks can therefore be merged without renumbering.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from patchgauge import arrays
from patchgauge.ml.binning import NUM_BINS

LEAF = -1
MAX_WEIGHT = 15
VALUES_PER_BATCH = 1 << 15
TABLE_CELLS = 1 << 18
BIN_BITS = (NUM_BINS - 1).bit_length()

# A node with the total weight and weighted label sum of its rows. Unless ``feature`` is LEAF, bins <= ``left_bin``
# go left, bins >= ``right_bin`` go right, and ``gain`` is the resulting reduction in squared error.
SPLIT_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("node", "i4"),
        ("weight", "i8"),
        ("total", "i8"),
        ("feature", "i2"),
    ]
    + [
        ("left_bin", "u1"),
        ("right_bin", "u1"),
        ("left_weight", "i8"),
        ("left_total", "i8"),
        ("gain", "f8"),
    ]
)


class Histograms(NamedTuple):
    """Sparse histograms for a batch of nodes.

    Node i has ``counts[i]`` consecutive non-empty bins, sorted by cell index: feature * NUM_BINS + bin.
    Each sum stores the weight as its real part and the label sum as its imaginary part, so one addition updates both.
    """

    counts: np.ndarray
    cells: np.ndarray
    sums: np.ndarray


def histogram_contributions(weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's contribution to its histogram bins, as ``weight + 1j * weight * label``."""
    contributions = weights.astype(complex)
    np.multiply(contributions.real, labels, out=contributions.imag)
    return contributions


class BinnedRows:
    """A binned feature matrix. Methods take row indices in ``rows``, grouped by node with ``sizes[i]`` for node i."""

    def __init__(self, bins: np.ndarray):
        self.features = bins.shape[1]
        self._bins = int(bins.max()) + 1
        self._width = self.features * self._bins
        # Each node's table is in bin-major order, which keeps the heavily used low bins of all features close in memory.
        self._slots = bins.astype(np.min_scalar_type(self._width), order="C")
        self._slots *= self.features
        self._slots += np.arange(self.features, dtype=self._slots.dtype)
        self._slot_of_cell = np.add.outer(
            np.arange(self.features), np.arange(NUM_BINS) * self.features
        ).ravel()
        self._table = np.zeros(
            max(1, TABLE_CELLS // self._width) * self._width, complex
        )

    def keep(self, rows: np.ndarray) -> None:
        """Keep only the given rows and reindex them in that order."""
        self._slots = self._slots.take(rows, axis=0)

    def histograms(
        self, contributions: np.ndarray, rows: np.ndarray, sizes: np.ndarray
    ) -> Histograms:
        results = []
        for node_slice, batch_rows, table_offsets in self._in_turns(rows, sizes):
            table = self._table[: len(table_offsets) * self._width].reshape(
                len(table_offsets), self._bins, self.features
            )
            table.fill(0)
            self._add(
                contributions, batch_rows, table_offsets.repeat(sizes[node_slice])
            )
            node_indices, features, bins = np.nonzero(
                (table.real > 0).transpose(0, 2, 1)
            )
            results.append(
                (
                    np.bincount(node_indices),
                    features * NUM_BINS + bins,
                    table[node_indices, bins, features],
                )
            )
        return Histograms(*map(np.concatenate, zip(*results)))

    def sums_in(
        self,
        contributions: np.ndarray,
        rows: np.ndarray,
        sizes: np.ndarray,
        counts: np.ndarray,
        cells: np.ndarray,
    ) -> np.ndarray:
        """Return histogram sums for the given cells only. Node i has ``counts[i]`` consecutive cells."""
        offsets = arrays.lengths_to_offsets(counts)
        results = []
        for node_slice, batch_rows, table_offsets in self._in_turns(rows, sizes):
            slots = self._slot_of_cell.take(
                cells[offsets[node_slice.start] : offsets[node_slice.stop]]
            )
            slots += table_offsets.repeat(counts[node_slice])
            self._table[slots] = 0
            self._add(
                contributions, batch_rows, table_offsets.repeat(sizes[node_slice])
            )
            results.append(self._table.take(slots))
        return np.concatenate(results)

    def goes_right(
        self, rows: np.ndarray, sizes: np.ndarray, splits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows that their node's split sends to the right child."""
        features = np.maximum(splits["feature"], 0)
        flat_indices = np.multiply(rows, self.features, dtype=np.intp)
        flat_indices += features.repeat(sizes)
        thresholds = splits["left_bin"].astype(int) * self.features + features
        return self._slots.take(flat_indices) > thresholds.astype(
            self._slots.dtype
        ).repeat(sizes)

    def _in_turns(
        self, rows: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield batches of nodes that fit in the histogram table, as (node slice, row indices, table offsets)."""
        row_offsets = arrays.lengths_to_offsets(sizes)
        table_offsets = np.arange(0, len(self._table), self._width)
        for start in range(0, len(sizes), len(table_offsets)):
            stop = min(start + len(table_offsets), len(sizes))
            yield slice(start, stop), rows[
                row_offsets[start] : row_offsets[stop]
            ], table_offsets[: stop - start]

    def _add(
        self, contributions: np.ndarray, rows: np.ndarray, table_offsets: np.ndarray
    ) -> None:
        batch_size = max(1, VALUES_PER_BATCH // self.features)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            slots = table_offsets[start : start + batch_size].repeat(self.features)
            slots += self._slots.take(batch_rows, axis=0).ravel()
            np.add.at(
                self._table, slots, contributions.take(batch_rows).repeat(self.features)
            )


def find_best_splits(
    cumulative: Histograms,
    trees: np.ndarray,
    nodes: np.ndarray,
    max_depth: int,
    seed: int,
) -> np.ndarray:
    """Find the split that most reduces each node's squared error, given per-feature cumulative histograms.

    Ties are broken by choosing a feature pseudorandomly, then its lowest bin.
    """
    counts, cells, sums = cumulative
    offsets = arrays.lengths_to_offsets(counts)
    node_sums = sums.take(offsets[1:] - 1)
    left_weights = sums.real.copy()

    # A candidate split's score is the node's weight times the reduction in squared error.
    weights = node_sums.real.repeat(counts)
    scores = sums.imag * weights
    scores -= node_sums.imag.repeat(counts) * left_weights
    scores *= scores
    weights -= left_weights
    weights *= left_weights
    scores /= np.maximum(weights, 1, out=weights)
    best_scores = np.maximum.reduceat(scores, offsets[:-1])
    tied = np.flatnonzero(scores == best_scores.repeat(counts))
    tie_offsets = tied.searchsorted(offsets)
    tie_counts = tie_offsets[1:] - tie_offsets[:-1]
    hashes = (
        arrays.mix64(
            hash_nodes(trees, nodes, seed).repeat(tie_counts)
            + (cells[tied] >> BIN_BITS).astype(np.uint64)
        )
        | 1
    )
    candidates = tied.compress(
        hashes == np.maximum.reduceat(hashes, tie_offsets[:-1]).repeat(tie_counts)
    )
    best_indices = candidates[candidates.searchsorted(offsets[:-1])]

    splits = np.zeros(len(nodes), SPLIT_DTYPE)
    is_split = (best_scores > 0) & (nodes < 2**max_depth)
    splits["tree"], splits["node"], splits["weight"], splits["total"] = (
        trees,
        nodes,
        node_sums.real,
        node_sums.imag,
    )
    splits["feature"], splits["gain"] = (
        np.where(is_split, cells[best_indices] >> BIN_BITS, LEAF),
        best_scores / node_sums.real * is_split,
    )
    splits["left_bin"], splits["right_bin"] = (
        cells[best_indices] % NUM_BINS,
        cells[best_indices + is_split] % NUM_BINS,
    )
    splits["left_weight"], splits["left_total"] = (
        left_weights[best_indices],
        sums.imag[best_indices],
    )
    return splits


def make_child_leaves(parents: np.ndarray, is_right: np.ndarray | bool) -> np.ndarray:
    """Build a leaf record for the left or right child of each parent."""
    leaves = np.zeros(len(parents), SPLIT_DTYPE)
    leaves["tree"], leaves["node"], leaves["feature"] = (
        parents["tree"],
        2 * parents["node"] + is_right,
        LEAF,
    )
    for name in ("weight", "total"):
        leaves[name] = np.where(
            is_right, parents[name] - parents[f"left_{name}"], parents[f"left_{name}"]
        )
    return leaves


def hash_nodes(trees: np.ndarray, nodes: np.ndarray | int, seed: int) -> np.ndarray:
    """Return a deterministic 64-bit hash of the seed, tree ID and node ID for each node."""
    seed_hash = arrays.mix64(np.array([seed]).view(np.uint64) + arrays.GOLDEN_RATIO_64)
    return arrays.mix64(
        seed_hash + (trees.astype(np.int64) << 32 | nodes).view(np.uint64)
    )


def get_child_nodes(splits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tree IDs, node IDs and weights of the given nodes' children, in parent order."""
    parents = splits.compress(splits["feature"] != LEAF)
    weights = np.column_stack(
        [parents["left_weight"], parents["weight"] - parents["left_weight"]]
    )
    return (
        np.repeat(parents["tree"], 2),
        (2 * parents["node"][:, None] + [0, 1]).ravel(),
        weights.ravel(),
    )
