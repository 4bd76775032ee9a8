"""Task-local training of subtrees whose rows have been shuffled to a single task.

Uses histogram subtraction: only the smaller child's histogram is built from rows, and its sibling's is the parent's
minus that one. Features that become constant in a node are skipped in its descendants, and rows with identical bins
are merged into one weighted row.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from patchgauge import arrays
from patchgauge.ml import splits
from patchgauge.ml.splits import BIN_BITS, LEAF, BinnedRows, Histograms

CELLS_PER_BATCH = 1 << 14
# When roots average at least this many rows, make each node's rows contiguous at these depths for CPU cache locality.
SCATTERED_ROWS = 1 << 15
REGROUPED_LEVELS = (4, 9)


class _PendingNodes(NamedTuple):
    """Nodes waiting to be split. Node i has ``sizes[i]`` consecutive ``rows``; the last three fields are ``Histograms``."""

    trees: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    cells: np.ndarray
    sums: np.ndarray


class SubtreeBuilder:
    """Builds complete subtrees from samples grouped by root node, with ``sizes[i]`` samples for root i."""

    def __init__(
        self, samples: np.ndarray, sizes: np.ndarray, max_depth: int, seed: int
    ):
        order, starts = _group_identical_rows(samples["bins"], sizes)
        samples = samples.take(order)
        self._amounts = np.add.reduceat(
            splits.histogram_contributions(samples["weight"], samples["label"]), starts
        )
        self._binned = BinnedRows(samples.take(starts)["bins"])
        self._sizes = np.diff(starts.searchsorted(arrays.lengths_to_offsets(sizes)))
        self._max_depth, self._seed = max_depth, seed

    def grow(self, trees: np.ndarray, nodes: np.ndarray) -> list[np.ndarray]:
        """Return the roots, with the given tree and node IDs, and all their descendants as ``SPLIT_DTYPE`` arrays."""
        level = self._roots(trees, nodes, self._sizes)
        results = []
        # Levels are chained as lazy generators, so a wide level's histograms are not all held in memory at once.
        for depth in range(self._max_depth + 1):
            if depth in REGROUPED_LEVELS and self._sizes.mean() >= SCATTERED_ROWS:
                level = self._regrouped(level)
            level = self._below(level, results)
        next(level, None)
        return results

    def _roots(
        self, trees: np.ndarray, nodes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[_PendingNodes]:
        offsets = arrays.lengths_to_offsets(sizes)
        for node_slice in arrays.slice_by_size(
            sizes * self._binned.features, 4 * CELLS_PER_BATCH
        ):
            rows = np.arange(
                offsets[node_slice.start], offsets[node_slice.stop], dtype=np.int32
            )
            histograms = self._binned.histograms(self._amounts, rows, sizes[node_slice])
            yield _PendingNodes(
                trees[node_slice],
                nodes[node_slice],
                sizes[node_slice],
                rows,
                *histograms,
            )

    def _regrouped(self, level: Iterable[_PendingNodes]) -> Iterator[_PendingNodes]:
        if batches := list(level):
            rows = np.concatenate([batch.rows for batch in batches])
            start = 0
            self._amounts = self._amounts.take(rows)
            self._binned.keep(rows)
            for batch in batches:
                yield batch._replace(
                    rows=np.arange(
                        start, start := start + len(batch.rows), dtype=np.int32
                    )
                )

    def _below(
        self, level: Iterable[_PendingNodes], results: list[np.ndarray]
    ) -> Iterator[_PendingNodes]:
        for batches in arrays.batch_by_size(
            level, CELLS_PER_BATCH, lambda batch: len(batch.cells)
        ):
            yield from self._split(
                (
                    batches[0]
                    if len(batches) == 1
                    else _PendingNodes(*map(np.concatenate, zip(*batches)))
                ),
                results,
            )

    def _split(
        self, parents: _PendingNodes, results: list[np.ndarray]
    ) -> list[_PendingNodes]:
        """Append the parents and their leaf children to ``results``, and return the children still to be split."""
        trees, nodes, sizes, rows, counts, cells, sums = parents
        segment_ids = (np.arange(len(nodes)) * self._binned.features).repeat(counts) + (
            cells >> BIN_BITS
        )
        cumulative_sums = _segmented_cumsum(sums, segment_ids)
        best_splits = splits.find_best_splits(
            Histograms(counts, cells, cumulative_sums),
            trees,
            nodes,
            self._max_depth,
            self._seed,
        )
        is_split = best_splits["feature"] != LEAF
        can_descend = is_split & (2 * nodes < 2**self._max_depth)
        results.append(best_splits)
        if not can_descend.any():
            results += (
                splits.make_child_leaves(best_splits.compress(is_split), is_right)
                for is_right in (False, True)
            )
            return []

        goes_right = self._binned.goes_right(rows, sizes, best_splits)
        right_sizes = np.add.reduceat(
            goes_right, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int32
        )
        right_is_smaller = 2 * right_sizes < sizes
        smaller_sizes = np.minimum(right_sizes, sizes - right_sizes)
        in_smaller = goes_right == right_is_smaller.repeat(sizes)
        smaller_rows = rows.compress(in_smaller)
        larger_rows = rows.compress(~in_smaller)
        smaller_sums = self._binned.sums_in(
            self._amounts, smaller_rows, smaller_sizes, counts, cells
        )

        children = []
        offsets = arrays.lengths_to_offsets(counts)
        is_active_cell = can_descend.repeat(counts)
        siblings = (
            (right_is_smaller, smaller_sizes, smaller_rows, smaller_sums),
            (
                ~right_is_smaller,
                sizes - smaller_sizes,
                larger_rows,
                sums - smaller_sums,
            ),
        )
        for is_right, child_sizes, child_rows, child_sums in siblings:
            bin_indices = _filter_splittable_bins(
                np.flatnonzero((child_sums.real > 0) & is_active_cell), segment_ids
            )
            child_counts = np.diff(bin_indices.searchsorted(offsets))
            is_pending = child_counts > 0
            if not is_pending.all():
                is_leaf = is_split & ~is_pending
                results.append(
                    splits.make_child_leaves(
                        best_splits.compress(is_leaf), is_right[is_leaf]
                    )
                )
                child_rows = child_rows[is_pending.repeat(child_sizes)]
            if len(bin_indices):
                node_fields = (
                    column[is_pending]
                    for column in (trees, 2 * nodes + is_right, child_sizes)
                )
                children.append(
                    _PendingNodes(
                        *node_fields,
                        child_rows,
                        child_counts[is_pending],
                        cells.take(bin_indices),
                        child_sums.take(bin_indices),
                    )
                )
        return children


def _group_identical_rows(
    bins: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that sort each node's rows by a hash of their bins, and the start of each run of identical rows."""
    words = np.zeros((len(bins), (bins.shape[1] + 7) // 8), np.uint64)
    keys = np.zeros(len(bins), np.uint64)
    words.view(np.uint8)[:, : bins.shape[1]] = bins
    for column in words.T:
        keys ^= keys >> 32
        keys += column
        keys *= arrays.GOLDEN_RATIO_64
    node_bits = len(sizes).bit_length()
    row_bits = len(bins).bit_length()
    keys >>= node_bits + row_bits
    keys <<= row_bits
    keys |= (np.arange(len(sizes), dtype=np.uint64) << 64 - node_bits).repeat(sizes)
    keys |= np.arange(len(bins), dtype=np.uint64)
    keys.sort()
    keys &= (1 << row_bits) - 1
    order = keys.view(np.int64)
    is_run_start = np.zeros(len(bins), bool)
    is_run_start[arrays.lengths_to_offsets(sizes)[:-1]] = True
    for column in words.take(order, axis=0).T:
        is_run_start[1:] |= column[1:] != column[:-1]
    return order, np.flatnonzero(is_run_start)


def _segmented_cumsum(sums: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Return cumulative sums within each (node, feature) segment, as identified by ``lines``.

    Resetting at each segment keeps the sums small enough to be exact.
    """
    starts = np.append(0, np.flatnonzero(lines[1:] != lines[:-1]) + 1)
    cumulative_sums = sums.copy()
    cumulative_sums[starts[1:]] -= np.add.reduceat(sums, starts)[:-1]
    return cumulative_sums.cumsum(out=cumulative_sums)


def _filter_splittable_bins(
    nonempty_indices: np.ndarray, lines: np.ndarray
) -> np.ndarray:
    """Keep the indices of bins whose (node, feature) segment in ``lines`` has at least two non-empty bins."""
    segment_ids = lines.take(nonempty_indices)
    same_as_previous = np.zeros(len(nonempty_indices) + 1, bool)
    same_as_previous[1:-1] = segment_ids[1:] == segment_ids[:-1]
    return nonempty_indices.compress(same_as_previous[1:] | same_as_previous[:-1])
