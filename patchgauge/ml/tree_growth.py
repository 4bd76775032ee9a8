"""Distributed training of regression trees, based on Panda et al., "PLANET" (2009).

Roots, and any other nodes with too many rows for one task, are split by distributed aggregation: each partition emits
partial histograms, which are shuffled and summed. Below those levels, each node's rows are shuffled, at one byte per
feature, to a single task that builds its subtree locally. Both paths use the same weights, bins and split criterion,
so the trees do not depend on where a node is split.

MLlib's random forest splits every node by aggregation and keeps all nodes in one process. Neither scales to 300 trees
of depth 20, which can have hundreds of millions of nodes, nearly all of them tiny.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patchgauge import arrays
from patchgauge.ml import splits
from patchgauge.ml.binning import NUM_BINS, LABEL_BITS, Binning, Summary, sample_dtype
from patchgauge.ml.examples import SEED
from patchgauge.ml.splits import LEAF, MAX_WEIGHT, SPLIT_DTYPE, BinnedRows, Histograms
from patchgauge.ml.subtrees import SubtreeBuilder
from patchgauge.ml.trees import TREES_ARROW_SCHEMA, TREES_SCHEMA
from patchgauge.session import core_count

MESSAGE_SCHEMA = "task int, tree int, node int, records binary"
BIN_TOTAL_DTYPE = np.dtype([("place", "i4"), ("weight", "i4"), ("total", "i8")])
# Rows per block for map-side histogram aggregation, and the target size of a shuffle partition in bytes.
BLOCK_ROWS = 1 << 17
PARTITION_BYTES = 1 << 24
# Number of feature values per batch when small subtrees are trained together.
SUBTREE_VALUES = 1 << 20
# Tasks sum labels as doubles, which is exact up to this total weight.
MAX_EXACT_WEIGHT = 1 << (53 - LABEL_BITS)
# Maximum number of distributed splits sent to tasks (about 100 MB). Beyond that, fewer trees are trained at a time.
MAX_BROADCAST_SPLITS = 2_000_000
# A row's bootstrap weight is the number of these thresholds that its 53-bit hash reaches, which is a Poisson(1) draw.
POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**53 / math.e / math.factorial(k) for k in range(MAX_WEIGHT)]
).astype(np.uint64)

# (tree ID, node IDs, record count per node, records grouped by node)
NodeRecordBlocks = tuple[int, np.ndarray, np.ndarray, np.ndarray]
NodeRecordEmitter = Callable[[Iterator[pa.RecordBatch]], Iterator[NodeRecordBlocks]]


@dataclass(frozen=True)
class TreeSettings:
    """Tree training parameters. Splits minimise the squared error and always consider every feature.

    ``max_task_rows`` is the size of the largest node trained locally in one task; the default needs about 200 MB.
    It affects how the work is distributed, but not the resulting trees.
    """

    trees: int = 300
    max_depth: int = 20
    seed: int = SEED
    bootstrap: bool = True
    max_task_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 <= self.max_depth <= 22:
            raise ValueError("grow at least one tree, to a depth of at most 22")


def train_trees(rows: DataFrame, summary: Summary, settings: TreeSettings) -> DataFrame:
    """Train all trees and return them as fragments with ``TREES_SCHEMA``.

    ``rows`` must be materialized and contain a hashed ``id``, a ``features`` array and a ``label``.
    """
    binning = Binning.of_frame(rows, summary)
    num_partitions = max(
        core_count(rows.sparkSession), math.ceil(summary.rows / BLOCK_ROWS)
    )
    large_nodes_per_level = min(
        math.ceil(2 * summary.rows / settings.max_task_rows), 2**settings.max_depth
    )
    trees_per_batch = max(
        1, MAX_BROADCAST_SPLITS // (large_nodes_per_level * (settings.max_depth + 1))
    )
    states = (
        _Growth.at_roots(trees, binning, settings)
        for trees in batched(range(settings.trees), trees_per_batch)
    )
    return reduce(
        DataFrame.union, (state.run(rows, num_partitions) for state in states)
    )


def train_trees_in_task(
    rows: pa.Table, summary: Summary, settings: TreeSettings
) -> Iterator[pa.RecordBatch]:
    """Train the same trees as ``train_trees`` within one task, and yield them complete and in order.

    Intended for training on many separate datasets of bounded size.
    """
    state = _Growth.at_roots(
        tuple(range(settings.trees)),
        Binning.of_cells(summary.cells(rows), summary),
        settings,
    )
    ids = rows["id"].to_numpy()
    samples = state.binning.samples(rows)
    for trees in map(
        np.array, batched(state.trees, max(1, SUBTREE_VALUES // samples["bins"].size))
    ):
        weights = state.bootstrap(ids, trees)
        sizes = np.count_nonzero(weights, axis=1)
        in_bag = samples.take(weights.nonzero()[1])
        in_bag["weight"] = weights[weights > 0]
        if len(in_bag):
            yield state.subtrees(
                trees[sizes > 0],
                np.ones_like(trees)[sizes > 0],
                sizes[sizes > 0],
                [in_bag],
            )


@dataclass(frozen=True)
class _Growth:
    """Some trees, of which the nodes in ``done`` have been split by aggregation and those in ``large`` are next.

    Both are ordered by tree and node; ``large`` has one number for the two, as ``_addresses`` gives it.
    """

    trees: tuple[int, ...]
    binning: Binning
    settings: TreeSettings
    done: np.ndarray
    large: np.ndarray

    @classmethod
    def at_roots(
        cls, trees: tuple[int, ...], binning: Binning, settings: TreeSettings
    ) -> "_Growth":
        return cls(
            trees,
            binning,
            settings,
            np.zeros(0, SPLIT_DTYPE),
            _encode_node_keys(np.array(trees), 1),
        )

    def run(self, rows: DataFrame, num_partitions: int) -> DataFrame:
        state = self
        rows = rows.repartition(num_partitions, "id")
        feature_count = len(self.binning.highs)
        while len(state.large):
            node_bytes = np.full(
                len(state.large),
                num_partitions * feature_count * NUM_BINS * BIN_TOTAL_DTYPE.itemsize,
            )
            histograms = _shuffle_by_node(
                rows, state.send_histograms, state.large, node_bytes
            )
            level_splits = arrays.flatten_bytes(
                histograms.mapInArrow(state.split, "splits binary").toArrow()["splits"]
            )[0]
            state = state.after(level_splits.view(SPLIT_DTYPE))
        pending_keys, weights = state.unsplit()
        samples = _shuffle_by_node(
            rows,
            state.send_samples,
            pending_keys,
            weights * sample_dtype(feature_count).itemsize,
        )
        upper_levels = rows.sparkSession.createDataFrame(
            pa.table(state.pieces(state.done)), TREES_SCHEMA
        )
        return samples.mapInArrow(state.finish, TREES_SCHEMA).union(upper_levels)

    def after(self, level_splits: np.ndarray) -> "_Growth":
        trees, nodes, weights = splits.get_child_nodes(level_splits)
        done = np.concatenate([self.done, level_splits])
        large_keys = np.sort(
            _encode_node_keys(trees, nodes)[
                weights > min(self.settings.max_task_rows, MAX_EXACT_WEIGHT)
            ]
        )
        return replace(
            self,
            done=done[np.argsort(_encode_node_keys(done["tree"], done["node"]))],
            large=large_keys,
        )

    def unsplit(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys and the weights of the unprocessed children of the nodes in ``done``."""
        trees, nodes, weights = splits.get_child_nodes(self.done)
        child_keys = _encode_node_keys(trees, nodes)
        is_pending = ~np.isin(
            child_keys, _encode_node_keys(self.done["tree"], self.done["node"])
        )
        return child_keys[is_pending], weights[is_pending]

    def send_histograms(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[NodeRecordBlocks]:
        for ids, samples in self._blocks(batches):
            binned = BinnedRows(samples["bins"])
            labels = samples["label"].astype(float)
            for tree, weights, nodes, sizes, rows in self._open_nodes(ids, samples):
                counts, cells, sums = binned.histograms(
                    splits.histogram_contributions(weights, labels), rows, sizes
                )
                records = np.empty(len(cells), BIN_TOTAL_DTYPE)
                records["place"], records["weight"], records["total"] = (
                    cells,
                    sums.real,
                    sums.imag,
                )
                yield tree, nodes, counts, records

    def split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, partial_histograms in _iter_node_records(
            batches, BIN_TOTAL_DTYPE
        ):
            weights, totals = sums = np.zeros((2, self.binning.highs.size), np.int64)
            for records in partial_histograms:
                weights[records["place"]] += records["weight"]
                totals[records["place"]] += records["total"]
            cells = np.flatnonzero(weights)
            weights, totals = (
                sums.reshape(2, -1, NUM_BINS).cumsum(axis=2).reshape(2, -1)[:, cells]
            )
            cumulative = Histograms(
                np.array([len(cells)]), cells, weights + 1j * totals
            )
            best_split = splits.find_best_splits(
                cumulative,
                *np.array([[tree], [node]]),
                self.settings.max_depth,
                self.settings.seed,
            )
            yield pa.record_batch({"splits": [best_split.tobytes()]})

    def send_samples(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[NodeRecordBlocks]:
        for ids, samples in self._blocks(batches):
            for tree, weights, nodes, sizes, rows in self._open_nodes(ids, samples):
                in_bag = samples.take(rows)
                in_bag["weight"] = weights.take(rows)
                yield tree, nodes, sizes, in_bag

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train the subtree of each received node, batching small subtrees together."""
        node_records = _iter_node_records(
            batches, sample_dtype(len(self.binning.highs))
        )
        roots = ((tree, node, list(chunks)) for tree, node, chunks in node_records)
        sized_roots = (
            (tree, node, sum(map(len, chunks)), chunks) for tree, node, chunks in roots
        )
        for root_batch in arrays.batch_by_size(
            sized_roots, SUBTREE_VALUES // len(self.binning.highs), size=itemgetter(2)
        ):
            *node_fields, chunk_lists = zip(*root_batch)
            yield self.subtrees(
                *np.array(node_fields), chain.from_iterable(chunk_lists)
            )

    def subtrees(
        self,
        trees: np.ndarray,
        nodes: np.ndarray,
        sizes: np.ndarray,
        samples: Iterable[np.ndarray],
    ) -> pa.RecordBatch:
        """Train subtrees and return them with ``TREES_ARROW_SCHEMA``. Root i has ``sizes[i]`` consecutive samples."""
        split_arrays = SubtreeBuilder(
            _concat_records(samples), sizes, self.settings.max_depth, self.settings.seed
        ).grow(trees, nodes)
        return self.pieces(_concat_records(split_arrays))

    def pieces(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Convert splits back to the original feature and label units, as one ``TREES_ARROW_SCHEMA`` row per tree."""
        nodes = nodes.take(np.argsort(_encode_node_keys(nodes["tree"], nodes["node"])))
        is_split = nodes["feature"] != LEAF
        thresholds = np.zeros(len(nodes))
        split_fields = (
            nodes[name][is_split] for name in ("feature", "left_bin", "right_bin")
        )
        thresholds[is_split] = self.binning.thresholds(*split_fields)
        values = self.binning.origin + self.binning.step * (
            nodes["total"] / nodes["weight"]
        )
        columns = (
            nodes["node"],
            nodes["feature"],
            thresholds,
            values,
            nodes["gain"] * np.square(self.binning.step),
        )
        starts, sizes = arrays.find_runs(nodes["tree"])
        list_arrays = (
            pa.ListArray.from_arrays(arrays.lengths_to_offsets(sizes), column.copy())
            for column in columns
        )
        return pa.record_batch(
            [nodes["tree"][starts], *list_arrays], TREES_ARROW_SCHEMA
        )

    def bootstrap(self, ids: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Return the bootstrap weight of each row in each tree, as a matrix of shape (trees, rows)."""
        if not self.settings.bootstrap:
            return np.ones((len(trees), len(ids)), np.uint8)
        hashes = (
            arrays.mix64(
                ids.view(np.uint64)
                ^ splits.hash_nodes(trees, 0, self.settings.seed)[:, None]
            )
            >> 11
        )
        weights = sum(
            (hashes >= threshold).view(np.uint8)
            for threshold in POISSON_CDF_THRESHOLDS[:3]
        )
        tail_indices = np.flatnonzero(hashes >= POISSON_CDF_THRESHOLDS[3])
        weights.put(
            tail_indices,
            np.searchsorted(POISSON_CDF_THRESHOLDS, hashes.take(tail_indices), "right"),
        )
        return weights

    def _blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of row IDs and binned samples, sorted by bin so that the samples compress well in the shuffle."""
        binned = (
            (batch["id"].to_numpy().copy(), self.binning.samples(batch))
            for batch in batches
        )
        for block in arrays.batch_by_size(
            binned, BLOCK_ROWS, lambda chunk: len(chunk[0])
        ):
            ids, samples = (_concat_records(chunks) for chunks in zip(*block))
            order = np.lexsort(samples["bins"].T)
            yield ids.take(order), samples.take(order)

    def _open_nodes(self, ids: np.ndarray, samples: np.ndarray) -> Iterator[tuple]:
        """Route a block's rows to pending nodes, yielding (tree, row weights, nodes, sizes, row indices) per tree.

        Only the nodes in ``large`` are included while there are any; after that, all unsplit nodes are.
        """
        columns = np.ascontiguousarray(samples["bins"].T)
        large_keys = set(self.large.tolist())
        for tree in np.unique(self.large >> 32).tolist() if large_keys else self.trees:
            (weights,) = self.bootstrap(ids, np.array([tree]))
            done = self.done[
                slice(*np.searchsorted(self.done["tree"], [tree, tree + 1]))
            ]
            frontier = _descend(columns, np.flatnonzero(weights > 0), done).items()
            pending = [
                (node, len(node_rows), node_rows)
                for node, node_rows in frontier
                if not large_keys or tree << 32 | node in large_keys
            ]
            if nonempty := list(filter(itemgetter(1), pending)):
                *node_fields, rows = zip(*nonempty)
                yield tree, weights, *np.array(node_fields), np.concatenate(rows)


def _encode_node_keys(trees: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    return trees.astype(np.int64) << 32 | nodes


def _descend(
    columns: np.ndarray, rows: np.ndarray, done: np.ndarray
) -> dict[int, np.ndarray]:
    """Route rows through one tree's ``done`` splits and group them by pending node, dropping rows that reach a leaf."""
    rows_by_node = {1: rows}
    for node, feature, left_bin in done[["node", "feature", "left_bin"]].tolist():
        node_rows = rows_by_node.pop(node)
        if feature != LEAF:
            goes_right = columns[feature].take(node_rows) > left_bin
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = node_rows.compress(
                ~goes_right
            ), node_rows.compress(goes_right)
    return rows_by_node


def _concat_records(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is many times faster than copying field by field."""
    chunks = list(chunks)
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def assign_tasks_by_size(node_bytes: np.ndarray, cores: int) -> np.ndarray:
    """Assign nodes to tasks so that all cores get work and no task exceeds ``PARTITION_BYTES`` by more than one node."""
    bytes_per_task = min(PARTITION_BYTES, int(node_bytes.sum()) // cores + 1)
    return np.unique(
        arrays.lengths_to_offsets(node_bytes)[:-1] // bytes_per_task,
        return_inverse=True,
    )[1].astype(np.int32)


def _shuffle_by_node(
    rows: DataFrame,
    emit: NodeRecordEmitter,
    node_keys: np.ndarray,
    node_bytes: np.ndarray,
) -> DataFrame:
    """Apply ``emit`` to the rows and repartition its output by node, balanced by the expected ``node_bytes``."""
    task_ids = assign_tasks_by_size(node_bytes, core_count(rows.sparkSession))

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, nodes, sizes, records in emit(batches):
            payloads = arrays.to_binary_array(
                records.view(np.uint8),
                arrays.lengths_to_offsets(sizes) * records.itemsize,
            )
            trees = np.full(len(nodes), tree, np.int32)
            target_tasks = task_ids[
                node_keys.searchsorted(_encode_node_keys(trees, nodes))
            ]
            yield pa.record_batch(
                {
                    "task": target_tasks,
                    "tree": trees,
                    "node": nodes.astype(np.int32),
                    "records": payloads,
                }
            )

    messages = rows.mapInArrow(build_messages, MESSAGE_SCHEMA).repartitionById(
        int(task_ids.max(initial=0)) + 1, "task"
    )
    return messages.drop("task").sortWithinPartitions("tree", "node")


def _iter_node_records(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
    def iter_messages() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            data, offsets = arrays.flatten_bytes(batch["records"])
            yield from zip(
                batch["tree"].to_pylist(),
                batch["node"].to_pylist(),
                np.split(data, offsets[1:-1]),
            )

    for (tree, node), messages in groupby(iter_messages(), itemgetter(0, 1)):
        yield tree, node, (records.view(dtype) for _, _, records in messages)
