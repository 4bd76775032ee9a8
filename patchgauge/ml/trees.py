"""Parquet storage for trees, and task-local tree traversal for inference."""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from patchgauge import arrays
from patchgauge.ml.splits import LEAF
from patchgauge.storage.files import list_folder, open_file, written_file

# ``feature`` is an index into the model's feature list, or LEAF. ``value`` is the node's mean label and ``gain``
# is the reduction in squared error from its split.
NODE_FIELDS = {
    "node": pa.int32(),
    "feature": pa.int16(),
    "threshold": pa.float64(),
    "value": pa.float64(),
    "gain": pa.float64(),
}
# One row per tree or tree fragment, with a list column for each node field.
TREES_ARROW_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        **{name: pa.list_(dtype) for name, dtype in NODE_FIELDS.items()},
    }
)
TREES_SCHEMA = from_arrow_schema(TREES_ARROW_SCHEMA)
# Non-nullable lists are faster to write and read. Only columns with many repeated values are dictionary-encoded.
_TREES_PARQUET_SCHEMA = pa.schema(
    [TREES_ARROW_SCHEMA.field("tree")]
    + [
        pa.field(name, pa.list_(pa.field("element", dtype, False)), False)
        for name, dtype in NODE_FIELDS.items()
    ]
    + [pa.field("info", pa.string())]
)
_PARQUET_WRITE_OPTIONS = {
    "use_dictionary": ["feature.list.element", "threshold.list.element", "info"],
    "write_statistics": ["tree"],
}
NODES_PER_BATCH = 1 << 18
TRAVERSALS_PER_BATCH = 1 << 14
_TRAVERSAL_FIELDS = ["node", "feature", "threshold", "value"]
# The fields needed for a traversal step are stored contiguously, so reading a node takes one memory access.
_PACKED_NODE_DTYPE = np.dtype(
    [("threshold", "f8"), ("left", "i4"), ("feature", "i4")], align=True
)


class PackedTree(NamedTuple):
    """A tree stored as flat arrays. A leaf is its own left child, so all rows can take the same number of steps."""

    steps: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def from_nodes(
        cls,
        node: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        value: np.ndarray,
        tree: np.ndarray | int = 0,
    ) -> Self:
        """Pack nodes sorted by ID, so that sibling pairs follow the root in the order of their parents.

        To pack several trees consecutively, pass each node's zero-based tree index in ``tree``, with nodes grouped by tree.
        """
        node_keys = np.int64(tree) << 32 | node
        packed_nodes = np.empty(len(node), _PACKED_NODE_DTYPE)
        if (node_keys[1:] < node_keys[:-1]).any():
            order = np.argsort(node_keys, kind="stable")
            feature = feature.take(order)
            threshold = threshold.take(order)
            value = value.take(order)
        split_indices = np.flatnonzero(feature != LEAF)
        packed_nodes["threshold"], packed_nodes["left"], packed_nodes["feature"] = (
            np.inf,
            np.arange(len(node)),
            np.maximum(feature, 0),
        )
        packed_nodes["threshold"][split_indices] = threshold.take(split_indices)
        packed_nodes["left"][split_indices] = np.arange(
            1, 2 * len(split_indices), 2
        ) + (tree.take(split_indices) if np.ndim(tree) else tree)
        return cls(packed_nodes, value, int(node.max()).bit_length() - 1)

    def step(
        self, features: np.ndarray, row_starts: np.ndarray, node_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each row one level, returning the flat index of the tested feature value and the next node index."""
        nodes = self.steps.take(node_indices)
        flat_indices = row_starts + nodes["feature"]
        return flat_indices, nodes["left"] + (
            features.take(flat_indices) > nodes["threshold"]
        )

    def add_leaves(self, features: np.ndarray, sums: np.ndarray) -> None:
        """Add each row's leaf value to the single column of ``sums``."""
        row_starts = np.arange(0, features.size, features.shape[1])
        node_indices = np.zeros(len(features), np.intp)
        for _ in range(self.depth):
            _, node_indices = self.step(features, row_starts, node_indices)
        sums[:, 0] += self.value.take(node_indices)

    def add_contributions(self, features: np.ndarray, sums: np.ndarray) -> None:
        """Add each split's change in prediction to its feature's column, and the root value (bias) to the last column."""
        rows = np.arange(len(features))
        node_indices = np.zeros(len(features), np.intp)
        parent_values = self.value[0]
        row_starts = rows * features.shape[1]
        sums[:, -1] += parent_values
        for _ in range(self.depth):
            flat_indices, node_indices = self.step(features, row_starts, node_indices)
            child_values = self.value.take(node_indices)
            np.add.at(
                sums.reshape(-1), flat_indices + rows, child_values - parent_values
            )
            parent_values = child_values


def cut_trees(
    batches: Iterable[pa.RecordBatch], max_depth: int
) -> Iterator[pa.RecordBatch]:
    """Prune ``TREES_ARROW_SCHEMA`` rows to ``max_depth``, turning the nodes at that depth into leaves."""
    for tree in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        fields = {name: tree[name].flatten().to_numpy() for name in NODE_FIELDS}
        is_within_depth = fields["node"] < 2 ** (max_depth + 1)
        pruned = {name: values[is_within_depth] for name, values in fields.items()}
        is_at_max_depth = pruned["node"] >= 2**max_depth
        (
            pruned["feature"][is_at_max_depth],
            pruned["threshold"][is_at_max_depth],
            pruned["gain"][is_at_max_depth],
        ) = (LEAF, 0, 0)
        yield pa.record_batch(
            [
                tree["tree"],
                *(arrays.to_list_array(values[None]) for values in pruned.values()),
            ],
            TREES_ARROW_SCHEMA,
        )


def write_trees(folder: str, trees: Iterable[pa.RecordBatch], info: str) -> None:
    """Write a complete model from ``TREES_ARROW_SCHEMA`` batches, then commit the version with a ``_SUCCESS`` marker."""
    _write_trees_file(f"{folder}/part-00000.parquet", trees, info)
    with written_file(f"{folder}/_SUCCESS") as marker:
        marker.write(b"")


def write_pieces(
    folder: str, mean_label: float, info: str, fragments: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive trees to one file and yield its name. The fragments must be sorted by tree."""
    trees = _assemble_trees(fragments, mean_label)
    if (first_tree := next(trees, None)) is not None:
        file_name = f"part-{first_tree['tree'][0].as_py():010}.parquet"
        _write_trees_file(f"{folder}/{file_name}", chain([first_tree], trees), info)
        yield pa.record_batch({"file": [file_name]})


def _assemble_trees(
    fragments: Iterable[pa.RecordBatch], mean_label: float
) -> Iterator[pa.RecordBatch]:
    """Merge fragments into one row per tree, with sorted nodes. A tree with only null fragments predicts the mean label."""
    rows = (batch.slice(row, 1) for batch in fragments for row in range(len(batch)))
    for tree, tree_fragments in groupby(
        rows, lambda fragment: fragment["tree"][0].as_py()
    ):
        table = pa.Table.from_batches(tree_fragments)
        fields = {name: pc.list_flatten(table[name]).to_numpy() for name in NODE_FIELDS}
        if len(order := np.argsort(fields["node"], kind="stable")):
            list_arrays = (
                arrays.to_list_array(values.take(order)[None])
                for values in fields.values()
            )
            yield pa.record_batch([[tree], *list_arrays], TREES_ARROW_SCHEMA)
        else:
            yield pa.RecordBatch.from_pylist(
                [make_single_leaf_tree(tree, mean_label)], TREES_ARROW_SCHEMA
            )


def _write_trees_file(path: str, trees: Iterable[pa.RecordBatch], info: str) -> None:
    with written_file(path) as sink, pq.ParquetWriter(
        sink, _TREES_PARQUET_SCHEMA, **_PARQUET_WRITE_OPTIONS
    ) as writer:
        for batches in arrays.batch_by_size(
            trees, NODES_PER_BATCH, lambda batch: len(batch["node"].flatten())
        ):
            rows = pa.concat_batches(batches)
            writer.write(
                rows.append_column("info", pa.repeat(info, len(rows))).cast(
                    _TREES_PARQUET_SCHEMA
                )
            )


def read_trees(folder: str, num_trees: int) -> Iterator[PackedTree]:
    """Stream the first ``num_trees`` trees of a saved model, keeping only a few in memory at a time."""
    stored_trees = _iter_stored_trees(folder)
    for num_read in range(num_trees):
        if (tree := next(stored_trees, None)) is None:
            raise FileNotFoundError(
                f"this task finds only {num_read} of {num_trees} trees in {folder}"
            )
        yield tree


def sum_leaf_values(folder: str, features: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values over all saved trees. Traversal is vectorized across trees, which suits small inputs."""
    sums = np.zeros(len(features))
    for sizes, columns in _iter_row_groups(folder):
        trees = PackedTree.from_nodes(*columns, np.arange(len(sizes)).repeat(sizes))
        for row_slice in arrays.slice_by_size(
            np.full(len(features), len(sizes)), TRAVERSALS_PER_BATCH
        ):
            row_starts = np.arange(row_slice.start, row_slice.stop) * features.shape[1]
            node_indices = arrays.lengths_to_offsets(sizes)[:-1, None]
            for _ in range(trees.depth):
                _, node_indices = trees.step(features, row_starts, node_indices)
            sums[row_slice] = sum(trees.value.take(node_indices), sums[row_slice])
    return sums


def _iter_stored_trees(folder: str) -> Iterator[PackedTree]:
    for sizes, columns in _iter_row_groups(folder):
        for start, end in pairwise(arrays.lengths_to_offsets(sizes)):
            yield PackedTree.from_nodes(*(column[start:end] for column in columns))


def _iter_row_groups(folder: str) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield the node count per tree and the flattened node columns of each Parquet row group.

    Writers limit the number of nodes per row group, so reading one at a time bounds memory use.
    """
    for file_name in (
        entry.base_name
        for entry in list_folder(folder)
        if entry.base_name.startswith("part-")
    ):
        with open_file(f"{folder}/{file_name}") as source:
            parquet_file = pq.ParquetFile(source)
            for row_group in range(parquet_file.num_row_groups):
                trees = parquet_file.read_row_group(
                    row_group, _TRAVERSAL_FIELDS, use_threads=False
                )
                columns = [
                    pc.list_flatten(column).to_numpy() for column in trees.columns
                ]
                yield pc.list_value_length(trees["node"]).to_numpy(), columns


def make_single_leaf_tree(tree: int, value: float) -> dict:
    """Build a ``TREES_ARROW_SCHEMA`` row for a tree with no splits."""
    return {
        "tree": tree,
        "node": [1],
        "feature": [LEAF],
        "threshold": [0.0],
        "value": [value],
        "gain": [0.0],
    }
