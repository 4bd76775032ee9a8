"""Compute connected components from links (edges) between integer node ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.arrays import batch_by_size
from patchgauge.operators.components import reduce_to_stars
from patchgauge.operators.joins import join_lookup
from patchgauge.storage.scratch import materialize

LINK_SCHEMA = "node long, root long"
LINKS_AT_ONCE = 1 << 20


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each (left, right) pair in place. ``roots`` maps a node to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal set of links with the same connected components as the input links."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, indices[: len(left)], indices[len(left) :])
    return pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its component. Roots have no row of their own.

    Input and output both use ``LINK_SCHEMA``. Links are first contracted within each partition, which leaves little
    data for the steps that need a shuffle.
    """
    links = materialize(links)
    coalesced = links.coalesce(math.ceil((links.count() + 1) / LINKS_AT_ONCE))
    return reduce_to_stars(
        coalesced.mapInArrow(_contract_links, LINK_SCHEMA).toDF("high", "low")
    ).toDF("node", "root")


def with_component_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. An isolated node is its own root."""
    return nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_min(
    nodes: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Add ``smallest``, the minimum of ``column`` over each row's component."""
    non_roots = nodes.join(components, "node").select("root", column)
    roots = nodes.join(
        components.select(F.col("root").alias("node")).distinct(), "node"
    ).select("node", column)
    minima = non_roots.union(roots).groupBy("root").agg(F.min(column).alias("smallest"))
    joined = join_lookup(with_component_root(nodes, components), minima, "root", "left")
    return joined.withColumn("smallest", F.coalesce("smallest", column))


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batch_by_size(batches, LINKS_AT_ONCE):
        yield build_spanning_forest(
            *(
                endpoints.to_numpy()
                for endpoints in pa.Table.from_batches(batch_group).columns
            )
        )
