"""Group near-duplicate embeddings with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with a cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other, and so do their
projections. Vectors are sorted by their cell in a grid of that width over the leading principal axes. Intervals of
the sorted sequence are joined recursively: pairs whose bounding boxes are more than epsilon apart are pruned, and the
rest are split. Spark joins handle the upper levels, down to block pairs, and each pair is then joined within a task.
Block pairs that lie entirely within epsilon, as in a large near-duplicate cluster, are counted without comparisons.

The result is exact, but pruning depends on the data: if the leading axes explain little of the variance, few block
pairs can be pruned and the cost approaches an all-pairs comparison of the distinct vectors.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchgauge import arrays
from patchgauge.llm.groups import (
    find_connected_components,
    union_components,
    with_component_min,
)
from patchgauge.llm.sums import aggregate_array
from patchgauge.session import get_cpu_bound_partition_count
from patchgauge.storage.scratch import materialize

# Fit the principal axes on at most this many leading vector components, which caps the moment matrix at 8 MB.
MAX_AXIS_LENGTH = 1024
FAN_OUT = 8
LEAF_SIZE = 256
# Well above the floating-point error of a cosine or a squared distance.
DISTANCE_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    grid_dimensions: int = 8,
    block_size: int = 8192,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``. ``component_id``
    is the smallest id in the row's connected component, and ``kept`` is true if that is the row's own id. Vectors
    that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different lengths
    are never linked. Rows with duplicate ids count separately, and null ids sort last.

    Identical vectors are deduplicated before comparison, and tasks return link counts and spanning links rather than
    all pairs. Neither ``grid_dimensions`` nor ``block_size`` affects the result.
    """
    if not -1 <= min_cosine <= 1 or min(grid_dimensions, block_size) < 1:
        raise ValueError(
            "min_cosine must be from -1 to 1, and grid_dimensions and block_size positive"
        )
    max_squared_distance = 2 - 2 * min_cosine + DISTANCE_TOLERANCE
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    digest = f"IF({is_valid}, array(xxhash64(embedding), xxhash64(1, embedding)), NULL) AS digest"
    rows = vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding", digest)
    by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
    distinct_vectors = by_digest.agg(
        *map(
            F.expr,
            ("min(vec_id) first_id", "count(*) copies", "first(embedding) embedding"),
        )
    )
    ordered = _assign_grid_order(
        materialize(distinct_vectors), math.sqrt(max_squared_distance), grid_dimensions
    )

    def join_blocks(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        return _BlockJoin(
            members.sort_by("node"), min_cosine, max_squared_distance
        ).run(*(block.as_py() for block in key))

    blocks = ordered.withColumn("block", F.expr(f"node DIV {block_size}"))
    pairs = materialize(
        _find_candidate_block_pairs(blocks, grid_dimensions, 2 - 2 * min_cosine)
    )
    pairs_to_compare = pairs.filter("NOT all_link").withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    members = blocks.join(pairs_to_compare, "block")
    members = members.select(
        "left", "right", "block", "node", "copies", "point", "embedding"
    )
    by_pair = members.repartition(
        get_cpu_bound_partition_count(vectors.sparkSession), "left", "right"
    ).groupBy("left", "right")
    verified_links = by_pair.applyInArrow(
        join_blocks, "node long, root long, n_links long"
    )
    links = materialize(
        verified_links.union(
            _link_fully_connected_blocks(blocks, pairs.filter("all_link"), block_size)
        )
    )

    components = find_connected_components(
        links.filter("node != root").select("node", "root")
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = ordered.select("node", "digest", "first_id", "copies")
    groups = with_component_min(nodes, components, "first_id").join(
        link_counts, "node", "left"
    )
    return rows.join(groups, "digest", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "vec_id <=> coalesce(smallest, vec_id) AS kept",
    )


def _to_scaled_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Return the first ``width`` components of each vector, scaled by a power of two so squaring cannot overflow."""
    values, lengths = _scale_components(embeddings)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        arrays.concat_ranges(0, lengths) < width
    ]
    return matrix


def _scale_components(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = np.asarray(pc.list_flatten(embeddings), float)
    lengths = np.asarray(pc.list_value_length(embeddings))
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), arrays.lengths_to_offsets(lengths)[:-1])
    )
    return np.ldexp(values, -np.repeat(exponents, lengths)), lengths


def _to_unit_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    values, lengths = _scale_components(embeddings)
    return (
        _to_scaled_matrix(embeddings, width)
        / np.sqrt(
            np.add.reduceat(values**2, arrays.lengths_to_offsets(lengths)[:-1])
        )[:, None]
    )


def _project_onto_principal_axes(
    distinct_vectors: DataFrame, dimensions: int
) -> Column:
    """Return each unit vector's coordinates on the leading principal axes, followed by the norm of its residual."""
    width = min(
        distinct_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1,
        MAX_AXIS_LENGTH,
    )

    def add_moments(batch: pa.RecordBatch, moments: np.ndarray) -> None:
        augmented = np.column_stack(
            [_to_unit_matrix(batch["embedding"], width), np.ones(len(batch))]
        )
        moments += augmented.T @ augmented

    moments = aggregate_array(
        distinct_vectors.select("embedding"), (width + 1, width + 1), add_moments
    )
    sums = moments[-1, :-1]
    count = max(moments[-1, -1], 1)
    eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(sums, sums) / count)[1][
        :, ::-1
    ][:, :dimensions]
    axes = np.pad(eigenvectors, ((0, 0), (0, dimensions - eigenvectors.shape[1])))

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        coordinates = _to_unit_matrix(embeddings, width) @ axes
        residual_norms = np.sqrt(np.maximum(1 - np.square(coordinates).sum(axis=1), 0))
        return arrays.to_list_array(np.column_stack([coordinates, residual_norms]))

    return project("embedding")


def _assign_grid_order(
    distinct_vectors: DataFrame, epsilon: float, dimensions: int
) -> DataFrame:
    """Add each vector's projection as ``point`` and its global index in grid cell order as ``node``."""
    projected = distinct_vectors.withColumn(
        "point", _project_onto_principal_axes(distinct_vectors, dimensions)
    )
    cell = F.transform(
        F.slice("point", 1, dimensions),
        lambda coordinate: F.floor(coordinate / epsilon),
    )
    sort_keys = ("length", "cell", "point", "digest")
    projected = projected.withColumns({"length": F.size("embedding"), "cell": cell})
    ordered = projected.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # The lower 33 bits of this id are the row index within the partition.
    row_index = F.monotonically_increasing_id() % (1 << 33)
    ordered = materialize(
        ordered.withColumns({"part": F.spark_partition_id(), "row": row_index})
    )
    partition_sizes = dict(ordered.groupBy("part").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(part, 0)
            for part in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return ordered.withColumn(
        "node", F.lit(np.fromiter(offsets, np.int64))[F.col("part")] + F.col("row")
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, dimensions: int, reach: float
) -> DataFrame:
    """Return the block pairs, ``left`` <= ``right``, that may have vectors within a squared distance of ``reach``.

    ``all_link`` is true if every vector pair is guaranteed to be within that distance. Each bounding box covers a
    block's points, plus an extra axis for vector length, scaled so that different lengths are always out of range.
    """
    axes = range(dimensions + 2)

    def aggregate_bounds(low_col: str, high_col: str) -> list[Column]:
        lows = F.array(*(F.min(F.col(low_col)[axis]) for axis in axes))
        highs = F.array(*(F.max(F.col(high_col)[axis]) for axis in axes))
        return [lows.alias("low"), highs.alias("high")]

    points = blocks.withColumn("point", F.array_append("point", 3.0 * F.col("length")))
    boxes = materialize(
        points.groupBy("block").agg(*aggregate_bounds("point", "point"))
    )
    block_count, interval_sizes = boxes.count(), [1]
    while interval_sizes[0] * FAN_OUT < block_count:
        interval_sizes.insert(0, interval_sizes[0] * FAN_OUT)

    gaps = [
        f"greatest(0, a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}])"
        for axis in axes
    ]
    spans = [
        f"greatest(a.high[{axis}] - b.low[{axis}], b.high[{axis}] - a.low[{axis}])"
        for axis in axes
    ]
    # Residuals may point in opposite directions, so the upper bound on this axis is the sum of their norms.
    spans[dimensions] = f"a.high[{dimensions}] + b.high[{dimensions}]"
    lower_bound, upper_bound = (
        F.expr(" + ".join(f"pow({side}, 2)" for side in sides))
        for sides in (gaps, spans)
    )
    pair_columns = [
        *map(F.expr, ("a.number AS left", "b.number AS right")),
        (upper_bound <= reach - DISTANCE_TOLERANCE).alias("all_link"),
    ]
    pairs = blocks.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    for interval_size in interval_sizes:
        intervals = boxes.groupBy(F.expr(f"block DIV {interval_size} AS number")).agg(
            *aggregate_bounds("low", "high")
        )
        children = intervals.select(
            F.expr(f"number DIV {FAN_OUT}"), F.struct("number", "low", "high")
        )
        child_pairs = pairs.join(children.toDF("left", "a"), "left").join(
            children.toDF("right", "b"), "right"
        )
        pairs = child_pairs.filter(
            F.expr("a.number <= b.number") & (lower_bound <= reach + DISTANCE_TOLERANCE)
        ).select(pair_columns)
    return pairs


def _link_fully_connected_blocks(
    blocks: DataFrame, pairs: DataFrame, block_size: int
) -> DataFrame:
    """Return link counts and spanning links for fully connected block pairs, without comparing their vectors."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, left, right, right, left) AS (block, other)"
    ).distinct()
    sizes = blocks.groupBy(F.col("block").alias("other")).agg(
        F.sum("copies").alias("size")
    )
    agg_exprs = (
        "sum(size) AS linked",
        "min(other) AS first_other",
        "bool_or(block = other) AS links_itself",
    )
    members = blocks.join(
        symmetric_pairs.join(sizes, "other")
        .groupBy("block")
        .agg(*map(F.expr, agg_exprs)),
        "block",
    )
    return members.selectExpr(
        "node", f"first_other * {block_size}", "linked - IF(links_itself, copies, 0)"
    ).union(pairs.selectExpr(f"right * {block_size}", f"left * {block_size}", "0L"))


@dataclass(frozen=True)
class _Interval:
    """A contiguous range of equal-length vectors. ``rows`` holds their indices in the block pair's table."""

    rows: np.ndarray
    points: np.ndarray
    vectors: np.ndarray
    units: np.ndarray

    def halves(self) -> list["_Interval"]:
        if len(self.rows) <= LEAF_SIZE:
            return [self]
        parts = (slice(len(self.rows) // 2), slice(len(self.rows) // 2, None))
        return [
            _Interval(
                self.rows[part], self.points[part], self.vectors[part], self.units[part]
            )
            for part in parts
        ]

    def squared_gap(self, other: "_Interval") -> float:
        gap_above = self.points.min(0) - other.points.max(0)
        gap_below = other.points.min(0) - self.points.max(0)
        return np.square(np.maximum(gap_above, gap_below).clip(0)).sum()


class _BlockJoin:
    """Runs the lower levels of the join in memory, for a pair of blocks or a self-join of one block."""

    def __init__(self, members: pa.Table, min_cosine: float, reach: float):
        self._members = members
        self._min_cosine = min_cosine
        self._reach = reach
        self._copies = members["copies"].to_numpy()
        self._counts = np.zeros(len(members), np.int64)
        self._roots = np.arange(len(members))

    def run(self, left_block: int, right_block: int) -> pa.Table:
        """Return the link count and local component root of each vector that has links in this block pair."""
        left = self._by_length(left_block)
        right = left if left_block == right_block else self._by_length(right_block)
        for length in left.keys() & right.keys():
            self._join(left[length], right[length])
        nodes = self._members["node"].to_numpy()
        return pa.table(
            {"node": nodes, "root": nodes[self._roots], "n_links": self._counts}
        ).filter(self._counts > 0)

    def _by_length(self, block: int) -> dict[int, _Interval]:
        blocks = self._members["block"].to_numpy()
        lengths = pc.list_value_length(self._members["embedding"]).to_numpy()
        intervals = {}
        for start, count in zip(*arrays.find_runs(blocks, lengths)):
            if blocks[start] == block:
                rows = self._members.slice(start, count)
                points = np.asfortranarray(
                    pc.list_flatten(rows["point"]).to_numpy().reshape(count, -1)
                )
                vectors = _to_scaled_matrix(rows["embedding"], lengths[start])
                unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                intervals[lengths[start]] = _Interval(
                    np.arange(start, start + count), points, vectors, unit_vectors
                )
        return intervals

    def _join(self, left: _Interval, right: _Interval) -> None:
        if left.rows[0] > right.rows[0] or left.squared_gap(right) > self._reach:
            return
        if max(len(left.rows), len(right.rows)) <= LEAF_SIZE:
            self._compare(left, right)
            return
        for pair in product(left.halves(), right.halves()):
            self._join(*pair)

    def _compare(self, left: _Interval, right: _Interval) -> None:
        cosines = left.units @ right.units.T
        a, b = np.divmod(
            np.flatnonzero(cosines >= self._min_cosine - DISTANCE_TOLERANCE),
            len(right.rows),
        )
        is_link = left.rows[a] < right.rows[b]
        # Rounding in a matrix product depends on its shape, so recompute borderline pairs with a fixed formula.
        borderline = np.flatnonzero(
            is_link & (cosines[a, b] < self._min_cosine + DISTANCE_TOLERANCE)
        )
        x = left.vectors[a[borderline]]
        y = right.vectors[b[borderline]]
        is_link[borderline] = (x * y).sum(1) / np.sqrt(
            (x * x).sum(1) * (y * y).sum(1)
        ) >= self._min_cosine
        a = left.rows[a[is_link]]
        b = right.rows[b[is_link]]
        np.add.at(self._counts, a, self._copies[b])
        np.add.at(self._counts, b, self._copies[a])
        union_components(self._roots, a, b)
