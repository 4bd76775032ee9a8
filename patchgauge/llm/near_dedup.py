"""Group near-duplicate documents with an LSH forest (Bawa, Condie and Ganesan, 2005).

Documents with identical shingle sets collapse into one node. Each tree of the forest sorts the nodes by a slice of
their MinHash signatures, so that nodes with long common prefixes are adjacent. Edges are found in two passes:

1. Compare each node with the neighbours that share its longest prefixes. Denser buckets require longer prefixes. In a
   dense bucket, also compare it with the centre node, usually the text that the others were edited from. This
   connects a component of any size with a few comparisons per member.
2. Search each bucket that still spans several components at the minimum depth, comparing every node outside the
   largest component with all members, in tiles. This recovers edges missed because of deep prefixes or the small
   neighbour count.

Every edge is verified on the full shingle sets. Only texts in a candidate pair are shuffled for verification.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchgauge.llm.blocks import BLOCK_BYTES, MAX_ID
from patchgauge.llm.groups import (
    LINK_SCHEMA,
    find_connected_components,
    with_component_min,
    with_component_root,
)
from patchgauge.llm.minhash import (
    MINHASH_DTYPE,
    LshForestSettings,
    SimilaritySettings,
    compute_sketches,
)
from patchgauge.llm.text_arrays import rebatch_by_text_size
from patchgauge.operators.joins import join_lookup, semi_join_keys, anti_join_keys
from patchgauge.session import get_cpu_bound_partition_count
from patchgauge.storage.scratch import materialize

INITIAL_NEIGHBOURS = 2
PREFIX_HASH_BITS = 56
# Unit of tile capacity: a longer text counts as several.
SHORT_TEXT_BYTES = 4096

SKETCH_SCHEMA = "key struct<rank: long, text_hash: long, doc_id: long>, n_shingles long, digest binary, signature binary"
INDEX_ENTRY_SCHEMA = "node long, trunk long, crowd long, neighbour long, prefix int"
REQUEST_SCHEMA = "cell long, node long, partners array<long>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    forest: LshForestSettings = LshForestSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it is the row's own id.
    Texts that are null or have no words match nothing. Rows that share an id are matched on text alone, and null ids
    sort last. The second pass is quadratic in the number of similar but unconnected texts in a bucket.
    """
    return _assign_duplicate_groups(docs, similarity, forest).selectExpr(
        "key.doc_id",
        "n_shingles",
        "smallest.doc_id AS component_id",
        "key.doc_id <=> smallest.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    forest: LshForestSettings = LshForestSettings(),
) -> DataFrame:
    """Keep only the row with the smallest id in each group. Rows with the same id and text count as one."""
    key_counts = (
        _assign_duplicate_groups(docs, similarity, forest)
        .groupBy("key", F.expr("key = smallest AS stays"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").select(
            "key.rank", "key.text_hash", "stays"
        )
    )
    keyed_rows = docs.select(
        F.struct("*").alias("row"), _row_key().alias("key")
    ).select("row", "key.rank", "key.text_hash")
    join_keys = ["rank", "text_hash"]
    repeated_keys = duplicate_keys.filter("stays")
    deduplicated = anti_join_keys(keyed_rows, duplicate_keys, join_keys)
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            semi_join_keys(keyed_rows, repeated_keys, join_keys).dropDuplicates(
                join_keys
            )
        )
    return deduplicated.select("row.*")


def _row_key() -> Column:
    """Build a key that sorts by id and uses the text hash to distinguish rows with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long")
    rank = F.coalesce(doc_id, F.lit(MAX_ID))
    return F.struct(
        rank.alias("rank"),
        F.xxhash64("text").alias("text_hash"),
        doc_id.alias("doc_id"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings, forest: LshForestSettings
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and the ``smallest`` key in its duplicate group."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_sketches(batch, similarity, forest)
            for batch in rebatch_by_text_size(batches, BLOCK_BYTES)
        )

    def prefilter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pairs
            for batch in batches
            for pairs in forest.plausible_pairs(batch, similarity.min_percent)
        )

    texts = docs.select(
        _row_key().alias("key"), F.make_valid_utf8("text").alias("text")
    )
    sketches = materialize(texts.mapInArrow(sketch_batches, SKETCH_SCHEMA))
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(
        F.min("key").alias("key"), F.first("signature").alias("signature")
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    entries = materialize(_build_sorted_index(nodes, forest))
    neighbours = materialize(_find_nearest_neighbours(entries))
    candidates = _with_texts(semi_join_keys(nodes, neighbours, ["node"]), texts)
    requests = _build_block_pair_requests(
        _with_centres(neighbours, entries, forest), candidates
    )
    components = find_connected_components(
        _verify_candidate_pairs(requests, candidates, similarity)
    )
    tiles = _build_unresolved_tiles(
        entries, with_component_root(candidates, components), forest
    )
    components = find_connected_components(
        components.union(
            _verify_candidate_pairs(
                tiles.mapInArrow(prefilter_pairs, REQUEST_SCHEMA),
                candidates,
                similarity,
            )
        )
    )

    groups = with_component_min(
        nodes.select("node", "digest", "key"), components, "key"
    )
    assignments = sketches.join(groups.select("digest", "smallest"), "digest", "left")
    return assignments.select(
        "key", "n_shingles", F.coalesce("smallest", "key").alias("smallest")
    )


def _build_sorted_index(nodes: DataFrame, forest: LshForestSettings) -> DataFrame:
    """Sort all trees at once. Range partitioning with a hashed tiebreaker spreads even one hot label across tasks."""
    label_bytes = forest.max_depth * MINHASH_DTYPE.itemsize
    prefix_bytes = forest.min_depth * MINHASH_DTYPE.itemsize
    prefix_hash_sql = (
        f"xxhash64(substring(signature, tree * {label_bytes} + 1, {prefix_bytes}))"
    )
    entries = nodes.withColumn(
        "tree", F.explode(F.lit(list(range(forest.trees))))
    ).selectExpr(
        "node",
        f"(bigint(tree) << {PREFIX_HASH_BITS}) + ({prefix_hash_sql} >>> {64 - PREFIX_HASH_BITS}) AS trunk",
        f"substring(signature, tree * {label_bytes} + {prefix_bytes + 1}, {label_bytes - prefix_bytes}) AS branch",
    )
    sort_keys = ("trunk", "branch", F.xxhash64("trunk", "node"))
    sorted_entries = entries.repartitionByRange(
        get_cpu_bound_partition_count(nodes.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_entries.mapInArrow(
        lambda batches: map(forest.neighbours, batches), INDEX_ENTRY_SCHEMA
    )


def _find_nearest_neighbours(entries: DataFrame) -> DataFrame:
    """Aggregate each node across trees into its best ``partners``, densest bucket (``trunk``) and ``centrality``."""
    rank_key_sql = "IF(neighbour IS NULL, NULL, struct(prefix, xxhash64(node, neighbour) AS lot, neighbour))"
    ranked_neighbours_sql = (
        f"array_distinct(sort_array(collect_list({rank_key_sql}), false).neighbour)"
    )
    return entries.groupBy("node").agg(
        F.expr(f"slice({ranked_neighbours_sql}, 1, {INITIAL_NEIGHBOURS}) AS partners"),
        F.expr("max(struct(crowd, trunk)).trunk AS trunk"),
        F.sum("crowd").alias("centrality"),
    )


def _with_centres(
    neighbours: DataFrame, entries: DataFrame, forest: LshForestSettings
) -> DataFrame:
    dense_entries = entries.filter(F.col("crowd") > forest.region_size).join(
        neighbours.select("node", "centrality"), "node"
    )
    centres = dense_entries.groupBy("trunk").agg(
        F.expr("max(struct(centrality, node)).node AS centre")
    )
    partners_sql = (
        "array_compact(array_union(partners, array(nullif(centre, node)))) AS partners"
    )
    return join_lookup(neighbours, centres, "trunk", "left").selectExpr(
        "node", partners_sql
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the nodes with their ``text`` and its size in ``SHORT_TEXT_BYTES`` units (``room``)."""
    nodes = materialize(nodes.select("key", "node", "signature"))
    node_texts = (
        semi_join_keys(texts, nodes, ["key"]).dropDuplicates(["key"]).join(nodes, "key")
    )
    return materialize(
        node_texts.withColumn("room", F.ceil(F.octet_length("text") / SHORT_TEXT_BYTES))
    )


def _build_block_pair_requests(nodes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Hash nodes into blocks of bounded size, and route both nodes of each pair to the ``cell`` for their blocks."""
    total_bytes = SHORT_TEXT_BYTES * (candidates.agg(F.sum("room")).first()[0] or 0)
    n_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES),
        math.isqrt(2 * get_cpu_bound_partition_count(nodes.sparkSession)) + 1,
    )
    block_ids = [
        F.pmod(F.xxhash64(col_name), F.lit(n_blocks))
        for col_name in ("node", "partner")
    ]
    pairs = nodes.select("node", F.explode("partners").alias("partner"))
    pairs = pairs.withColumn(
        "cell", F.least(*block_ids) * n_blocks + F.greatest(*block_ids)
    )
    return pairs.selectExpr(
        "cell", "stack(2, node, array(partner), partner, NULL) AS (node, partners)"
    )


def _build_unresolved_tiles(
    entries: DataFrame, candidates: DataFrame, forest: LshForestSettings
) -> DataFrame:
    """Tile each multi-component bucket, with nodes outside the largest component as rows and all nodes as columns."""
    component_sizes = (
        entries.join(candidates, "node")
        .groupBy("trunk", "root")
        .agg(F.sum("room").alias("room"))
    )
    grids = component_sizes.groupBy("trunk").agg(
        F.expr("max(struct(room, root)).root AS largest"),
        F.expr(f"ceil((sum(room) - max(room)) / {forest.tile_size}) AS height"),
        F.expr(f"ceil(sum(room) / {forest.tile_size}) AS width"),
    )
    members = join_lookup(entries, grids.filter("height > 0"), "trunk").join(
        candidates, "node"
    )
    with_coordinates = members.selectExpr(
        "*",
        "IF(root = largest, -1, pmod(xxhash64(node), height)) AS own_y",
        "pmod(xxhash64(node), width) AS own_x",
    )
    column_tiles_sql = (
        "transform(sequence(0, height - 1), y -> named_struct('y', y, 'x', own_x))"
    )
    row_tiles_sql = "IF(own_y < 0, array(), transform(sequence(0, width - 1), x -> named_struct('y', own_y, 'x', x)))"
    tiled = with_coordinates.withColumn(
        "tile", F.explode(F.expr(f"array_union({column_tiles_sql}, {row_tiles_sql})"))
    )
    member_fields_sql = "node, IF(own_y < 0, -1, root) AS group, tile.y = own_y AS asks, tile.x = own_x AS answers, signature"
    repartitioned = tiled.repartition(
        get_cpu_bound_partition_count(entries.sparkSession), "trunk", "tile"
    )
    tiles = repartitioned.groupBy("trunk", "tile").agg(
        F.expr(f"collect_list(struct({member_fields_sql})) AS members")
    )
    return tiles.selectExpr(
        "xxhash64(trunk, tile) AS cell",
        f"trunk >> {PREFIX_HASH_BITS} AS tree",
        "members",
    )


def _verify_candidate_pairs(
    requests: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the verified edges among ``REQUEST_SCHEMA`` rows. A text is shuffled once per cell, not per partner."""

    def verify_cell(cell: pa.Table) -> pa.Table:
        return similarity.confirm(cell)

    merged_requests = requests.groupBy("cell", "node").agg(
        F.flatten(F.collect_list("partners")).alias("partners")
    )
    cells = merged_requests.join(candidates.select("node", "text"), "node").repartition(
        get_cpu_bound_partition_count(merged_requests.sparkSession), "cell"
    )
    return cells.groupBy("cell").applyInArrow(verify_cell, LINK_SCHEMA)
