"""Find pairs of patches that fail in the same scans, where a scan is one server in one snapshot.

This is a set-overlap join. It uses filter-and-verify to get exact counts without enumerating the pairs of every
scan:

1. Drop patches that fail too rarely to appear in the result.
2. Apply prefix filtering: a pair that shares n scans shares one outside the n - 1 largest scans of either patch. Each
   patch is excluded from those scans, so a huge scan, such as that of a placeholder id, generates no candidates.
3. Split the rest of each scan into tiles. Identical tile pairs are deduplicated and weighted by their count, and only
   then expanded into candidate pairs, distributed across all tasks.
4. Verify each candidate against the few scans that its two patches were excluded from.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.operators.inventory import filter_identified_servers
from patchgauge.operators.joins import join_lookup
from patchgauge.operators.ordering import top_n_per_key
from patchgauge.operators.patches import SCAN_KEY, open_kb_ids
from patchgauge.schema import SATURDAY_PATCH_GROUPS
from patchgauge.session import get_cpu_bound_partition_count
from patchgauge.storage.scratch import materialize


def find_cofailing_patches(
    inventory: DataFrame,
    min_scans: int = 3,
    tile_size: int = 128,
    patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS,
) -> DataFrame:
    """Return the patch pairs that failed together in at least ``min_scans`` scans, with the Jaccard index of their scans."""
    rows = filter_identified_servers(inventory, patch_groups)
    failures = materialize(
        rows.select(
            *SCAN_KEY, F.explode(open_kb_ids("failed_patch")).alias("kb_id")
        ).distinct()
    )
    frequent_patches = (
        failures.groupBy("kb_id")
        .agg(F.count("*").alias("scans"))
        .filter(F.col("scans") >= min_scans)
    )
    frequent_failures = join_lookup(failures, frequent_patches, "kb_id", "left_semi")
    scan_sizes = (
        frequent_failures.groupBy(*SCAN_KEY)
        .agg(F.count("*").alias("patches"))
        .filter("patches > 1")
    )
    scan_patches = materialize(join_lookup(frequent_failures, scan_sizes, SCAN_KEY))

    # Verifying against a scan costs more than expanding it into pairs, unless it is larger than a tile.
    large_scan_patches = scan_patches.filter(F.col("patches") > tile_size)
    excluded = top_n_per_key(
        large_scan_patches,
        ["kb_id"],
        [F.desc("patches"), *map(F.col, SCAN_KEY)],
        min_scans - 1,
    )
    candidates = materialize(
        _candidates(
            scan_patches.join(excluded, [*SCAN_KEY, "kb_id"], "left_anti"), tile_size
        )
    )
    by_pair = candidates.unionByName(
        _find_excluded_cofailures(excluded, candidates, scan_patches)
    ).groupBy("kb_a", "kb_b")
    pairs = by_pair.agg(F.sum("scans").alias("scans_both")).filter(
        F.col("scans_both") >= min_scans
    )
    for side in "ab":
        pairs = join_lookup(
            pairs, frequent_patches.toDF(f"kb_{side}", f"scans_{side}"), f"kb_{side}"
        )
    jaccard = "scans_both / (scans_a + scans_b - scans_both) AS jaccard"
    return pairs.selectExpr("kb_a", "kb_b", "scans_both", "scans_a", "scans_b", jaccard)


def _candidates(scan_patches: DataFrame, tile_size: int) -> DataFrame:
    """Return the patch pairs that share a scan in ``scan_patches``, with the number of shared scans.

    Each tile pair of a scan is generated once and has its own join key, so no single task processes a whole scan.
    """
    num_partitions = get_cpu_bound_partition_count(scan_patches.sparkSession)
    join_key = [*SCAN_KEY, "tile_a", "tile_b"]
    tiled = scan_patches.withColumn("tiles", F.ceil(F.col("patches") / tile_size))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("kb_id"), "tiles")).repartition(
        num_partitions, *SCAN_KEY, "tile"
    )
    tiles = tiled.groupBy(*SCAN_KEY, "tile", "tiles").agg(
        F.sort_array(F.collect_list("kb_id")).alias("ids")
    )
    left = tiles.selectExpr(
        *SCAN_KEY,
        "tile AS tile_a",
        "explode(sequence(tile, tiles - 1)) AS tile_b",
        "ids AS ids_a",
    )
    right = tiles.selectExpr(
        *SCAN_KEY,
        "explode(sequence(0, tile)) AS tile_a",
        "tile AS tile_b",
        "ids AS ids_b",
    )
    return (
        left.join(right, join_key)
        .groupBy("ids_a", "ids_b")
        .count()
        .repartition(num_partitions, "ids_b", "ids_a")
        .selectExpr(
            "explode(ids_a) AS a", "ids_b", "ids_a = ids_b AS is_one_tile", "count"
        )
        .selectExpr("a", "explode(ids_b) AS b", "is_one_tile", "count")
        .filter("a < b OR NOT is_one_tile")
        .groupBy(F.least("a", "b").alias("kb_a"), F.greatest("a", "b").alias("kb_b"))
        .agg(F.sum("count").alias("scans"))
    )


def _find_excluded_cofailures(
    excluded: DataFrame, candidates: DataFrame, scan_patches: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and scan in which one patch was excluded and the other also failed."""
    directed_pairs = candidates.selectExpr(
        "kb_a", "kb_b", "stack(2, kb_a, kb_b, kb_b, kb_a) AS (kb_id, other)"
    )
    probes = join_lookup(directed_pairs, excluded.select("kb_id", *SCAN_KEY), "kb_id")
    matches = probes.join(
        scan_patches.withColumnRenamed("kb_id", "other"),
        [*SCAN_KEY, "other"],
        "left_semi",
    )
    return (
        matches.select("kb_a", "kb_b", *SCAN_KEY)
        .distinct()
        .select("kb_a", "kb_b", F.lit(1).alias("scans"))
    )
