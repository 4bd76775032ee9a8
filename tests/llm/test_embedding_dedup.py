import numpy as np
import pyarrow.parquet as pq
import pytest

from patchgauge.llm import embedding_dedup
from patchgauge.llm.embedding_dedup import find_near_duplicate_vectors
from patchgauge.llm.queries import near_duplicate_embeddings
from patchgauge.session import create_local_dataframe
from tests.llm.corpora import smallest_reachable, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def brute_force_dedup(ids, vectors, min_cosine=0.9):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    np.fill_diagonal(adjacency, False)
    component_ids = smallest_reachable(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency))]
    )
    return sorted(
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "min_cosine, grid_dimensions, block_size",
    [(0.9, 8, 8192), (0.9, 3, 700), (0.98, 20, 15)],
)
def test_matches_brute_force_with_large_duplicate_clusters(
    spark, min_cosine, grid_dimensions, block_size
):
    rng = np.random.default_rng(block_size)
    base_vectors = rng.normal(size=(700, 12)) * 0.9 ** np.arange(12)
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[0] + rng.normal(size=(500, 12)) * 0.15,
            np.tile(base_vectors[1], (300, 1)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = make_embeddings_df(spark, zip(ids, vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings_df, min_cosine, grid_dimensions, block_size
    )
    assert collect_sorted(result_df) == brute_force_dedup(ids, vectors, min_cosine)


@pytest.mark.parametrize("block_size", [1, 8192])
def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark, block_size):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [3, None, 0],
        [3, float("nan"), 0],
        [3, float("inf"), 0],
    ]
    rows = [
        (1, [3, 1, 0]),
        (2, [3, 0, 1]),
        (3, [3, 1]),
        (3, [3, 1]),
        (None, [3e300, 1e300]),
        (None, [-1e-320]),
    ]
    rows += [
        (4, [3, -1e-7, -1]),
        (5, [1.0] * 3000),
        (6, [1.0] * 1500 + [-1.0] * 1500),
        *enumerate(2 * invalid_vectors, 10),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "digest", "node", "n_links"
    )
    result_df = find_near_duplicate_vectors(embeddings_df, block_size=block_size)
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 2, 3, True),
        (3, 2, 3, True),
        (None, 2, 3, False),
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in (None, 4, 5, 6, *range(10, 22))
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_distant_block_pairs_are_pruned_and_close_pairs_skip_comparison(spark):
    blocks_df = spark.range(200).selectExpr(
        "id DIV 2 AS block", "array(double(id), 0D) AS point", "1 AS length"
    )
    pairs_df = embedding_dedup._find_candidate_block_pairs(
        blocks_df, dimensions=1, reach=1.5
    )
    assert collect_sorted(pairs_df) == [
        (a, b, a == b) for a in range(100) for b in (a, a + 1) if b < 100
    ]


def test_matches_brute_force_on_chain_of_dense_blocks(spark):
    angles = np.random.default_rng(1).choice(np.r_[0:2:300j, 3:3.01:150j], 700)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    ids = list(range(700))
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, zip(ids, vectors.tolist())), block_size=10
    )
    assert collect_sorted(result_df) == brute_force_dedup(ids, vectors)


def test_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_dedup(table["vec_id"], np.array(table["embedding"]))
    assert collect_sorted(near_duplicate_embeddings(spark, small_dir)) == expected
