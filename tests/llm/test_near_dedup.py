import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patchgauge.llm import groups
from patchgauge.llm.minhash import LshForestSettings, SimilaritySettings
from patchgauge.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from patchgauge.llm.queries import near_duplicate_documents
from patchgauge.session import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_words,
    make_corpus_with_duplicates,
    smallest_reachable,
    with_conflicting_columns,
)


def make_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_dedup(rows, shingle_size):
    shingle_sets = {doc_id: make_shingles(text, shingle_size) for doc_id, text in rows}

    def are_similar(a, b):
        overlap = (
            len(a & b) if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) else 0
        )
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    component_ids = smallest_reachable(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if are_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def make_near_duplicate_corpus():
    """Build a corpus with a dense cluster near the similarity threshold, a chain of edits, and short texts dominated by a shared passage."""
    rng = random.Random(8)
    original = generate_words(rng, 200)
    passage = generate_words(rng, 60)
    edit_chain = [generate_words(rng, 120)]
    for _ in range(40):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        replace_random_words(rng, original, rng.randrange(1, 8)) for _ in range(250)
    ] + edit_chain
    texts += [passage + generate_words(rng, rng.randrange(4, 40)) for _ in range(150)]
    rows = zip(rng.sample(range(-5000, -100), len(texts)), map(" ".join, texts))
    return [*rows, *make_corpus_with_duplicates(8)]


@pytest.mark.parametrize(
    "forest", [LshForestSettings(), LshForestSettings(region_size=2, tile_size=30)]
)
def test_matches_brute_force_on_dense_clusters(spark, forest):
    rows = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, rows), forest=forest)
    ) == brute_force_dedup(rows, 5)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(103)]
    other_words = [word.replace("w", "v") for word in words]
    texts = [
        *map(" ".join, (words, words[:83], other_words, other_words[:82])),
        "Two Words",
        "two\twords",
        "É",
        "é",
        "",
        "",
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), SimilaritySettings(shingle_words=4)
    )
    assert [row[1:3] for row in collect_sorted_rows(result_df)] == [
        *((100, 0), (80, 0), (100, 2), (79, 3)),
        *((1, 4), (1, 4), (1, 6), (1, 7), (0, 8), (0, 9)),
    ]


def test_retains_one_row_per_cluster_with_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    rng = random.Random(3)
    long_doc_words = generate_words(rng, 60_000)
    a, b, c = (" ".join(generate_words(rng, 50)) for _ in range(3))
    retained_rows = [
        (1, a),
        (1, b),
        (None, c),
        (4, " ".join(long_doc_words)),
        (6, None),
        (7, None),
    ]
    duplicate_rows = [
        (1, a),
        (2, a),
        (None, b),
        (None, c),
        (5, " ".join(replace_random_words(rng, long_doc_words, 300))),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, retained_rows + duplicate_rows),
        "key",
        "row",
        "rank",
        "node",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        retained_rows, key=repr
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    rng = np.random.default_rng(1)
    forest = LshForestSettings()
    hashes = rng.integers(1 << 63, size=(300, 100), dtype=np.uint64)
    left, right = (
        forest.signatures(list(sets)).to_pylist()
        for sets in (hashes[:, :90], hashes[:, 10:])
    )
    estimates = [
        np.mean(np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16))
        for a, b in zip(left, right)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
    assert np.std(estimates) == pytest.approx(0.025, abs=0.004)


def test_oversized_region_requires_longer_prefix():
    branches = [
        np.array(digits, np.uint16).tobytes()
        for digits in ([1, 1], [2, 2], [1, 1], [1, 2], [2, 2])
    ]
    entries = pa.record_batch(
        {"node": range(5), "trunk": [7, 7, 9, 9, 9], "branch": branches}
    )
    actual = (
        LshForestSettings(min_depth=5, max_depth=7, region_size=2)
        .neighbours(entries)
        .to_pydict()
    )
    assert actual["neighbour"] == [1, 0, 3, 2, None]
    assert actual["prefix"] == [5, 5, 6, 6, 5]


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(groups, "LINKS_AT_ONCE", 50)
    rng = random.Random(5)
    edges = [tuple(rng.sample(range(300), 2)) for _ in range(200)]
    expected = {
        node: root
        for node, root in smallest_reachable(range(300), edges).items()
        if node != root
    }
    assert (
        dict(
            groups.find_connected_components(
                create_local_dataframe(spark, edges, groups.LINK_SCHEMA).repartition(4)
            ).collect()
        )
        == expected
    )


def test_query_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    expected = brute_force_dedup(zip(table["doc_id"], table["text"]), 4)
    assert collect_sorted_rows(near_duplicate_documents(spark, medium_dir)) == expected
