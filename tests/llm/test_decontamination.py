import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patchgauge.llm.decontamination import (
    LeakRules,
    weighted_lcs,
    drop_contaminated,
    find_leaks,
)
from patchgauge.llm.latent import fit_latent_space, hash_words
from patchgauge.llm.queries import benchmark_leaks
from patchgauge.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)


def benchmark(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "item_id long, text string")


def collect_leaked_item_ids(leaks_df):
    return {
        row.doc_id: sorted({leak.item_id for leak in row.leaks})
        for row in leaks_df.collect()
        if row.leaks
    }


@given(*2 * [st.lists(st.integers(1, 4), min_size=1, max_size=9)])
def test_weighted_lcs_matches_recursive_definition(query, passage):
    def recursive_lcs(a, b):
        if not a or not b:
            return 0
        return (
            a[0] + recursive_lcs(a[1:], b[1:])
            if a[0] == b[0]
            else max(recursive_lcs(a[1:], b), recursive_lcs(a, b[1:]))
        )

    assert weighted_lcs(
        np.array([query]), np.array([query]), np.array([passage])
    ) == recursive_lcs(query, passage)


def test_latent_space_matches_dense_svd(spark):
    rng = random.Random(1)
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(6)]
    texts = [
        " ".join(rng.choices(topics[int(6 * rng.random() ** 2)], k=64))
        for _ in range(600)
    ]
    queries = [hash_words(pa.array([" ".join(words)]))[0] for words in topics]
    space = fit_latent_space(make_documents_df(spark, texts), queries, rank=6)

    def count_terms(hashes):
        return np.bincount(space.vocabulary.get_indexer(hashes), minlength=72)

    corpus_tf = np.array(
        [count_terms(hash_words(pa.array([text]))[0]) for text in texts]
    )
    idf = np.log(601 / ((corpus_tf > 0).sum(axis=0) + 1)) + 1
    query_tfidf = np.array([count_terms(words) for words in queries]) * idf
    query_tfidf *= (
        np.linalg.norm(corpus_tf * idf)
        / 6**0.5
        / np.linalg.norm(query_tfidf, axis=1, keepdims=True)
    )
    _, singular_values, singular_vectors = np.linalg.svd(
        np.vstack([corpus_tf * idf, query_tfidf])
    )
    assert space.idf[1:] == pytest.approx(idf)
    assert space.singular_values == pytest.approx(singular_values[:6], rel=0.01)
    assert np.linalg.norm(
        singular_vectors[:6] @ (space.word_vectors[1:] / idf[:, None]), axis=0
    ) == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize("item_count, shard_words", [(150, 3500), (3000, 1_000_000)])
def test_finds_verbatim_and_edited_items_without_false_positives(
    spark, item_count, shard_words
):
    rng = random.Random(item_count)
    items = [
        generate_words(rng, rng.randrange(15, 70), vocabulary=50_000)
        for _ in range(item_count)
    ]
    texts = []
    for i, words in enumerate(items[:150]):
        if i % 2:
            words = replace_random_words(rng, words, len(words) // 8)
            words[len(words) // 2 : len(words) // 2] = generate_words(rng, 4)
        texts.append(
            generate_words(rng, rng.randrange(90))
            + words
            + generate_words(rng, rng.randrange(90))
        )
    texts += [generate_words(rng, 300, vocabulary=50_000) for _ in range(150)] + [
        words[::-1] for words in items[:50]
    ]
    docs_df = make_documents_df(spark, map(" ".join, texts))
    benchmark_df = benchmark(spark, map(" ".join, items))
    leaks_df = find_leaks(docs_df, benchmark_df, LeakRules(shard_words=shard_words))
    assert collect_leaked_item_ids(leaks_df) == {i: [i] for i in range(150)}


def test_partial_question_match_is_a_leak_only_with_its_answer(spark):
    question = [f"q{i}" for i in range(30)]
    partial_question = " ".join(
        word if i % 2 else "other" for i, word in enumerate(question)
    )
    benchmark_df = create_local_dataframe(
        spark,
        [(7, " ".join(question), "Forty two")],
        "item_id long, text string, answer string",
    )
    texts = [
        f"{partial_question}? It is “forty-two”.",
        f"{partial_question}? It is forty three.",
        "forty two",
        ", ".join(question).upper(),
    ]
    rows = find_leaks(
        make_documents_df(spark, texts + ["filler"] * 200), benchmark_df
    ).collect()
    leaks_by_doc = {
        row.doc_id: (leak.item_id, leak.has_answer)
        for row in rows
        for leak in row.leaks
    }
    assert leaks_by_doc == {0: (7, True), 3: (7, False)}


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rng = random.Random(2)
    item, long_item, long_text = (
        " ".join(generate_words(rng, size)) for size in (30, 5000, 80_000)
    )
    benchmark_df = benchmark(spark, [item, None, "", "too short to tell", long_item])
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "too short to tell"),
        (20, long_text),
        (21, "x"),
        (21, "x"),
    ]
    contaminated_rows = [
        (None, item),
        (21, f"{long_text} {item}"),
        (22, long_item[9000:12_000]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows),
        "leaks",
        "seed",
        "item_id",
    )
    clean_df = drop_contaminated(
        docs_df,
        benchmark_df.union(benchmark_df).union(benchmark_df.selectExpr("NULL", "text")),
    )
    assert clean_df.columns == docs_df.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=repr) == sorted(
        clean_rows, key=repr
    )


def test_empty_tables(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), benchmark(spark, ["a b c d e f g h i"])
        ).collect()
        == []
    )
    assert list(
        map(
            tuple,
            find_leaks(make_documents_df(spark, ["a"]), benchmark(spark, [])).collect(),
        )
    ) == [(0, [])]


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_dir
):
    def read_normalized_texts(table_name, id_column):
        rows = pq.read_table(f"{medium_dir}/{table_name}.parquet").to_pylist()
        return {
            row[id_column]: " ".join(
                ["", *re.findall(r"[^\W_]+", row["text"].lower()), ""]
            )
            for row in rows
        }

    items = read_normalized_texts("benchmark", "item_id").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents", "doc_id").items()
        if any(item in text for item in items)
    }
    assert expected_ids
    assert {
        row.doc_id
        for row in benchmark_leaks(spark, medium_dir).collect()
        if row.contaminated
    } == expected_ids
