import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patchgauge.llm.queries import repeated_bytes
from patchgauge.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    make_corpus_with_duplicates,
    with_null_and_duplicate_ids,
    with_conflicting_columns,
)


def brute_force_dedup(rows, window):
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        is_removed = [False] * len(data)
        for start in range(len(data) - window + 1):
            if (
                first_doc_by_ngram.setdefault(data[start : start + window], doc_id)
                != doc_id
            ):
                is_removed[start : start + window] = [True] * window
        removed_runs = [
            list(run)
            for removed, run in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        deduped_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [(run[0], run[-1] + 1) for run in removed_runs],
                deduped_bytes,
            )
        )
    return sorted(results, key=repr)


def collect_sorted_rows(result_df):
    rows = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    return sorted(rows, key=repr)


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes), st.integers(1, 20)
)
def test_suffixes_are_sorted_only_up_to_depth(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    order, group_starts = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    assert order.tolist() == sorted(range(len(windows)), key=windows.__getitem__)
    assert [windows[order[group_start]] for group_start in group_starts] == sorted(
        set(windows)
    )


@pytest.mark.parametrize(
    "window, crowded_magnitude, block_bytes",
    [(50, 10, 1 << 22), (50, 3, 3000), (50, 1, 9000), (13, 4, 9000), (1, 9, 9000)],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, window, crowded_magnitude, block_bytes
):
    rows = make_corpus_with_duplicates(window)
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), window, crowded_magnitude, block_bytes
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(rows, window)


def test_duplicate_requires_full_window_within_one_document(spark):
    text = "".join(map(chr, range(48, 108)))
    rows = [text[:30], text[30:], text, f"!{text[:49]}!", f"!{text[:50]}!"]
    removed_spans = [
        spans
        for _, _, spans, _ in collect_sorted_rows(
            remove_repeated_bytes(make_documents_df(spark, rows))
        )
    ]
    assert removed_spans == [[], [], [], [], [(0, 51)]]


def test_handles_null_ids_duplicate_rows_long_texts_and_conflicting_columns(spark):
    long_text = " ".join(generate_words(random.Random(1), 60_000))
    short_text = " ".join(generate_words(random.Random(2), 30))
    rows = [
        (1, short_text),
        (1, short_text),
        (2, short_text),
        (2, long_text),
        (None, long_text[1000:90_000]),
        (None, None),
        (3, "z" * 70_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "block", "digest", "kept", "size"
    )
    assert collect_sorted_rows(remove_repeated_bytes(docs_df)) == brute_force_dedup(
        rows, 50
    )


def test_handles_skewed_doc_ids(spark):
    rows = with_null_and_duplicate_ids(make_corpus_with_duplicates(4))
    assert collect_sorted_rows(
        remove_repeated_bytes(make_documents_df(spark, rows), 50, 3, 3000)
    ) == brute_force_dedup(rows, 50)


def test_empty_table(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_and_shuffles_text_once(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force_dedup(
            list(zip(table["doc_id"], table["text"])), 50
        )
    ]
    result_df = repeated_bytes(spark, small_dir)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("text:string") == 1
