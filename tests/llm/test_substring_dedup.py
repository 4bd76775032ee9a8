import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from patchgauge.llm.queries import repeated_words
from patchgauge.llm.substring_dedup import (
    remove_repeated_words,
    count_repeats_by_length,
)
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
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        is_removed, seen = [False] * len(words), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id or ngram in seen:
                is_removed[start : start + window] = [True] * window
            seen.add(ngram)
        removed_runs = [
            list(run)
            for removed, run in groupby(range(len(words)), is_removed.__getitem__)
            if removed
        ]
        deduped_text = " ".join(
            word for word, removed in zip(words, is_removed) if not removed
        )
        results.append(
            (
                doc_id,
                len(words),
                [(run[0], run[-1] + 1) for run in removed_runs],
                deduped_text,
            )
        )
    return sorted(results, key=repr)


def collect_sorted_rows(result_df):
    rows = [
        (row.doc_id, row.n_words, list(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    ]
    return sorted(rows, key=repr)


@pytest.mark.parametrize(
    "window, first_length, block_bytes",
    [(20, 5, 1 << 22), (20, 1, 3000), (7, 2, 9000), (1, 5, 9000)],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, window, first_length, block_bytes
):
    rows = make_corpus_with_duplicates(window)
    result_df = remove_repeated_words(
        make_documents_df(spark, rows), window, first_length, block_bytes
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(rows, window)


def test_partial_window_matches_are_not_removed(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [
        " ".join(words[:19]),
        " ".join(words[1:]),
        " ".join(words),
        "\n".join(words),
        " ".join(words).upper(),
    ]
    removed_spans = [
        spans
        for _, _, spans, _ in collect_sorted_rows(
            remove_repeated_words(make_documents_df(spark, rows))
        )
    ]
    assert removed_spans == [[], [], [], [(0, 20)], []]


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
        make_documents_df(spark, rows), "block", "digest", "kept", "n_words"
    )
    assert collect_sorted_rows(remove_repeated_words(docs_df)) == brute_force_dedup(
        rows, 20
    )


@pytest.mark.parametrize("block_bytes", [1 << 22, 3000])
def test_handles_skewed_doc_ids(spark, block_bytes):
    rows = with_null_and_duplicate_ids(make_corpus_with_duplicates(4))
    assert collect_sorted_rows(
        remove_repeated_words(make_documents_df(spark, rows), block_bytes=block_bytes)
    ) == brute_force_dedup(rows, 20)


def test_empty_table(spark):
    assert remove_repeated_words(make_documents_df(spark, [])).collect() == []
    assert count_repeats_by_length(make_documents_df(spark, [])).collect() == []


def test_ngram_length_doubles_until_no_candidates_remain(spark):
    shared_words = [f"w{i}" for i in range(23)]
    tokenized_docs = [
        ["a", *shared_words],
        [*shared_words, "b"],
        shared_words[:11],
        ["c", "d"],
    ]
    expected = []
    for length in (5, 10, 20, 40):
        ngrams_by_doc = [
            [
                tuple(words[start : start + length])
                for start in range(len(words) - length + 1)
            ]
            for words in tokenized_docs
        ]
        counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
        expected += [
            (doc_id, length, sum(counts[ngram] > 1 for ngram in ngrams))
            for doc_id, ngrams in enumerate(ngrams_by_doc)
        ]
    result_df = count_repeats_by_length(
        make_documents_df(spark, list(map(" ".join, tokenized_docs)))
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        row for row in expected if row[2]
    )


def test_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, n_words, spans, deduped_text in brute_force_dedup(
            list(zip(table["doc_id"], table["text"])), 20
        )
    ]
    assert sorted(map(tuple, repeated_words(spark, small_dir).collect())) == sorted(
        expected
    )
