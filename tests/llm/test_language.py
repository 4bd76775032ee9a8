import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patchgauge.llm.language import (
    NgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from patchgauge.llm.queries import document_languages
from patchgauge.session import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)


def make_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string").repartition(
        2
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("aa", "kalo mine kalo sulo"),
        ("bb", "ÜBER brück übung"),
        ("bb", None),
        (None, "zzz"),
        ("cc", None),
    ]
    return fit_language_model(make_labelled_df(spark, rows))


def test_sparse_rows_count_each_ngram_once_across_chunks():
    hasher = NgramHasher(hash_bits=30)
    texts = ["Ab", " ".join(generate_words(random.Random(1), 20_000)), "", "é你🙂"]
    bucket_counts = [Counter() for _ in texts]
    for row_slice, offsets, buckets in hasher.sparse_rows(pa.array(texts)):
        for counts, start, end in zip(bucket_counts[row_slice], offsets, offsets[1:]):
            counts.update(
                np.concatenate([columns[start:end] for columns in buckets]).tolist()
            )
    for text, counts in zip(texts, bucket_counts):
        padded = f"   {text.lower()}   "
        expected_counts = Counter(
            padded[i : i + size] for i in range(len(text) + 3) for size in range(1, 5)
        )
        assert sorted(counts.values()) == sorted(expected_counts.values())


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, "Kalo"),
        (1, "Kalo"),
        (None, "übung"),
        (2, None),
        (3, ""),
        (4, "12 ?! 🙂"),
    ]
    rows += [(5, "kalo " * 20_000 + "brück " * 60_000)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "found", "score", "lang_pred"
    )
    predictions = identify_languages(docs_df, model).collect()
    expected = [
        (1, "aa"),
        (1, "aa"),
        (None, "bb"),
        (2, "und"),
        (3, "und"),
        (4, "und"),
        (5, "bb"),
    ]
    assert model.languages == ("aa", "bb")
    assert sorted((row[:2] for row in predictions), key=repr) == sorted(
        expected, key=repr
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1, 5: 1}


def test_filter_drops_unseen_scripts_and_retains_clean_texts(spark, medium_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    trained_model = fit_language_model(docs_df.filter("doc_id % 2 = 0"))
    rng = random.Random(1)
    scripts = [range(0x3B1, 0x3CA), range(0x430, 0x450), range(0x4E00, 0x5000)]
    unseen_texts = [
        " ".join("".join(map(chr, rng.choices(script, k=6))) for _ in range(20))
        for script in scripts
    ]
    assert (
        filter_by_language_score(
            make_documents_df(spark, unseen_texts), trained_model
        ).collect()
        == []
    )
    assert all(
        row.lang_pred != "und"
        for row in identify_languages(
            make_documents_df(spark, unseen_texts), trained_model
        ).collect()
    )
    clean_df = docs_df.filter("doc_id % 2 = 1").join(
        labels_df.filter("quality = 1"), "doc_id", "left_semi"
    )
    assert (
        filter_by_language_score(clean_df, trained_model).count()
        == clean_df.count()
        > 0
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_labelled_df(spark, [("y", "same"), ("x", "same")])
    )
    assert tuple(
        identify_languages(make_documents_df(spark, ["same"]), tied_model).first()
    ) == (0, "x", 0.5)


def test_empty_tables(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    untrained_model = fit_language_model(make_labelled_df(spark, []))
    docs_df = make_documents_df(spark, ["word", "12"])
    assert {
        row[1:] for row in identify_languages(docs_df, untrained_model).collect()
    } == {("und", 0)}
    assert [
        row.text for row in filter_by_language_score(docs_df, untrained_model).collect()
    ] == ["word"]


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    mislabelled_rows = [
        row | {"lang": "wrong"} if row["doc_id"] in true_labels else row for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabelled_rows), tmp_path / "documents.parquet"
    )
    predictions = dict(
        document_languages(spark, str(tmp_path))
        .filter("held_out")
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert predictions.keys() == true_labels.keys()
    assert (
        np.mean([predictions[doc_id] == lang for doc_id, lang in true_labels.items()])
        > 0.97
    )
