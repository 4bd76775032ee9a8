import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from patchgauge.llm.piece_sampling import decode_piece_ids, sample_segmentations
from patchgauge.llm.pieces import SPACE_MARKER, PieceModel
from patchgauge.llm.queries import sampled_segmentations
from patchgauge.llm.tables import PIECE_MODEL_FILE, get_tokenizer_path
from patchgauge.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL_FILE))


def get_segmentation_probabilities(model, processor, text, alpha):
    def enumerate_segmentations(suffix):
        if not suffix:
            return [()]
        splits = [
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        ]
        return [
            (piece_id, *ids)
            for piece_id, tail in splits
            if piece_id != processor.unk_id()
            for ids in enumerate_segmentations(tail)
        ]

    segmentations = enumerate_segmentations(processor.normalize(text))
    weights = np.exp(
        [alpha * model.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    return dict(zip(segmentations, weights / weights.sum()))


def group_samples_by_document(samples_df):
    samples = defaultdict(list)
    for row in sorted(samples_df.collect(), key=lambda row: row["sample"]):
        samples[row.doc_id].append(row)
    return samples


def test_requesting_excess_samples_returns_each_segmentation_once(
    spark, model, processor
):
    exact_probs = get_segmentation_probabilities(model, processor, "the café, ok", 0.5)
    rows = sample_segmentations(
        make_documents_df(spark, ["the café, ok"]), model, samples=len(exact_probs) + 5
    ).collect()
    assert len(rows) == len(exact_probs)
    assert {
        tuple(row.ids): math.exp(row.log_probability) for row in rows
    } == pytest.approx(exact_probs, rel=1e-9, abs=0)
    assert {row.log_inclusion for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_weights(
    spark, model, processor
):
    exact_probs = get_segmentation_probabilities(model, processor, "in a", 0.1)
    trials = 20_000
    samples_by_doc = group_samples_by_document(
        sample_segmentations(
            make_documents_df(spark, ["in a"] * trials), model, samples=3, alpha=0.1
        )
    )
    second_draw_probs = {
        b: sum(
            exact_probs[a] * exact_probs[b] / (1 - exact_probs[a])
            for a in exact_probs
            if a != b
        )
        for b in exact_probs
    }
    for sample_index, expected in enumerate([exact_probs, second_draw_probs]):
        counts = Counter(
            tuple(rows[sample_index].ids) for rows in samples_by_doc.values()
        )
        assert {ids: counts[ids] / trials for ids in exact_probs} == pytest.approx(
            expected, abs=0.012
        )
    estimates = Counter()
    for row in (row for rows in samples_by_doc.values() for row in rows):
        estimates[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / trials
        )
    assert estimates == pytest.approx(exact_probs, abs=0.012)


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark, model):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, 40))] * 2 + [
        " ".join(generate_words(rng, 40)) for _ in range(30)
    ]
    baseline = group_samples_by_document(
        sample_segmentations(make_documents_df(spark, texts, partitions=1), model)
    )
    assert (
        group_samples_by_document(
            sample_segmentations(make_documents_df(spark, texts, partitions=7), model)
        )
        == baseline
    )
    assert baseline[0][0].ids != baseline[1][0].ids
    assert (
        group_samples_by_document(
            sample_segmentations(make_documents_df(spark, texts), model, seed=1)
        )[0][0].ids
        != baseline[0][0].ids
    )


def test_edge_case_and_long_texts_round_trip(spark, model, processor):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "  <s> 𐍈 "),
        (20, " ".join(generate_words(random.Random(2), 150_000))),
    ]
    rows += [(21, "z" * 5000), (22, f"a{SPACE_MARKER}b")]
    samples_by_doc = group_samples_by_document(
        sample_segmentations(
            with_conflicting_columns(make_documents_df(spark, rows), "key", "ids"),
            model,
        )
    )
    segmentation_counts = {None: 1, "": 1, "x": 2, " \t\r\n": 2}
    for doc_id, text in rows:
        assert len(
            {tuple(row.ids) for row in samples_by_doc[doc_id]}
        ) == segmentation_counts.get(text, 3)
        assert {processor.decode(row.ids) for row in samples_by_doc[doc_id]} == {
            (text or "").replace(SPACE_MARKER, " ")
        }
        assert {row.is_lossless for row in samples_by_doc[doc_id]} == {doc_id != 22}
        assert all(-math.inf < row.log_inclusion <= 0 for row in samples_by_doc[doc_id])


def test_duplicate_rows_get_identical_samples_and_empty_input_returns_no_rows(
    spark, model
):
    rows = sample_segmentations(
        make_documents_df(spark, [(1, "the same words")] * 2), model
    ).collect()
    assert sorted(Counter(tuple(row.ids) for row in rows).values()) == [2, 2, 2]
    assert sample_segmentations(make_documents_df(spark, []), model).collect() == []


def test_decoding_matches_sentencepiece(spark, model, processor):
    id_lists = [
        processor.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ] + [[264, 0, 258, 264]]
    expected = [*map(processor.decode, id_lists), None, "a a"]
    ids_df = create_local_dataframe(
        spark,
        enumerate([*id_lists, None, [264, None, -5, 10**6, 264]]),
        "n long, ids array<int>",
    )
    assert [
        text
        for _, text in sorted(
            ids_df.select("n", decode_piece_ids(F.col("ids"), model)).collect()
        )
    ] == expected


def test_query_round_trips_every_document(spark, small_dir, processor):
    samples_by_doc = group_samples_by_document(sampled_segmentations(spark, small_dir))
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        assert {processor.decode(row.ids) for row in samples_by_doc[doc["doc_id"]]} == {
            doc["text"]
        }
