import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patchgauge.llm.piece_sampling import decode_piece_ids
from patchgauge.llm.pieces import PieceModel
from patchgauge.llm.tables import PIECE_MODEL_FILE, get_tokenizer_path
from patchgauge.session import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)

RNG = random.Random(1)
ITEM = " ".join(generate_words(RNG, 40))
ORIGINAL = generate_words(RNG, 300)


@pytest.fixture
def folder(spark, tmp_path):
    create_local_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def make_corpus_df(spark, rows):
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "IF(doc_id > 1, 'xx', NULL) lang", "bigint(length(text)) n_chars"
    )
    return with_conflicting_columns(docs_df, "score", "key", "leaks", "ids")


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, folder):
    clean_text, long_text = (
        " ".join(generate_words(RNG, size)) for size in (80, 30_000)
    )
    retained_texts = {1: " ".join(ORIGINAL), 2: long_text, None: "no id", 3: "twice"}
    dropped_rows = [
        (3, "twice"),
        (4, None),
        (5, ""),
        (6, "12 34"),
        (7, " ".join(replace_random_words(RNG, ORIGINAL, 2))),
        (8, f"So {ITEM}!"),
    ]
    # The password is a fake test value.
    rows = [
        *retained_texts.items(),
        *dropped_rows,
        (9, f"{clean_text} password=not-a-real-one end"),
    ]
    make_corpus_df(spark, rows).write.parquet(f"{folder}/documents.parquet")

    decoded_col = decode_piece_ids(
        F.col("ids"), PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))
    )
    actual = corpus_pipeline.run(spark, folder).select("doc_id", decoded_col).collect()
    expected = [*retained_texts.items(), (9, f"{clean_text} [REDACTED] end")]
    assert sorted(map(tuple, actual), key=repr) == sorted(3 * expected, key=repr)


def test_redaction_updates_n_chars(spark, folder):
    (row,) = corpus_pipeline.hide_secrets(
        spark, make_corpus_df(spark, ["id " + "0" * 40]), folder
    ).collect()
    assert (row.text, row.n_chars) == ("id [REDACTED]", 13)


def test_stages_handle_empty_input_and_preserve_schema(spark, folder):
    docs_df = make_corpus_df(spark, [])
    stage_dfs = [stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(df.collect() == [] for df in stage_dfs)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
