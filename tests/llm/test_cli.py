import uuid

import pytest
from pyspark.errors import AnalysisException

from patchgauge.llm.cli import main
from patchgauge.session import create_local_dataframe
from tests.llm.corpora import make_documents_df
from tests.support import rows


@pytest.fixture
def stored(tmp_path):
    def write_parquet(df):
        df.write.parquet(path := str(tmp_path / uuid.uuid4().hex))
        return path

    return write_parquet


@pytest.fixture
def run(spark, stored):
    def run_job(job, input_df, *options):
        main([job, path := stored(input_df), f"{path}-out", *options], spark)
        return spark.read.parquet(f"{path}-out")

    return run_job


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("trim-words --window 3", "kept", [(0, "a b c d"), (1, "e")]),
        ("trim-bytes --window 6", "kept", [(0, b"a b c d"), (1, b"e")]),
        ("near-dedup --shingle-words 1 --min-percent 60", "text", [(0, "a b c d")]),
        ("licenses", "n_words", [(0, 4), (1, 4)]),
        ("repeat-lengths", "length", []),
    ],
)
def test_options_are_passed_to_operator(spark, run, command, column, expected):
    job, *options = command.split()
    assert (
        rows(
            run(job, make_documents_df(spark, ["a b c d", "a b c e"]), *options),
            "doc_id",
            column,
        )
        == expected
    )


def test_jobs_read_secondary_input_table(spark, run, stored):
    docs_df = make_documents_df(spark, ["kalo mine sulo tra", "über brück übung"])
    labelled_path = stored(
        create_local_dataframe(
            spark,
            [("aa", "kalo sulo"), ("bb", "übung brück")],
            "lang string, text string",
        )
    )
    assert rows(
        run("languages", docs_df, "--learn-from", labelled_path), "doc_id", "lang_pred"
    ) == [(0, "aa"), (1, "bb")]
    benchmark_path = stored(
        create_local_dataframe(
            spark, [(1, "Kalo mine sulo tra?")], "item_id long, text string"
        )
    )
    assert rows(
        run(
            "decontaminate", docs_df, "--benchmark", benchmark_path, "--min-words", "4"
        ),
        "doc_id",
    ) == [(1,)]
    # The conversation turn is synthetic test data.
    turns_df = create_local_dataframe(
        spark,
        [(1, 0, "user", "Hi")],
        "conv_id long, turn long, role string, text string",
    )
    assert rows(
        run("preferences", turns_df, "--rejected", stored(turns_df)), "n_prompt_turns"
    ) == [(1,)]


def test_redact_and_group_vectors_jobs(spark, run):
    # The password is a fake test value.
    assert rows(
        run("redact", make_documents_df(spark, ["password=not-a-real-one"])), "text"
    ) == [("[REDACTED]",)]
    embeddings_df = create_local_dataframe(
        spark,
        [(1, [1.0, 0.0]), (2, [1.0, 1.0])],
        "vec_id long, embedding array<double>",
    )
    assert rows(
        run("group-vectors", embeddings_df, "--min-cosine", "0.7"), "component_id"
    ) == [(1,), (1,)]


def test_encode_decode_round_trip(spark, run):
    encoded_df = run(
        "encode", make_documents_df(spark, ["naïve words 🙂"]), "--samples", "2"
    )
    assert rows(run("decode", encoded_df), "sample", "text") == [
        (0, "naïve words 🙂"),
        (1, "naïve words 🙂"),
    ]


def test_existing_table_is_not_overwritten(spark, stored):
    path = stored(make_documents_df(spark, ["a"]))
    with pytest.raises(AnalysisException, match="already exists"):
        main(["licenses", path, path], spark)
