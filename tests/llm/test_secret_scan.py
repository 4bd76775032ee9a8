"""Tests for secret scanning and redaction. All keys and passwords are fake test values."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patchgauge.llm.queries import document_secrets
from patchgauge.llm.secret_samples import generate_labelled_samples
from patchgauge.llm.secret_scan import fit_secret_model, redact_secrets, scan_secrets
from patchgauge.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

FAKE_SECRET_KEY = "q7Zp2XvR9mKt4LwB8nYc3JhD"


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_secret_model(
        generate_labelled_samples(read_corpus_table(spark, small_dir, "documents"))
    )


def brute_force_scan(doc_id, text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text or "")
            if len(match[2]) >= 12
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 18
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 16
        ],
    }
    spans = sorted(
        (
            (kind, *match.span())
            for kind in matches_by_kind
            for match in matches_by_kind[kind]
        ),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_query_matches_brute_force_including_edge_cases(spark, small_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "4567",
        "🙂",
        "x",
    ]
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    rows = [
        *zip(table["doc_id"], table["text"]),
        *enumerate(2 * EDGE_CASE_TEXTS),
        (None, "é" * 400_000 + "f" * 16),
    ]
    rows += [(-1, "".join(rng.choices(fragments, k=60))) for _ in range(400)]
    doc_ids, texts = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), tmp_path / "documents.parquet"
    )
    actual = document_secrets(spark, str(tmp_path)).collect()
    assert sorted((row[:5] for row in actual), key=repr) == sorted(
        (brute_force_scan(*row) for row in rows), key=repr
    )


def test_model_distinguishes_unseen_keys_from_real_identifiers(model):
    rng = random.Random(2)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    )
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(24, 64)))
        for _ in range(500)
    ]
    identifiers = [
        name
        for module in (np, pa, pytest)
        for name in dir(module)
        if len(name) >= model.min_length
    ]
    assert len(identifiers) > 50
    assert np.mean([bool(spans) for spans in model.scan(pa.array(keys))]) > 0.97
    assert np.mean([bool(spans) for spans in model.scan(pa.array(identifiers))]) < 0.02


def test_random_token_spans_use_code_point_offsets_and_exclude_pattern_matches(
    spark, model
):
    (row,) = scan_secrets(
        make_documents_df(spark, [f"🙂é {FAKE_SECRET_KEY} token={FAKE_SECRET_KEY}"]),
        model,
    ).collect()
    assert list(map(tuple, row.secrets)) == [("random", 3, 27), ("assign", 28, 58)]


def test_redaction_preserves_all_rows_and_columns(spark, model):
    rows = [
        (1, f"a {FAKE_SECRET_KEY} b secret: {'0a' * 10}."),
        (1, "plain"),
        (1, "plain"),
        (None, None),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "secrets")
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    expected = [(1, "a [REDACTED] b [REDACTED]"), *rows[1:]]
    assert sorted((row[:2] for row in redacted_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_falls_back_to_patterns_without_negative_samples(spark):
    untrained_model = fit_secret_model(
        generate_labelled_samples(make_documents_df(spark, []))
    )
    assert scan_secrets(make_documents_df(spark, []), untrained_model).collect() == []
    assert untrained_model.scan(pa.array([f"{FAKE_SECRET_KEY} {'a' * 16}"])) == [
        [("hex", 25, 41)]
    ]
