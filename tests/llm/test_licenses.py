import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patchgauge.llm.license_templates import (
    PHRASE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from patchgauge.llm.licenses import scan_licenses
from patchgauge.llm.queries import document_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)


def brute_force_license_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.text.split(), phrase.label) for phrase in PHRASE_TEMPLATES]
    matches = [
        (start, label)
        for tokens, label in phrases
        for start in range(len(words))
        if words[start : start + len(tokens)] == tokens
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_matches_brute_force_including_edge_cases_without_python_udfs(
    spark, small_dir, tmp_path
):
    rng = random.Random(1)
    fragments = [
        "GNU",
        "general",
        "Public",
        "license",
        "gnu general public",
        "MIT",
        "apache",
        "CC",
        "by",
        "é",
        "mİt",
    ]
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    rows = [
        *zip(table["doc_id"], table["text"]),
        *enumerate(2 * EDGE_CASE_TEXTS),
        (None, "cc by"),
        (None, "cc by"),
    ]
    rows += [
        (-1, rng.choice(" -\n_").join(rng.choices(fragments, k=40))) for _ in range(60)
    ]
    rows += [
        (-2, " ".join(generate_words(rng, 80_000)) + " MIT License"),
        (-3, "cc by " * 3000),
    ]
    doc_ids, texts = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), tmp_path / "documents.parquet"
    )

    result_df = document_licenses(spark, str(tmp_path))
    actual = result_df.collect()
    assert sorted((row[:6] for row in actual), key=repr) == sorted(
        (brute_force_license_scan(*row) for row in rows), key=repr
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_each_template_matches_its_own_text(spark):
    rows = scan_licenses(
        make_documents_df(
            spark, [f"Two words {template.text} more" for template in TEMPLATES]
        )
    ).collect()
    for row in rows:
        matches = [(match.start, match.label, match.coverage) for match in row.matches]
        assert (2, TEMPLATES[row.doc_id].label, 1) in matches


def test_alignment_tolerates_small_insertions_and_deletions(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [
        ["x", *words[:12], "two", "more", *words[12:20], *words[21:]],
        [*words[:15], *["gap"] * 40, *words[15:]],
        [*words[20:], *words[10:20], *words[:10]],
        [*words[:5], "other", *words[6:]],
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, map(" ".join, texts)),
        "words",
        "size",
        "hash",
        "template",
    )
    rows = scan_licenses(
        docs_df, [LicenseTemplate("own", " ".join(words), key="w4 w5")]
    ).collect()
    matches_by_doc = {row.doc_id: tuple(match) for row in rows for match in row.matches}
    assert matches_by_doc == {0: (1, 32, "own", False, pytest.approx(29 / 30))}


def test_empty_table(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
