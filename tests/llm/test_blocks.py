from collections import Counter

import pyarrow as pa

from patchgauge.llm import rows
from patchgauge.llm.blocks import BlockedCorpus
from patchgauge.session import create_local_dataframe
from tests.llm.corpora import make_documents_df


def test_null_ids_duplicate_texts_and_duplicate_rows_do_not_skew_blocks(spark):
    null_id_rows = [(None, f"text {i}") for i in range(1000)]
    duplicate_text_rows = [(i, "a copied text") for i in range(1000)]
    corpus = BlockedCorpus(
        make_documents_df(
            spark, null_id_rows + duplicate_text_rows + 1000 * [(5, "the same row")]
        ),
        block_bytes=8000,
    )
    sizes_df = corpus.map(
        lambda block: pa.table({"size": [len(block.texts)]}), schema="size long"
    )
    sizes = [row.size for row in sizes_df.collect()]
    assert sum(sizes) == 2001
    assert max(sizes) < 1.5 * sum(sizes) / corpus.block_count < 200


def test_repeat_rows_handles_counts_across_run_boundaries(spark, monkeypatch):
    monkeypatch.setattr(rows, "RUN_LENGTH", 4)
    expected_counts = {count: count for count in (1, 3, 4, 5, 8, 13)}
    repeated_df = rows.repeat_rows(
        create_local_dataframe(spark, expected_counts.items(), "id long, times long"),
        "times",
    )
    assert repeated_df.columns == ["id"]
    assert Counter(row.id for row in repeated_df.collect()) == expected_counts
