import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patchgauge.llm import queries, query_sql
from tests.llm.corpora import make_corpus_with_duplicates
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.repeated_bytes: query_sql.REPEATED_BYTES,
    queries.repeated_words: query_sql.REPEATED_WORDS,
    queries.near_duplicate_documents: query_sql.NEAR_DUPLICATE_DOCUMENTS,
    queries.near_duplicate_embeddings: query_sql.NEAR_DUPLICATE_EMBEDDINGS,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    doc_ids, texts = zip(*make_corpus_with_duplicates(11))
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), data_dir / "documents.parquet"
    )
    vectors = np.random.default_rng(1).normal(size=(150, 5)).tolist()
    vectors += vectors[:5] + 2 * [
        None,
        [],
        [0.0] * 5,
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, 2.0],
    ]
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        data_dir / "embeddings.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    result_df = query(spark, data_dir)
    expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
