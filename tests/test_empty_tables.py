"""Tests that queries on empty tables return no rows or raise an error about missing training data."""

import pytest

from patchgauge.cli import discover_queries
from patchgauge.queries import steps
from patchgauge.schema import FEATURES, TABLE_SCHEMAS
from tests.support import add_to_table

QUERIES_REQUIRING_EXAMPLES = {
    *(
        "select_training_columns",
        "train_test_split",
        "train_job",
        "features_to_model",
        "fit_random_forest",
    ),
    *(
        "predict_compliance",
        "persist_model",
        "score_accounts",
        "monitor_model_error",
        "explain_predictions",
    ),
    *(
        "cross_validate_forest",
        "tune_forest",
        "prediction_intervals",
        "permutation_importance",
    ),
    *("eliminate_features", "linear_baseline", "boosted_challenger", "stream_scoring"),
    *("promote_model", "train_on_all_columns"),
}
QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ != steps.__name__
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        add_to_table(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_REQUIRING_EXAMPLES))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == (
        len(FEATURES) if name == "feature_profile" else 0
    )


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_EXAMPLES))
def test_missing_training_data_raises_descriptive_error(spark, empty_dir, name):
    with pytest.raises(ValueError, match="no training file|no examples"):
        QUERIES[name](spark, empty_dir)
