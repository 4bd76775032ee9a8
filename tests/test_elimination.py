"""Tests for feature elimination when more cores are available than a single fit can use."""

import numpy as np

from patchgauge.ml import attribution
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.session import run_together, create_local_dataframe
from tests.support import assert_same_rows, rows


def test_speculative_fitting_takes_fewer_rounds_and_discards_invalid_fits(
    spark, monkeypatch
):
    a, b, c, d, e = np.random.default_rng(0).choice([-1.0, 1.0], (5, 2000))
    # The label has a d * e interaction term, so d is more important than c until e is dropped, and less important after.
    columns = {"a": a, "b": b, "c": c, "d": d, "e": e, "flat": a * a}
    labels = 40 * a + 20 * b + 3 * c + 2 * e + 4 * d * e
    records = [
        (str(i), *row)
        for i, row in enumerate(np.column_stack([*columns.values(), labels]).tolist())
    ]
    examples_df = create_local_dataframe(
        spark,
        records,
        f"example_id string, {' double, '.join(columns)} double, label double",
    )
    monkeypatch.setattr(attribution, "FEATURES", tuple(columns))

    def run_elimination(cores):
        rounds = []
        monkeypatch.setattr(attribution, "core_count", lambda _: cores)
        monkeypatch.setattr(
            attribution,
            "run_together",
            lambda *args: rounds.append(run_together(*args)) or rounds[-1],
        )
        return rows(
            attribution.eliminate_features(examples_df, TreeSettings(2, 5))
        ), list(map(len, rounds[:-1]))

    (sequential_rows, sequential_fit_counts), (
        speculative_rows,
        speculative_fit_counts,
    ) = run_elimination(cores=4), run_elimination(cores=12)
    assert_same_rows(speculative_rows, sequential_rows)
    assert sequential_fit_counts == [1] * 6
    assert len(speculative_fit_counts) < 6 < sum(speculative_fit_counts)
