"""Retrain the random forest and promote the candidate only if it outperforms the production model."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.ml.examples import to_examples
from patchgauge.ml.forest import FULL_FOREST_SETTINGS, fit_forest
from patchgauge.ml.metrics import regression_metrics
from patchgauge.ml.model import TreeModel
from patchgauge.ml.tree_growth import TreeSettings
from patchgauge.schema import ACCOUNT_KEY
from patchgauge.session import create_local_dataframe
from patchgauge.storage.batches import next_batch, write_batch
from patchgauge.storage.scratch import materialize

log = logging.getLogger(__name__)

DECISION_SCHEMA = (
    "tested_on date, promoted boolean, folder string, model string, "
    "test_rows bigint, mae double, rmse double, r2 double"
)


def promote_if_better(
    labelled_features: DataFrame,
    model_dir: str,
    settings: TreeSettings = FULL_FOREST_SETTINGS,
) -> DataFrame:
    """Train a candidate on all but the latest snapshot, and compare it with the incumbent on that snapshot.

    The incumbent is the latest model version in ``model_dir``. The candidate is saved under ``candidates`` there
    and promoted to the next version if its RMSE is lower. Metrics for both models are appended to ``decisions``.
    Returns the test examples with ``incumbent_prediction``, ``candidate_prediction`` (null if there are no earlier
    snapshots to train on) and ``promoted``.
    """
    spark = labelled_features.sparkSession
    examples = materialize(to_examples(labelled_features, ACCOUNT_KEY))
    earliest_date, latest_date = examples.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    is_test = F.col("snapshot_date") == F.lit(latest_date)
    models = {"incumbent": TreeModel.load(spark, model_dir)}
    if earliest_date != latest_date:
        models["candidate"] = fit_forest(
            examples.filter(~is_test), settings, f"{model_dir}/candidates"
        )

    scored = examples.filter(is_test).withColumn(
        "candidate_prediction", F.lit(None).cast("double")
    )
    for name, model in models.items():
        scored = (
            model.predict(scored)
            .withColumn(f"{name}_prediction", F.col("prediction"))
            .drop("prediction")
        )
    scored = materialize(scored)
    unpivot_expr = "stack(2, 'incumbent', incumbent_prediction, 'candidate', candidate_prediction) AS (model, prediction)"
    metrics = regression_metrics(
        scored.selectExpr("label", unpivot_expr), ["model"]
    ).collect()
    rmse = {row.model: row.rmse for row in metrics}
    promoted = rmse.get("candidate", math.inf) < rmse.get("incumbent", math.inf)

    decision_rows = [
        (latest_date, promoted, models[row.model].folder, *row) for row in metrics
    ]
    decisions_path = f"{model_dir}/decisions"
    write_batch(
        create_local_dataframe(spark, decision_rows, DECISION_SCHEMA),
        decisions_path,
        next_batch(spark, decisions_path),
    )
    if promoted:
        models["candidate"].save(model_dir)
    log.info(
        "RMSE on %s: %s; the candidate is %s",
        latest_date,
        rmse,
        "promoted" if promoted else "not promoted",
    )
    return scored.withColumn("promoted", F.lit(promoted))
