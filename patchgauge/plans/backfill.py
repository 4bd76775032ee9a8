"""Resumable backfill of the feature job. A ledger table tracks the workbook last processed for each folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.operators.drops import DEFAULT_OPTIONS, DropOptions, select_workbooks
from patchgauge.plans.feature_job import REPORT_SCHEMA, DropOutputs
from patchgauge.storage.keyed import UpsertTable
from patchgauge.storage.scratch import materialize, scratch_scope


def run_backfill(
    files: DataFrame, output_dir: str, options: DropOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Process the folders that are new or whose selected workbook has changed, and return the ledger.

    The ledger is written last, so an interrupted run can safely be retried. ``last_run`` is 1-based.
    """
    spark = files.sparkSession
    ledger = UpsertTable(
        spark, f"{output_dir}/ledger", f"{REPORT_SCHEMA}, last_run int", ["folder"]
    )
    completed_runs = ledger.next_batch()

    processed_drops = ledger.read().selectExpr(
        "folder AS done_folder", "chosen_uri AS done_uri"
    )
    is_processed = F.expr("folder = done_folder AND chosen_uri <=> done_uri")
    with scratch_scope(spark):
        pending_drops = materialize(
            select_workbooks(files).join(processed_drops, is_processed, "left_anti")
        )
        if completed_runs == 0 or not pending_drops.isEmpty():
            report = (
                DropOutputs(spark, output_dir)
                .update(files, pending_drops, options)
                .report
            )
            ledger.upsert(
                report.withColumn("last_run", F.lit(completed_runs + 1)), completed_runs
            )
    return ledger.read()
