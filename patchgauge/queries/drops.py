"""Queries over uploaded workbooks and their upload notifications."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge.operators.arrivals import reconcile_notifications
from patchgauge.operators.drops import DropOptions, select_workbooks
from patchgauge.plans import exports
from patchgauge.plans import feature_job as jobs
from patchgauge.plans.backfill import run_backfill
from patchgauge.plans.history import InventoryHistory
from patchgauge.plans.routing import route_notifications
from patchgauge.sources.notifications import get_valid_records
from patchgauge.sources.tables import read_table
from patchgauge.storage.scratch import new_scratch_path

FIRST_BACKFILL_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def _read_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drop_files")


def select_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the single input workbook for each drop folder."""
    return select_workbooks(_read_drop_files(spark, data_dir)).drop("modified_at")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all workbooks into one table of strings, recording each row's source file and sheet row."""
    return jobs.ingest_workbooks(
        _read_drop_files(spark, data_dir), new_scratch_path(spark, "ingest")
    ).drop("other_cells")


def validate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each drop, with the reason for any failure."""
    report_df = jobs.validate_drops(
        _read_drop_files(spark, data_dir), new_scratch_path(spark, "validation")
    )
    return report_df.select(
        "folder", "status", "missing_headers", "row_count", "kept_rows"
    )


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on all drops and return the stored features per folder and account."""
    return jobs.run_feature_job(
        _read_drop_files(spark, data_dir), new_scratch_path(spark, "feature-job")
    ).features


def feature_job_stringified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job in legacy mode, which reads every missing cell as the string ``nan``."""
    result = jobs.run_feature_job(
        _read_drop_files(spark, data_dir),
        new_scratch_path(spark, "feature-job"),
        DropOptions(stringify=True),
    )
    return result.features


def resume_feature_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_BACKFILL_CUTOFF
) -> DataFrame:
    """Backfill the files uploaded before ``cutoff``, resume with all files, and return the backfill ledger."""
    files_df = _read_drop_files(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    run_backfill(files_df.filter(F.col("modified_at") < cutoff), output_dir)
    return run_backfill(files_df, output_dir).select(
        "folder", "chosen_uri", "last_run", "status", "account_rows"
    )


def export_feature_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a feature workbook for every valid drop, then read each one back and summarise it."""
    summary_df = exports.export_feature_workbooks(
        _read_drop_files(spark, data_dir), new_scratch_path(spark, "workbooks")
    )
    return summary_df.drop("workbook_uri")


def load_drops_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the history from the inventory, load the drops into it, and return it with each row's source."""
    history = InventoryHistory(spark, new_scratch_path(spark, "history"))
    history.start_from(read_table(spark, data_dir, "server_inventory"))
    history.load(_read_drop_files(spark, data_dir))
    return history.read()


def route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the input, processed and model folders for every valid notification record."""
    return route_notifications(
        read_table(spark, data_dir, "arrival_events"),
        new_scratch_path(spark, "routing"),
    )


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile notifications with stored files to find uploads with no notification and notifications with no file."""
    return reconcile_notifications(
        get_valid_records(read_table(spark, data_dir, "arrival_events")),
        _read_drop_files(spark, data_dir),
    )
