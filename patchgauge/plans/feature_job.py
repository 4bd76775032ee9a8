"""Feature job: read inventory workbooks from drop folders and write filtered servers and account features per drop."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patchgauge.operators.drops import (
    DEFAULT_OPTIONS,
    DropOptions,
    select_workbooks,
    decode_selected_workbooks,
    compute_drop_features,
    drop_report,
    filter_drop_servers,
)
from patchgauge.schema import FEATURE_FIELDS
from patchgauge.session import run_together
from patchgauge.sources.folders import read_folder_tree
from patchgauge.sources.workbooks import (
    SHEET_ROWS_SCHEMA,
    decode_workbooks,
    sheet_rows,
    get_workbook_statuses,
)
from patchgauge.storage.keyed import DropAccountTable
from patchgauge.storage.partitioned import DropTable, publish
from patchgauge.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "folder string, chosen_uri string, modified_at timestamp, status string, missing_headers array<string>, "
    "error string, row_count bigint, kept_rows bigint, account_rows bigint"
)


class ProcessedDrops(NamedTuple):
    servers: DataFrame
    features: DataFrame
    report: DataFrame


class FeatureRun(NamedTuple):
    features: DataFrame
    report: DataFrame


def process_drops(
    files: DataFrame, drops: DataFrame, options: DropOptions = DEFAULT_OPTIONS
) -> ProcessedDrops:
    """Compute the servers, features and report for ``drops``. Workbooks are decoded once and materialized for reuse."""
    decoded = materialize(decode_selected_workbooks(files, drops))
    servers = filter_drop_servers(decoded, options)
    return ProcessedDrops(
        servers,
        compute_drop_features(servers, options),
        drop_report(drops, decoded, options),
    )


class DropOutputs:
    """Output tables of the feature job.

    ``servers`` and ``features`` are partitioned by drop, so each team has its own folder. ``all_features`` is a
    compacted copy of the features in a few large files, so downstream jobs avoid listing and opening one file per drop.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.servers = DropTable(
            spark, f"{output_dir}/servers", SHEET_ROWS_SCHEMA, "sheet_row"
        )
        self.features = DropTable(
            spark,
            f"{output_dir}/features",
            f"account_id string, {FEATURE_FIELDS}",
            "account_id",
        )
        self.all_features = DropAccountTable(
            spark, f"{output_dir}/all_features", FEATURE_FIELDS
        )

    def replace_all(self, result: ProcessedDrops) -> None:
        write_tasks = [
            lambda: self.features.replace_all(
                self.all_features.replace(result.features)
            ),
            lambda: self.servers.replace_all(result.servers),
        ]
        run_together(self.spark, write_tasks)

    def update(
        self, files: DataFrame, drops: DataFrame, options: DropOptions = DEFAULT_OPTIONS
    ) -> FeatureRun:
        """Process ``drops``, overwrite their stored output and return their results. Other drops are unaffected."""
        result = process_drops(files, drops, options)
        report = materialize(result.report)

        def write_features() -> DataFrame:
            stored_features = self.all_features.replace_drops(
                result.features, report, self.all_features.next_batch()
            )
            self.features.replace_drops(
                stored_features, report.filter("account_rows = 0")
            )
            return stored_features

        write_servers = partial(
            self.servers.replace_drops,
            result.servers,
            report.filter("coalesce(kept_rows, 0) = 0"),
        )
        return FeatureRun(
            run_together(self.spark, [write_features, write_servers])[0], report
        )


def run_feature_job(
    files: DataFrame, output_dir: str, options: DropOptions = DEFAULT_OPTIONS
) -> FeatureRun:
    """Process every drop in ``files``, overwrite any existing output, and return the stored features and report.

    A failed drop does not block the others; its failure reason is recorded in the ``drop_report`` table.
    """
    spark = files.sparkSession
    outputs = DropOutputs(spark, output_dir)
    with scratch_scope(spark):
        result = process_drops(files, select_workbooks(files), options)
        write_tasks = [
            partial(publish_report, result.report, output_dir),
            partial(outputs.replace_all, result),
        ]
        report, _ = run_together(spark, write_tasks)
    return FeatureRun(outputs.all_features.read(), report)


def run_feature_job_on_tree(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: DropOptions = DEFAULT_OPTIONS,
) -> FeatureRun:
    """Run ``run_feature_job`` on the directory tree under ``input_dir``."""
    return run_feature_job(read_folder_tree(spark, input_dir), output_dir, options)


def run_single_drop(
    spark: SparkSession,
    drop_dir: str,
    output_dir: str,
    options: DropOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Process the single drop in ``drop_dir`` and return its report. Raise if the workbook is missing or invalid."""
    files = read_folder_tree(spark, drop_dir, recursive=False)
    drop = select_workbooks(files).filter("chosen_uri IS NOT NULL")
    if drop.isEmpty():
        raise FileNotFoundError(f"no .xlsx workbook in {drop_dir}")
    report = DropOutputs(spark, output_dir).update(files, drop, options).report
    report_row = report.first()
    if report_row.status != "ok":
        raise ValueError(
            f"{report_row.chosen_uri}: {report_row.status} ({report_row.error or ', '.join(report_row.missing_headers)})"
        )
    return report


def validate_drops(
    files: DataFrame, output_dir: str, options: DropOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write only the ``drop_report`` table, so each team can check whether its drop can be processed."""
    drops = select_workbooks(files)
    return publish_report(
        drop_report(drops, decode_selected_workbooks(files, drops), options), output_dir
    )


def ingest_workbooks(files: DataFrame, output_dir: str) -> DataFrame:
    """Load all workbooks, chosen or not, into ``sheet_rows``; those that cannot be go to ``rejected_workbooks``."""
    with scratch_scope(files.sparkSession):
        decoded = materialize(decode_workbooks(files))
        publish(
            get_workbook_statuses(decoded).filter("status != 'ok'"),
            output_dir,
            "rejected_workbooks",
        )
        return publish(sheet_rows(decoded), output_dir, "sheet_rows")


def publish_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``drop_report`` table and log the number of failed drops."""
    observation = Observation()
    observed_report = report.observe(
        observation,
        F.expr("count(*) AS drops"),
        F.expr("count_if(status != 'ok') AS failed"),
    )
    stored_report = publish(observed_report, output_dir, "drop_report")
    log.info(
        "%(failed)d of %(drops)d drops cannot be processed; drop_report has the reasons",
        observation.get,
    )
    return stored_report
