"""Feature exports for external consumers: CSV files for training and an Excel workbook for each team."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patchgauge.functions.uris import output_folder_name
from patchgauge.operators.drops import DEFAULT_OPTIONS, DropOptions, select_workbooks
from patchgauge.operators.labels import winning_labels, join_labels
from patchgauge.plans.feature_job import process_drops
from patchgauge.schema import (
    ACCOUNT_KEY,
    FEATURE_HEADERS,
    FEATURE_TYPES,
    FEATURES,
    LABEL_COLUMN,
    LABEL_HEADER,
    SHEET_HEADERS,
)
from patchgauge.session import get_cpu_bound_partition_count
from patchgauge.sources.xlsx import stream_first_sheet, write_sheet
from patchgauge.storage.files import read_file, written_file
from patchgauge.storage.partitioned import publish
from patchgauge.storage.paths import path_exists, qualify_path
from patchgauge.storage.scratch import scratch_scope

WORKBOOK_NAME = "features_data.xlsx"
SHEET_NAME = "Feature_Data"
WITHDRAWN_SHEET_NAME = "Withdrawn"
WITHDRAWN_NOTICE = (
    "This drop no longer has a usable inventory, so its features have been withdrawn."
)

_WORKBOOK_HEADERS = {
    "account_id": SHEET_HEADERS["account_id"],
    **dict(zip(FEATURES, FEATURE_HEADERS, strict=True)),
}
_CSV_HEADERS = {**_WORKBOOK_HEADERS, LABEL_COLUMN: LABEL_HEADER}
_CSV_TYPES = {"account_id": "string", **FEATURE_TYPES, LABEL_COLUMN: "double"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DELIVERY_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "sheet_name": pa.string(),
        "account_rows": pa.int64(),
        "first_account_id": pa.string(),
        "last_account_id": pa.string(),
        "empty_cells": pa.int64(),
        "instances": pa.int64(),
        "workbook_uri": pa.string(),
    }
)


def export_training_csv(
    features: DataFrame, reports: DataFrame, output_dir: str
) -> DataFrame:
    """Write the labelled account features to ``training_csv``, partitioned by snapshot, and read them back."""
    write_training_csv(join_labels(features, winning_labels(reports)), output_dir)
    return read_training_csv(features.sparkSession, output_dir)


def write_training_csv(
    labelled_features: DataFrame,
    output_dir: str,
    extra_headers: Mapping[str, str] | None = None,
) -> str:
    """Write labelled features and any columns mapped in ``extra_headers`` to ``training_csv``, and return its path."""
    headers = {**_CSV_HEADERS, **(extra_headers or {})}
    csv_dir = f"{output_dir}/training_csv"
    renamed = labelled_features.select(
        "snapshot_date",
        *(F.col(name).alias(header) for name, header in headers.items()),
    )
    writer = (
        renamed.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("snapshot_date")
    )
    writer.options(**_CSV_OPTIONS).csv(csv_dir)
    return csv_dir


def read_training_csv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of ``export_training_csv``, failing on mismatched headers or malformed records."""
    fields = ", ".join(
        f"{_CSV_HEADERS[name]} {data_type}" for name, data_type in _CSV_TYPES.items()
    )
    reader = spark.read.schema(f"{fields}, snapshot_date date").options(**_CSV_OPTIONS)
    df = reader.csv(
        f"{output_dir}/training_csv",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    # Spark reads "" as null. Exported IDs are never null, so any null ID was originally an empty string.
    return (
        df.toDF(*_CSV_TYPES, "snapshot_date")
        .fillna({"account_id": ""})
        .select(*ACCOUNT_KEY, *FEATURES, LABEL_COLUMN)
    )


def export_feature_workbooks(
    files: DataFrame, output_dir: str, options: DropOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write each valid drop's features as a workbook in its own folder under ``feature_workbooks``.

    Tasks write the workbooks, read them back and record summary statistics in ``workbook_deliveries``. Task memory
    is bounded because a drop cannot have more accounts than its single input sheet has rows. If a previously
    exported drop is no longer valid, its workbook is overwritten with a withdrawal notice.
    """
    spark = files.sparkSession
    deliveries_path = f"{output_dir}/workbook_deliveries"
    workbooks_dir = qualify_path(spark, f"{output_dir}/feature_workbooks")
    workbook_uri = F.concat_ws(
        "/",
        F.lit(workbooks_dir),
        output_folder_name(F.col("folder")),
        F.lit(WORKBOOK_NAME),
    )
    with scratch_scope(spark):
        result = process_drops(files, select_workbooks(files), options)
        valid_drops = result.report.where("status = 'ok'").select("folder")
        if path_exists(spark, deliveries_path):
            stale_drops = (
                spark.read.schema("folder string")
                .parquet(deliveries_path)
                .join(valid_drops, "folder", "left_anti")
            )
            stale_drops.select(workbook_uri).foreach(_withdraw_workbook)
        # Add a placeholder row with a null account ID per drop, so drops with no accounts still get a workbook.
        deliveries = (
            result.features.unionByName(valid_drops, allowMissingColumns=True)
            .repartition(get_cpu_bound_partition_count(spark), "folder")
            .withColumn("workbook_uri", workbook_uri)
            .groupBy("folder", "workbook_uri")
            .applyInArrow(_export_workbook, from_arrow_schema(_DELIVERY_SCHEMA))
        )
        return publish(deliveries, output_dir, "workbook_deliveries")


def _write_workbook(uri: str, sheet_name: str, rows: Iterable[Sequence]) -> None:
    with written_file(uri) as target:
        write_sheet(target, sheet_name, rows)


def _withdraw_workbook(uri_row: Row) -> None:
    _write_workbook(uri_row[0], WITHDRAWN_SHEET_NAME, [[WITHDRAWN_NOTICE]])


def _export_workbook(key: tuple, table: pa.Table) -> pa.Table:
    folder, workbook_uri = (scalar.as_py() for scalar in key)
    accounts = (
        table.filter(table["account_id"].is_valid())
        .sort_by("account_id")
        .select(list(_WORKBOOK_HEADERS))
    )
    rows = (
        list(row.values())
        for batch in accounts.to_batches(10_000)
        for row in batch.to_pylist()
    )
    _write_workbook(
        workbook_uri, SHEET_NAME, chain([list(_WORKBOOK_HEADERS.values())], rows)
    )
    stats = _describe_workbook(read_file(workbook_uri))
    return pa.Table.from_pylist(
        [{"folder": folder, "workbook_uri": workbook_uri, **stats}], _DELIVERY_SCHEMA
    )


def _describe_workbook(content: bytes) -> dict:
    sheet_name, rows = stream_first_sheet(content)
    column_index = {name.lower(): index for index, name in next(rows)[1].items()}
    stats = {
        "sheet_name": sheet_name,
        "account_rows": 0,
        "empty_cells": 0,
        "instances": 0,
    }
    for _, cells in rows:
        stats["last_account_id"] = cells.get(1, "")
        stats.setdefault("first_account_id", stats["last_account_id"])
        stats["account_rows"] += 1
        stats["empty_cells"] += sum(
            column_index[name] not in cells for name in FEATURES
        )
        stats["instances"] += int(cells[column_index["patch_group_instances"]])
    return stats
