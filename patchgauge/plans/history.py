"""Inventory history table, loaded incrementally from each week's drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge.functions.time import utc_date
from patchgauge.functions.uris import parent_folder
from patchgauge.operators.drops import (
    select_workbooks,
    decode_selected_workbooks,
    drop_report,
)
from patchgauge.operators.joins import join_lookup, semi_join_keys, anti_join_keys
from patchgauge.operators.ordering import with_running_total
from patchgauge.plans.feature_job import publish_report
from patchgauge.schema import INVENTORY_SCHEMA
from patchgauge.sources.workbooks import sheet_rows
from patchgauge.storage.keyed import KeyedTable
from patchgauge.storage.scratch import materialize, scratch_scope

INVENTORY_SOURCE = "server_inventory"
LINEAGE_COLUMNS = ["source", "source_row"]


class InventoryHistory:
    """An inventory table with the lineage columns ``source`` and ``source_row``.

    Each load rewrites only the affected snapshots and commits atomically at the end.
    """

    def __init__(self, spark: SparkSession, history_dir: str):
        self.spark, self.history_dir = spark, history_dir
        schema = f"source string, source_row bigint, {INVENTORY_SCHEMA}"
        self._rows = KeyedTable(
            spark, f"{history_dir}/inventory_history", schema, ["snapshot_date"]
        )

    def exists(self) -> bool:
        return self._rows.next_batch() > 0

    def read(self) -> DataFrame:
        return self._rows.read()

    def start_from(self, inventory: DataFrame) -> None:
        """Seed the history with the unmodified rows of ``inventory``. Do nothing if the history already exists."""
        if not self.exists():
            lineage_cols = {
                "source": F.lit(INVENTORY_SOURCE),
                "source_row": F.col("row_id"),
            }
            self._rows.replace(
                inventory.withColumns(lineage_cols).select(self.read().columns)
            )

    def load(self, files: DataFrame) -> DataFrame:
        """Replace each folder's previously loaded rows with those of its valid workbook, and return the drop report.

        The snapshot date is the latest Sunday on or before the upload date. Reloaded rows keep their ``row_id``.
        """
        with scratch_scope(self.spark):
            drops = materialize(select_workbooks(files))
            decoded = materialize(decode_selected_workbooks(files, drops))
            report = publish_report(drop_report(drops, decoded), self.history_dir)
            history = self.read()
            previous_rows = semi_join_keys(
                _with_folder(history), drops, ["folder"]
            ).select(*LINEAGE_COLUMNS, "row_id", "snapshot_date")
            previous_rows = materialize(previous_rows)

            upload_date = utc_date(F.col("modified_at"))
            workbooks = report.filter("row_count > 0").select(
                F.col("chosen_uri").alias("source"),
                F.col("modified_at").alias("loaded_at"),
                F.date_sub(upload_date, F.dayofweek(upload_date) - 1).alias(
                    "snapshot_date"
                ),
            )
            source_rows = sheet_rows(decoded).selectExpr(
                "*", "file_uri AS source", "bigint(sheet_row) AS source_row"
            )
            new_rows = _assign_row_ids(
                source_rows, previous_rows.drop("snapshot_date"), history
            ).join(workbooks, "source")

            affected_dates = workbooks.select("snapshot_date").union(
                previous_rows.select("snapshot_date")
            )
            retained_rows = anti_join_keys(
                _with_folder(self._rows.read(near=affected_dates)), drops, ["folder"]
            )
            self._rows.replace(
                retained_rows.select(history.columns).union(
                    new_rows.select(history.columns)
                ),
                near=affected_dates,
            )
        return report


def _with_folder(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "folder",
        F.when(F.col("source") != INVENTORY_SOURCE, parent_folder(F.col("source"))),
    )


def _assign_row_ids(
    source_rows: DataFrame, previous_rows: DataFrame, history: DataFrame
) -> DataFrame:
    """Assign ``row_id``, reusing the ID of a previously loaded row or taking one from an unused range per workbook.

    Ranges are allocated above the maximum stored ID, or below the minimum once the maximum reaches 2**62,
    to avoid overflow.
    """
    min_id, max_id = history.agg(F.min("row_id"), F.max("row_id")).fillna(0).first()
    base_id, direction = (max_id, 1) if max_id < 2**62 else (min_id, -1)
    range_sizes = source_rows.groupBy("source").agg(F.max("source_row").alias("length"))
    bucketed = range_sizes.withColumn("bucket", F.left(F.md5("source"), F.lit(3)))
    id_ranges = with_running_total(
        bucketed, "through", F.col("length"), [], "bucket", ["source"]
    )
    new_row_id = base_id + direction * F.expr("through - length + source_row")
    joined = join_lookup(source_rows, id_ranges, "source").join(
        previous_rows, LINEAGE_COLUMNS, "left"
    )
    return joined.withColumn("row_id", F.coalesce("row_id", new_row_id))
