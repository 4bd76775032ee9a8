"""Upload tracking from storage notifications. Inputs are rows of ``sources.notifications.get_valid_records``."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchgauge.functions.uris import processed_folder
from patchgauge.operators.drops import select_workbooks

BURST_GAP = timedelta(minutes=15)
BURSTS_SCHEMA = "input_path string, first_sent_at timestamp, last_sent_at timestamp, record_count bigint, file_count bigint"


def get_announced_drops(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return each announced folder with its selected workbook, and ``skipped_as`` if the feature job must skip it."""
    folders = records.select(F.col("input_path").alias("folder")).distinct()
    has_no_output_path = processed_folder(F.col("folder")).isNull()
    skip_reason = F.when(has_no_output_path, "no_processed_path").when(
        F.col("file_count").isNull(), "not_stored"
    )
    return folders.join(select_workbooks(files), "folder", "left").withColumn(
        "skipped_as", skip_reason
    )


def reconcile_notifications(records: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each file as ``announced`` (stored and notified), ``unannounced`` (stored only) or ``gone`` (notified only)."""
    notifications = records.groupBy("file_uri").agg(
        F.count_distinct("message_id").alias("messages"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    stored_files = files.select(
        "file_uri", "modified_at", F.lit(True).alias("is_stored")
    )
    return notifications.join(stored_files, "file_uri", "full").selectExpr(
        "file_uri",
        "CASE WHEN messages IS NULL THEN 'unannounced' WHEN is_stored THEN 'announced' ELSE 'gone' END AS status",
        "coalesce(messages, 0) AS messages",
        "first_sent_at",
        "last_sent_at",
        "modified_at",
    )


def upload_bursts(records: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize each folder's records into bursts, starting a new one after more than ``gap`` of inactivity.

    Records are bucketed into time slots of length ``gap``. A burst boundary cannot fall inside a slot, so the window
    sorts only the slots, and a folder with a very large number of records does not skew it.
    """
    gap_micros = gap // timedelta(microseconds=1)
    sent_at_micros = F.unix_micros("sent_at")
    time_range_aggs = (
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    )
    slot_files = (
        records.select("input_path", "message_id", "record_no", "file_uri", "sent_at")
        .distinct()
        .groupBy(
            "input_path",
            (sent_at_micros - F.pmod(sent_at_micros, gap_micros)).alias("slot"),
            "file_uri",
        )
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("records"),
        )
    )

    slot_window = Window.partitionBy("input_path").orderBy("slot")
    idle_micros = F.unix_micros("first_sent_at") - F.unix_micros(
        F.lag("last_sent_at").over(slot_window)
    )
    slot_bursts = (
        slot_files.groupBy("input_path", "slot")
        .agg(*time_range_aggs)
        .withColumn("follows_gap", idle_micros > gap_micros)
        .select(
            "input_path",
            "slot",
            F.count_if("follows_gap").over(slot_window).alias("burst"),
        )
    )
    return (
        slot_files.join(slot_bursts, ["input_path", "slot"])
        .groupBy("input_path", "burst")
        .agg(
            *time_range_aggs,
            F.sum("records").alias("record_count"),
            F.count_distinct("file_uri").alias("file_count")
        )
        .drop("burst")
    )
