"""Queries that run a streaming job until all available input is processed, then return its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patchgauge.operators.drops import summarize_workbooks
from patchgauge.queries.models import train_and_save_model
from patchgauge.sources.stores import create_table_store
from patchgauge.sources.tables import read_table, replay_table, stream_table
from patchgauge.storage.scratch import new_scratch_path
from patchgauge.streaming.arrivals import (
    FeaturesOnArrival,
    FleetModelOnArrival,
    RunRequests,
    UploadBursts,
    WorkflowOnArrival,
)
from patchgauge.streaming.inventory import (
    LiveFeatures,
    LiveTrainingTable,
    OfflineAlerts,
    SnapshotRetraining,
)
from patchgauge.streaming.workbooks import DropScoring, WorkbookIngest


def features_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for every drop with an upload notification, and return them with the drop's processed path."""
    job = FeaturesOnArrival(spark, new_scratch_path(spark, "on-arrival"))
    events_stream = stream_table(spark, data_dir, "arrival_events")
    job.start(events_stream, create_table_store(spark, data_dir)).awaitTermination()
    return job.read()


def workflow_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features and save a model for each drop with an upload notification, and return the hold-out metrics."""
    read_reports = partial(read_table, spark, data_dir, "compliance_labels")
    job = WorkflowOnArrival(
        spark,
        new_scratch_path(spark, "on-arrival"),
        new_scratch_path(spark, "models"),
        read_reports,
    )
    job.start(
        stream_table(spark, data_dir, "arrival_events"),
        create_table_store(spark, data_dir),
    ).awaitTermination()
    return job.read_models().drop("model_dir")


def fleet_model_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model across the drops with upload notifications, and return hold-out metrics per batch."""
    read_reports = partial(read_table, spark, data_dir, "compliance_labels")
    job = FleetModelOnArrival(
        spark,
        new_scratch_path(spark, "on-arrival"),
        new_scratch_path(spark, "model"),
        read_reports,
    )
    events_stream = stream_table(spark, data_dir, "arrival_events")
    job.start(events_stream, create_table_store(spark, data_dir)).awaitTermination()
    return job.metrics.read()


def stream_arrival_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered notifications into one run request per storage event."""
    job = RunRequests(spark, new_scratch_path(spark, "run-requests"))
    job.start(stream_table(spark, data_dir, "arrival_events")).awaitTermination()
    return job.read()


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each folder's notifications into upload bursts, each of which needs only one run."""
    job = UploadBursts(spark, new_scratch_path(spark, "bursts"))
    job.start(stream_table(spark, data_dir, "arrival_events")).awaitTermination()
    return job.read()


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming workbook to an inventory table, and summarise that table by file."""
    job = WorkbookIngest(spark, new_scratch_path(spark, "ingest"))
    job.start(stream_table(spark, data_dir, "drop_files")).awaitTermination()
    return summarize_workbooks(job.read())


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account in each incoming drop with the saved model."""
    job = DropScoring(
        spark, train_and_save_model(spark, data_dir), new_scratch_path(spark, "scoring")
    )
    job.start(stream_table(spark, data_dir, "drop_files")).awaitTermination()
    return job.read()


def stream_account_features(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Update the account feature table incrementally while replaying the inventory in micro-batches."""
    job = LiveFeatures(spark, new_scratch_path(spark, "live-features"))
    job.start(
        replay_table(spark, data_dir, "server_inventory", num_batches)
    ).awaitTermination()
    return job.read()


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of labelled account features from the inventory and label streams."""
    job = LiveTrainingTable(spark, new_scratch_path(spark, "training-table"))
    inventory_stream, reports_stream = (
        stream_table(spark, data_dir, name)
        for name in ("server_inventory", "compliance_labels")
    )
    job.start(inventory_stream, reports_stream).awaitTermination()
    return job.read()


def stream_offline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each snapshot in which a running server is offline for the third consecutive week."""
    job = OfflineAlerts(spark, new_scratch_path(spark, "alerts"))
    job.start(stream_table(spark, data_dir, "server_inventory")).awaitTermination()
    return job.read()


def retrain_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model for each snapshot once all its rows have arrived, and return the hold-out metrics."""
    job = SnapshotRetraining(spark, new_scratch_path(spark, "retraining"))
    inventory_stream = stream_table(spark, data_dir, "server_inventory")
    job.start(
        inventory_stream, partial(read_table, spark, data_dir, "compliance_labels")
    ).awaitTermination()
    return job.read()
