"""Batch job that routes stored storage event notifications to run requests."""

from functools import partial

from pyspark.sql import DataFrame

from patchgauge.session import run_together
from patchgauge.sources.notifications import route_events, get_invalid_records
from patchgauge.storage.partitioned import publish


def route_notifications(events: DataFrame, output_dir: str) -> DataFrame:
    """Store and return the ``run_requests``. What cannot be routed goes to ``unusable_notifications``."""
    tables = {
        "run_requests": route_events(events),
        "unusable_notifications": get_invalid_records(events),
    }
    run_requests, _ = run_together(
        events.sparkSession,
        (partial(publish, df, output_dir, name) for name, df in tables.items()),
    )
    return run_requests
