"""Tests for routing storage notifications. The malformed messages are synthetic."""

from patchgauge.plans.routing import route_notifications
from patchgauge.sources.notifications import route_events
from patchgauge.sources.tables import read_table, stream_table
from tests.support import (
    assert_same_rows,
    make_message_row,
    record,
    rows,
    make_table_df,
)

# Object key -> (input folder, processed folder), relative to s3://raw.
EXPECTED_ROUTES = {
    "t/raw/d1/a.xlsx": ("/t/raw/d1/", "/t/processed/d1/"),
    "t/raw/a.xlsx": ("/t/raw/", "/t/processed/"),
    "raw/raw/d1/a.xlsx": ("/raw/raw/d1/", "/processed/processed/d1/"),
    "t/raw/d+2%2B%C3%A9%FF/a.xlsx": (
        "/t/raw/d 2+é\ufffd/",
        "/t/processed/d 2+é\ufffd/",
    ),
    "t%2Fraw%2Fa%0Ab": ("/t/raw/", "/t/processed/"),
    "RAW/draw/raw": ("/RAW/draw/", None),
    "a.xlsx": ("/", None),
}


def test_derives_folder_paths_for_each_record(spark):
    message = make_message_row(*(record(key, bucket="raw") for key in EXPECTED_ROUTES))
    routed_df = route_events(make_table_df(spark, "arrival_events", [message, message]))
    assert rows(
        routed_df, "record_no", "input_path", "processed_path", "model_path"
    ) == [
        (
            record_no,
            f"s3://raw{input_folder}",
            processed_folder and f"s3://raw{processed_folder}",
            f"s3://raw{input_folder}model/",
        )
        for record_no, (input_folder, processed_folder) in enumerate(
            EXPECTED_ROUTES.values(), 1
        )
    ]


def test_invalid_messages_and_records_are_quarantined(spark, out):
    mixed_message = make_message_row(
        None, record(""), record("100%"), record("a%+1"), record("fine")
    )
    events_df = make_table_df(
        spark,
        "arrival_events",
        [
            mixed_message,
            mixed_message,
            make_message_row(),
            make_message_row(payload=None),
            make_message_row(payload='{"Rec'),
        ],
    )
    assert rows(route_notifications(events_df, out), "record_no") == [(5,)]
    assert rows(
        spark.read.parquet(f"{out}/unusable_notifications"), "record_no", "reason"
    ) == [
        (1, "no_bucket"),
        (2, "no_key"),
        (3, "bad_key_encoding"),
        (4, "bad_key_encoding"),
        (None, "broken_payload"),
        (None, "broken_payload"),
        (None, "no_records"),
    ]


def test_streaming_routing_matches_batch(spark, messy_dir, out):
    writer = route_events(
        stream_table(spark, messy_dir, "arrival_events")
    ).writeStream.trigger(availableNow=True)
    writer.start(
        f"{out}/routes", checkpointLocation=f"{out}/checkpoint"
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{out}/routes"),
        route_events(read_table(spark, messy_dir, "arrival_events")),
    )
