"""Parse storage notifications into requests to run the job on a folder. Supports batch and streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.functions.uris import (
    parent_folder,
    url_decode_key,
    model_folder,
    processed_folder,
)

NOTIFICATION_URI_SCHEME = "s3://"

# Parse records as variants so that one malformed element does not invalidate the rest of the array.
PAYLOAD_SCHEMA = "struct<Records: array<variant>>"
_RECORD_JSON_PATHS = {
    "bucket": "$.s3.bucket.name",
    "key": "$.s3.object.key",
    "sequencer": "$.s3.object.sequencer",
}


def get_valid_records(events_df: DataFrame) -> DataFrame:
    """Return the valid records of each delivery: message_id, sent_at, record_no, file_uri, sequencer, input_path."""
    valid_df = (
        _parse_and_validate_records(events_df).filter("reason IS NULL").drop("reason")
    )
    return valid_df.withColumn("input_path", parent_folder(F.col("file_uri")))


def get_invalid_records(events_df: DataFrame) -> DataFrame:
    """Return unroutable records with their rejection reason. ``record_no`` is null if the whole message is invalid."""
    return (
        _parse_and_validate_records(events_df)
        .filter("reason IS NOT NULL")
        .select("message_id", "record_no", "reason")
        .distinct()
    )


def route_events(events_df: DataFrame) -> DataFrame:
    """Return the input, processed and model folders for each valid record, deduplicating redelivered messages."""
    requests_df = (
        get_valid_records(events_df)
        .select("message_id", "record_no", "file_uri", "input_path")
        .distinct()
    )
    return requests_df.withColumns(
        {
            "processed_path": processed_folder(F.col("input_path")),
            "model_path": model_folder(F.col("input_path")),
        }
    )


def _parse_and_validate_records(events_df: DataFrame) -> DataFrame:
    # Wrap the payload in an array so that trailing text after the JSON object fails parsing instead of being ignored.
    wrapped_payload = F.concat(F.lit("["), "payload", F.lit("]"))
    parsed_df = events_df.withColumn(
        "json",
        F.from_json(
            wrapped_payload, f"array<{PAYLOAD_SCHEMA}>", {"allowSingleQuotes": "false"}
        ),
    )
    exploded_df = parsed_df.selectExpr(
        "message_id",
        "sent_at",
        "array_size(json) <=> 1 AS is_json",
        "posexplode_outer(if(array_size(json) = 1, json[0].Records, NULL)) AS (place, record)",
    )
    field_exprs = {
        name: F.try_variant_get("record", path, "string")
        for name, path in _RECORD_JSON_PATHS.items()
    }
    fields_df = exploded_df.withColumns(field_exprs).fillna("", list(field_exprs))
    return fields_df.withColumn("decoded_key", url_decode_key(F.col("key"))).selectExpr(
        "message_id",
        "sent_at",
        "place + 1 AS record_no",
        f"concat('{NOTIFICATION_URI_SCHEME}', bucket, '/', decoded_key) AS file_uri",
        "sequencer",
        """CASE WHEN NOT is_json THEN 'broken_payload'
                WHEN place IS NULL THEN 'no_records'
                WHEN bucket = '' THEN 'no_bucket'
                WHEN key = '' THEN 'no_key'
                WHEN decoded_key IS NULL THEN 'bad_key_encoding' END AS reason""",
    )
