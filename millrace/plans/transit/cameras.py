"""Decoding and validation of camera messages, sent once per coach whenever a train leaves a station."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from millrace.functions.times import parse_instant
from millrace.operators.validation import ValidationResult
from millrace.session import run_concurrently, ensure_min_partitions
from millrace.sinks.folder_table import publish
from millrace.sources.framed_json import validate_messages, schema_id
from millrace.workspace import Scratch

# Required message fields: column name -> (JSON path, data type).
CAMERA_FIELDS = {
    "event_type": ("event_type", "string"),
    "timestamp": ("timestamp", "string"),
    "metro_line": ("metadata.metro_line", "string"),
    "train_id": ("metadata.train_id", "string"),
    "direction": ("metadata.direction", "string"),
    "coach_number": ("metadata.coach_number", "string"),
    "current_station": ("location.current_station", "string"),
    "next_station": ("location.next_station", "string"),
    "headcount": ("telemetry.headcount", "bigint"),
    "doors_locked": ("telemetry.doors_locked", "boolean"),
    "speed_kmh": ("telemetry.speed_kmh", "double"),
}


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message's fields and add `failed_rules`. Only invalid messages keep their raw `payload`."""
    payload = col("payload")
    validated = validate_messages(ensure_min_partitions(messages), CAMERA_FIELDS)
    return validated.withColumns(
        {
            "schema_id": schema_id(payload),
            "payload": when(col("failed_rules").isNotNull(), payload),
        }
    )


def select_valid_readings(decoded: DataFrame) -> DataFrame:
    """Return valid messages as typed rows. `event_time` is null if the camera timestamp cannot be parsed."""
    event_time = parse_instant(col("timestamp")).alias("event_time")
    fields = (name for name in CAMERA_FIELDS if name != "timestamp")
    valid_messages = decoded.filter(col("failed_rules").isNull())
    return valid_messages.select(
        "msg_offset", "schema_id", "rowtime", event_time, *fields
    )


def rejects(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload and failed validation rules."""
    return decoded.filter(col("failed_rules").isNotNull()).select(
        "msg_offset", "msg_key", "payload", "failed_rules"
    )


def ingest(messages: DataFrame, output_dir: str) -> ValidationResult:
    """Decode the messages once and write the `readings` and `quarantine` tables under `output_dir`."""
    with Scratch(messages.sparkSession) as scratch:
        decoded = scratch.keep(decode(messages))
        tables = run_concurrently(
            messages.sparkSession,
            lambda: publish(select_valid_readings(decoded), f"{output_dir}/readings"),
            lambda: publish(rejects(decoded), f"{output_dir}/quarantine"),
        )
    return ValidationResult(*tables)
