"""Decoding and validation of archived frames: the first step of every job on the uplink archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions import frames as frame
from radiofleet.functions.clock import frame_order_key
from radiofleet.functions.numeric import null_if_empty
from radiofleet.protocol import DEVICE_KEY, DISCOVER


def with_frame_fields(frames: DataFrame) -> DataFrame:
    """Add ``type_code``, ``message_type``, ``payload_size_bytes``, ``target_address`` and ``body``."""
    payload = F.col("payload")
    return frames.withColumn("type_code", frame.type_code(payload)).withColumns(
        {
            "message_type": frame.type_name(F.col("type_code")),
            "payload_size_bytes": F.octet_length(payload),
            "target_address": frame.target_address(payload),
            "body": frame.command_body(payload),
        }
    )


def valid_frames(frames: DataFrame, type_code: int | None = None) -> DataFrame:
    """Filter to frames the server accepts, optionally of one type. Keeps duplicates and supports streaming."""
    payload = F.col("payload")
    matches_type = (
        frame.has_type(payload, type_code) if type_code else frame.is_uplink(payload)
    )
    return frames.filter((F.col("device_id") != "") & matches_type)


def as_events(frames: DataFrame) -> DataFrame:
    """Add each frame's event time in epoch microseconds (``us``) and its order key (``at``)."""
    return frames.withColumns({"us": F.unix_micros("ts"), "at": frame_order_key()})


def valid_uplinks(
    frames: DataFrame, *columns: str, type_code: int | None = None
) -> DataFrame:
    """Return deduplicated valid frames as events with the device key, ``seq``, ``ts`` and the requested columns.

    Duplicates are exact copies, so ``distinct`` over just these columns removes them and keeps the shuffle small.
    """
    decoded = with_frame_fields(valid_frames(frames, type_code))
    return as_events(decoded.select("seq", *DEVICE_KEY, "ts", *columns).distinct())


def invalid_frames(frames: DataFrame) -> DataFrame:
    """Return the frames that the server ignores, deduplicated and labeled with a rejection ``reason``."""
    reason = (
        F.when(null_if_empty(F.col("device_id")).isNull(), "no_device")
        .when(null_if_empty(F.col("payload")).isNull(), "no_payload")
        .when(~frame.is_uplink(F.col("payload")), "unknown_type")
    )
    return frames.withColumn("reason", reason).filter("reason IS NOT NULL").distinct()


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode the type and size of each non-empty frame, valid or not, plus the target address and body of commands."""
    return (
        with_frame_fields(frames.filter(F.octet_length("payload") > 0))
        .withColumn("body_hex", F.hex("body"))
        .select(
            "seq",
            *DEVICE_KEY,
            "type_code",
            "message_type",
            "payload_size_bytes",
            "target_address",
            "body_hex",
        )
        .distinct()
    )


def open_sessions(frames: DataFrame) -> DataFrame:
    """Return each DISCOVER's session. A device's DISCOVERs in one millisecond share an ID. Supports streaming."""
    return valid_uplinks(frames, type_code=DISCOVER).select(
        F.col("seq").alias("discover_seq"),
        *DEVICE_KEY,
        frame.session_id(F.col("device_id"), F.col("us")).alias("session_id"),
        F.col("ts").alias("opened_at"),
    )
