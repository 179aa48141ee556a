"""Parsing and validation of raw broker messages. Invalid records get a rejection reason and never fail a job."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.functions import envelope
from radiofleet.functions.clock import utc_day
from radiofleet.functions.frames import from_base64, is_uplink
from radiofleet.functions.numeric import null_if_empty
from radiofleet.operators.uplinks import with_frame_fields

RECORD_KEY = ("seq", "network_id", "ts")
RADIO_COLUMNS = ("rssi", "snr", "spreading_factor")

_FRAME_FIELDS = {
    "device_id": envelope.device_id,
    "frm_payload": envelope.payload_text,
    "rssi": partial(envelope.first_reading, measure="rssi"),
    "snr": partial(envelope.first_reading, measure="snr"),
    "spreading_factor": envelope.spreading_factor,
}


def parse_envelopes(
    records: DataFrame, extractors: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Add ``well_formed`` and one column per extractor, which is null unless the envelope is a single JSON object.

    Callers deduplicate afterwards, so that only a few fields are shuffled instead of whole envelopes.
    """
    raw_json = F.col("envelope")
    parsed = F.col("_parsed")
    # The explode acts as an optimizer barrier: it stops predicate pushdown from parsing the JSON again.
    parsed_records = records.select(
        "*", F.explode_outer(F.array(envelope.parse(raw_json))).alias("_parsed")
    )
    return (
        parsed_records.withColumn(
            "well_formed", envelope.is_json_object(raw_json, parsed)
        )
        .withColumns(
            {
                name: F.when(F.col("well_formed"), extract(parsed))
                for name, extract in extractors.items()
            }
        )
        .drop("_parsed")
    )


def parse_uplinks(records: DataFrame) -> DataFrame:
    """Flatten each record, valid or not, to its sender, payload text and the first gateway's signal metrics."""
    return (
        parse_envelopes(records, _FRAME_FIELDS)
        .select(*RECORD_KEY, *_FRAME_FIELDS)
        .distinct()
    )


def _with_rejection_reason(
    records: DataFrame, extractors: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    reason = (
        F.when(
            F.col("seq").isNull() | F.col("network_id").isNull() | F.col("ts").isNull(),
            "bad_record",
        )
        .when(~F.col("well_formed"), "bad_json")
        .when(F.col("device_id").isNull(), "no_device")
        .when(null_if_empty(F.col("frm_payload")).isNull(), "no_payload")
        .when(F.col("payload").isNull(), "bad_base64")
        .when(~is_uplink(F.col("payload")), "unknown_type")
    )
    return (
        parse_envelopes(records, extractors)
        .withColumns(
            {
                "device_id": null_if_empty(F.col("device_id")),
                "payload": from_base64(F.col("frm_payload")),
            }
        )
        .withColumn("reason", reason)
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse records into deduplicated frames, with a rejection ``reason`` for those the server would ignore.

    Only rejected records keep their envelope.
    """
    return (
        _with_rejection_reason(records, _FRAME_FIELDS)
        .withColumn("envelope", F.when(F.col("reason").isNotNull(), F.col("envelope")))
        .select(
            *RECORD_KEY, "device_id", "payload", *RADIO_COLUMNS, "reason", "envelope"
        )
        .distinct()
    )


def validate_records_with_envelopes(records: DataFrame) -> DataFrame:
    """Validate and deduplicate records for forwarding, each with its envelope, ``message_type`` and ``f_cnt``."""
    validated = with_frame_fields(
        _with_rejection_reason(
            records, _FRAME_FIELDS | {"f_cnt": envelope.frame_counter}
        )
    )
    return validated.select(
        *RECORD_KEY,
        "device_id",
        "message_type",
        "payload",
        "f_cnt",
        "reason",
        "envelope"
    ).distinct()


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``validate_records``, as decoded frames."""
    return with_frame_fields(validated.filter("reason IS NULL")).select(
        *RECORD_KEY,
        "device_id",
        "message_type",
        "payload",
        "payload_size_bytes",
        "target_address",
        *RADIO_COLUMNS
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid records, each with its rejection reason and original envelope."""
    return validated.filter("reason IS NOT NULL").select(
        *RECORD_KEY, "reason", "device_id", "envelope"
    )


def count_ingest_outcomes(
    accepted_records: DataFrame, rejected_records: DataFrame
) -> DataFrame:
    """Count records per network, UTC day and outcome, which is ``accepted`` or the rejection reason."""
    outcomes = accepted_records.select(
        "network_id", "ts", F.lit("accepted").alias("outcome")
    ).unionByName(
        rejected_records.select("network_id", "ts", F.col("reason").alias("outcome"))
    )
    day = utc_day(F.unix_micros("ts")).alias("day")
    return outcomes.groupBy("network_id", day, "outcome").agg(
        F.count("*").alias("records")
    )
