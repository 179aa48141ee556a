"""Parsing and field extraction for the broker's JSON envelopes.

Envelopes are parsed to VARIANT rather than to a struct. This preserves each value's JSON type, so the string
``"-80"`` is not treated as a numeric reading, and a field of an unexpected type does not affect other fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MESSAGE_PATH = "$[0].uplink_message"
_RX_METADATA_PATH = f"{_MESSAGE_PATH}.rx_metadata"
_LORA_PATH = f"{_MESSAGE_PATH}.settings.data_rate.lora"


def parse(envelope: Column) -> Column:
    """Parse an envelope into the VARIANT array ``[envelope, hash]`` that the other functions in this module expect.

    Spark's JSON parsers stop after the first value and ignore trailing content. The hash acts as a
    sentinel: it is the second element only if the input was exactly one JSON value.
    """
    sentinel = F.xxhash64(envelope).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), envelope, F.lit(","), sentinel, F.lit("]"))
    )


def is_json_object(envelope: Column, parsed: Column) -> Column:
    """Return whether the envelope is exactly one well-formed JSON object."""
    sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(
        F.xxhash64(envelope)
    )
    return sentinel_matches & envelope.rlike(r"\A\s*\{")


def _extract_number(variant: Column, path: str) -> Column:
    # Serializing back to JSON keeps the quotes on strings, so only JSON numbers cast successfully.
    return F.to_json(F.try_variant_get(variant, path, "variant")).try_cast("double")


def device_id(parsed: Column) -> Column:
    """Extract the sending device's id."""
    return F.try_variant_get(parsed, "$[0].end_device_ids.device_id", "string")


def payload_text(parsed: Column) -> Column:
    """Extract the frame payload as encoded by the broker."""
    return F.try_variant_get(parsed, f"{_MESSAGE_PATH}.frm_payload", "string")


def frame_counter(parsed: Column) -> Column:
    """Extract the device's frame counter."""
    return F.try_variant_get(parsed, f"{_MESSAGE_PATH}.f_cnt", "bigint")


def first_reading(parsed: Column, measure: str) -> Column:
    """Extract the ``rssi`` or ``snr`` of the first listed gateway, which is not necessarily the strongest."""
    return _extract_number(parsed, f"{_RX_METADATA_PATH}[0].{measure}")


def receptions(parsed: Column) -> Column:
    """Extract all gateway receptions as an array of ``(gateway_id, rssi)`` structs."""
    return F.transform(
        F.try_variant_get(parsed, _RX_METADATA_PATH, "array<variant>"),
        lambda entry: F.struct(
            F.try_variant_get(entry, "$.gateway_ids.gateway_id", "string").alias(
                "gateway_id"
            ),
            _extract_number(entry, "$.rssi").alias("rssi"),
        ),
    )


def spreading_factor(parsed: Column) -> Column:
    """Return a label such as ``SF7``, just ``SF`` if the LoRa settings omit the factor, or null if they are missing."""
    lora = F.try_variant_get(parsed, _LORA_PATH, "variant")
    factor = F.try_variant_get(parsed, f"{_LORA_PATH}.spreading_factor", "string")
    return F.when(
        lora.isNotNull() & ~F.is_variant_null(lora),
        F.concat_ws("", F.lit("SF"), factor),
    )
