"""Encoding and decoding of binary frames, and the identifiers derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiofleet import protocol
from radiofleet.functions.clock import whole_ms
from radiofleet.functions.numeric import null_if_empty


def _byte_literal(value: int) -> Column:
    return F.lit(bytes([value]))


def _hex_to_int(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("int")


def has_type(payload: Column, min_type: int, max_type: int | None = None) -> Column:
    """Match frames of type ``min_type``, or through ``max_type``. Uses a range predicate to allow Parquet pushdown."""
    return (payload >= _byte_literal(min_type)) & (
        payload < _byte_literal((max_type or min_type) + 1)
    )


def is_uplink(payload: Column) -> Column:
    """Return whether the frame has one of the four types that a device may send."""
    return has_type(payload, protocol.KEEPALIVE, protocol.ACK)


def type_code(payload: Column) -> Column:
    """Return the frame's type code (its first byte, 0-255), or null for an empty frame."""
    return _hex_to_int(F.hex(F.substring(payload, 1, 1)))


def type_name(code: Column) -> Column:
    """Map a type code to its name in the message log, or to ``UNKNOWN_<decimal>`` if it is unrecognized."""
    name_cases = [
        F.when(code == value, name) for value, name in protocol.TYPE_NAMES.items()
    ]
    return F.coalesce(*name_cases, F.concat(F.lit("UNKNOWN_"), code.cast("string")))


def _is_addressed_command(payload: Column) -> Column:
    return has_type(payload, protocol.COMMAND) & (F.octet_length(payload) >= 3)


def target_address(payload: Column) -> Column:
    """Extract the target address of a device's COMMAND frame, or null for truncated frames and other types."""
    return F.when(
        _is_addressed_command(payload), _hex_to_int(F.hex(F.substring(payload, 2, 2)))
    )


def command_body(payload: Column) -> Column:
    """Extract the possibly empty body that follows a COMMAND frame's address, or null if there is no address."""
    return F.when(_is_addressed_command(payload), F.substr(payload, F.lit(4)))


def build_command_frame(body: Column) -> Column:
    """Build the downlink COMMAND frame for a body, using the default body if it is null or empty."""
    return F.concat(
        _byte_literal(protocol.COMMAND),
        F.coalesce(null_if_empty(body), F.lit(protocol.DEFAULT_COMMAND_BODY)),
    )


def address_to_hex(address: Column) -> Column:
    """Format an address as four hex digits."""
    return F.lpad(F.hex(address), 4, "0")


def build_roster_frame(digits: Column) -> Column:
    """Build a ROSTER frame from an array of ``address_to_hex`` values. A null array produces an empty roster."""
    return F.concat(_byte_literal(protocol.ROSTER), F.unhex(F.concat_ws("", digits)))


def roster_size_bytes(peer_count: Column) -> Column:
    """Return the size in bytes of a ROSTER frame with ``peer_count`` peers."""
    return (1 + 2 * peer_count).cast("int")


def roster_peer_count(payload: Column) -> Column:
    """Return the number of peers in a ROSTER frame, ignoring any unpaired trailing byte."""
    return F.floor((F.octet_length(payload) - 1) / 2)


def roster_addresses(payload: Column) -> Column:
    """Extract the array of addresses in a ROSTER frame, ignoring any unpaired trailing byte."""
    hex_addresses = F.regexp_extract_all(
        F.hex(F.substr(payload, F.lit(2))), F.lit("(.{4})")
    )
    return F.transform(hex_addresses, _hex_to_int)


def device_address(device_id: Column) -> Column:
    """Parse the last four hex digits of a device id as its address, or return null if the id is not addressable."""
    hex_suffix = F.substring(device_id, -4, 4)
    is_addressable = device_id.startswith(
        protocol.ADDRESSABLE_PREFIX
    ) & hex_suffix.rlike("[0-9A-Fa-f]{4}")
    return F.when(is_addressable, _hex_to_int(hex_suffix))


def session_id(device_id: Column, start_us: Column) -> Column:
    """Format a session id as ``<device id>_<epoch milliseconds>``."""
    return F.concat(device_id, F.lit("_"), whole_ms(start_us).cast("string"))


def from_base64(text: Column) -> Column:
    """Decode standard padded base64, returning null for anything else. Stricter than Spark's built-in decoder."""
    is_valid = (F.length(text) % 4 == 0) & text.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z")
    return F.when(is_valid, F.try_to_binary(text, F.lit("base64")))


def to_base64(payload: Column) -> Column:
    """Encode as single-line padded base64. Spark's built-in encoder wraps lines at 76 characters."""
    return F.replace(F.base64(payload), F.lit("\r\n"))
