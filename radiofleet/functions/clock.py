"""Time helpers based on epoch microseconds, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiofleet.functions.numeric import floor_div

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MAX_TIME_US = 2**63 - 1


def log_time_us() -> Column:
    """Return a log row's ``server_timestamp`` rounded to epoch microseconds."""
    return F.floor(F.col("server_timestamp") * SECOND + 0.5)


def frame_order_key() -> Column:
    """Return the sort key for frames within a network: event time, then ingestion sequence number."""
    return F.struct(F.unix_micros("ts").alias("us"), F.col("seq"))


def log_order_key() -> Column:
    """Return the sort key for log rows within a run, which orders by ``(server_timestamp, log_id)``."""
    return F.struct(
        log_time_us().alias("us"),
        F.col("server_timestamp"),
        F.col("log_id").alias("seq"),
    )


def utc_day(us: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(us, DAY).cast("int"))


def whole_ms(us: Column) -> Column:
    """Convert microseconds to milliseconds, rounding down."""
    return floor_div(us, MILLISECOND)


def to_local_time(us: Column, zone: str) -> Column:
    """Convert epoch microseconds to local time in ``zone``, truncated to milliseconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_time = epoch + F.expr("INTERVAL '0.001' SECOND") * whole_ms(us)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)


def wall_clock_us(wall_clock: Column) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds, interpreting it as UTC."""
    days = F.unix_date(wall_clock.cast("date")).cast("long")
    minutes = (F.hour(wall_clock) * 60 + F.minute(wall_clock)).cast("long")
    return (
        days * DAY
        + minutes * MINUTE
        + (F.extract(F.lit("SECOND"), wall_clock) * SECOND).cast("long")
    )
