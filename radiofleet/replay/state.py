"""Point-in-time server state, represented as a single table with one row per item.

=========== ============= ========== =========================== ==================== =========
kind        device_id     us         at                          target_device_id     body
=========== ============= ========== =========================== ==================== =========
``device``  the device    last seen  registered; null if evicted
``command``               queued     queued                      the queue's owner    its body
``session`` the opener    opened     opened
``aim``     the sender    sent       sent                        the session's target
=========== ============= ========== =========================== ==================== =========

An ``aim`` is the command that set the current target of a sender's oldest session. Each item is valid from ``from_us``.
A *history* contains all past and current items, each with its end time ``until_us``, which is null while it is active.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiofleet.protocol import DEVICE_KEY
from radiofleet.scale.running import NETWORK_SLICE_US, running, event_time_order, total
from radiofleet.sources.tables import empty_dataframe

STATE_FIELDS = {
    "network_id": "STRING",
    "kind": "STRING",
    "device_id": "STRING",
    "us": "BIGINT",
    "at": "STRUCT<us: BIGINT, seq: BIGINT>",
    "target_device_id": "STRING",
    "body": "BINARY",
    "from_us": "BIGINT",
}
STATE_SCHEMA = ", ".join(map(" ".join, STATE_FIELDS.items()))


def empty_state(spark: SparkSession) -> DataFrame:
    """Return the initial state of a server that has received no frames."""
    return empty_dataframe(spark, STATE_SCHEMA)


def as_history(kind: str, items: DataFrame) -> DataFrame:
    """Project items of one kind onto the history schema, filling missing columns with nulls."""
    with_kind = items.withColumn("kind", F.lit(kind))
    fields = (
        name if name in with_kind.columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in STATE_FIELDS.items()
    )
    return with_kind.selectExpr(*fields, "until_us")


def final_state(history: DataFrame) -> DataFrame:
    """Return the state at the end of a history."""
    return history.filter("until_us IS NULL").drop("until_us")


def registered_devices(state: DataFrame) -> DataFrame:
    """Return one event per registered device, summarising all of its frames since registration."""
    return state.filter("kind = 'device' AND at IS NOT NULL").select(
        *DEVICE_KEY, "us", "at", "from_us"
    )


def evicted_devices(state: DataFrame) -> DataFrame:
    """Return the devices that were seen before but are no longer registered."""
    return state.filter("kind = 'device' AND at IS NULL").select(
        *DEVICE_KEY, "us", "from_us"
    )


def without_evicted_devices(items: DataFrame) -> DataFrame:
    """Drop evicted devices from a state or history. Replay decisions treat them the same as devices never seen."""
    return items.filter("kind != 'device' OR at IS NOT NULL")


def queued_commands(state: DataFrame) -> DataFrame:
    """Return the commands that are still queued."""
    return state.filter("kind = 'command'").select(
        "network_id", "target_device_id", "us", "at.seq", "body"
    )


def unclosed_sessions(state: DataFrame) -> DataFrame:
    """Return the open sessions, represented by the DISCOVERs that opened them."""
    return state.filter("kind = 'session'").select(*DEVICE_KEY, "us", "at.seq")


def session_items(discovers: DataFrame) -> DataFrame:
    """Convert DISCOVERs, each identified by its sender and ``at``, into history items for open sessions."""
    time_exprs = "at.us AS us", "at.us AS from_us", "bigint(NULL) AS until_us"
    return as_history("session", discovers.selectExpr(*DEVICE_KEY, "at", *time_exprs))


def active_session_targets(state: DataFrame) -> DataFrame:
    """Return the COMMANDs that set the current target of an open session."""
    return state.filter("kind = 'aim'").select(
        *DEVICE_KEY, "us", "at.seq", "target_device_id"
    )


def device_states(state: DataFrame) -> DataFrame:
    """Return each known device's last-seen time, registry position, pending command count and open session count."""
    kind = F.col("kind")
    devices = state.groupBy(
        "network_id", F.coalesce("device_id", "target_device_id").alias("device_id")
    ).agg(
        F.timestamp_micros(F.max(F.when(kind == "device", F.col("us")))).alias(
            "last_seen"
        ),
        # Evicted devices are not ranked; using their last-seen time only distributes them across the time slices.
        F.max(F.when(kind == "device", F.coalesce("at.us", "us"))).alias("us"),
        F.max(F.when(kind == "device", F.col("at.seq"))).alias("seq"),
        F.count_if(kind == "command").alias("pending_commands"),
        F.count_if(kind == "session").alias("open_sessions"),
    )
    is_registered = F.col("seq").isNotNull()
    ranked = running(
        devices,
        event_time_order(["network_id"], ["seq"], NETWORK_SLICE_US),
        {"rank": total(is_registered)},
    )
    position = (
        F.when(is_registered, F.col("rank") - 1).cast("int").alias("registry_position")
    )
    return ranked.select(
        *DEVICE_KEY, "last_seen", position, "pending_commands", "open_sessions"
    )
