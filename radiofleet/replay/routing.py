"""Resolve each COMMAND's target in at most three passes, regardless of traffic.

A target depends on registry sweeps, a sweep on an empty queue, and a queue on earlier targets. Lower and upper bounds
break this circular dependency:

1. A command is ``plain`` if exactly one device has its address and that device is active, so no sweep can change its
   target. Evaluating every queue with only the plain commands, and with all commands for its address, shows which
   DISCOVERs definitely sweep and which definitely do not. The rest are *ambiguous*.
2. The other commands are looked up twice, with all ambiguous sweeps and with none. Matching results are final.
3. The few remaining commands are resolved sequentially by ``radiofleet.replay.doubts``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.clock import MAX_TIME_US
from radiofleet.functions.frames import device_address
from radiofleet.operators.registry import with_registration
from radiofleet.protocol import COMMAND, DEVICE_KEY, DISCOVER
from radiofleet.replay.doubts import ROUTED_COLUMNS, resolve_ambiguous_targets
from radiofleet.replay.state import queued_commands, registered_devices
from radiofleet.scale.crowding import Crowding
from radiofleet.scale.joins import union_by_name
from radiofleet.scale.queues import ENQUEUE, DEQUEUE_ATTEMPT
from radiofleet.scale.running import (
    NETWORK_SLICE_US,
    as_of_join,
    running_max,
    running_min,
    event_time_order,
    total,
)
from radiofleet.sources.scratch import materialize

# The numeric address comes first because Spark sorts fastest when the leading key has high cardinality.
_ADDRESS_KEY = ("address", "network_id")


@dataclass(frozen=True)
class Routes:
    """Routing result. ``commands`` holds each COMMAND with its ``target_device_id``, or null if it has no target.

    ``chances`` holds the dequeue attempts with their ``type_code``: all DISCOVERs and any other frame that may
    release a command.
    """

    commands: DataFrame
    chances: DataFrame


def build_address_events(
    uplinks: DataFrame, state: DataFrame, unaffected_frames: DataFrame | None = None
) -> DataFrame:
    """Build the events for each address: its devices' frames and saved state items, and the commands ``sent`` to it.

    ``unaffected_frames`` are already resolved, so only each device's last frame and those marked ``swept`` are used.
    """
    sender_address = device_address(F.col("device_id"))
    # A COMMAND produces two events: a frame at its sender's address and a ``sent`` event at its target address.
    sent_flags = F.explode(
        F.expr(f"IF(type_code = {COMMAND}, array(false, true), array(false))")
    )
    frames = (
        uplinks.withColumn("address", sender_address)
        .withColumn("sent", sent_flags)
        .selectExpr(
            *DEVICE_KEY,
            "us",
            "seq",
            "IF(sent, NULL, type_code) AS type_code",
            f"IF(sent, NULL, {DEQUEUE_ATTEMPT}) AS change",
            "IF(sent, target_address, address) AS address",
            "sent",
        )
    )
    state_events = union_by_name(
        registered_devices(state).selectExpr(
            *DEVICE_KEY, "us", "at.seq", "0 AS change"
        ),
        queued_commands(state).selectExpr(
            "network_id", "target_device_id device_id", "us", "seq", f"{ENQUEUE} change"
        ),
    )
    known_sweeps = []
    if unaffected_frames:
        state_events = union_by_name(
            state_events,
            unaffected_frames.groupBy(*DEVICE_KEY).agg(
                F.max("us").alias("us"), F.lit(0).alias("change")
            ),
        )
        # With a null address these rows bypass the queue bounds, so they count as definite sweeps.
        known_sweeps = [
            unaffected_frames.filter("swept").select(
                "network_id", "us", "seq", "type_code"
            )
        ]
    return union_by_name(
        frames,
        state_events.withColumns({"address": sender_address, "sent": F.lit(False)}),
        *known_sweeps,
    )


def _with_queue_bounds(events: DataFrame, crowding: Crowding, ttl_us: int) -> DataFrame:
    """Add the ``plain`` flag to commands, and the ``must_release`` and ``may_release`` flags to frames.

    ``empty_us`` is when a frame's queue was last known to be empty. Commands are counted per address, and a queue needs
    that count only at its own device's frames, which avoids joining each command to every device with its address.
    """
    is_plain = f"sent AND holder = last_holder AND us - heard_us < {ttl_us}"
    with_counts = crowding.running(
        events,
        event_time_order(_ADDRESS_KEY, ["seq", "sent"]),
        {
            "holder": running_min("IF(sent, NULL, device_id)"),
            "last_holder": running_max("IF(sent, NULL, device_id)"),
            "heard_us": running_max(f"IF(change != {ENQUEUE}, us, NULL)"),
            "most": total("sent"),
        },
        {"fewest": total(f"({is_plain}) IS TRUE")},
    )
    # As in ``radiofleet.scale.queues``, a frame dequeues a command unless it takes the balance to a new minimum.
    balance_before_enqueue = "own - greatest(change, 0)"
    with_balance = crowding.running(
        with_counts,
        event_time_order([*_ADDRESS_KEY, "sent", "device_id"], ["seq"]),
        {"own": total("change")},
        {
            "fewest_low": running_min(f"fewest + {balance_before_enqueue}").before(),
            "most_low": running_min(
                f"struct(most + {balance_before_enqueue} AS balance, -us AS negative_us)"
            ).before(),
        },
    )
    return with_balance.selectExpr(
        *events.columns,
        "holder",
        "heard_us",
        "holder != last_holder AS shared",
        f"{is_plain} AS plain",
        f"change = {DEQUEUE_ATTEMPT} AND fewest + own >= fewest_low AS must_release",
        f"change = {DEQUEUE_ATTEMPT} AND most + own >= most_low.balance AS may_release",
        "-most_low.negative_us AS empty_us",
    )


def _classify_events(events: DataFrame, crowding: Crowding, ttl_us: int) -> DataFrame:
    with_bounds = _with_queue_bounds(
        events.filter("address IS NOT NULL"), crowding, ttl_us
    )
    classified = union_by_name(with_bounds, events.filter("address IS NULL")).fillna(
        False
    )
    return materialize(
        classified.filter(
            f"sent OR may_release OR change = {ENQUEUE} OR type_code = {DISCOVER}"
        )
    )


def _build_registry_bounds(periods: DataFrame, discovers: DataFrame) -> DataFrame:
    """Build the ``registered_periods`` of addressable devices twice: with the ambiguous sweeps (``eager``) and without."""
    period_ends = periods.withColumns(
        {"us": F.col("until_us"), "address": device_address(F.col("device_id"))}
    )
    sweep_aggs = {
        "possible": running_min("struct(us, seq)"),
        "certain": running_min("IF(may_release, NULL, struct(us, seq))"),
    }
    reverse_order = event_time_order(["network_id"], [], NETWORK_SLICE_US).backwards()
    with_sweeps = as_of_join(
        period_ends.filter("address IS NOT NULL"),
        discovers.filter("NOT must_release"),
        reverse_order,
        sweep_aggs,
    )
    scenarios = with_sweeps.selectExpr(
        *period_ends.columns,
        "stack(2, true, possible, false, certain) AS (eager, next_sweep)",
    )
    return with_registration(scenarios, [*DEVICE_KEY, "eager"])


def _resolve_targets(
    commands: DataFrame, registries: DataFrame, crowding: Crowding, ttl_us: int
) -> DataFrame:
    """Return the non-eager periods, and each command with its target or the time from which sweeps affect it (``doubt_us``).

    This uses the same lookup as ``lookup_targets``. Additional sweeps can only make a device register later, so a
    registration (``stay``) that is earliest in both registries is also earliest in the actual one.
    """
    registrations = registries.withColumns(
        {
            "us": F.coalesce("evicted.us", F.lit(MAX_TIME_US)),
            "seq": F.col("evicted.seq"),
        }
    )
    registry_filters = {"eager_stay": "eager", "stay": "NOT eager"}
    earliest_aggs = {
        name: running_min(
            f"IF(ends_stay AND {condition}, struct(registered, device_id), NULL)"
        )
        for name, condition in registry_filters.items()
    }
    with_earliest = crowding.running(
        union_by_name(commands, registrations),
        event_time_order(_ADDRESS_KEY, ["seq"]).backwards(),
        earliest_aggs,
    )
    current_registrations = {
        name: F.expr(f"IF({name}.registered <= struct(us, seq), {name}, NULL)")
        for name in registry_filters
    }
    doubt_us_expr = f"""CASE WHEN shared AND NOT stay <=> eager_stay THEN stay.registered.us
                     WHEN NOT stay.device_id <=> eager_stay.device_id THEN heard_us + {ttl_us} END AS doubt_us"""
    commands_and_periods = with_earliest.filter("sent OR NOT eager").withColumns(
        current_registrations
    )
    target_expr = "stay.device_id AS target_device_id"
    return materialize(
        commands_and_periods.selectExpr(
            *commands.columns,
            "since",
            "until_us",
            "evicted",
            target_expr,
            doubt_us_expr,
        )
    )


def route_commands(
    events: DataFrame,
    get_periods: Callable[[], DataFrame],
    crowding: Crowding,
    ttl_us: int,
) -> Routes:
    """Route the commands from ``build_address_events``. ``get_periods`` lazily provides the devices' presence periods."""
    classified = _classify_events(events, crowding, ttl_us)
    sent_commands = classified.filter("sent")
    dequeue_attempts = classified.filter(f"change = {DEQUEUE_ATTEMPT}")
    is_trivial = F.expr("plain OR holder IS NULL")
    trivial = (
        sent_commands.filter(is_trivial)
        .withColumnRenamed("holder", "target_device_id")
        .select(*ROUTED_COLUMNS, "address")
    )
    unresolved = sent_commands.filter(~is_trivial).select(
        *DEVICE_KEY, "us", "seq", "address", "sent", "holder", "heard_us", "shared"
    )

    def build_routes(*commands: DataFrame) -> Routes:
        return Routes(
            union_by_name(*commands).select(*ROUTED_COLUMNS),
            dequeue_attempts.select(*DEVICE_KEY, "us", "seq", "type_code"),
        )

    if unresolved.isEmpty():
        return build_routes(trivial)
    registries = _build_registry_bounds(
        get_periods(), classified.filter(f"type_code = {DISCOVER}")
    )
    lookup_results = _resolve_targets(unresolved, registries, crowding, ttl_us)
    resolved = trivial.union(
        lookup_results.filter("sent AND doubt_us IS NULL").select(*trivial.columns)
    )
    ambiguous = lookup_results.filter("sent AND doubt_us IS NOT NULL")

    if ambiguous.isEmpty():
        return build_routes(resolved)
    saved_commands = classified.filter(f"change = {ENQUEUE}").withColumn(
        "target_device_id", F.col("device_id")
    )
    enqueues = resolved.filter("target_device_id IS NOT NULL").union(
        saved_commands.select(*resolved.columns)
    )
    disambiguated = resolve_ambiguous_targets(
        ambiguous,
        enqueues,
        dequeue_attempts.filter("may_release"),
        lookup_results.filter("sent IS NULL"),
    )
    return build_routes(resolved, materialize(disambiguated))
