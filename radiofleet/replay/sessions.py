"""Link each COMMAND to its session and to the ACK that closes it, once targets are resolved.

A command sets the target of its sender's oldest open session until the sender's next command. If the target sends an
ACK in that interval, the command is a *claim* on it. Most claims have no conflict and get the first such ACK. Claims that
may be pending at the same time form a conflict group (``contest``), which ``radiofleet.replay.contests`` resolves.

A sender's sessions close in the order they were opened, so they form a FIFO queue: DISCOVERs enqueue and successful
claims dequeue. A command's session is the one whose rank is one more than the number of sessions closed before it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.clock import MAX_TIME_US
from radiofleet.operators.commands import TARGET_KEY
from radiofleet.protocol import DEVICE_KEY
from radiofleet.replay.contests import assign_acks
from radiofleet.scale.crowding import Crowding
from radiofleet.scale.joins import union_by_name
from radiofleet.scale.running import (
    running_max,
    last_non_null,
    running_min,
    event_time_order,
    total,
)

_RESPONDER_KEY = ("responder", "network_id")


def _with_ack_ranges(commands: DataFrame, acks: DataFrame, skew: Crowding) -> DataFrame:
    """Add each command's replacement time, and the ordinals of its target's ``first_ack`` and ``last_ack`` until then."""
    next_command = {"replaced": last_non_null("struct(us, seq)").before()}
    with_next_command = skew.running(
        commands, event_time_order(DEVICE_KEY, ["seq"]).backwards(), next_command
    )
    # Partition commands that have no target by their sender, to avoid skew on the null key.
    interval_bounds = with_next_command.selectExpr(
        "network_id",
        "coalesce(target_device_id, device_id) AS responder",
        "struct(device_id, us, seq, target_device_id, replaced.us AS replaced_us) AS command",
        f"stack(2, us, seq, coalesce(replaced.us, {MAX_TIME_US}), replaced.seq) AS (us, seq)",
    )
    events = union_by_name(
        interval_bounds, acks.withColumnRenamed("device_id", "responder")
    )
    with_ack_counts = skew.running(
        events,
        event_time_order(_RESPONDER_KEY, ["seq"]),
        {"acks": total("command IS NULL")},
    )
    return (
        with_ack_counts.filter("command IS NOT NULL")
        .groupBy(*_RESPONDER_KEY, "command")
        .agg((F.min("acks") + 1).alias("first_ack"), F.max("acks").alias("last_ack"))
        .select(*_RESPONDER_KEY, "command.*", "first_ack", "last_ack")
        .withColumn(
            "claims", F.expr("target_device_id IS NOT NULL AND first_ack <= last_ack")
        )
    )


def _with_conflict_groups(commands: DataFrame, skew: Crowding) -> DataFrame:
    """Add each claim's conflict group (``contest``, null if none) and whether it is ``safe``, i.e. guaranteed an ACK.

    A target's claims form a queue served by its ACKs. A group starts at a claim that finds the queue empty, or all
    earlier claims replaced. In the worst case it needs one ACK per claim, so a claim that stays active that long is safe.
    """
    by_responder = event_time_order(_RESPONDER_KEY, ["seq"])
    with_group_start = skew.running(
        commands,
        by_responder,
        {
            "place": total("claims"),
            "reach": running_max("IF(claims, last_ack, NULL)").before(),
        },
        {
            "fresh_start": running_max(
                "IF(claims AND first_ack > coalesce(reach, 0), place, NULL)"
            )
        },
        {
            "opener": running_max(
                "IF(claims, struct(fresh_start, first_ack - place AS spare, place, seq), NULL)"
            )
        },
    )
    group_end = {
        "closer": running_max(
            "IF(claims, struct(-opener.place AS contest, place), NULL)"
        )
    }
    return skew.running(
        with_group_start, by_responder.backwards(), group_end
    ).selectExpr(
        *commands.drop("responder").columns,
        "IF(claims AND closer.place > opener.place, opener.seq, NULL) AS contest",
        "claims AND last_ack >= opener.spare + closer.place AS safe",
    )


def link_sessions(
    discovers: DataFrame, commands: DataFrame, acks: DataFrame, skew: Crowding
) -> DataFrame:
    """Return each DISCOVER (flagged by ``opens``) and each COMMAND, with the ``us`` and ``seq`` of its ``session``.

    A command also has its ``target_device_id``, the time ``replaced_us`` of its sender's next command, and the ``us``
    and ``seq`` of the ``ack`` that closed the session while this command was active.
    """
    claims = _with_conflict_groups(_with_ack_ranges(commands, acks, skew), skew)
    events = union_by_name(discovers.withColumn("opens", F.lit(True)), claims).fillna(
        False
    )
    by_sender = event_time_order(DEVICE_KEY, ["seq"])
    with_counts = skew.running(
        assign_acks(events, skew),
        by_sender,
        {"opened": total("opens"), "awarded": total("ack_number IS NOT NULL")},
        {"low": running_min("opened - awarded").before()},
    )
    rank = F.expr(
        "IF(opens, opened, awarded - int(ack_number IS NOT NULL) + least(low, 0) + 1)"
    )
    # A command that precedes the DISCOVER of the same rank has no open session.
    session_start = {"session": last_non_null("IF(opens, struct(us, seq), NULL)")}
    with_session = skew.running(
        with_counts.withColumn("rank", rank),
        event_time_order([*DEVICE_KEY, "rank"], ["seq"]),
        session_start,
    )

    numbered_acks = skew.running(acks, by_sender, {"ack_number": total("1")})
    ack_lookup = numbered_acks.selectExpr(
        "network_id",
        "device_id AS target_device_id",
        "ack_number",
        "struct(us, seq) ack",
    )
    # Salt rows that close no session with numbers that match no ACK, since null join keys would skew the join.
    salted_ack_number = F.expr(
        "IF(session IS NULL OR ack_number IS NULL, -abs(bigint(hash(seq))), ack_number)"
    )
    linked = with_session.withColumn("ack_number", salted_ack_number).join(
        ack_lookup, [*TARGET_KEY, "ack_number"], "left"
    )
    return linked.select(
        *DEVICE_KEY,
        "us",
        "seq",
        "opens",
        "session",
        "target_device_id",
        "replaced_us",
        "ack",
    )
