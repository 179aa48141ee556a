"""Given resolved targets, determine which frame releases each queued command and which DISCOVERs sweep the registry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.protocol import COMMAND, DEVICE_KEY, DISCOVER
from radiofleet.replay.routing import Routes
from radiofleet.replay.state import queued_commands
from radiofleet.scale.crowding import Crowding
from radiofleet.scale.joins import union_by_name
from radiofleet.scale.queues import ENQUEUE, DEQUEUE_ATTEMPT
from radiofleet.scale.running import running_min, event_time_order, total


def replay_queues(
    uplinks: DataFrame, routes: Routes, state: DataFrame, crowding: Crowding
) -> DataFrame:
    """Return the commands ``queued`` for each ``device_id``, and its sweeps (DISCOVERs that found the queue empty).

    Each command has its ``body`` and, unless it is still pending, the ``us``, ``seq`` and type of its ``release``.
    """
    bodies = uplinks.filter(f"type_code = {COMMAND}").select(
        "network_id", "seq", "body"
    )
    resolved = routes.commands.filter("target_device_id IS NOT NULL").join(
        bodies, ["network_id", "seq"]
    )
    enqueues = queued_commands(state).unionByName(resolved.drop("device_id"))
    events = union_by_name(
        enqueues.withColumnRenamed("target_device_id", "device_id").withColumn(
            "change", F.lit(ENQUEUE)
        ),
        routes.chances.withColumn("change", F.lit(DEQUEUE_ATTEMPT)),
    ).withColumn("queued", F.col("change") == ENQUEUE)
    with_balance = crowding.running(
        events,
        event_time_order(DEVICE_KEY, ["seq", "change"]),
        {"arrived": total("queued"), "balance": total("change")},
        {"low": running_min("balance").before()},
    )
    # Queues are FIFO, so ``ticket`` pairs the k-th enqueue with the k-th release. Each sweep gets its own window partition.
    ticket_expr = "IF(queued, arrived, arrived - depth) AS ticket"
    sweep_seq = F.expr("IF(depth < 0, seq, NULL)")
    # The first key sorts sweeps apart from commands, so a scan of the materialized result for either can skip the other.
    ticket_window = Window.partitionBy(
        sweep_seq.isNull(), *DEVICE_KEY, "ticket", sweep_seq
    ).orderBy(F.desc("change"))
    return (
        with_balance.withColumn("depth", F.expr("balance - least(low, 0)"))
        .filter(f"depth >= 0 OR type_code = {DISCOVER}")
        .selectExpr("*", ticket_expr)
        .withColumn(
            "release", F.lead(F.struct("us", "seq", "type_code")).over(ticket_window)
        )
        .filter("queued OR depth < 0")
        .select(*DEVICE_KEY, "us", "seq", "queued", "body", "release")
    )
