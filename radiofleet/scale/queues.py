"""FIFO queues modelled with window functions.

The balance is the number of enqueues minus the number of dequeue attempts. An attempt finds the queue
empty exactly when it takes the balance to a new minimum below zero, so the queue depth is the balance
minus its running minimum (Lindley, "The theory of queues with a single server", 1952). Both values are
carried across slices as in ``radiofleet.scale.running``, so a busy queue is split across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.scale.running import Order

ENQUEUE = 1
DEQUEUE_ATTEMPT = -1


def with_queue_state(events_df: DataFrame, order: Order) -> DataFrame:
    """Add the queue state after each event, with one queue per key. Keys must not be null.

    An event's ``change`` is ``ENQUEUE``, ``DEQUEUE_ATTEMPT`` or 0 for a read-only event. Adds ``arrived``
    (cumulative enqueues), ``depth`` (items queued after the event) and ``served`` (whether it dequeued an item).
    """
    slice_keys = [*order.keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order.columns)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Filter null keys here rather than in the join, so both branches of the plan reuse one shuffle.
    sliced_df = events_df.withColumn("_slice", order.slice_by).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in slice_keys)
    )
    slice_state_df = sliced_df.withColumns(
        {
            "_balance": F.sum("change").over(running_window),
            "_arrived": F.count_if(F.col("change") == ENQUEUE).over(running_window),
        }
    )

    prior_slices = (
        Window.partitionBy(*order.keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        slice_state_df.groupBy(*slice_keys)
        .agg(
            F.sum("change").alias("net"),
            F.max("_arrived").alias("arrivals"),
            F.min("_balance").alias("low"),
        )
        .withColumn("_opening", F.coalesce(F.sum("net").over(prior_slices), F.lit(0)))
        .select(
            *slice_keys,
            "_opening",
            F.coalesce(F.sum("arrivals").over(prior_slices), F.lit(0)).alias(
                "_earlier_arrivals"
            ),
            F.min(F.col("_opening") + F.col("low"))
            .over(prior_slices)
            .alias("_earlier_low"),
        )
    )

    balance = F.col("_opening") + F.col("_balance")
    prior_min_balance = F.least(
        F.lit(0), "_earlier_low", F.col("_opening") + F.col("_low")
    )
    return (
        slice_state_df.withColumn(
            "_low",
            F.min("_balance").over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .join(carry_in_df, slice_keys)
        .select(
            *events_df.columns,
            (F.col("_earlier_arrivals") + F.col("_arrived")).alias("arrived"),
            F.greatest(balance - prior_min_balance, F.lit(0)).alias("depth"),
            (
                (F.col("change") == DEQUEUE_ATTEMPT) & (balance >= prior_min_balance)
            ).alias("served"),
        )
    )


def match_fifo(
    enqueues_df: DataFrame, dequeue_attempts_df: DataFrame, order: Order
) -> DataFrame:
    """Match enqueues to dequeue attempts in FIFO order.

    Returns each enqueue's keys, ``us`` and ``at``, plus ``served_at``: the ``at`` of the matching attempt, or null.
    ``order`` may sort on ``change``, which breaks ties by placing a dequeue attempt before an enqueue.
    """
    columns = [*order.keys, "us", "at"]
    events_df = enqueues_df.select(*columns, F.lit(ENQUEUE).alias("change")).union(
        dequeue_attempts_df.select(*columns, F.lit(DEQUEUE_ATTEMPT))
    )
    is_enqueue = F.col("change") == ENQUEUE
    # The k-th item dequeued is the k-th enqueued, so its sequence number pairs the two events.
    sequence_number = F.when(is_enqueue, F.col("arrived")).otherwise(
        F.col("arrived") - F.col("depth")
    )
    pair_window = Window.partitionBy(*order.keys, "_ticket").orderBy(F.desc("change"))
    return (
        with_queue_state(events_df, order)
        .filter(is_enqueue | F.col("served"))
        .withColumn("_ticket", sequence_number)
        .withColumn("served_at", F.lead("at").over(pair_window))
        .filter(is_enqueue)
        .select(*columns, "served_at")
    )
