"""Resolve ambiguous commands, whose target depends on a registry sweep that may or may not have happened.

Such a command depends on the ambiguous DISCOVERs since its target became inactive, and each of those depends on its
sender's queue since it was last known to be empty. A network's time ranges linked by these dependencies form an
*episode*. Each episode is resolved independently, using only the events of addresses with an ambiguous event in it.
"""

from collections import Counter, OrderedDict, defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.numeric import floor_div
from radiofleet.protocol import DEVICE_KEY, DISCOVER
from radiofleet.scale.joins import only_keys, union_by_name
from radiofleet.scale.ordered import decide_in_order
from radiofleet.scale.running import NETWORK_SLICE_US
from radiofleet.sources.scratch import materialize

ROUTED_COLUMNS = (*DEVICE_KEY, "us", "seq", "target_device_id")

# Event kinds, in processing order within a frame: presence period, dequeue attempt, enqueue, ambiguous command.
_PERIOD, _CHANCE, _ARRIVAL, _DOUBT = range(4)
_EPISODE_KEY = ["network_id", "episode"]


def _resolve_episode(events: Iterable) -> Iterator[tuple]:
    queue_depths, last_sweep_us = Counter(), float("-inf")
    # Per address: the latest presence period of each device with that address, in registration order.
    registries = defaultdict(OrderedDict)

    def is_evicted(period: tuple, current_event: tuple) -> bool:
        known_evicted = period.evicted and (
            period.evicted["us"],
            period.evicted["seq"],
        ) < (current_event.us, current_event.seq)
        return known_evicted or period.until_us <= last_sweep_us

    def resolve_target(command: tuple) -> str | None:
        if not command.shared:
            return command.holder if last_sweep_us < command.doubt_us else None
        registry = registries[command.address]
        while registry and is_evicted(next(iter(registry.values())), command):
            registry.popitem(last=False)
        return next(iter(registry), None)

    for event in events:
        device_id = event.device_id
        if event.kind == _PERIOD:
            registry = registries[event.address]
            if device_id in registry and is_evicted(registry[device_id], event):
                del registry[device_id]
            registry[device_id] = event
        elif event.kind == _ARRIVAL:
            queue_depths[device_id] += 1
        elif event.kind == _DOUBT:
            queue_depths[target := resolve_target(event)] += 1
            yield event.network_id, device_id, event.us, event.seq, target
        elif queue_depths[device_id]:
            queue_depths[device_id] -= 1
        elif event.empty_us is not None:
            last_sweep_us = event.us


def _assign_episodes(events: DataFrame) -> DataFrame:
    """Keep the events needed to resolve ambiguous commands and assign each an ``episode``.

    Events are pre-aggregated so that the per-network window processes at most one row per minute.
    """
    slot, doubt_slot, empty_slot = (
        floor_div(F.col(name), NETWORK_SLICE_US)
        for name in ("us", "doubt_us", "empty_us")
    )
    with_slot = events.withColumn("slot", slot)
    desc_window = Window.partitionBy("network_id").orderBy(F.desc("slot"))
    sweeps_affect_target = F.min("doubt").over(desc_window) <= F.col("slot")
    episodes = (
        with_slot.groupBy("network_id", "slot")
        .agg(F.min(doubt_slot).alias("doubt"), F.min(empty_slot).alias("empty"))
        .withColumn(
            "reach", F.least("doubt", F.when(sweeps_affect_target, F.col("empty")))
        )
        .withColumn("reach", F.min("reach").over(desc_window))
        .withColumn("ends", F.lag("reach").over(desc_window) > F.col("slot"))
        .withColumn("episode", F.count_if("ends").over(desc_window))
        .filter("reach <= slot")
        .select(*_EPISODE_KEY, "slot")
    )
    has_ambiguity = (
        F.count(F.coalesce("doubt_us", "empty_us")).over(
            Window.partitionBy(*_EPISODE_KEY, "address")
        )
        > 0
    )
    return (
        with_slot.join(episodes, ["network_id", "slot"])
        .withColumn("has_doubt", has_ambiguity)
        .filter("has_doubt")
    )


def resolve_ambiguous_targets(
    commands: DataFrame,
    enqueues: DataFrame,
    dequeue_attempts: DataFrame,
    periods: DataFrame,
) -> DataFrame:
    """Resolve ambiguous commands' targets from the other commands, the frames that may release one, and presence periods."""
    address_key = ("network_id", "address")
    may_sweep = f"type_code = {DISCOVER} AND NOT must_release"
    events = {
        _PERIOD: periods.select(
            *address_key, "device_id", "since.us", "since.seq", "until_us", "evicted"
        ),
        _CHANCE: dequeue_attempts.selectExpr(
            *address_key,
            "device_id",
            "us",
            "seq",
            f"IF({may_sweep}, empty_us, NULL) AS empty_us",
        ),
        _ARRIVAL: enqueues.selectExpr(
            *address_key, "target_device_id AS device_id", "us", "seq"
        ),
        _DOUBT: commands.select(
            *address_key, "device_id", "us", "seq", "holder", "shared", "doubt_us"
        ),
    }
    # Few networks have ambiguous commands. Materialize the list so Spark knows its size and filters before any shuffle.
    networks = materialize(commands.select("network_id").distinct())
    tagged_events = union_by_name(
        *(df.withColumn("kind", F.lit(kind)) for kind, df in events.items())
    )
    episode_events = _assign_episodes(materialize(only_keys(tagged_events, networks)))
    schema = "network_id STRING, device_id STRING, us BIGINT, seq BIGINT, target_device_id STRING"
    return decide_in_order(
        episode_events, _EPISODE_KEY, ["us", "seq", "kind"], _resolve_episode, schema
    )
