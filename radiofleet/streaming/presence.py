"""Track active/inactive device transitions, keeping presence periods per device and day in Spark's state store.

A frame only affects the interval from its timestamp to one TTL later. It is therefore routed to the one or two days
that this interval overlaps, and each day emits its own transitions. As a result, a state entry holds at most a few
hundred periods per device, a micro-batch rewrites only the affected entries, and arbitrarily late frames still reach
the right day.

Passing a state entry to Python takes milliseconds, far longer than processing one device. Devices are therefore
hash-partitioned into shards, and each entry holds one day of one shard.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from radiofleet.functions.clock import DAY, MAX_TIME_US, MILLISECOND, SECOND
from radiofleet.functions.numeric import floor_div
from radiofleet.operators.uplinks import valid_frames
from radiofleet.protocol import DEVICE_KEY, PRESENCE_TTL_S
from radiofleet.streaming.job import AggregateJob

NUM_SHARDS = 256

_SIGHTINGS_SCHEMA = "network_id STRING, device_id STRING, us_min BIGINT, us_max BIGINT"
_CHANGES_SCHEMA = "network_id STRING, device_id STRING, us BIGINT, active BOOLEAN"
# Parallel arrays of each period's device key and first/last frame time, plus the time up to which changes were emitted.
_STATE_SCHEMA = "networks ARRAY<STRING>, devices ARRAY<STRING>, firsts ARRAY<BIGINT>, lasts ARRAY<BIGINT>, reported_us BIGINT"

_PeriodsByDevice = dict[tuple[str, str], list[tuple[int, int]]]


def _preaggregate_sightings(
    batches: Iterator[pa.RecordBatch], ttl_us: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate frames per device and TTL-sized time bucket, so that a very busy device shuffles few rows."""
    for batch in batches:
        bucketed = pa.table(batch).append_column(
            "slot", pa.array(batch["us"].to_numpy() // ttl_us)
        )
        aggregated = bucketed.group_by(
            [*DEVICE_KEY, "slot"], use_threads=False
        ).aggregate([("us", "min"), ("us", "max")])
        yield from aggregated.select([*DEVICE_KEY, "us_min", "us_max"]).to_batches()


def _with_timeout_watermark(sightings: DataFrame) -> DataFrame:
    """Add a watermark that tracks the maximum event time in microseconds and is used only to trigger timeouts.

    Watermarks have millisecond precision, so microsecond values are passed as if they were milliseconds. Spark drops
    rows whose event-time column is behind the watermark, so that column is set to null to keep all late frames.
    """
    max_watermark_us = MAX_TIME_US // MILLISECOND
    event_time = F.timestamp_millis(
        F.least(F.greatest("us_max", F.lit(0)), F.lit(max_watermark_us))
    )
    watermarked = sightings.withColumn("clock", event_time).withWatermark(
        "clock", "0 seconds"
    )
    null_event_time = (
        F.lit(None)
        .cast("timestamp")
        .alias("clock", metadata=watermarked.schema["clock"].metadata)
    )
    return watermarked.select(*sightings.columns, null_event_time)


def _merge_sightings(
    periods: _PeriodsByDevice, sightings: Iterable[tuple], ttl_us: int
) -> None:
    new_periods = defaultdict(list)
    for network, device, first_us, last_us in sightings:
        new_periods[network, device].append((first_us, last_us))
    for device, intervals in new_periods.items():
        merged = []
        for first_us, last_us in sorted(periods.get(device, []) + intervals):
            if not merged or first_us - merged[-1][1] >= ttl_us:
                merged.append((first_us, last_us))
            elif last_us > merged[-1][1]:
                merged[-1] = merged[-1][0], last_us
        periods[device] = merged


def _update_presence_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, ttl_us: int
) -> Iterator[pd.DataFrame]:
    _, day = key
    *state_arrays, reported_us = state.get if state.exists else (0,)
    periods: _PeriodsByDevice = {}
    _merge_sightings(periods, zip(*state_arrays), ttl_us)

    def get_changes_until(cutoff_us: int) -> dict[tuple, list[bool]]:
        changes = defaultdict(list)
        for device, intervals in periods.items():
            for first_us, last_us in intervals:
                for change_us, active in ((first_us, True), (last_us + ttl_us, False)):
                    if change_us <= cutoff_us and change_us // DAY == day:
                        changes[(*device, change_us)].append(active)
        return changes

    emitted_changes = get_changes_until(reported_us)
    for batch in [] if state.hasTimedOut else batches:
        key_columns = (
            batch[name].to_numpy(object, na_value=None) for name in DEVICE_KEY
        )
        _merge_sightings(
            periods,
            zip(*key_columns, batch["us_min"].tolist(), batch["us_max"].tolist()),
            ttl_us,
        )

    networks, devices, first_times, last_times = zip(
        *(
            (*device, *interval)
            for device, intervals in periods.items()
            for interval in intervals
        )
    )
    now_us = max(state.getCurrentWatermarkMs(), max(last_times), reported_us)
    state.update((*map(list, (networks, devices, first_times, last_times)), now_us))
    if expiry_times := [
        last_us + ttl_us for last_us in last_times if last_us + ttl_us > now_us
    ]:
        state.setTimeoutTimestamp(min(expiry_times) - 1)

    current_changes = get_changes_until(now_us)
    updated_keys = [
        change_key
        for change_key in current_changes | emitted_changes
        if current_changes.get(change_key) != emitted_changes.get(change_key)
    ]
    if rows := [
        (*change_key, active)
        for change_key in updated_keys
        for active in current_changes.get(change_key, [None])
    ]:
        yield pd.DataFrame(rows, columns=[*DEVICE_KEY, "us", "active"])


class PresenceTracker(AggregateJob):
    """Track active/inactive device transitions. A device becomes inactive once event time reaches its TTL expiry.

    Each transition is upserted into ``table`` as soon as it is known. If a late frame invalidates one, it is retracted
    by rewriting its key with a null ``active``. Increasing ``shards`` makes state entries smaller without affecting
    results, but the value must not change for an existing folder.
    """

    key = (*DEVICE_KEY, "changed_at")
    schema = "network_id STRING, device_id STRING, changed_at TIMESTAMP, active BOOLEAN"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ttl_s: int = PRESENCE_TTL_S,
        shards: int = NUM_SHARDS,
    ) -> None:
        super().__init__(spark, folder)
        self.ttl_s = ttl_s
        self.shards = shards

    def prepare(self, stream: DataFrame) -> DataFrame:
        ttl_us = self.ttl_s * SECOND
        frames = (
            valid_frames(stream)
            .select(*DEVICE_KEY, F.unix_micros("ts").alias("us"))
            .where("us IS NOT NULL")
        )
        sightings = _with_timeout_watermark(
            frames.mapInArrow(
                partial(_preaggregate_sightings, ttl_us=ttl_us), _SIGHTINGS_SCHEMA
            )
        )
        days = F.sequence(
            floor_div(F.col("us_min"), DAY), floor_div(F.col("us_max") + ttl_us, DAY)
        )
        changes = (
            sightings.withColumn("day", F.explode(days))
            .withColumn("shard", F.pmod(F.xxhash64(*DEVICE_KEY), F.lit(self.shards)))
            .groupBy("shard", "day")
            .applyInPandasWithState(
                partial(_update_presence_state, ttl_us=ttl_us),
                _CHANGES_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return changes.select(
            *DEVICE_KEY, F.timestamp_micros("us").alias("changed_at"), "active"
        )

    def result(self) -> DataFrame:
        return self.table.read().where("active IS NOT NULL")
