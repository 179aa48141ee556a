"""Reprocess a time range after late frames arrive, replaying only the devices those frames can affect.

Queues and sessions link devices only through commands. The affected scope (``reach``) is therefore the late frames'
senders plus every device connected to them by commands in the range. Unaffected devices (``bystanders``) keep
their previous decisions, and contribute only their presence and their logged registry sweeps.

A sweep by an affected device could still evict an unaffected device that is later sent a command. The targets of
unaffected commands are therefore validated against the new registry, and any network with a mismatch is replayed in
full. This is rare in a busy network, where unaffected devices also sweep frequently.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.functions.frames import device_address
from radiofleet.operators.commands import lookup_targets
from radiofleet.protocol import COMMAND
from radiofleet.replay.server import FRAME_KEY, Replay
from radiofleet.replay.state import active_session_targets
from radiofleet.scale.components import component_roots, contract_locally
from radiofleet.scale.joins import only_keys, union_by_name, without_keys
from radiofleet.sources.scratch import materialize, materialize_all


def _node_id(device_id: Column) -> Column:
    """Return a device's graph node ID. Devices with the same address can receive each other's commands, so share a node."""
    return F.coalesce(
        device_address(device_id).cast("string"), F.concat(F.lit("id "), device_id)
    ).alias("node")


def _with_node(rows: DataFrame) -> DataFrame:
    """Add ``node``: the sender's for a frame, session or session target, and the target's for a queued command."""
    device_columns = [
        name for name in ("device_id", "target_device_id") if name in rows.columns
    ]
    return rows.withColumn("node", _node_id(F.coalesce(*device_columns)))


def _filter_by_scope(
    rows: DataFrame,
    reach: DataFrame,
    filter_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    return filter_fn(_with_node(rows), reach).drop("node")


def filter_affected_items(items: DataFrame, reach: DataFrame) -> DataFrame:
    """Return the state or history items that a correction recomputes. Registry items are always included."""
    return items.filter("kind = 'device'").union(
        _filter_by_scope(items.filter("kind != 'device'"), reach, only_keys)
    )


@dataclass(frozen=True)
class ReplayWindow:
    """Inputs to a replay step: ``decode_uplinks`` output for the processed (``past``) and new (``fresh``) time ranges.

    ``start_state`` is the state before both ranges. ``end_state`` and ``log`` are the state and log after ``past``.
    All are materialized except ``fresh``, which is usually read only once.
    """

    past: DataFrame
    fresh: DataFrame
    start_state: DataFrame
    end_state: DataFrame
    log: DataFrame

    def correct(self, arrived: DataFrame) -> tuple[Replay, DataFrame]:
        """Replay the new frames and the past frames affected by late arrivals. Return the replay and the affected scope."""
        reach = self._reach(only_keys(self.past, arrived.select(*FRAME_KEY)))
        replayed, mismatched_networks = self._attempt(reach)
        if not mismatched_networks.isEmpty():
            network_rows = only_keys(
                _with_node(union_by_name(self.past, self.fresh, self.start_state)),
                mismatched_networks,
            )
            reach = materialize(
                reach.union(network_rows.select(*reach.columns)).distinct()
            )
            replayed, _ = self._attempt(reach)
        return replayed, reach

    def _reach(self, late_frames: DataFrame) -> DataFrame:
        sender = _node_id(F.col("device_id"))
        # Link late senders to an empty-string sentinel node. It sorts first, so it becomes the root of their component.
        edges = (
            late_frames.select("network_id", sender, F.lit("").alias("other"))
            .union(
                self.past.select(
                    "network_id", sender, F.col("target_address").cast("string")
                )
            )
            .union(
                active_session_targets(self.start_state).select(
                    "network_id", sender, _node_id(F.col("target_device_id"))
                )
            )
        )
        roots = component_roots(
            contract_locally(edges.dropna().distinct()), ["network_id"], "node", "other"
        )
        return roots.filter("root = ''").drop("root")

    def _attempt(self, reach: DataFrame) -> tuple[Replay, DataFrame]:
        """Replay assuming unaffected devices keep their decisions. Also return the networks where that assumption fails."""
        decision_rows = self.log.filter(
            "step = 2 OR (step = 0 AND target_device_id IS NOT NULL)"
        )
        logged_decisions = decision_rows.selectExpr(
            *FRAME_KEY, "step = 2 AS swept", "target_device_id AS logged_target"
        )
        unaffected_state = _filter_by_scope(
            self.end_state.filter("kind != 'device'"), reach, without_keys
        )
        uplinks, unaffected_frames, state = materialize_all(
            self.fresh.union(_filter_by_scope(self.past, reach, only_keys)),
            _filter_by_scope(self.past, reach, without_keys).join(
                logged_decisions, FRAME_KEY, "left"
            ),
            filter_affected_items(self.start_state, reach).union(unaffected_state),
        )
        replayed = Replay(uplinks, state, bystanders=unaffected_frames)
        targets = lookup_targets(
            unaffected_frames.filter(f"type_code = {COMMAND}"), replayed.registry()
        )
        return replayed, targets.filter(
            "NOT target_device_id <=> logged_target"
        ).select("network_id")
