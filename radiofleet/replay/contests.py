"""Resolve conflicts between claims (commands eligible for an ACK). Each ACK goes to the claim on the oldest session.

A claim's session depends on how many sessions its sender has closed. Spark computes lower and upper bounds on that
count by assuming that all earlier unsafe claims fail, or that they all succeed. If the bounds are equal, the conflict
group (``contest``) can be resolved independently. Otherwise it is linked to the sender's previous group, and linked
groups are resolved together in order. Only conflicting claims and their candidate session times are sent to Python.
"""

import heapq
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import inf
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.protocol import DEVICE_KEY
from radiofleet.scale.components import component_roots, contract_locally
from radiofleet.scale.crowding import Crowding
from radiofleet.scale.ordered import decide_in_order
from radiofleet.scale.running import last_non_null, running_min, event_time_order, total
from radiofleet.sources.scratch import materialize

_COMMAND_COLUMNS = (*DEVICE_KEY, "us", "seq", "target_device_id", "replaced_us")
_ACK_ASSIGNMENT_SCHEMA = """
    network_id STRING, device_id STRING, us BIGINT, seq BIGINT, target_device_id STRING, replaced_us BIGINT,
    ack_number BIGINT"""


def _resolve_ack_conflicts(rows: Iterable) -> Iterator[tuple]:
    """Yield each claim with its assigned ACK number, if any. The input has a row per claim and new candidate session."""
    get_command_fields = attrgetter(*_COMMAND_COLUMNS)
    # Per target: a heap of pending claims, oldest session first, and the number of ACKs already consumed.
    pending_claims = defaultdict(list)
    consumed_acks = Counter()
    # Per sender: its last claim, its candidate sessions, and its closed session count minus its safe claim count.
    last_claims = {}
    candidate_sessions = defaultdict(deque)
    closed_offsets = Counter()

    def assign_pending_acks(target: str, max_ack: float) -> Iterator[tuple]:
        while pending_claims[target] and consumed_acks[target] < max_ack:
            *_, pending_claim = heapq.heappop(pending_claims[target])
            is_acked = pending_claim.last_ack > consumed_acks[target]
            consumed_acks[target] += is_acked
            closed_offsets[pending_claim.device_id] += is_acked
            yield *get_command_fields(pending_claim), (
                consumed_acks[target] if is_acked else None
            )
        consumed_acks[target] = max(consumed_acks[target], max_ack)

    for _, claim_rows in groupby(rows, attrgetter("seq")):
        for claim in claim_rows:
            sender = claim.device_id
            sessions = candidate_sessions[claim.device_id]
            if claim.rank:
                sessions.append((claim.rank, claim.session_us, claim.session_seq))
        if last_claim := last_claims.get(sender):
            yield from assign_pending_acks(
                last_claim.target_device_id, last_claim.last_ack
            )
        yield from assign_pending_acks(claim.target_device_id, claim.first_ack - 1)

        closed_count = (
            claim.most
            if claim.fewest == claim.most
            else min(claim.most, closed_offsets[sender] + claim.safe_before)
        )
        last_claims[sender], closed_offsets[sender] = (
            claim,
            closed_count - claim.safe_before - claim.safe,
        )
        while sessions and sessions[0][0] <= closed_count:
            sessions.popleft()
        if sessions:
            heapq.heappush(
                pending_claims[claim.target_device_id],
                (*sessions[0][1:], claim.seq, claim),
            )
        else:
            yield *get_command_fields(claim), None
    for target in pending_claims:
        yield from assign_pending_acks(target, inf)


def _with_session_bounds(events: DataFrame, crowding: Crowding) -> DataFrame:
    """Add the ``opened`` session count, ``fewest``/``most`` bounds on those closed, and the ``previous`` conflict group."""
    max_closed = "tried - int(claims) + least(tried_low, 0)"
    with_counts = crowding.running(
        events,
        event_time_order(DEVICE_KEY, ["seq"]),
        {"opened": total("opens"), "assured": total("safe"), "tried": total("claims")},
        {
            "assured_low": running_min("opened - assured").before(),
            "tried_low": running_min("opened - tried").before(),
        },
        {
            "previous": last_non_null(
                f"nvl2(contest, struct(contest, least({max_closed} + 1, opened) AS rank), NULL)"
            ).before()
        },
    )
    return with_counts.selectExpr(
        *events.columns,
        "opened",
        "previous",
        "assured - int(safe) AS safe_before",
        "assured - int(safe) + least(assured_low, 0) AS fewest",
        f"{max_closed} AS most",
    )


def _join_candidate_sessions(claims: DataFrame, discovers: DataFrame) -> DataFrame:
    """Join each claim to its candidate sessions, skipping those already joined to an earlier linked claim."""
    min_rank = "IF(fewest < most, greatest(fewest, previous.rank), fewest) + 1"
    max_rank = "least(most + 1, opened)"
    ranked = claims.selectExpr(
        "*",
        f"explode_outer(IF({min_rank} <= {max_rank}, sequence({min_rank}, {max_rank}), NULL)) AS rank",
    )
    sessions = discovers.selectExpr(
        *DEVICE_KEY, "opened AS rank", "us AS session_us", "seq AS session_seq"
    )
    return ranked.drop("opens", "claims", "opened", "previous").join(
        sessions, [*DEVICE_KEY, "rank"], "left"
    )


def assign_acks(events: DataFrame, crowding: Crowding) -> DataFrame:
    """Return the DISCOVERs and COMMANDs, with the ``ack_number`` each claim gets if its sender has an open session."""
    with_bounds = materialize(_with_session_bounds(events, crowding))
    conflicting = with_bounds.filter("contest IS NOT NULL")
    edges = conflicting.filter("fewest < most").selectExpr(
        "network_id", "contest", "previous.contest AS earlier"
    )
    roots = component_roots(
        contract_locally(edges), ["network_id"], "contest", "earlier"
    )
    grouped = (
        _join_candidate_sessions(conflicting, with_bounds.filter("opens"))
        .join(
            roots.withColumnRenamed("node", "contest"),
            ["network_id", "contest"],
            "left",
        )
        .withColumn("root", F.coalesce("root", "contest"))
    )
    resolved = decide_in_order(
        grouped,
        ["network_id", "root"],
        ["us", "seq", "rank"],
        _resolve_ack_conflicts,
        _ACK_ASSIGNMENT_SCHEMA,
    )
    conflict_free = with_bounds.filter("contest IS NULL").selectExpr(
        *_COMMAND_COLUMNS, "IF(claims, first_ack, NULL) AS ack_number", "opens"
    )
    return conflict_free.union(resolved.withColumn("opens", F.lit(False)))
