"""Recursive bucketing for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples tokens by hashing its path, and sets that share the
sampled tokens go to the same child bucket. As in the paper, the tokens are the coordinates of a MinHash signature.
A bucket becomes a leaf once it is small, or its sets are so similar that splitting would save no comparisons.

To reduce shuffles, each step samples as many tokens as a pair at the threshold shares with 50% probability, and
uses enough branches for that pair to collide in one of them on average. A run's false negative probability
depends on its depth, and runs are added until the overall probability is low enough.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiofleet.sources.scratch import materialize

SIGNATURE_TOKENS = 128
TOKEN_BYTES = 2
SKETCH_BITS = 64

_MAX_STEP_TOKENS = 8
_EXPECTED_DEPTH = 4
# A bucket is dense if the mean similarity of its sets is at least this fraction of the threshold.
_DENSE_BUCKET_RATIO = 0.75


@dataclass(frozen=True)
class BranchingParams:
    """Recursion parameters derived from a similarity threshold."""

    threshold: float

    @property
    def tokens(self) -> int:
        """Number of tokens sampled per branch."""
        return max(
            (n for n in range(1, _MAX_STEP_TOKENS + 1) if self.threshold**n >= 0.5),
            default=1,
        )

    @property
    def branches(self) -> int:
        """Number of branches per step."""
        return math.ceil(self.threshold**-self.tokens)

    def loss(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no bucket after ``depth`` steps of one run."""
        miss_prob = 0.0
        for _ in range(depth):
            miss_prob = (
                1 - self.threshold**self.tokens * (1 - miss_prob)
            ) ** self.branches
        return miss_prob


def _split_buckets(members: DataFrame, branching: BranchingParams) -> DataFrame:
    """Assign each set to one child bucket per branch of its ``path``, and drop singleton buckets."""

    def child_path(branch: int) -> Column:
        hashes = (
            F.xxhash64("path", F.lit(branch), F.lit(n)) for n in range(branching.tokens)
        )
        offsets = (
            F.pmod(hash_col, F.lit(SIGNATURE_TOKENS)).cast("int") * TOKEN_BYTES + 1
            for hash_col in hashes
        )
        return F.xxhash64(
            "path",
            F.lit(branch),
            *(F.substring("signature", offset, TOKEN_BYTES) for offset in offsets)
        )

    paths = F.explode(F.array(*map(child_path, range(branching.branches))))
    children = members.select(paths.alias("path"), "set_id", "n_shingles", "sketch")
    shared_paths = materialize(
        children.groupBy("path").count().filter("count > 1").select("path")
    )
    return materialize(children.join(shared_paths, "path", "left_semi"))


def _estimate_mean_similarity() -> Column:
    """Return an aggregate that estimates a bucket's mean similarity from the 1-bit sketches of four random sets."""
    sample_keys = [F.xxhash64("path", "sketch", F.lit(n)) for n in range(2)]
    pairs = list(
        combinations(
            [
                agg_fn("sketch", key)
                for key in sample_keys
                for agg_fn in (F.min_by, F.max_by)
            ],
            2,
        )
    )
    differing_bits = reduce(
        add, (F.bit_count(left.bitwiseXOR(right)) for left, right in pairs)
    )
    return 1 - 2 * differing_bits / (SKETCH_BITS * len(pairs))


def _run_chosen_paths(
    sets: DataFrame, runs: range, branching: BranchingParams, small_bucket: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the sets that share a bucket after the first step of the given runs, and the leaf members per step."""
    n_sets = F.count("*")
    bucket_aggs = [
        n_sets.alias("n_sets"),
        F.sum("n_shingles").alias("volume"),
        # Derive the leaf ID from its members so that a leaf reached by multiple paths is compared only once.
        F.bit_xor(F.xxhash64("set_id")).alias("leaf"),
        (
            (n_sets <= small_bucket)
            | (_estimate_mean_similarity() >= _DENSE_BUCKET_RATIO * branching.threshold)
        ).alias("is_leaf"),
    ]
    members = _split_buckets(
        sets.withColumn("path", F.explode(F.lit(list(runs)).cast("array<long>"))),
        branching,
    )
    # Most sets are only in singleton buckets by now, so drop them to avoid shuffling their signatures again.
    candidates = materialize(
        sets.join(members.select("set_id").distinct(), "set_id", "left_semi")
    )
    leaves = []
    while True:
        buckets = materialize(members.groupBy("path").agg(*bucket_aggs))
        leaves.append(members.join(buckets.filter("is_leaf"), "path"))
        buckets_to_split = buckets.filter("NOT is_leaf")
        if buckets_to_split.isEmpty():
            return candidates, leaves
        remaining_members = members.join(
            materialize(buckets_to_split), "path", "left_semi"
        ).select("path", "set_id")
        members = _split_buckets(
            remaining_members.join(candidates, "set_id"), branching
        )


def with_leaves(
    sets: DataFrame, threshold: float, max_loss: float, small_bucket: int
) -> DataFrame:
    """Return the sets that share a leaf, with a ``leaves`` array of (``n_sets``, ``leaf``, ``volume``), largest first.

    ``sets`` must be materialized and have ``set_id``, ``n_shingles``, ``signature`` and ``sketch``. Two sets at the
    threshold share no leaf with probability at most ``max_loss``, even at the maximum recursion depth.
    """
    branching = BranchingParams(threshold)
    candidates = None
    leaves = []
    runs = range(0)
    depth = _EXPECTED_DEPTH
    loss = 1.0
    while loss > max_loss:
        runs_needed = math.log(max_loss / loss) / math.log(
            max(branching.loss(depth), max_loss)
        )
        runs = range(runs.stop, runs.stop + math.ceil(runs_needed))
        new_candidates, leaves_by_step = _run_chosen_paths(
            sets, runs, branching, small_bucket
        )
        candidates = (
            new_candidates
            if candidates is None
            else candidates.union(new_candidates).distinct()
        )
        leaves = leaves + leaves_by_step
        depth = len(leaves_by_step)
        loss *= branching.loss(depth) ** len(runs)
    sorted_leaves = F.sort_array(
        F.collect_set(F.struct("n_sets", "leaf", "volume")), asc=False
    )
    return (
        reduce(DataFrame.union, leaves)
        .groupBy("set_id")
        .agg(sorted_leaves.alias("leaves"))
        .join(candidates, "set_id")
    )
