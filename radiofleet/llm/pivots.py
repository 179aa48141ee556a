"""Pivot-based pruning for large groups of near-duplicates, which avoids most pairwise comparisons.

A *family* is a connected component of leaves that are too large for one tile and that share sets. Its *pivot* is the
set of shingles found in the majority of a small sample of members. A member that lacks m of the pivot's p shingles and
has e extra ones shares at least p - m - m' of at most p + e + e' shingles with a second member. At a threshold t, the
two are therefore linked if their *offsets* m + te sum to less than (1 - t)p. Members with an offset below half of that
bound form the family's *core*, in which every pair is linked.
For any other pair, the symmetric differences from the pivot give the exact similarity without reading the texts.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.llm.batches import map_groups, run_boundaries
from radiofleet.llm.columns import indices
from radiofleet.llm.join_settings import JoinSettings
from radiofleet.llm.tokens import shingle_sets
from radiofleet.scale.components import component_roots
from radiofleet.scale.joins import union_by_name
from radiofleet.sources.scratch import materialize

_PIVOT_SAMPLE_SIZE = 5
# Prevents floating-point rounding from linking a pair that an exact comparison would reject.
_TOLERANCE = 1e-6


def _compute_pivot_differences(
    batch: pa.RecordBatch, threshold: float, shingle_words: int
) -> pa.RecordBatch:
    """Compute each member's symmetric ``difference`` from its block's pivot, and its ``slack`` to the core bound."""
    sets = shingle_sets(batch["text"], shingle_words)
    is_sample = batch["set_id"].is_null().to_numpy(zero_copy_only=False)
    differences, slacks = [], []
    for start, end in pairwise(run_boundaries(batch["block"].to_numpy())):
        sample_sets = [sets[row] for row in range(start, end) if is_sample[row]]
        shingles, counts = np.unique(np.concatenate(sample_sets), return_counts=True)
        pivot = shingles[2 * counts > len(sample_sets)]
        for member_set in (
            sets[row] for row in range(start, end) if not is_sample[row]
        ):
            difference = np.setxor1d(member_set, pivot, assume_unique=True)
            n_extra = (len(difference) + len(member_set) - len(pivot)) // 2
            offset = len(difference) - n_extra + threshold * n_extra
            differences.append(difference.tobytes())
            slacks.append((1 - threshold) * len(pivot) / 2 - offset - _TOLERANCE)
    members = batch.select(["set_id", "family", "copies"]).filter(~is_sample)
    new_columns = {
        "difference": pa.array(differences, pa.binary()),
        "slack": pa.array(slacks, pa.float64()),
    }
    return pa.record_batch(
        dict(zip(members.schema.names, members.columns)) | new_columns
    )


def _assign_families(leaf_assignments: DataFrame, max_block_sets: int) -> DataFrame:
    """Return the sets that belong to a leaf larger than one block, each with its ``family`` id."""
    large_leaves = F.filter("leaves", lambda leaf: leaf["n_sets"] > max_block_sets)[
        "leaf"
    ]
    members = leaf_assignments.filter(F.size(large_leaves) > 0).select(
        "set_id", "copies", "n_shingles", large_leaves.alias("leaves")
    )
    members = members.withColumn("node", F.col("leaves")[0])
    roots = component_roots(
        members.select("node", F.explode("leaves").alias("leaf")), [], "node", "leaf"
    )
    members_with_roots = members.join(roots, "node", "left")
    return materialize(
        members_with_roots.select(
            "set_id", "copies", "n_shingles", F.coalesce("root", "node").alias("family")
        )
    )


def find_family_members(
    leaf_assignments: DataFrame,
    texts: DataFrame,
    settings: JoinSettings,
    count_links: bool,
) -> DataFrame:
    """Return ``set_id``, ``family``, ``copies``, ``difference`` and the ``in_core`` flag for every set in a family.

    If ``count_links`` is false, a core only needs to be connected, so it includes every member that the offset bound
    links to the member with the largest slack.
    """
    members = _assign_families(leaf_assignments, settings.block_sets).join(
        texts.hint("merge"), "set_id"
    )
    sample_texts = F.array(
        *(
            F.min_by("text", F.xxhash64("document", F.lit(seed)))
            for seed in range(_PIVOT_SAMPLE_SIZE)
        )
    )
    n_blocks = settings.n_blocks(F.count("*"), F.sum("n_shingles")).alias("n_blocks")
    families = materialize(
        members.groupBy("family").agg(n_blocks, sample_texts.alias("voters"))
    )

    # Replicate the family's sampled texts to each of its blocks, as rows with a null set_id.
    block_index = F.pmod(F.xxhash64("document"), "n_blocks")
    blocks = union_by_name(
        members.join(families.drop("voters"), "family").withColumn(
            "block", block_index
        ),
        families.withColumn("block", F.explode(indices(F.col("n_blocks")))).withColumn(
            "text", F.explode("voters")
        ),
    ).select(
        F.xxhash64("family", "block").alias("block"),
        "set_id",
        "family",
        "copies",
        "text",
    )
    compute_differences = partial(
        _compute_pivot_differences,
        threshold=settings.threshold,
        shingle_words=settings.shingle_words,
    )
    schema = "set_id long, family long, copies long, difference binary, slack double"
    differences = materialize(
        map_groups(blocks, "block", "text", compute_differences, schema)
    )
    if count_links:
        return differences.withColumn("in_core", F.col("slack") > 0).drop("slack")
    max_slacks = materialize(
        differences.groupBy("family").agg(F.max("slack").alias("best"))
    )
    return (
        differences.join(max_slacks, "family")
        .withColumn("in_core", F.expr("slack + best > 0"))
        .drop("slack", "best")
    )


def compute_core_links(members: DataFrame) -> DataFrame:
    """For each core set, return its core's minimum set id (``reached``) and ``n_links`` to the other sets' documents."""
    core = members.filter("in_core")
    core_stats = materialize(
        core.groupBy("family").agg(
            F.min("set_id").alias("reached"), F.sum("copies").alias("total")
        )
    )
    return core.join(core_stats, "family").selectExpr(
        "set_id", "reached", "total - copies AS n_links"
    )
