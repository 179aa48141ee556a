"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the source's
cumulative word count, including that document, divided by the source's target. Merging all queues by finish time
keeps the sources in proportion throughout the mix, which ends when the word budget is exhausted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.llm.columns import distinct_documents, document_key, indices, word_count
from radiofleet.llm.ordering import with_position, with_prefix_sums
from radiofleet.scale.joins import null_safe_join
from radiofleet.scale.running import Order, running, total
from radiofleet.sources.scratch import materialize

# Number of leading bits of the random sort key used to split a source's queue into slices for the running sum.
_SLICE_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``schedule`` has one row per sampled document and ``epoch``, with its word ``offset``."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and ``target``, sampled words (``taken``) and ``copies``."""
        copies = F.coalesce("copies", F.lit(0))
        joined = null_safe_join(self.sizes, self.targets, ["source"]).join(
            self._copies(), "document", "left"
        )
        doc_usage = joined.withColumns(
            {"taken": copies * F.col("size"), "copies": copies}
        )
        return doc_usage.select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, once per time sampled, in no particular order."""
        sampled = distinct_documents(self.docs, "source").join(
            self._copies(), "document"
        )
        return sampled.select("row", F.explode(indices(F.col("copies")))).select(
            "row.*"
        )

    def _copies(self) -> DataFrame:
        return self.schedule.groupBy("document").agg(F.count("*").alias("copies"))


def cycling_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources, _ = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return sources.select(
        "source",
        F.lit(list(cycle))[(F.col("position") % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever exceeds a source's capacity (water-filling).

    With sources ordered by when they are exhausted, each gives a lower bound on the words per unit of weight:
    the budget remaining after the earlier sources, divided by the remaining weight. The largest bound is exact.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    source_weights = (
        weights.groupBy("source")
        .agg(F.max(weight.cast("double")).alias("weight"))
        .filter(weight > 0)
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        null_safe_join(source_sizes, source_weights, ["source"], "left")
    )
    weighted_sources = sources.filter(weight.isNotNull())
    total_capacity = weighted_sources.agg(F.sum(capacity)).first()[0] or 0
    reverse_exhaustion_order = [(capacity / weight).desc(), "source"]
    cumulative = with_prefix_sums(
        weighted_sources,
        reverse_exhaustion_order,
        {"later_supply": capacity, "later_weight": weight},
    )
    remaining_budget = F.lit(budget - total_capacity) + capacity + F.col("later_supply")
    words_per_weight = (
        cumulative.agg(
            F.max(remaining_budget / (weight + F.col("later_weight")))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target",
        F.least(
            capacity.cast("double"), F.coalesce(weight, F.lit(0.0)) * words_per_weight
        ),
    )


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    size, target = F.col("size"), F.col("target")
    n_epochs = F.least(
        F.floor(target / F.col("source_size")) + 1, F.lit(max_epochs)
    ).cast("int")
    queued = (
        null_safe_join(sizes.filter(size > 0), targets.filter(target > 0), ["source"])
        .withColumn("epoch", F.explode(indices(n_epochs)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "document"))
    )
    queue_order = Order(
        ["source", "epoch"],
        ["draw", "document"],
        F.shiftright("draw", 64 - _SLICE_BITS),
    )
    cumulative_words = F.col("epoch") * F.col("source_size") + F.col("served")
    # Truncate each queue after the document that reaches its target, so no source makes up for another's shortfall.
    selected = running(queued, queue_order, {"served": total(size)}).filter(
        cumulative_words - size < target
    )
    finish_times = selected.select(
        "document",
        "source",
        "epoch",
        "size",
        (cumulative_words / target).alias("finish"),
    )
    return with_prefix_sums(
        finish_times, ["finish", "document"], {"offset": size}
    ).filter(F.col("offset") + size <= budget)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` words (default: the corpus word count) from a ``weight`` per ``source``.

    No document is sampled more than ``max_epochs`` times, and any resulting shortfall is redistributed among the
    other sources by weight. Documents are never split, so each source ends within one document of its target.
    Only ids and sizes are sorted, and the plan depends on the seed but not on the partitioning.

    - Null and empty texts have size 0 and are never sampled. Long texts are not truncated.
    - Null is a valid source. Sources without a positive weight have target 0; duplicate entries use the largest weight.
    - Rows with the same ``doc_id``, ``text`` and ``source`` count as one document; null ids compare equal.
    - Ties in finish time are broken by ``doc_id``.
    - Empty input gives an empty mix. Other columns are only passed through to ``MixPlan.documents``.
    """
    word_counts = docs.select(
        document_key("source"), "source", word_count(F.col("text")).alias("size")
    )
    sizes = materialize(word_counts.distinct())
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    targets = _allocate_budget(sizes, weights, budget, max_epochs)
    return MixPlan(
        docs, sizes, targets, _build_schedule(sizes, targets, budget, max_epochs, seed)
    )
