"""Configuration for the similarity join, and the limits derived from it."""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiofleet.llm.chosen_paths import SIGNATURE_TOKENS

# Approximate maximum number of sets and shingles per block when splitting a leaf. A tile holds one or two blocks.
BLOCK_SETS = 768
BLOCK_SHINGLES = 1 << 19


@dataclass(frozen=True)
class JoinSettings:
    """Parameters of the Jaccard similarity join.

    ``recall`` is the minimum probability of finding a pair whose similarity equals ``threshold``; more similar pairs
    have higher recall. Buckets with at most ``small_bucket`` sets are not split further.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    small_bucket: int = 256
    block_sets: int = BLOCK_SETS

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and a shingle must have a word"
            )

    @property
    def max_loss(self) -> float:
        """False negative budget for Chosen Path bucketing: half of ``1 - recall``, leaving room for MinHash noise."""
        return (1 - self.recall) / 2

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature tokens for a pair to be verified exactly.

        A permissive cutoff is cheap at this stage, so its false negative rate is kept far below ``max_loss``.
        """
        n, p = SIGNATURE_TOKENS, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.max_loss / 1000 for probability in binomial_cdf)

    def n_blocks(self, n_sets: Column, total_shingles: Column) -> Column:
        """Return the number of blocks needed for ``n_sets`` sets containing ``total_shingles`` shingles."""
        return F.least(
            F.ceil(
                F.greatest(n_sets / self.block_sets, total_shingles / BLOCK_SHINGLES)
            ),
            n_sets,
        )
