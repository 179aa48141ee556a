"""Byte-pair encoding (BPE) using a left-to-right backtracking search.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, breaking ties by leftmost position,
until no pair can be merged. A sequence of pieces is the BPE encoding if and only if every adjacent pair is
compatible, meaning that re-encoding its characters yields the same two pieces (van Antwerpen and Neubeck, 2024).
The search therefore takes the longest piece compatible with the previous one and backtracks if there is none. Each
prefix has exactly one valid encoding, so a failed position is never retried and the runtime is linear in text length.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


class BacktrackingTokenizer:
    """BPE tokenizer for a vocabulary given as a mapping from piece to score."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._shorter = {
            piece: self._longest_prefix(piece) for piece in scores if len(piece) > 1
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Tokenize a text into pieces. Each out-of-vocabulary character becomes its own piece."""
        # Matches are reported in order of end position, so the longest match at each start overwrites shorter ones.
        longest_match = [*text, ""]
        for last_index, piece in self._automaton.iter(text):
            longest_match[last_index + 1 - len(piece)] = piece

        failed_positions = bytearray(len(text) // 8 + 1)
        pieces, start, piece = [""], 0, longest_match[0]
        while start < len(text):
            end = start + len(piece)
            if not piece:
                failed_positions[start >> 3] |= 1 << (start & 7)
                start -= len(pieces[-1])
                piece = self._shorter.get(pieces.pop(), "")
            elif not failed_positions[end >> 3] & 1 << (end & 7) and self._compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                start, piece = end, longest_match[end]
            else:
                piece = self._shorter.get(piece, "")
        return pieces[1:]

    def _longest_prefix(self, piece: str) -> str:
        return next(
            (
                piece[:end]
                for end in range(len(piece) - 1, 1, -1)
                if piece[:end] in self._scores
            ),
            piece[0],
        )

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether re-encoding two pieces yields the same pieces. ``left`` is empty at the start of a text."""
        get_score = self._scores.get
        parts = [*left, *right]
        merge_scores = [
            get_score(first + second, -inf) for first, second in pairwise(parts)
        ]
        while (best_score := max(merge_scores, default=-inf)) > -inf:
            index = merge_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            for neighbour in range(
                max(index - 1, 0), min(index + 1, len(merge_scores))
            ):
                merge_scores[neighbour] = get_score(
                    parts[neighbour] + parts[neighbour + 1], -inf
                )
        return parts == ([left, right] if left else [right])
