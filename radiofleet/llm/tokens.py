"""Tokenisation, n-gram hashing and minimisers for batches of texts, using flat NumPy arrays."""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from radiofleet.llm.batches import ragged_indices, run_boundaries
from radiofleet.llm.columns import WORD_PATTERN

# The increment and the two multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def salted_hash(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each 64-bit value with a small integer salt."""
    return mix64(values + salts.astype(np.uint64) * _GOLDEN_GAMMA)


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of ``length`` values."""
    count = max(len(values) - length + 1, 0)
    hashes = values[:count] + np.uint64(length << 32)
    for offset in range(1, length):
        hashes *= _GOLDEN_GAMMA
        hashes += values[offset : offset + count]
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    minima = (hashes & ~_LOW_BYTE_MASKS[4]) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_BYTE_MASKS[4]).view(np.int64)


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts, indexed consecutively. Text ``i`` spans word indices ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, pattern: str = WORD_PATTERN) -> "Words":
        """Tokenise texts into runs of a character class, which must exclude newline and include all non-ASCII bytes."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b"\n".join([b"", *encoded, b"\n" * 8])
        word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte in word_bytes for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return cls(
            np.frombuffer(data, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        remaining_words = np.repeat(self.first[1:], self.counts()) - np.arange(
            len(self.starts)
        )
        return np.flatnonzero(remaining_words >= length)

    def beginnings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``length`` bytes and the hashes of their prefixes of that length."""
        word_indices = np.flatnonzero(self.ends - self.starts >= length)
        starts = self.starts[word_indices]
        hashes = np.uint64(0)
        for offset in range(0, length, 8):
            hashes = salted_hash(
                hashes + self._load(starts + offset, min(length - offset, 8)),
                np.array([length]),
            )
        return word_indices, hashes

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = salted_hash(self._load(self.starts, np.minimum(lengths, 8)), -lengths)
        long_words = np.flatnonzero(lengths > 8)
        parent_indices, chunk_indices = ragged_indices((lengths[long_words] - 1) // 8)
        word_indices = long_words[parent_indices]
        offsets = 8 * (chunk_indices + 1)
        chunks = self._load(
            self.starts[word_indices] + offsets,
            np.minimum(lengths[word_indices] - offsets, 8),
        )
        np.add.at(hashes, word_indices, salted_hash(chunks, offsets))
        return hashes

    def spellings(self) -> pa.Array:
        """Return the raw bytes of each word."""
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        separators_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return separators_and_words.take(np.arange(1, len(separators_and_words), 2))

    def minimisers(
        self, gram_hashes: np.ndarray, gram_words: int, window_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each window and its minimiser. Identical windows select the same n-gram."""
        starts = self.window_starts(window_words)
        return (
            starts,
            _sliding_argmin(gram_hashes, window_words - gram_words + 1)[starts],
        )

    def passages(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Return the original text of each half-open range of words."""
        data = memoryview(self.data)
        byte_ranges = zip(
            self.starts[start_indices].tolist(), self.ends[end_indices - 1].tolist()
        )
        return pa.array(
            [str(data[start:end], "utf-8", "replace") for start, end in byte_ranges],
            pa.string(),
        )

    def _load(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[lengths]


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Non-empty texts under ``length`` words are padded to one shingle."""
    words = Words.of(pc.utf8_lower(texts))
    word_hashes = words.hashes()
    gram_hashes = ngram_hashes(word_hashes, length)
    hash_sets = []
    for start, end in pairwise(words.first.tolist()):
        if end - start >= length:
            shingles = np.sort(gram_hashes[start : end - length + 1])
            hash_sets.append(shingles[run_boundaries(shingles)[:-1]])
        else:
            hash_sets.append(
                ngram_hashes(
                    np.pad(word_hashes[start:end], (0, -(end - start) % length)), length
                )
            )
    return hash_sets
