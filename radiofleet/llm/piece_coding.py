"""Encode a corpus to SentencePiece ids and decode it back, matching the output of the SentencePiece library.

Neither direction needs a shuffle. The vocabulary is broadcast, so executors do not need the model file.
"""

import re
from array import array
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiofleet.llm.backtracking import BacktrackingTokenizer
from radiofleet.llm.batches import broadcast_with_cloudpickle, map_text_batches
from radiofleet.llm.piece_model import SPACE_MARK, PieceType, PieceModel

# Per-worker word cache limits (number of entries, and characters per word): about 120 MB in total.
_REMEMBERED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 32

_ID_TYPECODE = "i"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def _build_pretokenizer_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a regex that splits text only at boundaries no piece can span, so each part can be merged independently.

    Vocabularies separate punctuation from letters. Splitting there too leaves far fewer distinct words to tokenize.
    """
    if any(" " in piece.lstrip(" ") for piece in pieces):
        return re.compile("(?s).+")
    char_groups: dict[str, frozenset[str]] = {}
    for piece in pieces:
        if (
            len(
                piece_groups := {
                    char_groups.get(character, frozenset(character))
                    for character in piece.lstrip(" ")
                }
            )
            > 1
        ):
            merged_group = frozenset().union(*piece_groups)
            char_groups |= dict.fromkeys(merged_group, merged_group)
    letters = re.escape("".join(max(char_groups.values(), key=len, default="a")))
    return re.compile(f" *[{letters}]+| *[^ {letters}]+| +")


class _WordIdCache(dict):
    """Cache of packed token ids by word, computed on first lookup."""

    def __init__(self, model: PieceModel) -> None:
        self._ids = model.ids_of(PieceType.NORMAL)
        self._byte_ids = {value: id_ for id_, value in model.byte_values().items()}
        self._unknown_id = next(iter(model.ids_of(PieceType.UNKNOWN).values()), None)
        self._backtracker = BacktrackingTokenizer(
            {piece: model.scores[id_] for piece, id_ in self._ids.items()}
        )
        self._words_of = _build_pretokenizer_pattern(self._ids).findall
        self._symbols = {
            symbol: array(_ID_TYPECODE, [id_])
            for symbol, id_ in model.ids_of(PieceType.USER_DEFINED).items()
        }
        longest_first = sorted(self._symbols, key=len, reverse=True)
        self._cut_at_symbols = re.compile(
            f"({'|'.join(map(re.escape, longest_first))})"
        ).split

    def of_text(self, text: str) -> bytes:
        """Return the packed token ids of a text. User-defined symbols are matched first and are never merged."""
        parts = self._cut_at_symbols(text) if self._symbols else [text]
        parts[::2] = (
            b"".join(map(self.__getitem__, self._words_of(part))) for part in parts[::2]
        )
        parts[1::2] = map(self._symbols.get, parts[1::2])
        if self._byte_ids:
            return b"".join(parts)
        ids = np.frombuffer(b"".join(parts), _ID_TYPECODE)
        return ids[
            (ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)
        ].tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = array(_ID_TYPECODE)
        for piece in self._backtracker.split(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._unknown_id)
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        return (
            self.setdefault(word, ids.tobytes())
            if len(word) <= _MAX_CACHED_WORD_LENGTH
            else ids.tobytes()
        )


class Encoder:
    """Encodes batches of texts to token ids, prepending ``before`` and appending ``after`` to each sequence."""

    def __init__(self, model: PieceModel, before: list[int], after: list[int]) -> None:
        if None in before + after:
            raise ValueError("the model lacks a begin or end id that was asked for")
        self._model = model
        self._before, self._after = (
            array(_ID_TYPECODE, ids).tobytes() for ids in (before, after)
        )
        self._word_ids: _WordIdCache | None = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The automaton is built lazily, on the first call in a worker."""
        if self._word_ids is None:
            self._word_ids = _WordIdCache(self._model)
        normalized_texts = map(self._spaced, texts.to_pylist())
        packed_ids = [
            self._before + self._word_ids.of_text(text) + self._after
            for text in normalized_texts
        ]
        ids = np.frombuffer(b"".join(packed_ids), _ID_TYPECODE)
        offsets = np.cumsum([0, *map(len, packed_ids)]) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _spaced(self, text: str | None) -> str:
        """Normalize spaces before merging. A literal space mark becomes a space, but is trimmed only if trailing."""
        if text and self._model.trims_spaces:
            text = " ".join(filter(None, text.split(" ")))
        normalized = (
            " " * self._model.dummy_prefix + text.replace(SPACE_MARK, " ")
            if text
            else ""
        )
        return normalized.rstrip(" ") if self._model.trims_spaces else normalized


class Decoder:
    """Decodes batches of token id lists to texts."""

    def __init__(self, model: PieceModel) -> None:
        special_texts = {PieceType.CONTROL: "", PieceType.UNKNOWN: model.unknown_text}
        texts = [
            special_texts.get(piece_type, piece.replace(SPACE_MARK, " "))
            for piece, piece_type in zip(model.pieces, model.kinds)
        ]
        surfaces = [text.encode() for text in texts]
        self._bytes = np.zeros(len(surfaces), np.uint8)
        for id_, value in model.byte_values().items():
            surfaces[id_], self._bytes[id_] = bytes([value]), value
        # Lookup table layout: each piece's surface form, then its start-of-text form, then U+FFFD for invalid bytes.
        drops_prefix = model.dummy_prefix or model.trims_spaces
        prefix_flags = (
            drops_prefix and piece.startswith(SPACE_MARK) for piece in model.pieces
        )
        initial_surfaces = [
            surface[1:] if has_prefix else surface
            for surface, has_prefix in zip(surfaces, prefix_flags)
        ]
        self._spellings = pa.array(
            [*surfaces, *initial_surfaces, "\N{REPLACEMENT CHARACTER}".encode()]
        )
        # Start-of-text forms apply up to and including the first visible piece.
        is_trimmed = np.array(
            [model.trims_spaces and piece == SPACE_MARK for piece in model.pieces]
        )
        self._visible = (np.array(model.kinds) != PieceType.CONTROL) & ~is_trimmed

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text of each list of token ids."""
        vocab_size = len(self._bytes)
        flat_ids = id_lists.flatten()
        ids = flat_ids.fill_null(-1).to_numpy()
        if ((ids < 0) | (ids >= vocab_size)).any():
            raise ValueError(f"ids must lie between 0 and {vocab_size - 1}")
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        rows = np.repeat(np.arange(len(id_lists)), lengths)

        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        visible_counts = np.append(0, np.cumsum(self._visible[ids]))
        surface_indices = np.where(
            visible_counts[:-1] == np.repeat(visible_counts[offsets[:-1]], lengths),
            ids + vocab_size,
            ids,
        )
        surface_indices[list(self._stray_bytes(ids, rows))] = 2 * vocab_size
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(surface_indices)),
            b"",
        ).cast(pa.string())

    def _stray_bytes(self, ids: np.ndarray, rows: np.ndarray) -> Iterator[int]:
        """Yield the positions of byte pieces that are not part of a valid UTF-8 sequence."""
        positions = np.flatnonzero(self._bytes[ids] >= 0x80)
        # Copy the runs of non-ASCII byte pieces into one zero-separated buffer, so they decode in a single call.
        buffer_offsets = np.arange(len(positions)) + np.cumsum(
            np.diff(positions + rows[positions], prepend=-1) > 1
        )
        buffer = np.zeros(2 * len(positions), np.uint8)
        buffer[buffer_offsets] = self._bytes[ids[positions]]
        offset = -1
        for valid_text in _ESCAPED_BYTE_PATTERN.split(
            buffer.tobytes().decode(errors="surrogateescape")
        )[:-1]:
            offset += len(valid_text.encode()) + 1
            yield positions[np.searchsorted(buffer_offsets, offset)]


def encode_documents(
    docs: DataFrame, model: PieceModel, add_begin: bool = False, add_end: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full ``text``, optionally adding the BOS and EOS ids.

    - A null or empty text produces no ids of its own. An out-of-vocabulary character falls back to its byte ids.
      If the model has no byte pieces, each run of such characters maps to one unknown id.
    - The name of a control piece, such as ``</s>``, is treated as ordinary text. Invalid UTF-8 is read as U+FFFD.
    - Ties between merge scores go to the leftmost merge. Time and memory are linear in the text length.
    - Duplicate rows and null ``doc_id`` values are preserved.
    - Empty input gives an empty result. Other columns are ignored.
    """
    before = [model.begin_id] * add_begin
    after = [model.end_id] * add_end
    encoder = broadcast_with_cloudpickle(
        docs.sparkSession, Encoder(model, before, after)
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder.value.encode(batch["text"])}
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_text_batches(texts, encode_batch, "doc_id long, ids array<int>")


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row.

    This is the inverse of ``encode_documents``, except that a space mark (U+2581) in the original decodes to a space,
    and trimmed spaces and characters encoded as the unknown id cannot be recovered.

    - A null or empty list gives an empty text. BOS and EOS ids produce no text, and each invalid byte becomes U+FFFD.
    - A null or out-of-vocabulary id raises an error, since it indicates that the ids come from a different model.
    - Duplicate rows are preserved. Empty input gives an empty result. Other columns are ignored.
    """
    decoder = broadcast_with_cloudpickle(encoded_df.sparkSession, Decoder(model))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("text", decoder.value.decode(batch["ids"]))
            for batch in batches
        )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, ids array<int>, text string")
