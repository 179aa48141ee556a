"""Reading a SentencePiece model file: its pieces, their scores, and how it treats spaces."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

# The meta symbol that represents a space in a piece.
SPACE_MARK = "▁"

# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

# Protobuf wire types.
_VARINT, _SIZED = 0, 2
_FIXED_WIRE_TYPE_BYTES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a piece, with the same enum values as the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with ``pieces``, ``scores`` and ``kinds`` indexed by token id.

    ``trims_spaces`` removes leading, trailing and repeated spaces from a text, and ``dummy_prefix`` prepends a space.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int | None = 1
    end_id: int | None = 2
    dummy_prefix: bool = True
    trims_spaces: bool = False
    unknown_text: str = " ⁇ "

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Map the text of each piece of the given type to its id, with space marks replaced by spaces."""
        return {
            self.pieces[id_].replace(SPACE_MARK, " "): id_
            for id_, kind in enumerate(self.kinds)
            if kind == piece_type
        }

    def byte_values(self) -> dict[int, int]:
        """Map the id of each byte piece, such as ``<0x0A>``, to its byte value."""
        return {
            id_: int(self.pieces[id_][1:-1], 16)
            for id_, kind in enumerate(self.kinds)
            if kind == PieceType.BYTE
        }


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[position : position + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("the file is not a SentencePiece model")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            size, start = (
                _read_varint(message, position)
                if wire_type == _SIZED
                else (_FIXED_WIRE_TYPE_BYTES.get(wire_type), position)
            )
            if size is None or start + size > len(message):
                raise ValueError("the file is not a SentencePiece model")
            value = message[start : start + size]
            position = start + size
        yield field_number, value


def read_piece_model(path: str) -> PieceModel:
    """Read a local model file. Raise ``ValueError`` if it uses settings that cannot be reproduced exactly."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    # Protobuf merges repeated occurrences of an embedded message, so concatenate them before parsing.
    trainer, normaliser, denormaliser = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    kinds = [entry.get(_KIND, int(PieceType.NORMAL)) for entry in entries]
    unsupported = {
        "is not of the merge (BPE) type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "rewrites characters": normaliser.get(_CHARACTER_MAP)
        or denormaliser.get(_CHARACTER_MAP),
        "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, True),
        "has unused pieces": PieceType.UNUSED in kinds,
        "has pieces with unmarked spaces": any(
            b" " in entry[_TEXT] for entry in entries
        ),
    }
    if errors := [error for error, applies in unsupported.items() if applies]:
        raise ValueError(f"the model {path} {' and '.join(errors)}")

    def get_special_id(field_number: int, default: int) -> int | None:
        # A disabled id is stored as -1, which decodes to a very large unsigned varint.
        return (
            id_ if (id_ := trainer.get(field_number, default)) < len(entries) else None
        )

    return PieceModel(
        pieces=[entry[_TEXT].decode() for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        kinds=kinds,
        begin_id=get_special_id(_BEGIN_ID, PieceModel.begin_id),
        end_id=get_special_id(_END_ID, PieceModel.end_id),
        dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        trims_spaces=bool(normaliser.get(_TRIM_SPACES, True)),
        unknown_text=trainer.get(
            _UNKNOWN_TEXT, PieceModel.unknown_text.encode()
        ).decode(),
    )
