"""Read the vocabulary from a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types and field numbers from SentencePiece's public protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Text, merge score and type of each piece, indexed by id, plus decoding settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    dummy_prefix: bool
    unknown_surface: str

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Read a BPE model with byte fallback and no normalization. Raise ValueError for others."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields)[n]))
            for n in (_TRAINER, _NORMALIZER)
        )
        types = tuple(piece.get(_TYPE, NORMAL) for piece in pieces)
        unsupported = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces at the ends of pieces": trainer.get(_SPACE_AS_SUFFIX),
            "has user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(types),
            "normalizes characters": normalizer.get(_CHARACTER_MAP),
            "collapses spaces": normalizer.get(_COLLAPSE_SPACES, True),
            "does not escape spaces": not normalizer.get(_ESCAPE_SPACES, True),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"{path} {' and '.join(reasons)}")
        return cls(
            pieces=tuple(piece[_TEXT].decode() for piece in pieces),
            scores=tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            types=types,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value
