"""Parse the vocabulary and encoding settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# The character that represents a space in pieces.
SPACE_MARK = "▁"

# Field numbers and model types from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_DUMMY_PREFIX = 3
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. ``text`` has regular spaces in place of ``SPACE_MARK``."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A parsed model. A piece's id is its index. ``merging`` is true for BPE, where scores are merge priorities."""

    serialised: bytes
    pieces: list[Piece]
    merging: bool
    adds_space: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model from a local file on the driver. Executors don't need access to the file."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialised: bytes) -> PieceModel:
        """Parse a serialised model, raising ValueError if the encoder doesn't support it."""
        fields = list(_iter_proto_fields(serialised))
        trainer_spec, normaliser_spec = (
            dict(_iter_proto_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALISER)
        )
        pieces = [
            _parse_piece(dict(_iter_proto_fields(value)))
            for number, value in fields
            if number == _PIECES
        ]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models that put spaces before words are supported"
            )
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            serialised,
            pieces,
            model_type == _BPE,
            bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(_KIND, PieceType.NORMAL)),
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
