"""Read the vocabulary from a SentencePiece BPE model file."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path
from typing import Any

SPACE_MARK = "▁"

# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and
# NormalizerSpec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIMS_SPACES = 4
_ESCAPES_SPACES = 5

_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class SentencePieceModel:
    """Piece texts, scores and types, indexed by id. `SPACE_MARK` is replaced with a plain space."""

    texts: list[str]
    scores: list[float]
    kinds: list[PieceType]
    dummy_prefix: bool
    unknown_surface: bytes


def read_model(path: str | Path) -> SentencePieceModel:
    """Read a model file, raising `ValueError` if its settings require an unsupported encoding."""
    model = _parse_message(Path(path).read_bytes())
    trainer, normaliser = (
        _parse_settings(b"".join(model[field])) for field in (_TRAINER, _NORMALISER)
    )
    pieces = [_parse_settings(piece) for piece in model[_PIECES]]
    texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
    piece_types = [PieceType(piece.get(_KIND, PieceType.NORMAL)) for piece in pieces]
    normal_pieces = {
        text
        for text, piece_type in zip(texts, piece_types)
        if piece_type == PieceType.NORMAL
    }

    error_conditions = {
        "is not BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "ends words with their space": trainer.get(_SPACE_AS_SUFFIX),
        "rewrites characters": normaliser.get(_CHARACTER_MAP),
        "trims spaces": normaliser.get(_TRIMS_SPACES, True),
        "does not mark spaces": not normaliser.get(_ESCAPES_SPACES, True),
        "has user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
        & set(piece_types),
        "has pieces that span words": any(
            " " in text.lstrip(" ") for text in normal_pieces
        ),
        "has pieces of unknown characters": not set("".join(normal_pieces))
        <= normal_pieces,
    }
    if errors := [message for message, failed in error_conditions.items() if failed]:
        raise ValueError(f"{path} is not supported: it {', '.join(errors)}")
    return SentencePieceModel(
        texts,
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
        piece_types,
        bool(normaliser.get(_DUMMY_PREFIX, True)),
        trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
    )


def _parse_message(encoded: bytes) -> dict[int, list[Any]]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    stream = BytesIO(encoded)
    fields = defaultdict(list)
    while stream.tell() < len(encoded):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        else:
            fields[field_number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            )
    return fields


def _parse_settings(encoded: bytes) -> dict[int, Any]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_message(encoded).items()
    }


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)
