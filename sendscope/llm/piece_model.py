"""Parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path

import numpy as np

from sendscope.llm.viterbi import Lattice, merge_lattice, unigram_lattice

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types, with the same values as in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers in the model file, and the two supported model types.
PIECES, TRAINER, NORMALISER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_MODEL_TYPE, NORMALISER_ADDS_SPACE = 3, 3
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed model that executors can use to encode and decode without access to the file.

    Attributes:
        byte_ids: Piece id for each byte value, used for unknown characters. Empty without byte
            fallback.
        adds_space: Whether a space is prepended to every text.
        splits_at_words: True if no piece spans a word and the space that follows it.
    """

    serialized: bytes
    pieces: tuple[str, ...]
    kinds: np.ndarray
    lattice: Lattice
    byte_ids: np.ndarray
    adds_space: bool
    splits_at_words: bool


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a unigram or BPE model that has no user-defined or unused pieces."""
    serialized = Path(path).read_bytes()
    model = _fields(serialized)
    entries = [_fields(entry) for entry in model[PIECES]]
    pieces = tuple(entry[PIECE_TEXT][0].decode() for entry in entries)
    scores = [
        struct.unpack("<f", _last_or_default(entry[PIECE_SCORE], bytes(4)))[0]
        for entry in entries
    ]
    piece_types = np.array(
        [_last_or_default(entry[PIECE_KIND], PieceType.NORMAL) for entry in entries]
    )
    trainer_spec, normaliser_spec = (
        _fields(_last_or_default(model[field], b"")) for field in (TRAINER, NORMALISER)
    )

    builders = {UNIGRAM: unigram_lattice, BPE: merge_lattice}
    build_lattice = builders.get(
        _last_or_default(trainer_spec[TRAINER_MODEL_TYPE], UNIGRAM)
    )
    if (
        not build_lattice
        or np.isin(piece_types, [PieceType.USER_DEFINED, PieceType.UNUSED]).any()
    ):
        raise ValueError(f"{path} is not a plain unigram or BPE model")
    normal_piece_ids = {
        pieces[i]: i for i in np.flatnonzero(piece_types == PieceType.NORMAL).tolist()
    }
    unknown_id = int(np.flatnonzero(piece_types == PieceType.UNKNOWN)[0])
    return PieceModel(
        serialized=serialized,
        pieces=pieces,
        kinds=piece_types,
        lattice=build_lattice(normal_piece_ids, scores, unknown_id),
        byte_ids=np.array(
            sorted(
                np.flatnonzero(piece_types == PieceType.BYTE), key=pieces.__getitem__
            ),
            int,
        ),
        adds_space=bool(_last_or_default(normaliser_spec[NORMALISER_ADDS_SPACE], True)),
        splits_at_words=not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in normal_piece_ids
        ),
    )


def _last_or_default(values: list, default: object) -> object:
    return values[-1] if values else default


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        else:
            size = _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(stream.read(size))
    return fields


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 0x80 else byte - 0x80 + (_read_varint(stream) << 7)
