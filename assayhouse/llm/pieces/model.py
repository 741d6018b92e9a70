"""Parser for SentencePiece model files."""

import re
import struct
from collections.abc import Iterator
from enum import IntEnum

from sentencepiece import SentencePieceProcessor

WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4


class _PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class PieceModel:
    """The vocabulary of a unigram or BPE model, with the word marker replaced by a plain space.

    ``symbols`` holds a BPE model's user-defined pieces, which are never split or merged with adjacent pieces.
    """

    def __init__(self, model_proto: bytes):
        sections = dict(_fields(model_proto))
        trainer, normalizer = (
            dict(_fields(sections.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.is_bpe = trainer.get(_MODEL_TYPE) == _BPE
        self.marks_first_word = bool(normalizer.get(_DUMMY_PREFIX, True))
        normalizes_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _SQUEEZE_SPACES, True
        )
        self._normalizer = (
            SentencePieceProcessor(model_proto=model_proto) if normalizes_text else None
        )

        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.symbols: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces: list[bytes] = []
        self.unknown_id = 0
        for field_number, message in _fields(model_proto):
            if field_number == _PIECES:
                self.surfaces.append(
                    self._register(len(self.surfaces), dict(_fields(message)))
                )

    def mark(self, text: str) -> str:
        """Apply the model's normalization, marking word starts with a space."""
        if self._normalizer is not None:
            return self._normalizer.normalize(text).replace(WORD_MARK, " ")
        return " " + text if text and self.marks_first_word else text

    def spell(self, character: str) -> list[int]:
        """Encode an out-of-vocabulary character with byte fallback if available, or as the unknown piece."""
        return (
            [self.byte_ids[byte] for byte in character.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )

    def _register(self, piece_id: int, fields: dict) -> bytes:
        """Add a piece to the vocabulary and return the bytes it decodes to."""
        piece = fields[_TEXT].decode().replace(WORD_MARK, " ")
        piece_type = fields.get(_KIND, _PieceType.NORMAL)
        if piece_type == _PieceType.USER_DEFINED and self.is_bpe:
            self.symbols[piece] = piece_id
            return piece.encode()
        if (
            piece_type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            or piece_type == _PieceType.NORMAL
            and re.search("[^ ] ", piece)
        ):
            raise ValueError(
                f"the piece {piece!r} is unused, spans words, or is user-defined in a unigram model"
            )
        if piece_type == _PieceType.NORMAL:
            self.ids[piece], self.scores[piece] = (
                piece_id,
                struct.unpack("<f", fields.get(_SCORE, bytes(4)))[0],
            )
            return piece.encode()
        if piece_type == _PieceType.BYTE:
            byte = int(piece.strip("<>"), 16)
            self.byte_ids[byte] = piece_id
            return bytes([byte])
        if piece_type == _PieceType.UNKNOWN:
            self.unknown_id = piece_id
            return " \N{DOUBLE QUESTION MARK} ".encode()
        return b""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 128:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
