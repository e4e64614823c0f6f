"""Parser for SentencePiece tokenizer model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

# Enum values for piece types and model types, as defined by the file format.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2
# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and
# NormalizerSpec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_COLLAPSES_SPACES = 4
_ESCAPES_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of (text, score, type) pieces indexed by id, plus normalization settings."""

    pieces: list[tuple[str, float, int]]
    model_type: int = BPE
    adds_prefix: bool = True
    collapses_spaces: bool = False
    character_map: bytes = b""

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE or unigram model. Raise ValueError if it would not encode correctly."""
        fields = list(_fields(content))
        pieces = [
            _parse_piece(dict(_fields(value)))
            for number, value in fields
            if number == _PIECES
        ]
        # Protobuf merges multiple occurrences of a message field, so concatenate them.
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, UNIGRAM)
        kinds = [kind for _, _, kind in pieces]
        checks = {
            "is neither BPE nor unigram": model_type not in (UNIGRAM, BPE),
            "has no byte fallback or unknown piece": not {BYTE, UNKNOWN} & set(kinds),
            "has unused pieces": UNUSED in kinds,
            "puts spaces at the ends of pieces": trainer_spec.get(_SPACE_AS_SUFFIX),
            "does not escape spaces": not normalizer_spec.get(_ESCAPES_SPACES, 1),
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(f"This model is not supported: it {' and '.join(errors)}.")
        flags = (
            bool(normalizer_spec.get(number, 1))
            for number in (_ADDS_PREFIX, _COLLAPSES_SPACES)
        )
        return cls(pieces, model_type, *flags, normalizer_spec.get(_CHARACTER_MAP, b""))


def _parse_piece(fields: dict) -> tuple[str, float, int]:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        else:
            size = (
                _read_varint(stream) if wire_type == 2 else 8 if wire_type == 1 else 4
            )
            yield number, stream.read(size)


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) >= 0x80:
        value = value | (byte - 0x80) << shift
        shift = shift + 7
    return value | byte << shift
