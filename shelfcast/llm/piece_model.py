"""Parser for the vocabulary and settings of a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass, replace
from enum import IntEnum

SPACE_MARK = "▁".encode()
BYTE_PIECES = tuple(b"<0x%02X>" % byte for byte in range(256))

# Protocol Buffers wire types. Any other type is treated as length-delimited.
_WIRE_TYPE_VARINT = 0
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """Pieces indexed by id, with space markers replaced by spaces, and normalisation settings."""

    pieces: tuple[bytes, ...]
    scores: tuple[float, ...]
    kinds: tuple[PieceType, ...]
    is_bpe: bool
    character_map: bytes
    adds_leading_space: bool
    squeezes_spaces: bool
    unknown_text: bytes

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, raising ValueError if its ids cannot be reproduced."""
        # Field numbers come from SentencePiece's ModelProto, TrainerSpec and NormalizerSpec.
        fields = list(_iter_proto_fields(content))
        entries = [
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        # Multiple occurrences of a message are merged, with later fields overriding earlier ones.
        trainer_spec, normaliser_spec, denormaliser_spec = (
            dict(
                _iter_proto_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (2, 3, 5)
        )
        piece_types = tuple(
            PieceType(entry.get(3, PieceType.NORMAL)) for entry in entries
        )
        feature_checks = {
            "a word or character model": trainer_spec.get(3, 1) > 2,
            "an incomplete byte fallback": piece_types.count(PieceType.BYTE)
            not in (0, len(BYTE_PIECES)),
            "spaces as suffixes": trainer_spec.get(24),
            "a character map for decoding": denormaliser_spec.get(2),
            "unescaped spaces": not normaliser_spec.get(5, 1)
            or any(b" " in e[1] for e in entries),
            "unused pieces": PieceType.UNUSED in piece_types,
        }
        if unsupported := [
            feature for feature, is_used in feature_checks.items() if is_used
        ]:
            raise ValueError(
                f"Unsupported SentencePiece model: {', '.join(unsupported)}"
            )
        return cls(
            pieces=tuple(entry[1].replace(SPACE_MARK, b" ") for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=piece_types,
            is_bpe=trainer_spec.get(3, 1) == 2,
            character_map=normaliser_spec.get(2, b""),
            adds_leading_space=bool(normaliser_spec.get(3, 1)),
            squeezes_spaces=bool(normaliser_spec.get(4, 1)),
            unknown_text=trainer_spec.get(44, " ⁇ ".encode()),
        )

    def ids_of(self, piece_type: PieceType) -> dict[bytes, int]:
        """Return a piece-to-id mapping for pieces of the given type."""
        return {
            piece: i
            for i, piece in enumerate(self.pieces)
            if self.kinds[i] == piece_type
        }

    def with_byte_pieces(self) -> "PieceModel":
        """Return the model with byte fallback pieces appended if it does not already have them."""
        if PieceType.BYTE in self.kinds:
            return self
        return replace(
            self,
            pieces=self.pieces + BYTE_PIECES,
            scores=self.scores + (0.0,) * len(BYTE_PIECES),
            kinds=self.kinds + (PieceType.BYTE,) * len(BYTE_PIECES),
        )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 in _WIRE_TYPE_SIZES:
            value = _WIRE_TYPE_SIZES[tag & 7]
        else:
            value, offset = _read_varint(message, offset)
        if tag & 7 != _WIRE_TYPE_VARINT:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
