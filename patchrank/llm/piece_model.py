"""Parse the vocabulary and settings of a SentencePiece byte-pair encoding (BPE) model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO

SPACE_MARK = "▁"

# Protobuf field numbers used in the model file.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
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
    """Vocabulary and settings of a SentencePiece BPE model.

    ``pieces``, ``scores`` and ``kinds`` are indexed by piece id. If ``dummy_prefix`` is set, a space is prepended to
    each text.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[PieceType]
    dummy_prefix: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse a serialized model.

        Raises ``ValueError`` if its tokenization cannot be reproduced exactly, as with non-BPE models and models that
        normalize the text first.
        """
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == section
                    )
                )
            )
            for section in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [
            PieceType(entry.get(_PIECE_KIND, PieceType.NORMAL)) for entry in entries
        ]
        unsupported = {
            "a type other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "a character map": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezed or unmarked spaces": normalizer.get(_SQUEEZE_SPACES, 1)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "user-defined or unused pieces": PieceType.USER_DEFINED in kinds
            or PieceType.UNUSED in kinds,
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"models with {' or '.join(found)} are not supported")
        return cls(
            pieces=[entry[_PIECE_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ],
            kinds=kinds,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def of_kind(self, kind: PieceType) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the id of its piece (e.g. ``<0x0A>``). Empty if the model has no byte fallback."""
        return {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in self.of_kind(PieceType.BYTE).items()
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
