"""Load a SentencePiece vocabulary from its model file."""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Enum values from the SentencePiece model format: piece types, then model types.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with ``surfaces`` and ``scores`` by id, and id lookups for normal and byte pieces.

    Surface forms are UTF-8 with plain spaces. Control pieces have an empty surface form.
    """

    surfaces: list[bytes]
    scores: list[float]
    ids: dict[bytes, int]
    byte_ids: list[int]
    is_bpe: bool
    leading_space: bool

    def merge_score(self, merged: bytes) -> float:
        """Return the BPE merge priority of ``merged``, or negative infinity if it is not a piece."""
        return self.scores[self.ids[merged]] if merged in self.ids else -math.inf


def load_piece_model(path: str) -> PieceModel:
    """Load a lossless BPE or unigram model: one with byte fallback and no text normalization.

    The file is read on the driver; executors receive the model with their tasks.
    """
    surfaces = []
    scores = []
    ids = {}
    byte_ids = {}
    specs = {2: {}, 3: {}}
    for field_number, message in _iter_protobuf_fields(Path(path).read_bytes()):
        if field_number in specs:
            specs[field_number].update(_iter_protobuf_fields(message))
        elif field_number == 1:
            piece = dict(_iter_protobuf_fields(message))
            piece_text = piece[1].decode()
            piece_type = piece.get(3, _NORMAL)
            surface = b""
            if piece_type == _NORMAL:
                surface = piece_text.replace(SPACE_MARK, " ").encode()
                ids[surface] = len(surfaces)
            elif piece_type == _BYTE:
                surface = bytes([int(piece_text[1:-1], 16)])
                byte_ids[surface] = len(surfaces)
            elif piece_type == _UNKNOWN:
                surface = " ⁇ ".encode()
            elif piece_type != _CONTROL:
                raise ValueError(f"{path} has user-defined or unused pieces")
            surfaces.append(surface)
            scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
    model_type = specs[2].get(3, _UNIGRAM)
    normalizer_spec = specs[3]
    normalizes_text = normalizer_spec.get(2) or normalizer_spec.get(4, True)
    if model_type not in (_UNIGRAM, _BPE) or normalizes_text or len(byte_ids) < 256:
        raise ValueError(f"{path} is not a lossless BPE or unigram model")
    ids_by_byte = [byte_ids[byte] for byte in sorted(byte_ids)]
    return PieceModel(
        surfaces,
        scores,
        ids,
        ids_by_byte,
        model_type == _BPE,
        bool(normalizer_spec.get(3, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
            yield field_number, value
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            yield field_number, message[offset : offset + size]
            offset += size


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 128:
        value = value | (message[offset] - 128) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
