"""Read the vocabulary and normalization rules from a SentencePiece BPE model file."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Enum values for the piece types and the model type, as defined by the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
_BPE_MODEL_TYPE = 2
# Meta symbol that represents a space within a piece.
SPACE = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Each piece's text, merge score and type, indexed by id, plus the whitespace and character normalization rules."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_text: str
    character_map: dict[str, str]

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            self.pieces[piece_id]: piece_id
            for piece_id, entry_type in enumerate(self.types)
            if entry_type == piece_type
        }


def read_piece_model(path: str) -> PieceModel:
    """Read a model file. Models using features the encoder does not support are rejected rather than approximated."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (2, 3, 5)
    )
    model = PieceModel(
        pieces=[entry[1].decode() for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        types=[entry.get(3, NORMAL) for entry in entries],
        adds_prefix=bool(normalizer.get(3, True)),
        squeezes_spaces=bool(normalizer.get(4, True)),
        unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=(
            dict(_parse_character_map(normalizer[2])) if normalizer.get(2) else {}
        ),
    )
    unsupported = {
        "a type other than BPE": trainer.get(3) != _BPE_MODEL_TYPE,
        "spaces at the end of pieces": trainer.get(24),
        "a character map for decoding": denormalizer.get(2),
        "unescaped spaces": not normalizer.get(5, True)
        or any(" " in piece for piece in model.ids_of(USER_DEFINED)),
        "rules that write runs of spaces": any(
            "  " in text for text in model.character_map.values()
        ),
        "unused pieces": UNUSED in model.types,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} uses {' and '.join(reasons)}")
    return model


def _parse_character_map(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield ``(source, replacement)`` pairs from a byte-level double-array trie that points into a string table.

    A node's children are stored at its base XOR their labels, and its value, if any, is stored at the base.
    """
    trie_size = int.from_bytes(charsmap[:4], "little")
    units = struct.unpack_from(f"<{trie_size // 4}I", charsmap, 4)
    string_table = charsmap[4 + trie_size :]
    is_value_bit = 1 << 31
    has_value_bit = 1 << 8
    long_offset_bit = 1 << 9
    labels_by_base = defaultdict(list)
    for index, unit in enumerate(units):
        if (label := unit & 0xFF) and not unit & is_value_bit:
            labels_by_base[index ^ label].append(label)
    stack = [(0, b"")]
    while stack:
        index, source = stack.pop()
        base = index ^ (
            units[index] >> 10 << (8 if units[index] & long_offset_bit else 0)
        )
        if units[index] & has_value_bit:
            start = units[base] & ~is_value_bit
            yield source.decode(), string_table[
                start : string_table.index(0, start)
            ].decode()
        stack += [
            (base ^ label, source + bytes([label])) for label in labels_by_base[base]
        ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` for each field of a serialized Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
