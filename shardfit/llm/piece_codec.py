"""Backtracking SentencePiece encoder and a decoder, both matching the library's output exactly.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is reproduced when
that pair's text is encoded on its own. The encoder therefore never runs merges over a whole text. It takes the
longest piece that an Aho-Corasick automaton matches at the current position, falls back to shorter ones until
one is compatible with the previous piece, and backtracks from positions where none is. A bitfield records those
failed positions, which keeps the running time linear.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from shardfit.llm.arrays import (
    BoundedCache,
    make_list_array,
    lengths_to_offsets,
    is_run_start,
    ranges,
    iter_text_chunks,
)
from shardfit.llm.frames import CHUNK_BYTES, select_id_and_text
from shardfit.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from shardfit.llm.piece_normalizer import Normalizer

# Per-worker cache sizes for encoded words and for piece-pair compatibility checks.
WORD_CACHE_SIZE = 2**18
PAIR_CACHE_SIZE = 2**18

_NO_MERGE = float("-inf")


def encode_documents(
    docs: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id, ids`` for every row, without BOS or EOS ids; ``round_trip`` adds the ``decoded`` text.

    Null and empty texts produce no ids. Duplicate rows and null ``doc_id`` values pass through, other
    columns are ignored, and no shuffle is needed.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"model": vars(model)})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the codec there keeps the encoder's caches warm.
        if "codec" not in broadcast_state.value:
            broadcast_state.value["codec"] = [
                cls(PieceModel(**broadcast_state.value["model"]))
                for cls in (Encoder, Decoder)
            ]
        encoder, decoder = broadcast_state.value["codec"]
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            result = pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": encoder.encode(chunk["text"])}
            )
            yield (
                result.append_column("decoded", decoder.decode(result["ids"]))
                if round_trip
                else result
            )

    return select_id_and_text(docs).mapInArrow(
        encode, "doc_id long, ids array<int>" + ", decoded string" * round_trip
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, text``. Null lists count as empty; out-of-vocabulary ids are errors."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(vars(model))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(PieceModel(**broadcast_model.value)).decode, batches)

    ids = coalesce("ids", F.array()).cast("array<int>")
    return encoded.select("doc_id", arrow_udf(decode, "string")(ids).alias("text"))


class Encoder:
    """Splits texts into *words* at boundaries that no piece can span, and encodes each distinct word once.

    A user-defined piece is its own word. Without byte fallback, consecutive unknown characters get one unknown id.
    """

    def __init__(self, model: PieceModel):
        self._normalizer = Normalizer(model)
        # Lookup table by byte pair: true if the bytes belong to the same character or are adjacent in some piece.
        self._is_bound = np.tile(np.arange(256) & 0xC0 == 0x80, (256, 1))
        for piece in model.ids_of(NORMAL):
            for first, second in pairwise(piece.replace(SPACE, " ").encode()):
                self._is_bound[first, second] = True
        user_pieces = sorted(
            (
                piece.replace(SPACE, " ").encode()
                for piece in model.ids_of(USER_DEFINED)
            ),
            reverse=True,
        )
        self._fixed = (
            re.compile(b"|".join(map(re.escape, user_pieces))) if user_pieces else None
        )
        self._unknown = None if BYTE in model.types else model.types.index(UNKNOWN)
        self._words = BoundedCache(_BacktrackingEncoder(model).encode, WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalized = list(
            map(self._normalizer.normalize, texts.cast(pa.binary()).to_pylist())
        )
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, normalized)))
        word_offsets = self._cuts(data, text_offsets)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()

        packed = list(
            map(
                self._words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        indices = words.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed), np.int32)[
            ranges(lengths_to_offsets(lengths)[indices], lengths[indices])
        ]
        offsets = lengths_to_offsets(lengths[indices])[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if self._unknown is not None:
            keep_mask = (ids != self._unknown) | is_run_start(ids)
            keep_mask[offsets[offsets < len(ids)]] = True
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return make_list_array(offsets, ids)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each word in the concatenated texts, followed by the end offset of the last."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_bound.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        for text_span in pairwise(text_offsets.tolist()) if self._fixed else ():
            for start, end in map(
                re.Match.span, self._fixed.finditer(data, *text_span)
            ):
                is_boundary[start + 1 : end], is_boundary[[start, end]] = False, True
        return np.flatnonzero(is_boundary).astype(np.int32)


class _BacktrackingEncoder:
    """Encodes a single word as packed piece ids."""

    def __init__(self, model: PieceModel):
        self._scores = {
            piece: model.scores[piece_id]
            for piece, piece_id in model.ids_of(NORMAL).items()
        }
        self._ids = {
            piece: _pack_ids([piece_id])
            for piece, piece_id in model.ids_of(NORMAL).items()
        }
        self._fixed_ids = {
            piece.replace(SPACE, " "): _pack_ids([piece_id])
            for piece, piece_id in model.ids_of(USER_DEFINED).items()
        }
        self._byte_ids = {
            _parse_byte_piece(piece): piece_id
            for piece, piece_id in model.ids_of(BYTE).items()
        }
        self._unknown = model.types.index(UNKNOWN)

        # The automaton scans the reversed word, so at each character it reports the pieces that start there.
        self._automaton = ahocorasick.Automaton()
        for piece in self._scores:
            prefixes = (piece[:length] for length in range(len(piece), 1, -1))
            self._automaton.add_word(
                piece[::-1], (*filter(self._scores.__contains__, prefixes), piece[0])
            )
        self._automaton.make_automaton()
        self._compatible = BoundedCache(
            partial(_is_valid_piece_pair, self._scores), PAIR_CACHE_SIZE
        )

    def encode(self, word: str) -> bytes:
        """Encode a word. Positions index the reversed word, so the last character is 0 and the end is -1."""
        if word in self._fixed_ids:
            return self._fixed_ids[word]
        reversed_word = word.replace(" ", SPACE)[::-1]
        compatible = self._compatible
        ids = self._ids
        longest_matches = dict(reversed(list(self._automaton.iter(reversed_word))))
        failed = bytearray(len(word) // 8 + 1)
        stack = [""]
        position = len(word) - 1
        while position >= 0:
            for piece in longest_matches.get(position) or reversed_word[position]:
                next_position = position - len(piece)
                if (
                    not failed[next_position >> 3] >> (next_position & 7) & 1
                    and compatible[stack[-1], piece]
                ):
                    stack.append(piece)
                    position = next_position
                    break
            else:
                failed[position >> 3] |= 1 << (position & 7)
                position += len(stack.pop())
        return b"".join([ids.get(piece) or self._spelled(piece) for piece in stack[1:]])

    def _spelled(self, character: str) -> bytes:
        """Encode an out-of-vocabulary character with byte fallback if available, otherwise as the unknown id."""
        return _pack_ids(
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._unknown]
        )


class Decoder:
    """Decodes piece ids to text. Each invalid UTF-8 byte is replaced with U+FFFD."""

    def __init__(self, model: PieceModel):
        def get_surface_form(piece: str, piece_type: int) -> bytes:
            text = {CONTROL: "", UNKNOWN: model.unknown_text}.get(
                piece_type, piece.replace(SPACE, " ")
            )
            return (
                bytes([_parse_byte_piece(piece)])
                if piece_type == BYTE
                else text.encode()
            )

        self._model = model
        self._surfaces = pa.array(
            map(get_surface_form, model.pieces, model.types), pa.binary()
        )
        self._is_control = np.array(model.types) == CONTROL

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to a string."""
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        # A control piece decodes to no text, but it still terminates a byte sequence.
        boundaries = np.union1d(offsets, np.flatnonzero(self._is_control[flat_ids]))
        joined = pc.binary_join(
            make_list_array(boundaries, self._surfaces.take(flat_ids)), b""
        )
        runs = list(map(_decode_utf8, joined.to_pylist()))
        run_offsets = np.searchsorted(boundaries, offsets)
        texts = ("".join(runs[start:stop]) for start, stop in pairwise(run_offsets))
        prefix_lengths = (
            self._added_spaces(flat_ids[start:stop])
            for start, stop in pairwise(offsets)
        )
        return pa.array(
            [
                text[prefix_length:]
                for text, prefix_length in zip(texts, prefix_lengths)
            ],
            pa.string(),
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that are encoding artifacts rather than part of the text."""
        model, count = self._model, 0
        for piece in (
            model.pieces[piece_id] for piece_id in ids if not self._is_control[piece_id]
        ):
            count += (model.adds_prefix or model.squeezes_spaces) and piece.startswith(
                SPACE
            )
            if piece != SPACE or not model.squeezes_spaces:
                break
        return count


def _is_valid_piece_pair(scores: dict[str, float], pair: tuple[str, str]) -> bool:
    """Check that BPE merging (highest score first, leftmost on ties) rebuilds both pieces from their characters."""
    left, right = pair
    parts, boundary = list(left + right), len(left)
    merge_scores = [scores.get(a + b, _NO_MERGE) for a, b in pairwise(parts)]
    while merge_scores and (best_score := max(merge_scores)) > _NO_MERGE:
        i = merge_scores.index(best_score)
        if i + 1 == boundary:
            return False
        boundary -= i < boundary
        parts[i] += parts.pop(i + 1)
        del merge_scores[i]
        if i > 0:
            merge_scores[i - 1] = scores.get(parts[i - 1] + parts[i], _NO_MERGE)
        if i < len(merge_scores):
            merge_scores[i] = scores.get(parts[i] + parts[i + 1], _NO_MERGE)
    return len(parts) == 1 + bool(left)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
