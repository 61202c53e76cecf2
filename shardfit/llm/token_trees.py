"""Incremental token counting that applies edits without re-encoding the whole document.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each one independently. Each document
therefore stores a segment tree whose leaves are short runs of pre-tokens and whose nodes sum their character
and token counts. An edit is located through the character sums. The text is then re-split from just before the
edit until a new pre-token ends on an existing leaf boundary, and the affected leaves and their ancestors are updated.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from operator import add
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    collect_list,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
)

from shardfit.llm.arrays import BoundedCache, iter_text_chunks
from shardfit.llm.frames import (
    CHUNK_BYTES,
    broadcast_join_if_small,
    clean_text,
    select_id_and_text,
)

# Pre-tokenization regex used by the GPT-2 family of vocabularies.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A pre-token's end position is independent of the preceding text and needs at most this many characters of lookahead.
LOOKAHEAD = 2
# Number of pre-tokens in a new leaf. A leaf is split once edits grow it beyond twice this size.
LEAF_PRE_TOKENS = 16
REMEMBERED_PRE_TOKENS = 2**18

_TREES = "doc_id long, text string, n_tokens long, n_added long, n_encoded long, char_sums array<int>, token_sums array<int>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the BPE merge ranks from a ``.tiktoken`` file."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_trees(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokenize each document and return the state table to persist: ``doc_id, text, n_tokens`` and the segment trees.

    ``n_added`` is the change in token count from the last operation, and ``n_encoded`` is the number of pre-tokens
    it encoded. Null text is treated as empty and has no tokens. Duplicate rows and null ids pass through, and other
    columns are ignored.
    """
    return _map_trees(
        select_id_and_text(docs),
        ranks,
        lambda counter, row: TokenTree.of(row["text"], counter),
    )


def apply_edits(trees: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply each row's ``edits`` to a table from :func:`build_trees`, without a shuffle.

    ``edits`` is an array of ``start, end, replacement`` in code points, end-exclusive. Edits apply sequentially,
    each to the result of the previous one. Positions are clamped to the text, a null ``end`` inserts, a
    null ``replacement`` deletes, and a null array, edit or ``start`` is a no-op.
    """

    def apply_row_edits(counter: TokenCounter, row: dict) -> TokenTree:
        tree = TokenTree(row["text"], row["char_sums"], row["token_sums"], counter)
        for edit in row["edits"] or ():
            if edit["start"] is not None:
                tree.edit(edit["start"], edit["end"] or 0, edit["replacement"])
        return tree

    edits = transform(
        "edits", lambda e: e.withField("replacement", clean_text(e["replacement"]))
    )
    rows = trees.select(
        "doc_id", "text", "char_sums", "token_sums", array_compact(edits).alias("edits")
    )
    return _map_trees(rows, ranks, apply_row_edits)


def with_edit_log(trees: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add an ``edits`` column from a log of ``doc_id, sequence, start, end, replacement``, sorted by those columns.

    Edits with a null ``doc_id`` are ignored. A document's edits are collected into its row because each one
    depends on the previous one.
    """
    edit_log = edit_log.filter("doc_id IS NOT NULL")
    edits = sort_array(collect_list(struct("sequence", "start", "end", "replacement")))
    row_size = aggregate(
        "edits",
        lit(0.0),
        lambda acc, edit: acc + 5 + octet_length(clean_text(edit["replacement"])) / 8,
    )
    return broadcast_join_if_small(
        trees.drop("edits"),
        edit_log.groupBy("doc_id").agg(edits.alias("edits")),
        ["doc_id"],
        "left",
        row_size,
    )


def _map_trees(
    rows: DataFrame,
    ranks: dict[bytes, int],
    make_tree: Callable[[TokenCounter, dict], TokenTree],
) -> DataFrame:
    ranks_bc = rows.sparkSession.sparkContext.broadcast(ranks)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks_bc.value)
        sums_type = pa.list_(pa.int32())
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            trees = [make_tree(counter, row) for row in chunk.to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text": [tree.text for tree in trees],
                    "n_tokens": [tree.n_tokens for tree in trees],
                    "n_added": [
                        tree.n_tokens - tree.n_tokens_at_first for tree in trees
                    ],
                    "n_encoded": [tree.n_encoded for tree in trees],
                    "char_sums": pa.array([tree.chars for tree in trees], sums_type),
                    "token_sums": pa.array([tree.tokens for tree in trees], sums_type),
                }
            )

    return rows.mapInArrow(process_batches, _TREES)


class TokenCounter:
    """Splits text into pre-tokens and counts their tokens. Special tokens are treated as ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        encode = tiktoken.Encoding(
            "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.pattern = regex.compile(PRE_TOKEN)
        self._count = BoundedCache(
            lambda pre_token: len(encode(pre_token)), REMEMBERED_PRE_TOKENS
        ).__getitem__

    def leaves(
        self, pre_tokens: Sequence[str], n_leaves: int
    ) -> tuple[list[int], list[int]]:
        """Split the pre-tokens evenly into ``n_leaves`` runs and return each run's character and token counts."""
        runs = [
            pre_tokens[a:b]
            for a, b in pairwise(
                len(pre_tokens) * i // n_leaves for i in range(n_leaves + 1)
            )
        ]
        return [sum(map(len, run)) for run in runs], [
            sum(map(self._count, run)) for run in runs
        ]


class TokenTree:
    """A text and its segment tree. Node 1 is the root, node i has children 2i and 2i + 1, and leaves may be empty."""

    def __init__(
        self, text: str, chars: list[int], tokens: list[int], counter: TokenCounter
    ):
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self._counter = counter
        self.n_tokens_at_first = self.n_tokens
        self.n_encoded = 0

    @classmethod
    def of(cls, text: str, counter: TokenCounter) -> TokenTree:
        """Build a tree by tokenizing the whole text."""
        tree = cls(text, [0, 0], [0, 0], counter)
        tree._replace(1, 1, counter.pattern.findall(text))
        return tree

    @property
    def n_tokens(self) -> int:
        """The token count of the current text."""
        return self.tokens[1]

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters in ``[start, end)`` with ``replacement`` and update the counts."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        first_leaf, position = self._leaf_at(max(start - LOOKAHEAD, 0))
        last_leaf, boundary = self._leaf_at(end)
        boundary += self.chars[last_leaf] + len(replacement) - (end - start)
        self.text = self.text[:start] + replacement + self.text[end:]

        pre_tokens = []
        matches = self._counter.pattern.finditer(self.text, position)
        while position != boundary:
            if position < boundary:
                pre_tokens.append(next(matches)[0])
                position += len(pre_tokens[-1])
            else:
                last_leaf += 1
                boundary += self.chars[last_leaf]
        self._replace(first_leaf, last_leaf, pre_tokens)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset. The end of the text maps to the last leaf."""
        position = min(position, len(self.text) - 1)
        node = 1
        offset = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def _replace(self, first_leaf: int, last_leaf: int, pre_tokens: list[str]) -> None:
        """Distribute pre-tokens over the leaves from ``first_leaf`` to ``last_leaf``, adding leaves on overflow."""
        self.n_encoded += len(pre_tokens)
        fits = len(pre_tokens) <= 2 * LEAF_PRE_TOKENS * (last_leaf - first_leaf + 1)
        n_leaves = (
            last_leaf - first_leaf + 1 if fits else len(pre_tokens) // LEAF_PRE_TOKENS
        )
        for sums, leaves in zip(
            (self.chars, self.tokens), self._counter.leaves(pre_tokens, n_leaves)
        ):
            low, high = first_leaf, last_leaf + 1
            if fits:
                sums[low:high] = leaves
            else:
                leaves = list(
                    filter(None, sums[len(sums) // 2 : low] + leaves + sums[high:])
                )
                low = 1 << (len(leaves) - 1).bit_length()
                high = low + len(leaves)
                sums[:] = [0] * low + leaves + [0] * (low - len(leaves))
            while low > 1:
                low, high = low // 2, (high + 1) // 2
                sums[low:high] = map(
                    add, sums[2 * low : 2 * high : 2], sums[2 * low + 1 : 2 * high : 2]
                )
