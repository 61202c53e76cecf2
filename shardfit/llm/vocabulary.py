"""Tokenize a corpus into blocks of word ids and build a sharded vocabulary of word counts.

Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended to each text.
Words are identified by 64-bit hashes. The vocabulary is range-partitioned by hash, so it has no size limit.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, nvl

from shardfit.llm.arrays import find, groups, make_list_array, iter_text_chunks
from shardfit.llm.frames import clean_text, repartition_and_sort, materialize
from shardfit.llm.parcels import (
    SHUFFLE_CHUNK_SCHEMA,
    repartition_by_shard,
    iter_rows,
    unpack_shuffle_chunks,
    pack_array,
    build_shuffle_chunks,
    unpack,
)
from shardfit.llm.storage import mmap_arrays, scratch_folder, write_arrays
from shardfit.llm.words import is_not_blank, split_words

# Out-of-vocabulary words have id 0, and all other words have ids greater than the end token's.
END_TOKEN_ID = 1
# Bytes of text per block, and the number of block word-list entries aggregated by each vocabulary shard.
BLOCK_BYTES = 2**23
SHARD_ENTRIES = 2**21

_BLOCKS_SCHEMA = "name string, doc_ids array<long>, learns array<boolean>, n_tokens array<long>, n_words long"


@dataclass(frozen=True)
class Vocabulary:
    """Location of the vocabulary shards, with the total and distinct token counts."""

    folder: str
    n_shards: int
    n_tokens: int
    n_words: int


@dataclass(frozen=True)
class TokenBlock:
    """The concatenated tokens of one block. ``codes`` index into ``ids`` and ``counts``; ``ids`` is sorted ascending."""

    codes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    n_tokens: np.ndarray
    learns: np.ndarray

    @classmethod
    def read(cls, folder: str, row: dict) -> TokenBlock:
        """Load the block described by a row from :func:`assign_word_ids`."""
        ids, counts = unpack_shuffle_chunks([row])[0]
        ids, first_idx, inverse = np.unique(ids, return_index=True, return_inverse=True)
        codes = inverse[unpack(mmap_arrays(folder, row["name"])["codes"].tobytes())]
        return cls(
            codes,
            ids,
            counts[first_idx],
            np.array(row["n_tokens"]),
            np.array(row["learns"]),
        )


def assign_word_ids(
    docs: DataFrame, blocks_folder: str, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize all texts once into files under ``blocks_folder`` and return one row per block with its word ids.

    The per-block lists of word hashes are larger than the tokens, so they are deleted after the lookup.
    """
    with scratch_folder(docs.sparkSession, "word-lists") as lists:
        return _look_up_words(
            _tokenize_texts(docs, lit(False), blocks_folder, lists), lists, vocabulary
        )


def build_vocabulary(
    docs: DataFrame, is_training: Column, blocks_folder: str, folder: str
) -> tuple[Vocabulary, DataFrame]:
    """Write the vocabulary of the ``is_training`` texts to ``folder`` and apply it as in :func:`assign_word_ids`."""
    with scratch_folder(docs.sparkSession, "word-lists") as lists:
        blocks = _tokenize_texts(docs, is_training, blocks_folder, lists)
        vocabulary = _count_words(blocks, lists, folder)
        return vocabulary, _look_up_words(blocks, lists, vocabulary)


def _tokenize_texts(
    docs: DataFrame, is_training: Column, blocks_folder: str, lists: str
) -> DataFrame:
    """Write each block's tokens and word list, and return one metadata row per block."""
    texts = docs.select(
        col("doc_id").cast("long"), nvl(is_training, lit(False)), clean_text()
    )
    blocks = texts.toDF("doc_id", "learns", "text").mapInArrow(
        partial(_write_blocks, blocks_folder, lists), _BLOCKS_SCHEMA
    )
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _count_words(blocks: DataFrame, lists: str, folder: str) -> Vocabulary:
    """Count the tokens in the training texts. Within a shard, more frequent words get smaller ids."""
    n_shards = _n_shards(blocks)
    words = blocks.select("block", "name").mapInArrow(
        partial(_partition_words, lists, n_shards, True), SHUFFLE_CHUNK_SCHEMA
    )
    totals = repartition_by_shard(words, n_shards).mapInArrow(
        partial(_write_shard, folder, n_shards), "tokens long, words long"
    )
    return Vocabulary(
        folder,
        n_shards,
        *materialize(totals).agg(F.sum("tokens"), F.sum("words")).first(),
    )


def _look_up_words(blocks: DataFrame, lists: str, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``arrays`` column with each block's word ids and counts, both 0 for out-of-vocabulary words."""
    build_requests = partial(_partition_words, lists, vocabulary.n_shards, False)
    tasks_per_shard = math.ceil(_n_shards(blocks) / vocabulary.n_shards)
    requests = repartition_by_shard(
        blocks.select("block", "name").mapInArrow(build_requests, SHUFFLE_CHUNK_SCHEMA),
        vocabulary.n_shards,
        tasks_per_shard,
    )
    results = repartition_and_sort(
        requests.mapInArrow(
            partial(_look_up_shard_words, vocabulary), SHUFFLE_CHUNK_SCHEMA
        ),
        "block",
        "shard",
    )
    joined = (
        results.mapInArrow(_merge_shuffle_chunks, SHUFFLE_CHUNK_SCHEMA)
        .drop("shard")
        .hint("merge")
        .join(blocks, "block")
    )
    return materialize(repartition_and_sort(joined, "block"))


def _n_shards(blocks: DataFrame) -> int:
    return math.ceil((blocks.agg(F.sum("n_words")).first()[0] or 1) / SHARD_ENTRIES)


def _write_blocks(
    folder: str, lists: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, BLOCK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]), is_not_blank)
        # Hash 0 is reserved for the end token.
        codes, hashes = pd.factorize(
            np.insert(np.maximum(words.hashes(), 1), words.offsets[1:], 0), sort=True
        )
        n_tokens = np.diff(words.offsets) + 1
        is_training = np.repeat(
            chunk["learns"].to_numpy(zero_copy_only=False), n_tokens
        )
        counts = np.bincount(codes[is_training], minlength=len(hashes))
        name = uuid.uuid4().hex
        write_arrays(
            lists, name, {"hashes": hashes, "counts": counts.astype(np.uint32)}
        )
        write_arrays(
            folder, name, {"codes": np.frombuffer(pack_array(codes), np.uint8)}
        )
        per_text = {
            "doc_ids": chunk["doc_id"],
            "learns": chunk["learns"],
            "n_tokens": n_tokens,
        }
        columns = {
            column: make_list_array([0, len(chunk)], values)
            for column, values in per_text.items()
        }
        yield pa.record_batch({"name": [name], **columns, "n_words": [len(hashes)]})


def _partition_words(
    lists: str, n_shards: int, counted: bool, batches: Iterator[pa.RecordBatch]
):
    boundaries = np.arange(n_shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_shards
    )
    for row in iter_rows(batches):
        word_list = mmap_arrays(lists, row["name"])
        arrays = (
            [values[word_list["counts"] > 0] for values in word_list.values()]
            if counted
            else [word_list["hashes"]]
        )
        offsets = [*np.searchsorted(arrays[0], boundaries), len(arrays[0])]
        yield build_shuffle_chunks(np.arange(n_shards), row["block"], offsets, arrays)


def _write_shard(
    folder: str, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    rows = list(iter_rows(batches))
    input_hashes, partial_counts = (
        unpack_shuffle_chunks(rows)[0] if rows else np.zeros((2, 0), np.int64)
    )
    hashes, word_idx = np.unique(input_hashes.view(np.uint64), return_inverse=True)
    counts = np.zeros(len(hashes), np.int64)
    ids = np.empty(len(hashes), np.int64)
    np.add.at(counts, word_idx, partial_counts)
    ids[np.argsort(-counts, kind="stable")] = (
        END_TOKEN_ID + 1 + shard + n_shards * np.arange(len(hashes))
    )
    ids[hashes == 0] = END_TOKEN_ID
    downcast = {
        name: a.astype(np.min_scalar_type(a.max(initial=0)))
        for name, a in (("ids", ids), ("counts", counts))
    }
    write_arrays(folder, f"words-{shard}", {"hashes": hashes, **downcast})
    yield pa.record_batch({"tokens": [counts.sum()], "words": [len(hashes)]})


def _look_up_shard_words(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        shard_arrays = mmap_arrays(vocabulary.folder, f"words-{row['shard']}")
        query_hashes = unpack(row["arrays"][0]).view(np.uint64)
        matched_idx, vocab_idx = find(shard_arrays["hashes"], query_hashes)
        result = np.zeros((2, len(query_hashes)), np.int64)
        result[0, matched_idx], result[1, matched_idx] = (
            shard_arrays["ids"][vocab_idx],
            shard_arrays["counts"][vocab_idx],
        )
        yield build_shuffle_chunks(
            row["shard"], row["block"], [0, len(query_hashes)], result
        )


def _merge_shuffle_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in map(pa.RecordBatch.to_pylist, groups(batches, "block")):
        arrays, lengths = unpack_shuffle_chunks(rows)
        yield build_shuffle_chunks(0, rows[0]["block"], [0, sum(lengths)], arrays)
