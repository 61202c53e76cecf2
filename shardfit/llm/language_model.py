"""Train an n-gram language model on a full corpus, and score texts with it.

The model uses interpolated absolute discounting at every order, down to an additively smoothed unigram.
Nothing is pruned. The sorted n-grams are range-partitioned into equal-sized shards, each stored as an Elias-Fano
trie in its own file, so very frequent contexts span several shards instead of causing skew. Scoring shuffles each
block's n-grams to the shards, which return two bytes per word and order; the model is never broadcast.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shardfit.llm.arrays import groups, lengths_to_offsets, ranges
from shardfit.llm.frames import repartition_and_sort, materialize
from shardfit.llm.ngram_trie import (
    CERTAIN,
    IMPOSSIBLE,
    PROBABILITY_CODEBOOK,
    build_levels,
    quantize,
    sort_ngrams,
    traverse_trie,
)
from shardfit.llm.parcels import (
    SHUFFLE_CHUNK_SCHEMA,
    repartition_by_shard,
    iter_rows,
    batch_shuffle_chunks,
    unpack_shuffle_chunks,
    pack_array,
    build_shuffle_chunks,
    unpack,
)
from shardfit.llm.storage import mmap_arrays, scratch_folder, write_arrays
from shardfit.llm.vocabulary import (
    TokenBlock,
    Vocabulary,
    build_vocabulary,
    assign_word_ids,
)

# Pseudocount added to every unigram count, including that of the unknown word.
SMOOTHING_COUNT = 0.1
# Target number of tokens per shard. Shards exceed it once their count reaches MAX_SHARDS.
SHARD_TOKENS = 3 * 2**19
MAX_SHARDS = 2**16
SAMPLES_PER_SHARD = 32

_SHARD_COUNTS_SCHEMA = "shard long, edges string, arrays array<binary>"


@dataclass(frozen=True)
class NgramModel:
    """Handle to a model directory containing the vocabulary, the trie shards and the shard boundaries."""

    folder: str
    order: int
    n_shards: int
    vocabulary: Vocabulary

    @classmethod
    def load(cls, folder: str) -> NgramModel:
        """Load a model written by :func:`train_model`."""
        order, n_shards, *vocabulary_stats = mmap_arrays(folder, "model")[
            "figures"
        ].tolist()
        return cls(folder, order, n_shards, Vocabulary(folder, *vocabulary_stats))


def train_model(docs: DataFrame, folder: str, order: int = 3) -> NgramModel:
    """Train on all texts, treating null as empty, and write the model to a new shared ``folder``."""
    with scratch_folder(docs.sparkSession, "ngram-blocks") as scratch:
        return _train(docs, lit(True), scratch, folder, order)[0]


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, unigram_score, score`` for every row, including duplicate and null ids.

    The scores are log10 probabilities of the full text and its end token, under the unigram model and the full
    model respectively. ``n_known`` counts the tokens seen in training. A null or empty text is just an end token,
    and other columns are ignored. A model trained on an empty corpus has no known tokens and scores everything 0.
    """
    with scratch_folder(docs.sparkSession, "ngram-blocks") as scratch:
        return _score(assign_word_ids(docs, scratch, model.vocabulary), scratch, model)


def train_and_score(
    docs: DataFrame, is_training: Column, folder: str, order: int = 3
) -> tuple[NgramModel, DataFrame]:
    """Run :func:`train_model` where ``is_training`` is true, then :func:`score_documents` on all rows, tokenizing once."""
    with scratch_folder(docs.sparkSession, "ngram-blocks") as scratch:
        model, blocks = _train(docs, is_training, scratch, folder, order)
        return model, _score(blocks, scratch, model)


def _train(
    docs: DataFrame, is_training: Column, scratch: str, folder: str, order: int
) -> tuple[NgramModel, DataFrame]:
    if order < 2:
        raise ValueError("the order must be at least 2")
    vocabulary, blocks = build_vocabulary(docs, is_training, scratch, folder)

    stride = math.ceil(
        max(SHARD_TOKENS, vocabulary.n_tokens / MAX_SHARDS) / SAMPLES_PER_SHARD
    )
    sample = blocks.mapInArrow(
        partial(_sample_ngrams, scratch, order, stride), "key binary"
    ).toArrow()["key"]
    boundaries = np.unique(
        np.sort(np.array(sample.to_pylist(), f"S{8 * order}"))[
            SAMPLES_PER_SHARD::SAMPLES_PER_SHARD
        ]
    )
    write_arrays(folder, "boundaries", {"keys": boundaries.view(np.uint8)})
    model = NgramModel(folder, order, len(boundaries) + 1, vocabulary)

    ngram_counts = repartition_by_shard(
        blocks.mapInArrow(
            partial(_partition_ngrams, scratch, model, True), SHUFFLE_CHUNK_SCHEMA
        ),
        model.n_shards,
    )
    shards = materialize(
        ngram_counts.mapInArrow(partial(_write_trie, model), _SHARD_COUNTS_SCHEMA)
    )
    corrections = _compute_boundary_corrections(
        [
            json.loads(boundary_json)
            for (boundary_json,) in shards.select("edges").collect()
        ],
        order,
    )
    write_weights = partial(
        _write_weights, model, blocks.sparkSession.sparkContext.broadcast(corrections)
    )
    shards.mapInArrow(write_weights, "shard long").write.format("noop").mode(
        "overwrite"
    ).save()

    metadata = [
        order,
        model.n_shards,
        vocabulary.n_shards,
        vocabulary.n_tokens,
        vocabulary.n_words,
    ]
    write_arrays(folder, "model", {"figures": np.array(metadata)})
    return model, blocks


def _score(blocks: DataFrame, scratch: str, model: NgramModel) -> DataFrame:
    # If the corpus is much larger than the training corpus, spread each shard's lookups across several tasks.
    n_tokens = (
        blocks.selectExpr("sum(aggregate(n_tokens, 0L, (a, b) -> a + b))").first()[0]
        or 0
    )
    tasks_per_shard = max(
        1, round(n_tokens / max(model.vocabulary.n_tokens, SHARD_TOKENS))
    )
    requests = blocks.mapInArrow(
        partial(_partition_ngrams, scratch, model, False), SHUFFLE_CHUNK_SCHEMA
    )
    responses = repartition_by_shard(
        requests, model.n_shards, tasks_per_shard
    ).mapInArrow(partial(_look_up_ngrams, model), SHUFFLE_CHUNK_SCHEMA)
    combined = blocks.withColumn("shard", lit(-1)).unionByName(
        responses, allowMissingColumns=True
    )
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    return materialize(
        repartition_and_sort(combined, "block", "shard").mapInArrow(
            partial(_sum_scores, scratch, model), schema
        )
    )


def _ngram_codes(block: TokenBlock, order: int) -> np.ndarray:
    """Return, for each token, the n-gram in which it is the second word. Texts are padded with end tokens on both sides."""
    ends = np.repeat(lengths_to_offsets(block.n_tokens)[1:] - 1, block.n_tokens)
    next_codes = (
        block.codes[np.minimum(np.arange(offset, offset + len(ends)), ends)]
        for offset in range(1, order - 1)
    )
    return np.stack([np.roll(block.codes, 1), block.codes, *next_codes])


def _to_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode n-grams as byte strings that preserve their sort order."""
    return np.ascontiguousarray(ngrams.T, ">i8").view(f"S{8 * len(ngrams)}").ravel()


def _read_shard_boundaries(model: NgramModel) -> np.ndarray:
    """Return the sort key of the first n-gram in every shard except shard 0."""
    return mmap_arrays(model.folder, "boundaries")["keys"].view(f"S{8 * model.order}")


def _sample_ngrams(
    scratch: str, order: int, stride: int, batches: Iterator[pa.RecordBatch]
):
    for row in iter_rows(batches):
        block = TokenBlock.read(scratch, row)
        start = np.random.default_rng(row["block"]).integers(stride)
        positions = np.flatnonzero(np.repeat(block.learns, block.n_tokens))[
            start::stride
        ]
        keys = _to_sort_keys(block.ids[_ngram_codes(block, order)[:, positions]])
        yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})


def _partition_ngrams(
    scratch: str, model: NgramModel, counted: bool, batches: Iterator[pa.RecordBatch]
):
    """Partition each block's distinct n-grams by shard. If ``counted``, emit only training n-grams, with their counts."""
    boundaries = _read_shard_boundaries(model)
    for row in iter_rows(batches):
        block = TokenBlock.read(scratch, row)
        codes = _ngram_codes(block, model.order)
        if counted:
            codes = codes.compress(np.repeat(block.learns, block.n_tokens), axis=1)
        if codes.size:
            unique_idx, ranks = sort_ngrams(codes)
            ngrams = block.ids.take(codes.take(unique_idx, axis=1))
            shard_offsets = [
                0,
                *np.searchsorted(_to_sort_keys(ngrams), boundaries),
                len(unique_idx),
            ]
            arrays = [*ngrams, np.bincount(ranks)] if counted else ngrams
            yield build_shuffle_chunks(
                np.arange(model.n_shards), row["block"], shard_offsets, arrays
            )


def _write_trie(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a shard's counts and write its trie levels. Only the first and last node of a level can span shards.

    The next shard's first n-gram is included with a zero count, since n-grams sorting just before it share its context.
    """
    shard = TaskContext.get().partitionId()
    next_boundary = (
        _read_shard_boundaries(model)[shard : shard + 1]
        .view(">i8")
        .reshape(-1, model.order)
        .T
    )
    partial_counts = np.hstack(
        [
            np.pad(next_boundary, ((0, 1), (0, 0))),
            *(unpack_shuffle_chunks([row])[0] for row in iter_rows(batches)),
        ]
    )
    if not partial_counts.size:
        write_arrays(model.folder, f"trie-{shard}", {})
        return
    unique_idx, ranks = sort_ngrams(partial_counts[:-1])
    ngrams = partial_counts[:-1].take(unique_idx, axis=1)
    counts = np.bincount(ranks, partial_counts[-1]).astype(np.int64)
    levels, totals, fanouts = build_levels(ngrams, counts)
    write_arrays(model.folder, f"trie-{shard}", levels)

    def get_boundary_node(depth: int, index: int) -> tuple:
        fanout = fanouts[depth][index].item() if depth < len(fanouts) else 0
        return ngrams[: depth + 1, index].tolist(), totals[depth][index].item(), fanout

    boundary_stats = {
        "nodes": [
            [get_boundary_node(depth, index) for index in (0, -1)[: len(level)]]
            for depth, level in enumerate(totals)
        ],
        "rare": [
            [int(np.count_nonzero(level[1:-1] == frequency)) for frequency in (1, 2)]
            for level in totals
        ],
    }
    arrays = [pack_array(values) for values in totals + fanouts]
    yield pa.record_batch(
        {"shard": [shard], "edges": [json.dumps(boundary_stats)], "arrays": [arrays]}
    )


def _compute_boundary_corrections(
    shard_stats: list[dict], order: int
) -> tuple[dict, dict, list[float]]:
    """Return the global counts and fanouts of the shards' boundary nodes, and the discount for each order."""
    totals, fanouts, counts_of_counts = Counter(), Counter(), np.zeros((order, 2))
    for stats in shard_stats:
        counts_of_counts += stats["rare"]
        for words, total, fanout in (
            node for level in stats["nodes"] for node in level
        ):
            words = tuple(words)
            # Avoid double counting: a node that spans shards was counted as a child in each of them.
            fanouts[words[:-1]] -= words in totals
            totals[words] += total
            fanouts[words] += fanout
    for words, total in totals.items():
        if total <= 2:
            counts_of_counts[len(words) - 1, total - 1] += 1
    # Ney's discount estimate from the n-grams seen once (n1) and twice (n2), shrunk towards 0.75 when those are few.
    return (
        dict(totals),
        dict(fanouts),
        [(n1 + 3) / (n1 + 2 * n2 + 4) for n1, n2 in counts_of_counts.tolist()],
    )


def _write_weights(
    model: NgramModel, corrections, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    global_totals, global_fanouts, discounts = corrections.value
    for row in iter_rows(batches):
        arrays, boundary_nodes = (
            list(map(unpack, row["arrays"])),
            json.loads(row["edges"])["nodes"],
        )
        totals, fanouts = arrays[: model.order], arrays[model.order :]

        def apply_corrections(
            values: np.ndarray, nodes: list, global_values: dict
        ) -> np.ndarray:
            values = values.astype(float)
            values[0], values[-1] = (
                global_values[tuple(nodes[0][0])],
                global_values[tuple(nodes[-1][0])],
            )
            return values

        totals, weights = [
            apply_corrections(*level, global_totals)
            for level in zip(totals, boundary_nodes)
        ], {}
        for depth, local_fanouts in enumerate(fanouts, 1):
            discount = discounts[depth]
            context_totals = totals[depth - 1]
            weights[f"own{depth}"] = quantize(
                (totals[depth] - discount) / np.repeat(context_totals, local_fanouts)
            )
            corrected_fanouts = apply_corrections(
                local_fanouts, boundary_nodes[depth - 1], global_fanouts
            )
            weights[f"backoff{depth}"] = quantize(
                discount * corrected_fanouts / context_totals
            )
        write_arrays(model.folder, f"weights-{row['shard']}", weights)
        yield pa.record_batch({"shard": [row["shard"]]})


def _look_up_ngrams(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in batch_shuffle_chunks(batches, SHARD_TOKENS // 2):
        shard, (ngrams, lengths) = rows[0]["shard"], unpack_shuffle_chunks(rows)
        if levels := mmap_arrays(model.folder, f"trie-{shard}"):
            weights, (unique_idx, ranks) = mmap_arrays(
                model.folder, f"weights-{shard}"
            ), sort_ngrams(ngrams)
            codes = traverse_trie(
                levels, weights, ngrams.take(unique_idx, axis=1)
            ).take(ranks, axis=1)
        else:
            codes = np.tile(
                [[IMPOSSIBLE], [CERTAIN]], (model.order - 1, ngrams.shape[1])
            )
        yield build_shuffle_chunks(
            shard, [row["block"] for row in rows], lengths_to_offsets(lengths), codes
        )


def _sum_scores(
    scratch: str, model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    smoothed_total = model.vocabulary.n_tokens + SMOOTHING_COUNT * (
        model.vocabulary.n_words + 1
    )
    for row, *responses in map(pa.RecordBatch.to_pylist, groups(batches, "block")):
        block = TokenBlock.read(scratch, row)
        codes = (
            unpack_shuffle_chunks(responses)[0]
            .astype(np.uint8)
            .take(sort_ngrams(_ngram_codes(block, model.order))[1], axis=1)
        )
        counts = block.counts[block.codes]
        positions = ranges(0, block.n_tokens)
        starts = lengths_to_offsets(block.n_tokens)[:-1]
        probability = unigram = (counts + SMOOTHING_COUNT) / smoothed_total
        for lag in range(model.order - 1):
            # The n-gram ending at this token is a prefix of the one looked up for the token `lag` positions earlier.
            discounted_prob, backoff = PROBABILITY_CODEBOOK[
                np.roll(codes[2 * lag : 2 * lag + 2], lag, axis=1)
            ]
            probability = np.where(
                positions >= lag,
                np.minimum(discounted_prob + backoff * probability, 1),
                probability,
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "n_tokens": block.n_tokens,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "unigram_score": np.add.reduceat(np.log10(unigram), starts),
                "score": np.add.reduceat(np.log10(probability), starts),
            }
        )
