"""Detect toxic passages as maximal-scoring segments of per-word log-odds.

Training learns which words and word stems indicate toxic documents. Each text is then converted to a sequence
of log-odds, slightly negative for ordinary words, whose maximal segments (Ruzzo and Tompa, 1999) are the
candidate passages. Scores of random segments in clean text follow an extreme-value distribution, which gives
each passage an E-value adjusted for document length (Karlin and Altschul, 1990 and 1993). Finally, the joint
significance of the passages is calibrated to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    desc,
    exp,
    greatest,
    lit,
    log,
    nvl,
    octet_length,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shardfit.functions.draws import uniform
from shardfit.functions.scalar import sigmoid
from shardfit.llm.arrays import (
    find,
    make_list_array,
    mix,
    lengths_to_offsets,
    is_run_start,
    lengths_to_run_ids,
    iter_text_chunks,
)
from shardfit.llm.frames import (
    broadcast_join_if_small,
    select_id_and_text,
    materialize,
    make_text_udf,
)
from shardfit.llm.parcels import (
    SHUFFLE_CHUNK_SCHEMA,
    repartition_by_shard,
    batch_shuffle_chunks,
    unpack_shuffle_chunks,
    build_shuffle_chunks,
)
from shardfit.llm.words import (
    WordSpans,
    hash_prefixes,
    hash_spans,
    is_alphanumeric,
    split_words,
)
from shardfit.operators.logistic import fit_ridge
from shardfit.runtime import get_parallelism

# Prefix lengths in bytes (at most 8) used as features alongside the full word, to cover inflections unseen in training.
STEM_BYTES = (4, 5, 6, 7, 8)
# Bytes of text a task processes at a time when counting features.
COUNTING_BYTES = 2**19
# Number of contexts a task buffers before deduplicating them. A vocabulary entry counts as two.
HELD_CONTEXTS = 2**20
# Bytes of input text per feature-counting shard.
SHARD_BYTES = 2**23
# A feature's log-likelihood ratio must be at least this multiple of the log of the feature count.
SIGNIFICANCE = 0.7
# Prior intercept and slope for calibrating the negative log p-value to log-odds.
PRIOR_CALIBRATION = (-4.0, 1.0)

_SEGMENTS_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, score: double>>"
)
_CONTEXTS_SCHEMA = f"{SHUFFLE_CHUNK_SCHEMA}, vocabulary array<binary>"
_COUNTS_SCHEMA = "feature long, toxic long, clean long"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with their log-odds, the null distribution of segment scores, and the calibration.

    Clean text of n words is expected to have ``rate * n * exp(-decay * s)`` segments that score s or more.
    """

    features: np.ndarray
    log_odds: np.ndarray
    gap_cost: float
    rate: float = 1.0
    decay: float = 1.0
    calibration: Sequence[float] = PRIOR_CALIBRATION


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 1_000_000,
    max_features: int = 1_000_000,
    prior_count: float = 0.5,
    min_log_odds: float = 2.5,
    gap_cost: float = 0.05,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    With more than ``max_labels`` labels, a hash-based sample of about that size is used. ``prior_count`` is the
    Dirichlet pseudo-count of each feature. The model keeps up to ``max_features`` significant features that reach
    ``min_log_odds``; every other word scores ``-gap_cost``. Null ids and other label values are ignored, and a
    document with conflicting labels is treated as toxic. Examples are deduplicated by text and label. A model
    trained without toxic examples never detects a passage.
    """
    valid_labels = (
        labels.selectExpr("cast(doc_id AS long)", "cast(toxic AS double)")
        .dropna()
        .where("toxic IN (0, 1)")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic") == 1).alias("is_toxic")
    )
    sample = valid_labels.where(
        uniform("toxicity-sample", 0, "doc_id") * valid_labels.count() < max_labels
    )
    texts = select_id_and_text(docs).withColumn("fingerprint", xxhash64("text"))
    grouped = broadcast_join_if_small(texts, sample, ["doc_id"]).groupBy(
        "fingerprint", "is_toxic"
    )
    unique_docs = materialize(
        grouped.agg(
            F.min("doc_id").alias("doc_id"),
            F.max(octet_length("text")).alias("n_bytes"),
        )
    )
    examples = broadcast_join_if_small(
        texts, unique_docs.drop("n_bytes"), ["doc_id", "fingerprint"]
    )

    counts = _count_features(
        examples, unique_docs.agg(F.sum("n_bytes")).first()[0] or 0
    )
    lexicon = _build_lexicon(counts, prior_count, min_log_odds, max_features)
    model = ToxicityModel(lexicon["feature"], lexicon["log_odds"], gap_cost)

    def scan_leave_one_out(df: DataFrame, log_odds: str) -> DataFrame:
        scan_udf = _make_scan_udf(
            docs.sparkSession, replace(model, log_odds=lexicon[log_odds])
        )
        return df.select("fingerprint", "is_toxic", scan_udf().alias("found"))

    # Scan each example with leave-one-out log-odds so that calibration does not overfit to memorised words.
    toxic = examples.where("is_toxic")
    clean = examples.where("NOT is_toxic")
    scanned = scan_leave_one_out(toxic, "less_toxic").unionByName(
        scan_leave_one_out(clean, "less_clean")
    )
    # Duplicates that also share a doc_id survive the join above, so drop them here.
    return _calibrate_model(
        model, materialize(scanned.distinct().select("is_toxic", "found.*"))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> DataFrame:
    """Return ``doc_id, score, passages`` for every row, including duplicates and null ids. Only ``text`` is scored.

    ``score`` is the probability that the text is toxic. ``passages`` holds ``start, end, score, e_value`` for
    each segment whose E-value is at most ``max_e_value``. Offsets are in code points and ``end`` is exclusive.
    Null and empty texts get no passages and the model's minimum score.
    """
    scanned = docs.select(
        "doc_id", _make_scan_udf(docs.sparkSession, model)().alias("found")
    ).select("doc_id", "found.*")
    segments = transform(
        "segments",
        lambda s: s.withField("e_value", exp(-_neg_log_e_value(model, s["score"]))),
    )
    passages = F.filter(segments, lambda s: s["e_value"] <= max_e_value)
    return scanned.select(
        "doc_id",
        _toxicity_probability(model).alias("score"),
        passages.alias("passages"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    scanned = docs.select(
        struct("*").alias("row"),
        _make_scan_udf(docs.sparkSession, model)().alias("found"),
    )
    return (
        scanned.select("row", "found.*")
        .where(_toxicity_probability(model) < threshold)
        .select("row.*")
    )


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal-scoring segment, in linear time.

    The arguments are the cumulative sums just before and just after each positive score in a sequence.
    """
    # Each entry also points to the nearest earlier entry that starts from a lower cumulative sum.
    stack: list[tuple[int, int, int]] = []
    for last in range(len(sums_before)):
        first, prev_lower = last, len(stack) - 1
        while True:
            while (
                prev_lower >= 0
                and sums_before[stack[prev_lower][0]] >= sums_before[first]
            ):
                prev_lower = stack[prev_lower][2]
            if prev_lower < 0 or sums_after[stack[prev_lower][1]] >= sums_after[last]:
                break
            merge_idx = prev_lower
            first, _, prev_lower = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, prev_lower))
    return [(first, last) for first, last, _ in stack]


def _count_features(examples: DataFrame, n_bytes: int) -> DataFrame:
    """Return ``feature, toxic, clean``: each feature's document frequency per class, counting duplicates once.

    In duplicates and near-duplicates a word has the same neighbouring words. Each count is therefore capped at
    the number of distinct contexts, which are identified by 64-bit hashes regardless of cardinality. A stem's
    count is likewise capped at its number of distinct words, so that one toxic word does not flag every word
    with the same prefix. ``n_bytes``, the total text size, only determines the number of shards.
    """
    n_shards = max(get_parallelism(examples), math.ceil(n_bytes / SHARD_BYTES))
    contexts = examples.select("text", "is_toxic").mapInArrow(
        partial(_partition_contexts, n_shards, HELD_CONTEXTS), _CONTEXTS_SCHEMA
    )
    # Stems are extracted only after partitioning by word, so the per-task counts of a stem can be summed.
    partial_counts = repartition_by_shard(contexts, n_shards).mapInArrow(
        partial(_count_contexts, n_shards, HELD_CONTEXTS), SHUFFLE_CHUNK_SCHEMA
    )
    return materialize(
        repartition_by_shard(partial_counts, n_shards).mapInArrow(
            partial(_sum_feature_counts, HELD_CONTEXTS), _COUNTS_SCHEMA
        )
    )


def _build_lexicon(
    counts: DataFrame, prior_count: float, min_log_odds: float, max_features: int
) -> dict[str, np.ndarray]:
    """Select significant features and compute their log-odds, in full and leaving out one toxic or clean document."""
    n_features, n_toxic, n_clean = counts.selectExpr(
        "count(*)", "nvl(sum(toxic), 0)", "nvl(sum(clean), 0)"
    ).first()
    toxic_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)

    def log_odds(toxic: Column, clean: Column) -> Column:
        log_ratio = log(
            (toxic / toxic_rate + prior_count)
            / (clean / (1 - toxic_rate) + prior_count)
        )
        terms = (
            n * log(try_divide(n, (toxic + clean) * p))
            for n, p in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
        )
        likelihood_ratio = sum(nvl(term, lit(0.0)) for term in terms)
        is_significant = likelihood_ratio >= SIGNIFICANCE * math.log1p(n_features)
        return when(is_significant & (log_ratio >= min_log_odds), log_ratio).otherwise(
            0.0
        )

    toxic, clean = col("toxic"), col("clean")
    scored = counts.where(toxic >= 1).select(
        "feature",
        log_odds(toxic, clean).alias("log_odds"),
        log_odds(toxic - 1, clean).alias("less_toxic"),
        log_odds(toxic, greatest(clean - 1, lit(0))).alias("less_clean"),
    )
    top_features = (
        scored.where("less_clean > 0")
        .orderBy(desc("less_clean"), "feature")
        .limit(max_features)
    )
    table = top_features.toArrow().sort_by("feature")
    return {name: table[name].to_numpy() for name in table.column_names}


def _calibrate_model(model: ToxicityModel, scanned: DataFrame) -> ToxicityModel:
    """Fit the extreme-value distribution to the segments of clean examples, then fit the probability calibration."""
    sum_exprs = [
        "n_words",
        "size(segments)",
        "aggregate(segments.score, 0D, (a, b) -> a + b)",
    ]
    n_words, n_segments, total_score = (
        scanned.where("NOT is_toxic")
        .selectExpr(*(f"nvl(sum({expr}), 0)" for expr in sum_exprs))
        .first()
    )
    model = replace(
        model,
        rate=(n_segments + 1) / (n_words + 1),
        decay=(n_segments + 1) / (total_score + 1),
    )
    features = array(lit(1.0), _neg_log_p_value(model))
    train_df = scanned.select(
        col("is_toxic").cast("double").alias("label"), features.alias("features")
    )
    intercept, slope = fit_ridge(train_df, 2, weight=1.0, center=PRIOR_CALIBRATION).coef
    return replace(model, calibration=(intercept, max(slope, 0.0)))


def _neg_log_e_value(model: ToxicityModel, score: Column) -> Column:
    """Return the negative log E-value of a segment."""
    return model.decay * score - log(model.rate * col("n_words"))


def _neg_log_p_value(model: ToxicityModel) -> Column:
    """Return the negative log of the smaller p-value: the best segment's, or the sum's over segments with E-value < 1."""
    normalized_scores = F.filter(
        transform("segments", lambda s: _neg_log_e_value(model, s["score"])),
        lambda x: x > 0,
    )
    total = aggregate(normalized_scores, lit(0.0), lambda acc, x: acc + x)
    n = F.size(normalized_scores)
    log_factorials = aggregate(
        sequence(lit(2), n), lit(0.0), lambda acc, k: acc + log(k) + log(k - 1)
    )
    joint = when((n > 1) & (total > n), total - (n - 1) * log(total) + log_factorials)
    return greatest(lit(0.0), array_max(normalized_scores), joint)


def _toxicity_probability(model: ToxicityModel) -> Column:
    intercept, slope = model.calibration
    return sigmoid(intercept + slope * _neg_log_p_value(model))


def _make_scan_udf(spark: SparkSession, model: ToxicityModel):
    lexicon = spark.sparkContext.broadcast((model.features, model.log_odds))
    gap_cost = model.gap_cost
    return make_text_udf(
        lambda: partial(_scan_texts, *lexicon.value, gap_cost), _SEGMENTS_SCHEMA
    )


def _extract_features(texts: pa.Array) -> tuple[WordSpans, np.ndarray, np.ndarray]:
    """Return the word spans, each word's index into the distinct words, and one feature row per distinct word."""
    words = split_words(pc.utf8_lower(texts), is_alphanumeric)
    codes, unique_hashes = pd.factorize(words.hashes())
    word_idx = np.empty(len(unique_hashes), np.int64)
    word_idx[codes] = np.arange(len(codes))
    features = np.repeat(unique_hashes[:, None], 1 + len(STEM_BYTES), axis=1)
    for column, size in enumerate(STEM_BYTES, 1):
        long_idx = np.flatnonzero(words.lengths[word_idx] >= size)
        features[long_idx, column] = ~hash_spans(
            words.data, words.starts[word_idx[long_idx]], np.full(len(long_idx), size)
        )
    return words, codes, features.view(np.int64)


def _extract_contexts(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word contexts and the vocabulary as two matrices sorted by word and class.

    The context matrix has rows for word, class and context. The vocabulary matrix has rows for word, class, the word's
    first eight bytes and, for each stem, the number of documents in which no earlier word has that stem.
    """
    words, codes, features = _extract_features(chunk["text"])
    doc_idx, hashes = lengths_to_run_ids(np.diff(words.offsets)), features[
        codes, 0
    ].view(np.uint64)
    context_hashes = np.zeros(len(doc_idx), np.uint64)
    same_doc = doc_idx[1:] == doc_idx[:-1]
    context_hashes[1:] += mix(hashes[:-1]) * same_doc
    context_hashes[:-1] -= hashes[1:] * same_doc

    # Keep only the first occurrence of each word in a document.
    first_idx = np.sort(
        np.unique(doc_idx * len(features) + codes, return_index=True)[1]
    )
    first_codes, doc_idx = codes[first_idx], doc_idx[first_idx]
    key = (
        features[first_codes, 0],
        chunk["is_toxic"].to_numpy(zero_copy_only=False)[doc_idx],
    )
    is_first = [
        ~pd.Index(
            pd.factorize(stems)[0][first_codes] * len(chunk) + doc_idx
        ).duplicated()
        for stems in features.T[1:]
    ]
    contexts = np.stack([*key, mix(context_hashes[first_idx]).view(np.int64)])
    vocabulary = np.stack([*key, words.heads(first_idx).view(np.int64), *is_first])
    return _deduplicate_contexts(contexts), _aggregate_vocabulary(vocabulary)


def _sum_by_key(*parts: np.ndarray, n_keys: int, n_sums: int) -> np.ndarray:
    """Group entries by the first ``n_keys`` rows and sum the last ``n_sums`` rows. The result is sorted by key."""
    entries = np.hstack(parts)
    entries = entries[:, np.lexsort(entries[:n_keys][::-1])]
    starts = np.flatnonzero(
        np.any([is_run_start(key) for key in entries[:n_keys]], axis=0)
    )
    group_fields, sum_fields = np.split(entries, [len(entries) - n_sums])
    return np.vstack(
        [group_fields[:, starts], np.add.reduceat(sum_fields, starts, axis=1)]
    )


_deduplicate_contexts = partial(_sum_by_key, n_keys=3, n_sums=0)
_aggregate_vocabulary = partial(_sum_by_key, n_keys=2, n_sums=len(STEM_BYTES))
_aggregate_counts = partial(_sum_by_key, n_keys=2, n_sums=2)


def _partition_by_feature(
    n_shards: int, features: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    """Range-partition the entries into shuffle chunks by feature hash. ``features`` must be sorted ascending."""
    shards = ((features >> 32) + 2**31) * n_shards >> 32
    offsets = np.searchsorted(shards, np.arange(n_shards + 1))
    return build_shuffle_chunks(
        np.arange(n_shards), 0, offsets, entries.view(np.uint64)
    )


def _partition_contexts(
    n_shards: int, max_held: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, is_toxic, context = _deduplicate_contexts(
            *(contexts for contexts, _ in buffer)
        )
        vocabulary = _aggregate_vocabulary(*(entries for _, entries in buffer))
        # The vocabulary has the same words and classes in the same order, so contexts need not repeat them.
        batch = _partition_by_feature(
            n_shards,
            word,
            np.stack([is_run_start(word) | is_run_start(is_toxic), context]),
        )
        return batch.append_column(
            "vocabulary",
            _partition_by_feature(n_shards, vocabulary[0], vocabulary)["arrays"],
        )

    buffer = []
    for chunk in iter_text_chunks(batches, COUNTING_BYTES):
        buffer.append(_extract_contexts(chunk))
        if (
            sum(
                contexts.shape[1] + 2 * vocabulary.shape[1]
                for contexts, vocabulary in buffer
            )
            >= max_held
        ):
            yield build_batch(buffer)
            buffer = []
    if buffer:
        yield build_batch(buffer)


def _merge_shard_contexts(
    max_held: int, batches: Iterator[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's merged vocabulary and the number of distinct contexts for each entry."""
    contexts = np.empty((3, 0), np.int64)
    vocabulary = np.empty((3 + len(STEM_BYTES), 0), np.int64)
    # Each context may come with a vocabulary entry, which counts as two more against the buffer limit.
    for chunks in batch_shuffle_chunks(batches, max_held // 3):
        (is_entry_start, context), entries = (
            unpack_shuffle_chunks(chunks)[0],
            unpack_shuffle_chunks(chunks, "vocabulary")[0],
        )
        contexts = _deduplicate_contexts(
            contexts, np.vstack([entries[:2, np.cumsum(is_entry_start) - 1], context])
        )
        vocabulary = _aggregate_vocabulary(vocabulary, entries)
    return vocabulary, np.bincount(
        np.cumsum(is_run_start(contexts[0]) | is_run_start(contexts[1])) - 1
    )


def _count_contexts(
    n_shards: int, max_held: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle chunks of feature, class, context count and document count for a shard's words and stems."""
    vocabulary, n_contexts = _merge_shard_contexts(max_held, batches)
    word, is_toxic, prefix, *stem_doc_counts = vocabulary
    # A word has one context per document, so its document count is never the minimum and need not be computed.
    yield _partition_by_feature(
        n_shards, word, np.stack([word, is_toxic, n_contexts, n_contexts])
    )

    def count_stems(size: int, n_docs: np.ndarray) -> np.ndarray:
        long_idx, hashes = hash_prefixes(prefix, size)
        return _aggregate_counts(
            np.stack(
                [
                    ~hashes.view(np.int64),
                    is_toxic[long_idx],
                    np.ones_like(long_idx),
                    n_docs[long_idx],
                ]
            )
        )

    stems = _aggregate_counts(*map(count_stems, STEM_BYTES, stem_doc_counts))
    yield _partition_by_feature(n_shards, stems[0], stems)


def _sum_feature_counts(
    max_held: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = np.empty((4, 0), np.int64)
    for chunks in batch_shuffle_chunks(batches, max_held):
        entries = _aggregate_counts(entries, unpack_shuffle_chunks(chunks)[0])
    feature, is_toxic, n_contexts, n_docs = entries
    is_new_feature = is_run_start(feature)
    counts = np.zeros((2, np.count_nonzero(is_new_feature)), np.int64)
    counts[is_toxic, np.cumsum(is_new_feature) - 1] = np.minimum(n_contexts, n_docs)
    yield pa.record_batch(
        {"feature": feature[is_new_feature], "toxic": counts[1], "clean": counts[0]}
    )


def _scan_texts(
    known: np.ndarray, log_odds: np.ndarray, gap_cost: float, texts: pa.Array
) -> pa.Array:
    words, codes, features = _extract_features(texts)
    matched_idx, lexicon_idx = find(known, features.ravel())
    word_scores = np.zeros(len(features))
    np.maximum.at(word_scores, matched_idx // features.shape[1], log_odds[lexicon_idx])
    hits = np.flatnonzero(word_scores[codes] > 0)

    segments = []
    for text_idx, (start, stop) in enumerate(
        pairwise(np.searchsorted(hits, words.offsets).tolist())
    ):
        if start < stop:
            text_hits = hits[start:stop]
            hit_scores = word_scores[codes[text_hits]]
            sums_after = np.cumsum(hit_scores) - gap_cost * (
                text_hits - text_hits[0] - np.arange(len(text_hits))
            )
            sums_before = sums_after - hit_scores
            for first, last in find_maximal_segments(
                sums_before.tolist(), sums_after.tolist()
            ):
                segments.append(
                    (
                        text_idx,
                        text_hits[first],
                        text_hits[last],
                        sums_after[last] - sums_before[first],
                    )
                )

    table = np.array(
        segments,
        dtype=[("text", "i8"), ("first", "i8"), ("last", "i8"), ("score", "f8")],
    )
    start = words.code_points(table["text"], words.starts[table["first"]])
    end = words.code_points(
        table["text"], words.starts[table["last"]] + words.lengths[table["last"]]
    )
    spans = pa.StructArray.from_arrays(
        [start, end, table["score"]], ["start", "end", "score"]
    )
    spans_by_text = make_list_array(
        lengths_to_offsets(np.bincount(table["text"], minlength=len(texts))), spans
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), spans_by_text], ["n_words", "segments"]
    )
