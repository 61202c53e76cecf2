"""Jaccard similarity self-join of documents over their word shingles, using the Chosen Path algorithm.

The search follows Christiani, Pagh and Sivertsen (2018). Each set is represented by a fixed number of MinHash
tokens. A run starts with all sets in one bucket and splits it recursively: a bucket samples some token
positions, and the sets that share the token at a sampled position form a child bucket. Small buckets are compared
by brute force, as are buckets too uniform for splitting to help, which :mod:`.linking` distributes across many
tasks. Runs are repeated until a pair at the threshold shares a bucket with the target probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_repeat,
    array_size,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shardfit.functions.draws import uniform
from shardfit.llm.arrays import (
    as_matrix,
    make_list_array,
    lengths_to_run_ids,
    label_components,
    rebatch_by_key,
)
from shardfit.llm.frames import (
    broadcast_join_if_small,
    clean_text,
    repartition_and_sort,
    select_id_and_text,
    materialize,
    make_text_udf,
    with_group_aggregates,
)
from shardfit.llm.linking import (
    collapse_exact_duplicates,
    assign_duplicate_classes,
    verify_clusters,
)
from shardfit.llm.words import is_not_blank, build_shingle_sets
from shardfit.runtime import union_all

N_TOKENS = 128
# Buckets of up to this many sets are compared by brute force.
SMALL_BUCKET = 256
# Split levels between consecutive shuffles, and the depth assumed when computing the initial number of runs.
SPLITS_PER_ROUND = 3
PLANNED_DEPTH = 9
# A larger bucket is not split if the mean similarity of a sample of its sets exceeds this fraction of the threshold.
UNIFORM_SHARE = 0.75
UNIFORM_SAMPLE = 24
# Pairs are verified exactly unless their MinHash estimate is more than this many standard errors below the threshold.
SLACK = 4.5
# Shingles per dense matrix product when intersecting two blocks of sets.
PRODUCT_WIDTH = 4096

_SKETCH = "fingerprint binary, n_bytes long, tokens array<short>"


@dataclass(frozen=True)
class Similarity:
    """Similarity criteria for linking two texts, and the minimum recall for pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                f"needs shingle_words >= 1, threshold in (0, 1] and recall in (0, 1): {self}"
            )


def cluster_by_jaccard(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id, n_links, class_id``: each document's direct link count and its component's minimum id.

    Text is lower-cased and split on whitespace. Every link is verified against the full texts, and the
    threshold is inclusive. A text shorter than one shingle links only to its exact duplicates; a null or
    blank text is never linked. Rows with a null ``doc_id`` are dropped. Rows with the same ``doc_id`` count
    as one document, whose text is chosen by hash if they differ. Other columns are ignored.
    """
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("choice", xxhash64("text"))
    )
    sketch_udf = make_text_udf(lambda: partial(_sketch_texts, similarity), _SKETCH)
    sketches = texts.select(
        col("doc_id").alias("id"), "choice", sketch_udf().alias("sketch")
    )
    deduped_sketches = sketches.groupBy("id").agg(
        min_by("sketch", "choice").alias("sketch")
    )
    members, nodes = collapse_exact_duplicates(
        deduped_sketches.select("id", "sketch.*")
    )

    def fetch_texts(node_ids: DataFrame) -> DataFrame:
        matched = broadcast_join_if_small(
            texts.withColumnRenamed("doc_id", "node"), node_ids, ["node"], "semi"
        )
        return matched.groupBy("node").agg(min_by("text", "choice").alias("content"))

    clusters = _chosen_path_clusters(nodes.select("node", "tokens"), similarity)
    verified = verify_clusters(
        clusters, nodes, fetch_texts, partial(_meets_jaccard_threshold, similarity)
    )
    return assign_duplicate_classes(members, verified).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per :func:`cluster_by_jaccard` cluster, the one with the minimum ``doc_id``, with all its columns.

    Rows with a null ``doc_id`` belong to no cluster and are always kept.
    """
    duplicate_ids = (
        cluster_by_jaccard(docs, similarity)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    rows = docs.select(
        "doc_id", xxhash64(clean_text()).alias("choice"), struct("*").alias("row")
    )
    deduped = broadcast_join_if_small(rows, duplicate_ids, ["doc_id"], "anti")
    if docs.select(F.count("doc_id") > count_distinct("doc_id")).first()[0]:
        row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("choice"))
        first_per_id = (
            deduped.filter("doc_id IS NOT NULL")
            .withColumn("place", row_number)
            .filter("place = 1")
            .drop("place")
        )
        deduped = first_per_id.unionByName(deduped.filter("doc_id IS NULL"))
    return deduped.select("row.*")


def num_runs_for_recall(recall: float, depth: int) -> int:
    """Return the runs needed for a pair at the threshold to share a bucket at ``depth`` with probability ``recall``.

    The buckets that contain such a pair form a branching process with Poisson(1) offspring.
    """
    extinction_prob = 0.0
    for _ in range(depth):
        extinction_prob = math.exp(extinction_prob - 1)
    return math.ceil(math.log1p(-recall) / math.log(extinction_prob))


def _chosen_path_clusters(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate ``cluster, node`` rows such that similar sets share a cluster with high probability."""
    small_buckets, clusters = [], []
    completed_runs, max_depth = 0, PLANNED_DEPTH
    while completed_runs < (
        required_runs := num_runs_for_recall(similarity.recall, max_depth)
    ):
        active_sets = sets.withColumn(
            "path", explode(sequence(lit(completed_runs), lit(required_runs - 1)))
        )
        for depth in count(SPLITS_PER_ROUND, SPLITS_PER_ROUND):
            for _ in range(SPLITS_PER_ROUND):
                active_sets = _split_buckets(active_sets, similarity)
            aggregates = {"size": F.count("*"), "cluster": F.min("node")}
            buckets = materialize(
                with_group_aggregates(
                    active_sets.select("path", "node"),
                    "path",
                    "node",
                    "size > 1",
                    **aggregates,
                )
            )
            small_buckets.append(buckets.filter(col("size") <= SMALL_BUCKET))
            large_buckets = buckets.filter(col("size") > SMALL_BUCKET)
            if not large_buckets.count():
                break
            large_buckets = _with_uniformity_flag(
                materialize(large_buckets.join(sets, "node")), similarity
            )
            clusters.append(
                large_buckets.filter("is_uniform").select("cluster", "node")
            )
            active_sets = large_buckets.filter("NOT is_uniform")
            if not active_sets.count():
                break
        completed_runs = required_runs
        max_depth = max(max_depth, depth)

    standard_error = math.sqrt(
        similarity.threshold * (1 - similarity.threshold) / N_TOKENS
    )
    kernel = partial(
        _cluster_by_brute_force,
        N_TOKENS * (similarity.threshold - SLACK * standard_error),
    )
    members = repartition_and_sort(
        union_all(small_buckets).select("path", "node").join(sets, "node"), "path"
    )
    return union_all([members.mapInArrow(kernel, "cluster long, node long"), *clusters])


def _split_buckets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Split each bucket by one level. The path determines the sampled positions, so no shuffle is needed."""
    rate = 1 / similarity.threshold
    poisson_pmf = (
        math.exp(-rate) * rate**k / math.factorial(k)
        for k in range(math.ceil(3 * rate + 5))
    )
    n_sampled = sum((col("draw") >= cdf).cast("int") for cdf in accumulate(poisson_pmf))
    return (
        sets.withColumn("draw", uniform("chosen-path", similarity.seed, "path"))
        .select(
            "node",
            "tokens",
            posexplode(array_repeat("path", n_sampled)).alias("child", "parent"),
        )
        .withColumn("position", pmod(F.hash("parent", "child"), lit(N_TOKENS)))
        .select(
            "node",
            "tokens",
            xxhash64("parent", "child", get("tokens", "position")).alias("path"),
        )
    )


def _with_uniformity_flag(buckets: DataFrame, similarity: Similarity) -> DataFrame:
    """Add ``is_uniform``, based on the mean similarity of consecutive pairs in a small random sample of each bucket."""

    def estimate_jaccard(a: Column, b: Column) -> Column:
        return (
            array_size(array_remove(zip_with(a, b, lambda x, y: x == y), False))
            / N_TOKENS
        )

    randomized = buckets.withColumn(
        "draw", uniform("bucket-sample", similarity.seed, "path", "node")
    )
    sampled_entry = when(
        col("draw") * col("size") < UNIFORM_SAMPLE, struct("draw", "tokens")
    )
    samples = randomized.groupBy("path").agg(
        sort_array(collect_list(sampled_entry))["tokens"].alias("sample")
    )
    n_pairs = greatest(array_size("sample") - 1, lit(0))
    pair_similarities = zip_with(
        F.slice("sample", 1, n_pairs), F.slice("sample", 2, n_pairs), estimate_jaccard
    )
    is_uniform = (
        aggregate(pair_similarities, lit(0.0), lambda acc, x: acc + x)
        > n_pairs * UNIFORM_SHARE * similarity.threshold
    )
    return broadcast_join_if_small(
        buckets, samples.select("path", is_uniform.alias("is_uniform")), ["path"]
    )


def _sketch_texts(similarity: Similarity, texts: pa.Array) -> pa.Array:
    hashes, offsets = build_shingle_sets(texts, similarity.shingle_words, is_not_blank)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    hashes32 = hashes.astype(np.uint32)
    multipliers = (
        np.random.default_rng(similarity.seed).integers(
            2**32, size=N_TOKENS, dtype=np.uint32
        )
        | 1
    )
    tokens = np.zeros((len(texts), N_TOKENS), np.int16)
    for position, multiplier in enumerate(multipliers):
        tokens[non_empty, position] = np.minimum.reduceat(
            hashes32 * multiplier, starts
        ).astype(np.int16)
    fingerprints = [
        xxhash.xxh3_128_digest(hashes[start:end]) if start < end else None
        for start, end in pairwise(offsets.tolist())
    ]
    signatures = make_list_array(N_TOKENS * np.arange(len(offsets)), tokens.ravel())
    columns = [
        pa.array(fingerprints, pa.binary()),
        pa.array(8 * np.diff(offsets)),
        signatures,
    ]
    return pa.StructArray.from_arrays(columns, ["fingerprint", "n_bytes", "tokens"])


def _cluster_by_brute_force(min_agreement: float, batches):
    """Compare the MinHash tokens of all pairs within each small bucket, and cluster the candidate matches."""
    for batch in rebatch_by_key(batches, "path"):
        paths = batch["path"].to_numpy()
        nodes = batch["node"].to_numpy()
        tokens = as_matrix(batch["tokens"])
        rows, left, right = np.arange(len(paths)), [], []
        bucket_ends = np.searchsorted(paths, paths, "right")
        for offset in range(1, (bucket_ends - rows).max()):
            rows = rows[rows + offset < bucket_ends[rows]]
            left.append(
                rows[
                    np.count_nonzero(tokens[rows] == tokens[rows + offset], axis=1)
                    >= min_agreement
                ]
            )
            right.append(left[-1] + offset)
        clusters = label_components(nodes, np.concatenate(left), np.concatenate(right))
        yield pa.record_batch({"cluster": clusters, "node": nodes}).take(
            np.unique(np.concatenate(left + right))
        )


def _meets_jaccard_threshold(
    similarity: Similarity, left: pa.Array, right: pa.Array
) -> np.ndarray:
    """Test the exact Jaccard similarity of all pairs by multiplying incidence matrices of the shared shingles."""
    texts = left if left is right else pa.concat_arrays([left, right])
    hashes, offsets = build_shingle_sets(texts, similarity.shingle_words, is_not_blank)
    sizes = np.diff(offsets)
    _, shingle_ids, doc_freq = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    entries = np.flatnonzero(doc_freq[shingle_ids] > 1)
    entries = entries[np.argsort(shingle_ids[entries])]
    rows = lengths_to_run_ids(sizes)[entries]
    columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[entries]]

    intersection = np.zeros((len(left), len(right)))
    n_columns = np.count_nonzero(doc_freq > 1)
    for start in range(0, n_columns, PRODUCT_WIDTH):
        chunk = slice(*np.searchsorted(columns, [start, start + PRODUCT_WIDTH]))
        incidence = np.zeros(
            (len(texts), min(PRODUCT_WIDTH, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += incidence[: len(left)] @ incidence[-len(right) :].T
    return (
        intersection / (sizes[: len(left), None] + sizes[-len(right) :] - intersection)
        >= similarity.threshold
    )
