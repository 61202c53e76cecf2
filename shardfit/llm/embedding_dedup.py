"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Distinct vectors are hash-partitioned into shards. Each shard builds its index, then doubles its beam width until
recall, measured against brute-force search, reaches the target. Every vector is queried against every shard. Each
match assigns it to a candidate cluster in that shard, and :mod:`.linking` verifies the clusters in double precision
and merges the resulting links into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    forall,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from shardfit.functions.draws import random_bits, uniform
from shardfit.functions.scalar import is_finite
from shardfit.llm.arrays import as_matrix, groups
from shardfit.llm.frames import broadcast_join_if_small, materialize
from shardfit.llm.linking import (
    collapse_exact_duplicates,
    assign_duplicate_classes,
    verify_clusters,
)
from shardfit.llm.small_world import (
    BATCH_CELLS,
    MAX_NEIGHBOURS,
    HnswIndex,
    build_hnsw_index,
)
from shardfit.llm.storage import mmap_arrays, write_arrays
from shardfit.runtime import new_run_dir, get_parallelism

# Target bytes of float32 vectors per shard (a task holds one shard in memory), and the minimum shard count.
SHARD_BYTES = 2**26
MIN_SHARDS = 4
FIRST_BEAM = 16
# Number of recall audit queries of each kind (synthetic and sampled), and the byte budget for the sampled ones.
AUDIT_QUERIES = 256
AUDIT_BYTES = 2**21
# The indexes use float32, so they accept cosine similarities up to this far below the threshold.
ROUNDING = 1e-4


@dataclass(frozen=True)
class Closeness:
    """Minimum cosine similarity for linking two vectors, and the target recall when searching in one direction."""

    threshold: float = 0.95
    recall: float = 0.98

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.recall <= 1:
            raise ValueError(f"threshold and recall must lie in (0, 1]: {self}")


def cluster_embeddings(
    vectors: DataFrame, closeness: Closeness = Closeness()
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vec_id, embedding`` rows by cosine similarity. Return the assignments and per-shard recall audits.

    The assignments are ``vec_id, n_links, component_id``: the number of direct links, and the minimum id in the
    connected component. The audits are ``shard, width, n_vectors, beam, recall``; a beam of 0 means a full scan.
    The threshold is inclusive, and no pair below it is linked. Vectors that are null, empty or all zeros, or that
    contain a null or non-finite element, are never linked, nor are vectors of different dimensions. Rows with a
    null id are dropped, duplicate ids are resolved to their maximum vector, and other columns are ignored.
    """
    rows = vectors.selectExpr(
        "cast(vec_id AS long) AS id", "cast(embedding AS array<double>) AS content"
    )
    rows = (
        rows.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("content").alias("content"))
    )
    is_valid = forall("content", is_finite) & exists("content", lambda x: x != 0)
    fingerprint = struct(
        *(
            random_bits("embedding", seed, "content").alias(f"h{seed}")
            for seed in (0, 1)
        )
    )
    members, nodes = collapse_exact_duplicates(
        rows.withColumn("fingerprint", when(is_valid, fingerprint))
    )
    nodes = nodes.withColumns(
        {"width": size("content"), "n_bytes": 8 * size("content")}
    )

    folder = new_run_dir(vectors.sparkSession, "embedding-graphs")
    total_bytes = nodes.agg(F.sum("n_bytes")).first()[0] or 0
    n_shards = max(MIN_SHARDS, math.ceil(total_bytes / 2 / SHARD_BYTES))
    sample_bytes = least(AUDIT_QUERIES * col("n_bytes").cast("long"), lit(AUDIT_BYTES))
    sample = nodes.filter(
        uniform("embedding-audit", 0, "node") * total_bytes < sample_bytes
    )
    audit = vectors.sparkSession.sparkContext.broadcast(
        sample.select("width", "content").toArrow()
    )

    sharded_nodes = nodes.select(
        "node", "width", "content", pmod(F.hash("node"), lit(n_shards)).alias("shard")
    )
    shards = sharded_nodes.repartitionById(n_shards, "shard").sortWithinPartitions(
        "width", xxhash64("node")
    )
    build_shard = partial(_build_shard, folder, audit, closeness)
    audits = materialize(
        shards.mapInArrow(
            build_shard, "shard int, width int, n_vectors int, beam int, recall double"
        )
    )

    queries = sharded_nodes.repartition(
        max(n_shards, get_parallelism(sharded_nodes))
    ).sortWithinPartitions("width")
    clusters = queries.mapInArrow(
        partial(_query_shards, folder, n_shards, closeness), "cluster long, node long"
    )
    verified = verify_clusters(
        clusters,
        nodes,
        lambda node_ids: broadcast_join_if_small(
            nodes.select("node", "content"), node_ids, ["node"], "semi"
        ),
        partial(_meets_cosine_threshold, closeness.threshold),
    )
    return (
        assign_duplicate_classes(members, verified).toDF(
            "vec_id", "n_links", "component_id"
        ),
        audits,
    )


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = _rescale_vectors(embeddings)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _rescale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    matrix = as_matrix(embeddings)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _meets_cosine_threshold(
    threshold: float, left: pa.Array, right: pa.Array
) -> np.ndarray:
    a = _rescale_vectors(left)
    b = _rescale_vectors(right)
    return (
        a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))
        >= threshold
    )


def _find_cluster_hits(
    index: HnswIndex,
    clusters: np.ndarray,
    queries: np.ndarray,
    beam: int,
    closeness: Closeness,
) -> np.ndarray:
    """Return ``query * n + cluster`` for each cluster in which a query finds a match, where n is the index size."""
    hits = [np.zeros(0, np.int64)]
    batch_size = max(1, BATCH_CELLS // (beam or len(clusters)))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        nodes, cosines = (
            index.search(batch, beam) if beam else (None, batch @ index.vectors.T)
        )
        rows, columns = np.nonzero(cosines >= closeness.threshold - ROUNDING)
        hits.append(
            np.unique(
                (start + rows) * len(clusters)
                + clusters[nodes[rows, columns] if beam else columns]
            )
        )
    return np.concatenate(hits)


def _tune_beam_width(
    index: HnswIndex, clusters: np.ndarray, sample: pa.Array, closeness: Closeness
) -> tuple[int, float]:
    """Return the smallest beam width that reaches the target recall (0 for a full scan), and the recall achieved.

    Real vectors often have no neighbour within the threshold, so the audit adds synthetic worst-case queries that
    do: indexed vectors rotated in a random direction until their similarity to the original equals the threshold.
    """
    rng = np.random.default_rng(0)
    base_vectors = index.vectors[rng.integers(len(clusters), size=AUDIT_QUERIES)]
    orthogonal = rng.standard_normal(base_vectors.shape, np.float32)
    orthogonal -= (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-20)
    queries = (
        closeness.threshold * base_vectors
        + math.sqrt(1 - closeness.threshold**2) * orthogonal
    )
    if len(sample):
        queries = np.vstack([queries, _to_unit_vectors(sample)])

    ground_truth = _find_cluster_hits(index, clusters, queries, 0, closeness)
    beam = FIRST_BEAM
    while True:
        recall = np.isin(
            ground_truth, _find_cluster_hits(index, clusters, queries, beam, closeness)
        ).mean()
        if recall >= closeness.recall:
            return beam, recall
        beam *= 2
        if beam * MAX_NEIGHBOURS > len(clusters):
            return 0, 1.0


def _build_shard(
    folder: str, audit, closeness: Closeness, batches: Iterator[pa.RecordBatch]
):
    """Build an HNSW index for each vector dimension in the shard, and write them all to one file."""
    arrays = {}
    shard = TaskContext.get().partitionId()
    for rows in groups(batches, "width"):
        width = rows["width"][0].as_py()
        index, clusters = build_hnsw_index(
            _to_unit_vectors(rows["content"]), closeness.threshold - ROUNDING
        )
        sample = (
            audit.value["content"]
            .filter(audit.value["width"].to_numpy() == width)
            .combine_chunks()
        )
        beam, recall = _tune_beam_width(index, clusters, sample, closeness)
        index_arrays = {
            "vectors": index.vectors,
            "links": np.vstack(index.layers),
            "layer_ends": np.cumsum([len(layer) for layer in index.layers]),
            "clusters": clusters,
            "nodes": rows["node"].to_numpy(),
            "beam": np.array([beam]),
        }
        arrays |= {f"{width}:{name}": values for name, values in index_arrays.items()}
        stats = {"shard": shard, "width": width, "n_vectors": len(rows), "beam": beam}
        yield pa.record_batch(
            {name: np.int32([value]) for name, value in stats.items()}
            | {"recall": [recall]}
        )
    write_arrays(folder, f"shard-{shard}", arrays)


def _query_shards(
    folder: str, n_shards: int, closeness: Closeness, batches: Iterator[pa.RecordBatch]
):
    for rows in groups(batches, "width"):
        prefix, query_ids, queries = (
            f"{rows['width'][0]}:",
            rows["node"].to_numpy(),
            _to_unit_vectors(rows["content"]),
        )
        for shard in range(n_shards):
            arrays = mmap_arrays(folder, f"shard-{shard}")
            index_arrays = {
                name.removeprefix(prefix): values
                for name, values in arrays.items()
                if name.startswith(prefix)
            }
            if not index_arrays:
                continue
            nodes = index_arrays["nodes"]
            layers = np.split(
                index_arrays["links"].reshape(-1, 2 * MAX_NEIGHBOURS),
                index_arrays["layer_ends"][:-1],
            )
            index = HnswIndex(index_arrays["vectors"].reshape(len(nodes), -1), layers)
            hits = _find_cluster_hits(
                index,
                index_arrays["clusters"],
                queries,
                index_arrays["beam"][0],
                closeness,
            )
            query_idx, cluster_idx = np.divmod(hits, len(nodes))
            # Assign each vector to its own cluster even if the search misses it. Singletons need no verification.
            self_idx = np.flatnonzero(np.isin(nodes, query_ids))
            node_ids = np.concatenate([query_ids[query_idx], nodes[self_idx]])
            root_ids = nodes[
                np.concatenate([cluster_idx, index_arrays["clusters"][self_idx]])
            ]
            node_ids, root_ids = (
                node_ids[node_ids != root_ids],
                root_ids[node_ids != root_ids],
            )
            unique_roots = np.unique(root_ids)
            yield pa.record_batch(
                {
                    "cluster": np.concatenate([root_ids, unique_roots]),
                    "node": np.concatenate([node_ids, unique_roots]),
                }
            )
