"""Tests for HNSW search and embedding clustering, checked against brute force."""

import math

import numpy as np

from shardfit.llm import embedding_dedup
from shardfit.llm.embedding_dedup import Closeness, cluster_embeddings
from shardfit.llm.small_world import build_hnsw_index
from tests.llm.support import collect_row_counts, brute_force_components, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_clusters(vectors):
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.95
    return brute_force_components(range(len(vectors)), lambda a, b: adjacency[a, b])


def make_skewed_vectors():
    """Generate singletons, pairs on both sides of the threshold, a chain, and one cluster with a third of all rows."""
    rng = np.random.default_rng(0)
    base_vectors = normalize(rng.normal(size=(500, 24)))
    angles = np.arange(0, 3, 0.2)[:, None]
    noisy_copies = base_vectors[:150] + rng.uniform(0.01, 0.09, (150, 1)) * rng.normal(
        size=(150, 24)
    )
    large_cluster = base_vectors[200] + 0.04 * rng.normal(size=(300, 24))
    chain = np.cos(angles) * base_vectors[300] + np.sin(angles) * base_vectors[301]
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                7 * noisy_copies,
                large_cluster,
                chain,
                np.tile(large_cluster[0], (60, 1)),
            ]
        )
    )


def test_hnsw_search_finds_nearest_neighbours():
    rng = np.random.default_rng(0)
    vectors, queries = (
        normalize(rng.normal(size=(n, 32))).astype(np.float32) for n in (4000, 200)
    )
    graph, clusters = build_hnsw_index(vectors, 0.95)
    actual = graph.search(queries, 48)[0]
    expected = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids[:10]).mean()
                for expected_ids, actual_ids in zip(expected, actual)
            ]
        )
        > 0.95
    )
    assert all(len(set(actual_ids)) == 48 for actual_ids in actual.tolist())
    assert [len(layer) for layer in graph.layers] == [15, 250, 4000] and np.array_equal(
        clusters, np.arange(4000)
    )


def test_degrees_and_clusters_match_brute_force(spark, any_limits):
    vectors = make_skewed_vectors()
    clusters_df, audits = cluster_embeddings(
        table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    )
    assert collect_row_counts(clusters_df) == brute_force_clusters(vectors)
    audits = audits.collect()
    assert sum(audit.n_vectors for audit in audits) == len(np.unique(vectors, axis=0))
    assert all(audit.beam > 0 and audit.recall >= 0.98 for audit in audits)


def test_beam_width_increases_until_recall_target_is_met(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "FIRST_BEAM", 1)
    vectors = np.random.default_rng(1).normal(size=(6000, 48))
    audits_df = cluster_embeddings(
        table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA),
        Closeness(recall=0.995),
    )[1]
    assert all(
        audit.beam > 1 and audit.recall >= 0.995 for audit in audits_df.collect()
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    # The first two vectors have a cosine similarity of exactly 0.6.
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [3.0, 4.0]),
        (22, [0.0, -1e300]),
        (23, [0.0, -1e-300]),
        (24, [1.0, 0.0, 0.0]),
    ]
    valid_rows += [
        (25, [2.0]),
        (26, [5.0]),
        (27, [-1.0]),
        (20, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    clusters_df, _ = cluster_embeddings(
        table(spark, [*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA),
        Closeness(threshold=0.6),
    )
    expected_linked = [
        (20, 1, 20),
        (21, 1, 20),
        (22, 1, 22),
        (23, 1, 22),
        (25, 1, 25),
        (26, 1, 25),
    ]
    assert sorted(collect_row_counts(clusters_df).elements()) == sorted(
        [*expected_linked, *((i, 0, i) for i in (*range(12), 24, 27))]
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_embeddings(table(spark, [], VECTOR_SCHEMA))[0].count() == 0
