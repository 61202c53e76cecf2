"""Tests for the Chosen Path Jaccard similarity join, checked against a brute-force comparison of all pairs."""

import random
import re

import pytest

from shardfit.llm import jaccard_join
from shardfit.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    cluster_by_jaccard,
    num_runs_for_recall,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    brute_force_components,
    prose,
    perturb_words,
    shingles,
    table,
    words,
)


def brute_force_clusters(rows, shingle_size=5, threshold=0.8):
    shingle_sets = {
        i: shingles(re.findall(r"[^ \t-\r]+", (text or "").lower()), shingle_size)
        for i, text in rows
        if i is not None
    }
    return brute_force_components(
        list(shingle_sets),
        lambda a, b: len(shingle_sets[a] & shingle_sets[b])
        / max(len(shingle_sets[a] | shingle_sets[b]), 1)
        >= threshold,
    )


def make_corpus():
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [perturb_words(rng, text, 1) for text in texts[:25]]
    template = prose(rng, 150)
    boilerplate = prose(rng, 60)
    chain_words = words(rng, 400)
    texts += [perturb_words(rng, template, rng.randint(0, 3)) for _ in range(70)] + [
        template.upper()
    ] * 40
    texts += [f"{prose(rng, 60)} {boilerplate}" for _ in range(50)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    long_text = prose(rng, 30_000)
    texts += [
        long_text,
        perturb_words(rng, long_text, 300),
        f"{long_text[: len(long_text) // 2]} {prose(rng, 15_000)}",
    ]
    # The first two texts share four of five shingles, so their similarity is exactly at the threshold.
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "two words",
        "Two\nwords",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    return [*rows, *rows[:3], (None, template)]


def test_degrees_and_clusters_match_brute_force(spark, any_limits):
    assert collect_row_counts(
        cluster_by_jaccard(table(spark, make_corpus()))
    ) == brute_force_clusters(make_corpus())


def test_extra_runs_preserve_recall_when_planned_depth_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PLANNED_DEPTH", 1)
    rng = random.Random(1)
    texts = [prose(rng, 30) for _ in range(150)]
    rows = list(enumerate(texts + [perturb_words(rng, text, 3) for text in texts]))
    clusters_df = cluster_by_jaccard(
        table(spark, rows), Similarity(shingle_words=3, threshold=0.5, recall=0.99999)
    )
    assert collect_row_counts(clusters_df) == brute_force_clusters(rows, 3, 0.5)


def test_num_runs_increases_with_depth_and_recall():
    assert [
        num_runs_for_recall(0.99, 1),
        num_runs_for_recall(0.99, 3),
        num_runs_for_recall(0.9999, 3),
    ] == [5, 10, 20]
    with pytest.raises(ValueError):
        Similarity(recall=1)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = prose(random.Random(2), 100)
    expected_rows = [
        (1, text),
        (4, None),
        (5, ""),
        (6, ""),
        (None, text),
        (None, text),
        (7, "other"),
    ]
    deduped_df = drop_near_duplicates(
        table(
            spark,
            [
                *expected_rows,
                (1, text),
                (2, text),
                (3, f"{text} more"),
                (8, "a"),
                (8, "b"),
            ],
        )
    )
    assert collect_row_counts(
        deduped_df.filter("doc_id IS DISTINCT FROM 8")
    ) == collect_row_counts(table(spark, expected_rows))
    assert deduped_df.filter("doc_id = 8").count() == 1


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_jaccard(table(spark, [])).count() == 0
