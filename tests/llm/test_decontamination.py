"""Tests for benchmark decontamination, checked against a brute-force comparison of all document-item pairs."""

import random
import re
from collections import Counter

import duckdb
import numpy as np

from shardfit.llm.decontamination import (
    Containment,
    compute_bin_widths,
    drop_contaminated,
    find_contamination,
)
from shardfit.llm.queries_sql import BENCHMARK_LEAKS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    prose,
    perturb_words,
    shingles,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def make_benchmark_and_documents():
    rng = random.Random(0)
    items = [
        f"which of the following is {prose(rng, size)}"
        for size in (0, 1, 4, 9, 9, 20, 60, 200, 900)
    ]
    items += [
        "one two three four five six seven eight nine",
        "too short",
        None,
        "",
        "?!",
    ]
    leak_cases = [
        (item, n_padding, n_edits)
        for item in items[:9]
        for n_padding, n_edits in ((0, 0), (50, 1), (3000, 2))
    ]
    texts = [
        f"{prose(rng, n_padding)} {perturb_words(rng, item, n_edits)} {prose(rng, n_padding)}"
        for item, n_padding, n_edits in leak_cases
    ]
    texts += [
        f"{prose(rng, 100_000)} {items[3]}",
        f"“{items[5].upper().replace(' ', ',\n')}” {items[6]}",
    ]
    texts += [
        "one two three four five six seven eight",
        "one two three four five six seven",
    ]
    texts += ["Too short!", "far too short"]
    docs = list(enumerate(texts + EDGE_CASE_TEXTS))
    return [*enumerate(items), (3, items[3]), (50, items[4]), (None, items[5])], [
        *docs,
        docs[0],
        (None, items[2]),
    ]


def brute_force_overlaps(items, docs):
    def to_shingle_sets(rows, sizes):
        tokenized = [
            (i, re.findall(r"[^\W_]+", (text or "").lower())) for i, text in rows
        ]
        return [
            (i, set().union(*(shingles(tokens, size) for size in sizes)))
            for i, tokens in tokenized
        ]

    item_sets = [
        (item_id, item) for item_id, item in to_shingle_sets(set(items), [5]) if item
    ]
    pairs = [
        (doc_id, item_id, len(item & doc), len(item))
        for doc_id, doc in to_shingle_sets(docs, range(1, 6))
        for item_id, item in item_sets
    ]
    return Counter(
        (*pair, pair[2] / pair[3]) for pair in pairs if pair[2] / pair[3] >= 0.8
    )


def test_contamination_matches_brute_force(spark, any_limits):
    items, docs = make_benchmark_and_documents()
    expected = brute_force_overlaps(items, docs)
    input_dfs = (table(spark, docs), table(spark, items, ITEM_SCHEMA))
    assert collect_row_counts(find_contamination(*input_dfs)) == expected and any(
        match[-1] == 0.8 for match in expected
    )
    clean_docs = [row for row in docs if row[0] not in {match[0] for match in expected}]
    assert collect_row_counts(drop_contaminated(*input_dfs)) == collect_row_counts(
        table(spark, clean_docs)
    )


def test_finds_items_shorter_than_shingle_size(spark, any_limits):
    rng = random.Random(2)
    items = list(
        enumerate(["Quartz", "red fox", "one, two, three", "who wrote this book?"])
    )
    paddings = [(0, 0), (0, 1), (1, 0), (30, 30), (5000, 0)]
    contaminated = [
        (i, f"{prose(rng, n_before)} {text} {prose(rng, n_after)}")
        for i, text in items
        for n_before, n_after in paddings
    ]
    texts = [text for _, text in contaminated] + [
        "quartzite",
        "fox red",
        "fox",
        "one two and three",
        "so who wrote this",
    ]
    docs_df = table(spark, list(enumerate(texts)))
    benchmark_df = table(spark, items, ITEM_SCHEMA)
    expected = Counter(
        (doc_id, item_id, 1, 1, 1.0) for doc_id, (item_id, _) in enumerate(contaminated)
    )
    assert collect_row_counts(find_contamination(docs_df, benchmark_df)) == expected
    connection = (
        duckdb.connect()
        .register("documents", docs_df.toArrow())
        .register("benchmark", benchmark_df.toArrow())
    )
    assert Counter(connection.sql(BENCHMARK_LEAKS).fetchall()) == expected


def test_signature_length_grows_with_document_size_and_shrinks_with_item_size():
    widths = compute_bin_widths(Containment()).astype(float)
    assert (np.diff(widths, axis=0) <= 0).all() and (
        np.diff(widths[20, :15]) >= 0
    ).all()
    assert 2**64 / widths[10, 10] <= 128


def test_short_signatures_respect_miss_rate(spark):
    rng = random.Random(1)
    items = [(i, prose(rng, 37)) for i in range(400)]
    docs = [(i, f"{prose(rng, 470)} {text}") for i, text in items]
    n_matches = find_contamination(
        table(spark, docs), table(spark, items, ITEM_SCHEMA), Containment(miss_rate=0.3)
    ).count()
    assert 0.7 * len(items) <= n_matches < len(items)


def test_large_benchmark_gives_same_matches_without_collecting_to_driver(
    spark, monkeypatch, fetched
):
    rng = random.Random(3)
    items = [(i, prose(rng, 37)) for i in range(200)]
    docs = [(i, f"{prose(rng, 470)} {text}") for i, text in items]
    args = (
        table(spark, docs),
        table(spark, items, ITEM_SCHEMA),
        Containment(miss_rate=0.3),
    )
    indexed_df = find_contamination(*args)
    fetched.clear()
    monkeypatch.setattr("shardfit.llm.decontamination.INDEX_BYTES", 20_000)
    joined_df = find_contamination(*args)
    assert (
        joined_df.dtypes == indexed_df.dtypes
        and collect_row_counts(joined_df) == collect_row_counts(indexed_df)
        and not fetched
    )
    assert find_contamination(table(spark, []), args[1]).count() == 0


def test_empty_inputs_produce_no_matches(spark):
    docs_df = table(spark, [(1, "some text")])
    benchmark_df = table(spark, [(1, "some text")], ITEM_SCHEMA)
    assert drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count() == 1
    assert find_contamination(table(spark, []), benchmark_df).count() == 0
