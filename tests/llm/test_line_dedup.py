"""Tests for line deduplication and bounded edit distance, checked against a reference Levenshtein implementation."""

import random
import re
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col

from shardfit.llm import frames
from shardfit.llm.edit_distance import (
    bounded_edit_distance,
    character_profile,
    profile_distance,
)
from shardfit.llm.line_dedup import Tolerance, dedup_lines, drop_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    levenshtein,
    prose,
    table,
)


def apply_random_edits(rng, text, n_edits, alphabet="abé💥 7"):
    for _ in range(n_edits):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", rng.choice(alphabet), rng.choice(alphabet)])
            + text[index + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("k", [0, 1, 3, 30])
def test_bounded_edit_distance_and_profile_lower_bound(spark, k):
    rng = random.Random(k)
    texts = [
        "".join(rng.choices(rng.choice(["ab", "abé💥 7"]), k=rng.randrange(12 + 2 * k)))
        for _ in range(1500)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(2 * k + 3)))
        for text in texts
    ] + [(None, "a"), ("", "")]
    a, b = col("a"), col("b")
    lower_bound_col = profile_distance(col("p"), col("q"))
    pairs_df = table(spark, pairs, "a string, b string").withColumns(
        {"p": character_profile(a), "q": character_profile(b)}
    )
    for left, right, distance, lower_bound in pairs_df.select(
        a, b, bounded_edit_distance(a, b, k), lower_bound_col
    ).collect():
        if left is None:
            assert distance is None
        else:
            assert distance == min(exact_distance := levenshtein(left, right), k + 1)
            assert lower_bound <= 2 * exact_distance - abs(len(left) - len(right))


@cache
def corpus():
    rng = random.Random(0)
    base_lines = [
        prose(rng, 30)[:length]
        for length in (5, 20, 30, 31, 32, 33, 46, 47, 48, 49, 50, 63, 64, 65)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randrange(6))
        for line in base_lines
        for _ in range(14)
    ]
    lines += [
        f"Showing page {rng.randrange(10**5)} of the list of results" for _ in range(60)
    ]
    lines += [
        f"All these lines begin alike: {prose(rng, 9)[:15]}" for _ in range(40)
    ] + ["Home", "", " \t"] * 30
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
    ] + EDGE_CASE_TEXTS[:-1] * 2
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    return [*rows, rows[0], (None, texts[1]), (rows[2][0], texts[3])]


@cache
def plain_result(k, min_length, fewer_edits=()):
    def is_duplicate(a, b):
        shorter_length = min(len(a), len(b))
        max_edits = min(
            [
                k,
                *(
                    edit_limit
                    for length_cutoff, edit_limit in fewer_edits
                    if shorter_length < length_cutoff
                ),
            ]
        )
        return a == b or (
            shorter_length >= min_length
            and abs(len(a) - len(b)) <= max_edits
            and levenshtein(a, b) <= max_edits
        )

    valid_docs = [
        (doc_id, text) for doc_id, text in corpus() if doc_id is not None and text
    ]
    indexed_lines = [
        ((doc_id, line_no), line)
        for doc_id, text in valid_docs
        for line_no, line in enumerate(text.split("\n"))
    ]
    result = Counter()
    for doc_id, text in corpus():
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if doc_id is None
            or not line.strip()
            or not any(
                position < (doc_id, line_no) and is_duplicate(line, other)
                for position, other in indexed_lines
            )
        ]
        result[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def test_removes_exactly_the_lines_that_match_an_earlier_line(spark, any_limits):
    assert collect_row_counts(dedup_lines(table(spark, corpus()))) == plain_result(
        3, 16, ((20, 1), (24, 2))
    )


def test_shorter_lines_allow_fewer_edits(spark):
    rng = random.Random(3)
    base_lines = [
        "".join(rng.choices("abcdefghijklmnopé💥", k=length))
        for length in range(13, 37)
        for _ in range(40)
    ]
    pairs = [
        rng.sample([line, apply_random_edits(rng, line, rng.randint(1, 4))], 2)
        for line in base_lines
    ]
    rows = list(enumerate(line for pair in pairs for line in pair))

    def get_max_edits(*pair):
        return sum(min(map(len, pair)) >= length for length in (16, 20, 24))

    duplicate_ids = {
        row.doc_id for row in dedup_lines(table(spark, rows)).collect() if row.n_removed
    }
    assert duplicate_ids == {
        2 * n + 1
        for n, pair in enumerate(pairs)
        if levenshtein(*pair) <= get_max_edits(*pair)
    }


@pytest.mark.parametrize("k, min_length", [(0, 32), (1, 16), (3, 32), (4, 20)])
def test_custom_tolerances_match_reference(spark, k, min_length):
    tolerance = Tolerance(k, min_length, full_length=min_length)
    assert collect_row_counts(
        dedup_lines(table(spark, corpus()), tolerance)
    ) == plain_result(k, min_length)


def test_compares_long_lines_in_full_and_drops_emptied_documents(spark):
    line = prose(random.Random(1), 20_000)
    midpoint = len(line) // 2
    near_duplicate, non_duplicate = (
        f"#{line[:midpoint]}#{line[midpoint:]}#",
        f"{line}####",
    )
    rows = [
        (1, line),
        (2, f"{near_duplicate}\n\n"),
        (3, f"new\n{line}"),
        (4, non_duplicate),
        (5, None),
        (6, "\n"),
    ]
    assert collect_row_counts(
        drop_repeated_lines(table(spark, rows))
    ) == collect_row_counts(table(spark, [rows[0], (3, "new"), *rows[3:]]))


def test_short_lines_require_exact_match_when_doc_ids_are_duplicated(spark):
    line = prose(random.Random(2), 20)
    rows = [(1, line), (1, "yes"), (2, f"{line}!"), (2, "no")]
    assert collect_row_counts(
        drop_repeated_lines(table(spark, rows))
    ) == collect_row_counts(table(spark, [*rows[:2], rows[3]]))


def test_plans_contain_no_python_udfs_or_cross_joins(spark, monkeypatch):
    plans, original_checkpoint = [], frames.checkpoint

    def spy_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(frames, "checkpoint", spy_checkpoint)
    assert spy_checkpoint(dedup_lines(table(spark, corpus()))).count() == len(corpus())
    assert len(plans) > 3 and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_empty_input_produces_empty_output(spark):
    assert dedup_lines(table(spark, [])).count() == 0


def test_large_corpus_rewrite_shuffles_text_column_once(spark, tmp_path, tiny_limits):
    table(spark, [(1, "again"), (2, "new\nagain")]).write.parquet(f"{tmp_path}/docs")
    deduped_df = drop_repeated_lines(spark.read.parquet(f"{tmp_path}/docs"))
    stack = [deduped_df._jdf.queryExecution().executedPlan().initialPlan()]
    exchange_schemas = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            exchange_schemas.append(node.schema().catalogString())
    assert "".join(exchange_schemas).count("text:string") == 1
    assert collect_row_counts(deduped_df) == collect_row_counts(
        table(spark, [(1, "again"), (2, "new")])
    )
