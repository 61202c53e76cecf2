"""Synthetic text generators and reference implementations for testing the corpus operators."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from shardfit.runtime import create_local_df

SYLLABLES = "ba de ki lo mu na pe ri so tu vé zü th an er".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id node row key score path size lines removed mark hash found salt choice content digest shard ids edits"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n",
    "x",
    "\0",
    "💥 漢字 é́   ▁",
    "İ ß K",
    "a" * 20_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def perturb_words(rng: random.Random, text: str, n_changes: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_changes):
        tokens[index] = f"{tokens[index]}{rng.randrange(10**6)}"
    return " ".join(tokens)


def table(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns whose names collide with internal ones."""
    return (
        create_local_df(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES.split(), lit("extra")))
        .repartition(3)
    )


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def brute_force_components(ids, is_linked) -> Counter:
    """Return ``(id, degree, minimum id in its connected component)`` for each node by comparing all pairs."""
    neighbours = {a: [b for b in ids if a != b and is_linked(a, b)] for a in ids}
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return Counter((node, len(neighbours[node]), component_ids[node]) for node in ids)


def shingles(tokens: list[str], size: int = 5) -> set:
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    } - {()}


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]
