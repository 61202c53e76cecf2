"""Test incremental token counts against re-encoding the full text."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shardfit.llm import token_trees
from shardfit.llm.queries import resolve_tokenizer_path
from shardfit.llm.token_trees import (
    TokenCounter,
    TokenTree,
    apply_edits,
    build_trees,
    read_ranks,
    with_edit_log,
)
from tests.llm.support import EDGE_CASE_TEXTS, prose, table

TEXT_FRAGMENTS = [
    *" \n\t\x1c\xa0'lsé7!💥",
    "  ",
    "'l",
    "re",
    "word",
    "42",
    "<|endoftext|>",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
EDIT = st.tuples(
    st.integers(0, 60),
    st.integers(0, 3) | st.integers(0, 200),
    st.sampled_from(TEXT_FRAGMENTS) | TEXT,
)
EDIT_LOG_SCHEMA = "doc_id long, sequence int, start int, end int, replacement string"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def count(ranks):
    encoding = tiktoken.Encoding(
        "whole", pat_str=token_trees.PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


@pytest.fixture(scope="module")
def counter(ranks):
    return TokenCounter(ranks)


@settings(deadline=None, max_examples=500)
@given(TEXT, st.lists(EDIT), st.sampled_from([1, 2, 16]))
def test_token_count_is_exact_after_each_edit(counter, count, text, edits, leaf_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_trees, "LEAF_PRE_TOKENS", leaf_size)
        tree = TokenTree.of(text, counter)
        for start, length, replacement in [(0, 0, ""), *edits]:
            tree.edit(start, start + length, replacement)
            text = text[:start] + replacement + text[start + length :]
            assert (tree.text, tree.n_tokens, tree.chars[1]) == (
                text,
                count(text),
                len(text),
            )


def test_edit_log_updates_persisted_trees_incrementally(
    spark, tmp_path, ranks, count, any_limits
):
    rng = random.Random(0)
    texts = dict(enumerate([prose(rng, 100_000), *EDGE_CASE_TEXTS]))
    docs_df = table(spark, [*texts.items(), (2, texts[2]), (None, "no id")])
    build_trees(docs_df, ranks).write.parquet(f"{tmp_path}/trees")
    trees_df = spark.read.parquet(f"{tmp_path}/trees")
    texts = {i: text or "" for i, text in texts.items()} | {None: "no id"}
    initial_counts = {i: count(text) for i, text in texts.items()}
    assert dict(trees_df.select("doc_id", "n_tokens").collect()) == initial_counts

    edit_log = [
        (0, 100, None, 5, "ignored"),
        (0, 101, -9, None, "A "),
        (99, 0, 0, 1, "nobody"),
    ]
    for sequence, doc_id in enumerate([0] * 20 + [1, 2, 3, 4, 6, 8, 8]):
        start = rng.randint(0, len(texts[doc_id]))
        length = rng.randrange(30)
        replacement = rng.choice([None, " it's ", "\n\n"])
        edit_log.append((doc_id, sequence, start, start + length, replacement))
        texts[doc_id] = (
            texts[doc_id][:start]
            + (replacement or "")
            + texts[doc_id][start + length :]
        )
    texts[0] = f"A {texts[0]}"

    edited_rows = apply_edits(
        with_edit_log(trees_df, table(spark, edit_log, EDIT_LOG_SCHEMA)), ranks
    ).collect()
    assert len(edited_rows) == len(texts) + 1
    for row in edited_rows:
        assert (row.text, row.n_tokens) == (texts[row.doc_id], count(row.text))
        assert (
            row.n_added == row.n_tokens - initial_counts[row.doc_id]
            and row.n_encoded < 1000
        )


def test_empty_table_produces_no_trees(spark, ranks):
    assert (
        apply_edits(
            with_edit_log(
                build_trees(table(spark, []), ranks), table(spark, [], EDIT_LOG_SCHEMA)
            ),
            ranks,
        ).count()
        == 0
    )
