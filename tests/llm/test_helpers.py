"""Tests for word hashing, grouping, salted aggregation and connected components."""

import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unhex

from shardfit.llm.arrays import BoundedCache, groups, label_components
from shardfit.llm.components import connected_components
from shardfit.llm.frames import clean_text, with_group_aggregates
from shardfit.llm.parcels import pack_array, unpack
from shardfit.llm.storage import mmap_arrays, write_arrays
from shardfit.llm.words import (
    is_alphanumeric,
    is_not_blank,
    build_shingle_sets,
    split_words,
)
from shardfit.runtime import create_local_df
from tests.llm.support import collect_row_counts, brute_force_components, shingles

TEXTS = st.lists(st.text("ab \n\0é—漢💥.", max_size=40) | st.text(), max_size=6)


def reference_split_words(text, is_word_char):
    return ["".join(chars) for is_word, chars in groupby(text, is_word_char) if is_word]


@settings(deadline=None)
@given(TEXTS, st.sampled_from([is_alphanumeric, is_not_blank]))
def test_split_words_returns_correct_offsets_and_one_hash_per_word(texts, is_word_char):
    actual = split_words(pa.array(["before", *texts], pa.string())[1:], is_word_char)
    hashes, word_hash_pairs = actual.hashes(), set()
    for text_index, (start, stop) in enumerate(pairwise(actual.offsets)):
        expected = reference_split_words(texts[text_index], is_word_char)
        char_offsets = actual.code_points(
            np.full(stop - start, text_index), actual.starts[start:stop]
        )
        assert [
            texts[text_index][offset : offset + len(word)]
            for offset, word in zip(char_offsets, expected, strict=True)
        ] == expected
        word_hash_pairs |= set(zip(expected, hashes[start:stop].tolist()))
    assert (
        len(word_hash_pairs) == len(dict(word_hash_pairs)) == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, size):
    column = pa.array(texts, pa.string())
    hashes, offsets = build_shingle_sets(column, size, is_not_blank)
    actual = [hashes[start:stop].tolist() for start, stop in pairwise(offsets)]
    expected = [
        shingles(reference_split_words(text, is_not_blank), size)
        for text in pc.utf8_lower(column).to_pylist()
    ]
    assert all(text_hashes == sorted(set(text_hashes)) for text_hashes in actual)
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(
    st.lists(st.integers(-3, 3)).map(sorted), st.lists(st.integers(0, 30)).map(sorted)
)
def test_groups_are_not_split_at_batch_boundaries(keys, boundaries):
    batch = pa.record_batch({"key": pa.array(keys, pa.int64())})
    actual = groups(
        (batch[start:stop] for start, stop in pairwise([0, *boundaries, 10**6])), "key"
    )
    assert [group["key"].to_pylist() for group in actual] == [
        list(group_keys) for _, group_keys in groupby(keys)
    ]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_pack_unpack_round_trip(values):
    assert (
        unpack(pack_array(np.array(values, np.uint64))).view(np.uint64).tolist()
        == values
    )


def test_bounded_cache_respects_size_limits():
    length_cache = BoundedCache(len, capacity=3)
    assert [length_cache["x" * n] for n in (1, 2, 3, 4, 1000)] == [1, 2, 3, 4, 1000]
    assert list(length_cache) == ["xxxx"]


def test_mmap_arrays_reads_without_copying(tmp_path):
    write_arrays(
        f"file://{tmp_path}/new",
        "shard",
        {"a": np.arange(6).reshape(2, 3), "b": np.zeros(0, np.uint8)},
    )
    arrays = mmap_arrays(f"{tmp_path}/new", "shard")
    assert (
        arrays["a"].tolist() == list(range(6))
        and not arrays["a"].flags.owndata
        and arrays["b"].size == 0
    )
    assert [path.name for path in (tmp_path / "new").iterdir()] == ["shard"]


def test_clean_text_replaces_invalid_utf8(spark):
    assert spark.range(1).select(clean_text(unhex(lit("61FF62")))).first()[0] == "a�b"


def test_group_aggregates_are_added_to_every_row_of_a_hot_key(spark):
    skewed_df = spark.range(900).selectExpr(
        "id", "if(id < 600, 0, if(id < 700, id div 2, id)) AS key"
    )
    result_df = with_group_aggregates(
        skewed_df, "key", "id", "n > 1", n=count("*"), low=F.min("id")
    ).select("id", "n", "low")
    assert sorted(collect_row_counts(result_df).elements()) == [
        (i, 600, 0) if i < 600 else (i, 2, i // 2 * 2) for i in range(700)
    ]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    node_ids = rng.sample(range(-(10**12), 10**12), 400)
    index_pairs = [
        *pairwise(range(60)),
        *((60, i) for i in range(61, 200)),
        (5, 5),
        (0, 1),
    ]
    index_pairs += [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)
    ]
    edges = [(node_ids[a], node_ids[b]) for a, b in index_pairs]
    symmetric_edges = {*edges, *(edge[::-1] for edge in edges)}
    expected = {
        node: component_id
        for node, _, component_id in brute_force_components(
            node_ids, lambda *pair: pair in symmetric_edges
        )
    }
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
    assert label_components(np.array(node_ids), *np.array(index_pairs).T).tolist() == [
        expected[node_id] for node_id in node_ids
    ]
