"""Test toxic passage detection: the segment search against brute force, and the model on held-out texts."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shardfit.llm.frames import clean_text
from shardfit.llm.toxicity import (
    STEM_BYTES,
    _count_features,
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
    train_toxicity,
)
from shardfit.llm.words import hash_spans, is_alphanumeric
from shardfit.runtime import checkpoint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_row_counts,
    prose,
    table,
    words,
)
from tests.support.shuffles import measure_shuffle_writes

# Made-up words that stand in for real insults.
INSULTS = [f"grofwick{suffix}" for suffix in ("", *SYLLABLES)] + [
    "quagloch",
    "jyxnard",
] * 8
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(rng, n_words):
    tokens = words(rng, n_words) + rng.choices(INSULTS, k=2 + n_words // 50)
    return " ".join(rng.sample(tokens, len(tokens)))


def make_corpus(seed, n_docs):
    rng = random.Random(seed)
    return [
        (i, (insulting if i % 8 == 0 else prose)(rng, rng.randint(5, 300)))
        for i in range(n_docs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    # One toxic text is heavily duplicated; the model must not learn its harmless rare words as toxic.
    duplicates = [
        (1000 + i, "the wombatique grofwick saw a quagloch near xylophage hill")
        for i in range(60)
    ]
    labels = (
        [(i, int(i % 8 == 0)) for i in range(400)]
        + [(i, 1) for i, _ in duplicates]
        + [(1, None), (None, 1), (2, 7)]
    )
    docs_df = table(spark, [*make_corpus(0, 400), *duplicates, (None, "x"), (3, None)])
    return train_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))


def reference_segments(scores, low, high):
    """Find maximal segments by brute force: pick the highest-scoring one (shortest on ties), then recurse on both sides."""
    spans = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for a in range(low, high)
        for b in range(a, high)
    ]
    total, _, first, last = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_segments(scores, low, first),
        (first, last),
        *reference_segments(scores, last + 1, high),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] - scores[i] for i in positive_indices],
        [prefix_sums[i] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last]) for first, last in segments
    ] == reference_segments(scores, 0, len(scores))


def test_classifies_held_out_texts(spark, model, any_limits):
    scored_rows = score_toxicity(table(spark, make_corpus(1, 400)), model).collect()
    assert sum((row.score >= 0.3) != (row.doc_id % 8 == 0) for row in scored_rows) <= 2


def test_finds_all_passage_offsets_in_long_text(spark, model):
    rng = random.Random(2)
    passages = ["Grofwick, you quagloch", "jyxnard and GROFWICKERY and quagloch"]
    text = f"💥 {prose(rng, 40_000)} {passages[0]}. {prose(rng, 40_000)} {passages[1]}"
    (row,) = score_toxicity(table(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.9 and row.passages[1].e_value < row.passages[0].e_value


def test_harmless_words_in_duplicated_toxic_text_are_not_flagged(spark, model):
    assert (
        score_toxicity(table(spark, [(1, "wombatique xylophage hill")]), model)
        .first()
        .passages
        == []
    )


def train_model_with(spark, toxic_rows):
    """Train a model on ``toxic_rows`` plus 4,000 texts in which "everyday" has over 300 contexts in each class."""
    rng = random.Random(4)
    toxic = [
        (i, f"{prose(rng, 3)} everyday {insulting(rng, 3)}") for i in range(800)
    ] + toxic_rows
    clean = [
        (i, f"{prose(rng, 1)} {'everyday' if i < 1200 else ''} {prose(rng, 1)}")
        for i in range(800, 4000)
    ]
    labels = [(i, 1) for i, _ in toxic] + [(i, 0) for i, _ in clean]
    return train_toxicity(
        table(spark, toxic + clean), table(spark, labels, LABEL_SCHEMA)
    )


def test_heavily_duplicated_text_trains_same_model_as_single_copy(spark, any_limits):
    text = "an everyday remark"
    baseline = train_model_with(spark, [(5000, text)])
    duplicated = train_model_with(
        spark, [(5000 + i, text) for i in range(2000)] + [(5000, text)] * 50
    )
    assert (
        duplicated.features.tolist() == baseline.features.tolist()
        and duplicated.log_odds == pytest.approx(baseline.log_odds)
    )
    assert (
        duplicated.rate,
        duplicated.decay,
        *duplicated.calibration,
    ) == pytest.approx((baseline.rate, baseline.decay, *baseline.calibration))
    filtered_df = drop_toxic(
        table(spark, [(1, "an everyday word"), (2, "you quagloch")]), duplicated, 0.3
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.mark.parametrize("n_contexts", [40, 1000])
def test_near_duplicates_add_one_context_regardless_of_context_count(
    spark, any_limits, n_contexts
):
    # "x" and "y" have the same number of distinct contexts, but one context of "x" occurs in 2,000 near-duplicates.
    toxic = (
        [f"{i} x and {i} y" for i in range(n_contexts)]
        + [f"a x b {i}" for i in range(2000)]
        + ["a y b"]
    )
    texts = toxic + [f"calm {i}" for i in range(3000)]
    labels_df = table(
        spark, [(i, int(i < len(toxic))) for i in range(len(texts))], LABEL_SCHEMA
    )
    trained_model = train_toxicity(table(spark, list(enumerate(texts))), labels_df)
    x, y = score_toxicity(
        table(spark, [(1, "x"), (2, "y")]), trained_model, max_e_value=1.0
    ).collect()
    assert x.passages[0].score == y.passages[0].score


def reference_feature_counts(examples):
    """Return ``(feature, toxic, clean)`` rows, where each class count is min(distinct contexts, documents)."""

    def hash_word(word):
        return hash_spans(
            np.frombuffer(word + bytes(8), np.uint8),
            np.array([0]),
            np.array([len(word)]),
        ).view("i8")[0]

    contexts = defaultdict(set)
    doc_ids = defaultdict(set)
    for doc_id, (text, is_toxic) in enumerate(examples):
        lowercase_chars = (character.lower()[0] for character in text or "")
        tokens = [
            "".join(run).encode()
            for is_word, run in groupby(lowercase_chars, is_alphanumeric)
            if is_word
        ]
        for i, (left, word, right) in enumerate(
            zip([None, *tokens], tokens, [*tokens[1:], None])
        ):
            if tokens.index(word) == i:
                stems = [
                    (~hash_word(word[:size]), word)
                    for size in STEM_BYTES
                    if size <= len(word)
                ]
                for feature, context in [(hash_word(word), (left, right)), *stems]:
                    contexts[feature, is_toxic].add(context)
                    doc_ids[feature, is_toxic].add(doc_id)
    features = {feature for feature, _ in doc_ids}
    return Counter(
        (f, *(min(len(contexts[f, c]), len(doc_ids[f, c])) for c in (True, False)))
        for f in features
    )


def make_varied_texts():
    rng = random.Random(5)
    shared_stem_texts = [f"customer{i} or Customer{i % 7} customs" for i in range(60)]
    texts = (
        [prose(rng, rng.randint(1, 60)) for _ in range(100)]
        + shared_stem_texts
        + ["abc abcd abcdefgh abcdefghi abcé"]
    )
    return (texts + EDGE_CASE_TEXTS) * 2


@pytest.mark.parametrize(
    "texts", [make_varied_texts(), ["a bc", "bc a"], [None, "", "?"], []], ids=len
)
def test_word_and_stem_counts_match_reference(spark, any_limits, texts):
    examples = [(text, i % 5 < 2) for i, text in enumerate(texts)]
    examples_df = table(spark, examples, "text string, is_toxic boolean").withColumn(
        "text", clean_text()
    )
    assert collect_row_counts(
        _count_features(examples_df, 300_000)
    ) == reference_feature_counts(examples)


def test_stems_less_than_double_training_shuffle_size(spark):
    def measure_shuffle_bytes(suffix):
        rng = random.Random(6)
        texts = [
            " ".join(f"{rng.randrange(4096):03x}{suffix}" for _ in range(100))
            for _ in range(1600)
        ]
        docs_df = checkpoint(table(spark, list(enumerate(texts))).repartition(16))
        labels_df = checkpoint(
            table(spark, [(i, 0) for i in range(len(texts))], LABEL_SCHEMA)
        )
        return measure_shuffle_writes(
            spark, lambda: train_toxicity(docs_df, labels_df)
        )[1]

    # Three-byte words have no stems; eight-byte words have five.
    assert measure_shuffle_bytes("ingly") < 2 * measure_shuffle_bytes("")


def test_edge_case_and_duplicate_rows_are_non_toxic_and_retained(spark, model):
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (50, "twice"), (50, "twice")]
    scored_rows = score_toxicity(table(spark, clean), model).collect()
    assert len(scored_rows) == len(clean) and all(
        0 <= row.score < 0.1 and not row.passages for row in scored_rows
    )
    assert collect_row_counts(
        drop_toxic(table(spark, [*clean, (None, "quagloch jyxnard")]), model, 0.3)
    ) == collect_row_counts(table(spark, clean))


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_without_toxic_examples_flags_nothing(spark, labels):
    docs_df = table(spark, make_corpus(3, 10))
    untrained_model = train_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(docs_df, untrained_model, 0.3).count() == 10
    assert score_toxicity(table(spark, []), untrained_model).count() == 0
