"""Tests for Elias-Fano encoding and the sharded n-gram trie, checked against a dictionary-based reference model."""

import math
import random
import re
from bisect import bisect_left
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shardfit.llm import elias_fano
from shardfit.llm.language_model import (
    NgramModel,
    score_documents,
    train_and_score,
    train_model,
)
from shardfit.llm.ngram_trie import PROBABILITY_CODEBOOK, quantize, sort_ngrams
from tests.llm.support import EDGE_CASE_TEXTS, table, words

END = ""
NUMBERS = st.lists(
    st.integers(0, 200) | st.integers(0, 2**62), min_size=1, max_size=300
)


@settings(deadline=None)
@given(NUMBERS.map(sorted), NUMBERS)
def test_elias_fano_supports_random_access_and_successor_search(values, targets):
    encoded, targets = (
        elias_fano.EliasFano(elias_fano.encode(np.array(values))),
        targets + values,
    )
    assert encoded.access(np.arange(len(values))).tolist() == values
    indices, is_equal = encoded.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_encoding_is_compact():
    values = np.sort(np.random.default_rng(0).integers(100_000 * 2**8, size=100_000))
    encoded = elias_fano.encode(values)
    assert encoded.nbytes * 8 / len(values) < 10.1
    assert np.array_equal(
        elias_fano.EliasFano(encoded).access(np.arange(len(values))), values
    )


def test_sort_ngrams_handles_large_token_ids():
    ngrams = np.random.default_rng(0).choice([1, 2, 2**39, 2**40], (4, 500))
    distinct_indices, ranks = sort_ngrams(ngrams)
    assert list(map(tuple, ngrams.T[distinct_indices])) == sorted(
        set(map(tuple, ngrams.T))
    )
    assert np.array_equal(ngrams[:, distinct_indices][:, ranks], ngrams)


def tokens(text):
    return [
        *re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ),
        END,
    ]


def build_reference_scorer(texts, order):
    unigrams = Counter(token for text in texts for token in tokens(text))
    counts = Counter()
    for text in texts:
        padded = [END, *tokens(text), *[END] * order]
        counts.update(
            tuple(padded[i : i + n])
            for i in range(len(tokens(text)))
            for n in range(1, order + 1)
        )
    fanouts = Counter(ngram[:-1] for ngram in counts)
    count_of_counts = Counter((len(ngram), n) for ngram, n in counts.items())
    smoothed_total = unigrams.total() + 0.1 * (len(unigrams) + 1)

    def score(text):
        padded = [END, *tokens(text)]
        unigram_score = 0.0
        ngram_score = 0.0
        for i in range(1, len(padded)):
            prob = (unigrams[padded[i]] + 0.1) / smoothed_total
            unigram_score += math.log10(prob)
            for n in range(2, min(order, i + 1) + 1):
                ngram = tuple(padded[i + 1 - n : i + 1])
                discount = (count_of_counts[n, 1] + 3) / (
                    count_of_counts[n, 1] + 2 * count_of_counts[n, 2] + 4
                )
                if context_count := counts[ngram[:-1]]:
                    discounted_prob = (
                        PROBABILITY_CODEBOOK[
                            quantize((counts[ngram] - discount) / context_count)
                        ]
                        if counts[ngram]
                        else 0
                    )
                    prob = min(
                        discounted_prob
                        + PROBABILITY_CODEBOOK[
                            quantize(discount * fanouts[ngram[:-1]] / context_count)
                        ]
                        * prob,
                        1,
                    )
            ngram_score += math.log10(prob)
        return (
            len(padded) - 1,
            sum(token in unigrams for token in padded[1:]),
            unigram_score,
            ngram_score,
        )

    return score


def make_corpus(seed, count):
    """Generate skewed texts from a fixed set of phrases, with one bigram making up about a third of all tokens."""
    phrase_rng = random.Random(0)
    vocabulary = words(phrase_rng, 150)
    phrases = [" ".join(phrase_rng.choices(vocabulary, k=3)) for _ in range(100)]
    rng = random.Random(seed)
    return [
        " Of THE ".join(rng.choices(phrases + words(rng, 8), k=rng.randint(1, 40)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "order, limits",
    [(3, None), (2, "tiny_limits"), (3, "tiny_limits"), (4, "tiny_limits")],
)
def test_scores_match_reference_model(spark, tmp_path, request, order, limits):
    if limits:
        request.getfixturevalue(limits)
    rows = list(
        enumerate(
            [
                *make_corpus(1, 90),
                " ".join(make_corpus(2, 20)),
                "of the " * 2000,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    rows += [rows[1], (None, "of the unheard")]
    model, scored_df = train_and_score(
        table(spark, rows), col("doc_id") % 4 != 0, str(tmp_path), order
    )
    reference_scorer = build_reference_scorer(
        [text for i, text in rows if i is not None and i % 4], order
    )
    actual = scored_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(i for i, _ in rows)
    assert all(
        row[1:] == pytest.approx(reference_scorer(dict(rows)[row.doc_id]), rel=1e-9)
        for row in actual
    )
    assert (model.n_shards > 4 and model.vocabulary.n_shards > 1) == bool(limits)


def test_saved_model_scores_larger_corpus_and_beats_unigram_baseline(
    spark, tmp_path, tiny_limits
):
    train_texts = make_corpus(3, 30)
    test_texts = make_corpus(4, 90)
    train_model(table(spark, list(enumerate(train_texts))), str(tmp_path))
    actual = score_documents(
        table(spark, list(enumerate(test_texts))), NgramModel.load(str(tmp_path))
    ).collect()
    reference_scorer = build_reference_scorer(train_texts, 3)
    assert all(
        row[1:] == pytest.approx(reference_scorer(test_texts[row.doc_id]), rel=1e-9)
        for row in actual
    )
    assert sum(row.score for row in actual) > 0.6 * sum(
        row.unigram_score for row in actual
    )


def test_text_probabilities_sum_to_one(spark, tmp_path):
    train_texts = ["", "a", "a b", "b", "a a b", "", "b a"] * 3 + ["b b"]
    model = train_model(table(spark, list(enumerate(train_texts))), str(tmp_path))
    texts = [
        " ".join(sequence)
        for size in range(1, 9)
        for sequence in product(["a", "b", "unknown"], repeat=size)
    ]
    scored_df = score_documents(table(spark, list(enumerate(["", *texts]))), model)
    assert scored_df.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=0.04
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = train_model(table(spark, []), str(tmp_path))
    assert tuple(score_documents(table(spark, [(1, "two words")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
    assert score_documents(table(spark, []), model).count() == 0
