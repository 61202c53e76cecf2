"""One shard of an Elias-Fano n-gram trie (Pibiri and Venturini, 2017).

Level d has a node for each distinct prefix of d + 1 words, in sorted order. A node stores its word id plus a
base, which is the last value before its context's children. This makes each level monotonic, like the pointers
to each node's first child, so both are Elias-Fano encoded. A child is found by a successor search for its
context's base plus its word id. Probabilities are quantized to one byte each.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from shardfit.llm import elias_fano
from shardfit.llm.arrays import lengths_to_offsets, is_run_start
from shardfit.llm.elias_fano import EliasFano

# Codes are evenly spaced in sqrt(-log10 p), from p = 1 down to 1e-12; the last code represents p = 0.
PROBABILITY_CODEBOOK = np.append(10.0 ** (-12 * np.linspace(0, 1, 255) ** 2), 0.0)
CERTAIN, IMPOSSIBLE = 0, 255


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to its nearest code."""
    return np.rint(254 * np.sqrt(np.clip(-np.log10(probabilities) / 12, 0, 1))).astype(
        np.uint8
    )


def sort_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct n-gram (one per column) in sorted order, and every n-gram's dense rank."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for words in ngrams:
        words = words - words.min()
        radix = int(words.max()) + 1
        if (int(keys.max()) + 1) * radix >= 2**63:
            keys = _dense_rank(keys)[1]
        keys = keys * radix + words
    return _dense_rank(keys)


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    is_first = is_run_start(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_first) - 1
    return order[is_first], ranks


def build_levels(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[dict[str, np.ndarray], list, list]:
    """Encode sorted, distinct n-grams of positive ids as trie levels. Also return each level's counts and fanouts."""
    levels, totals, fanouts = {}, [], []
    is_new_context = np.arange(len(counts)) == 0
    context_starts = None
    for depth, words in enumerate(ngrams):
        is_new_prefix = is_new_context | is_run_start(words)
        starts = np.flatnonzero(is_new_prefix)
        deltas = np.where(
            is_new_context[starts], words[starts], np.diff(words[starts], prepend=0)
        )
        levels[f"words{depth}"] = elias_fano.encode(np.cumsum(deltas))
        totals.append(np.add.reduceat(counts, starts))
        if depth:
            fanouts.append(
                np.add.reduceat(is_new_prefix, context_starts, dtype=np.int64)
            )
            levels[f"pointers{depth}"] = elias_fano.encode(
                lengths_to_offsets(fanouts[-1])
            )
        is_new_context = is_new_prefix
        context_starts = starts
    return levels, totals, fanouts


def traverse_trie(
    levels: Mapping[str, np.ndarray],
    weights: Mapping[str, np.ndarray],
    ngrams: np.ndarray,
) -> np.ndarray:
    """Look up sorted n-grams in the trie and return two rows of codes for each word after the first.

    The first row is the word's own probability given the preceding words, and the second is the backoff weight
    from that context to the next shorter one. An unseen context has a backoff weight of 1.
    """
    codes = np.empty((len(ngrams) - 1, 2, ngrams.shape[1]), np.uint8)
    is_new_prefix = is_run_start(ngrams[0])
    nodes, is_found = EliasFano(levels["words0"]).successor(ngrams[0][is_new_prefix])
    for depth in range(1, len(ngrams)):
        words = EliasFano(levels[f"words{depth}"])
        pointers = EliasFano(levels[f"pointers{depth}"])
        # Look up each distinct context, and each distinct word following it, only once.
        context = np.cumsum(is_new_prefix) - 1
        codes[depth - 1, 1] = _look_up_codes(
            weights[f"backoff{depth}"], nodes, is_found, CERTAIN
        )[context]
        child_start = pointers.access(nodes[is_found])
        child_end = pointers.access(nodes[is_found] + 1)
        base = np.where(
            child_start > 0, words.access(np.maximum(child_start - 1, 0)), 0
        )

        is_new_prefix = is_new_prefix | is_run_start(ngrams[depth])
        query_indices = np.flatnonzero(is_found[context[is_new_prefix]])
        parent = (np.cumsum(is_found) - 1)[context[is_new_prefix][query_indices]]
        positions, is_equal = words.successor(
            base[parent] + ngrams[depth][is_new_prefix][query_indices]
        )
        nodes = np.zeros(np.count_nonzero(is_new_prefix), np.int64)
        is_found = np.zeros(np.count_nonzero(is_new_prefix), bool)
        nodes[query_indices], is_found[query_indices] = positions, is_equal & (
            positions >= child_start[parent]
        ) & (positions < child_end[parent])
        codes[depth - 1, 0] = _look_up_codes(
            weights[f"own{depth}"], nodes, is_found, IMPOSSIBLE
        )[np.cumsum(is_new_prefix) - 1]
    return codes.reshape(-1, ngrams.shape[1])


def _look_up_codes(
    codes: np.ndarray, nodes: np.ndarray, is_found: np.ndarray, default: int
) -> np.ndarray:
    return np.where(is_found, codes[nodes * is_found], np.uint8(default))
