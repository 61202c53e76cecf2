"""Bounded edit distance and a cheap lower bound for it, as built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_count,
    bitwise_not,
    get,
    getbit,
    least,
    lit,
    log2,
    octet_length,
    replace,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

# The diagonal band and its carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30

# Characters counted in a profile, packed sixteen per integer: the most frequent letters and the digits.
_PROFILE_CHARS = (" etaoinsrhldcumb", "0123456789gpfwyv")
# The Hamming distance between two Johnson codes is at most the difference between the counts they encode.
_JOHNSON_CODES = (0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000)


def character_profile(text: Column) -> Column:
    """Return counts of common characters, bit-packed so that :func:`profile_distance` takes only a few instructions."""

    def encode_count(character: str, position: int) -> Column:
        count = octet_length(text) - octet_length(replace(text, lit(character)))
        return shiftleft(
            get(lit(list(_JOHNSON_CODES)), count % len(_JOHNSON_CODES)).cast("long"),
            4 * position,
        )

    return array(
        *(
            sum(
                encode_count(character, position)
                for position, character in enumerate(group)
            )
            for group in _PROFILE_CHARS
        )
    )


def profile_distance(a: Column, b: Column) -> Column:
    """Return the Hamming distance of two profiles, a lower bound on ``2 * substitutions + insertions + deletions``."""
    return sum(bit_count(a[i].bitwiseXOR(b[i])) for i in range(len(_PROFILE_CHARS)))


def bounded_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or ``max_edits + 1`` if it exceeds ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")
    # Reversing both texts preserves their distance and turns the common suffix into a prefix.
    trimmed = _let(
        _let(_make_pair(a, b), _strip_common_prefix_and_reverse),
        _strip_common_prefix_and_reverse,
    )
    characters = _let(
        trimmed,
        lambda pair: _make_pair(
            *(array_remove(split(pair[side], ""), "") for side in "ab")
        ),
    )
    distance = least(
        _let(
            characters,
            lambda pair: _banded_edit_distance(pair["a"], pair["b"], max_edits),
        ),
        lit(max_edits + 1),
    )
    length_diff = F.abs(F.length(a) - F.length(b))
    return when(length_diff > max_edits, max_edits + 1).when(
        length_diff <= max_edits, distance
    )


def _banded_edit_distance(a: Column, b: Column, k: int) -> Column:
    """Apply Hyyrö's (2003) banded variant of Myers' bit-vector algorithm to two character arrays.

    Bit t of a vector represents diagonal t - k. The ``rises`` and ``falls`` fields (``vp`` and ``vn``) hold the
    positive and negative vertical deltas of the current column, and ``distance`` tracks the diagonal that ends
    in the last cell.
    """
    band_mask = lit(2 ** (2 * k + 1) - 1).cast("long")
    length_diff = size(a) - size(b)

    def make_state(column: Column, vp: Column, vn: Column, distance: Column) -> Column:
        return struct(
            column.alias("column"),
            vp.alias("rises"),
            vn.alias("falls"),
            distance.alias("distance"),
        )

    def step(state: Column, character: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def find_zero_diagonals(match_mask: Column) -> Column:
            return (
                (match_mask.bitwiseAND(vp) + vp)
                .bitwiseXOR(vp)
                .bitwiseOR(match_mask)
                .bitwiseOR(vn)
            )

        def advance(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            d0_shifted = shiftright(d0, 1)
            return make_state(
                state["column"] + 1,
                d0.bitwiseAND(vp)
                .bitwiseOR(bitwise_not(d0_shifted.bitwiseOR(hp)))
                .bitwiseAND(band_mask),
                d0_shifted.bitwiseAND(hp).bitwiseAND(band_mask),
                state["distance"] + 1 - getbit(d0, length_diff + k),
            )

        match_mask = sum(
            when(get(a, state["column"] + t - k) == character, 2**t).otherwise(0)
            for t in range(2 * k + 1)
        )
        return when(state["distance"] > k, state).otherwise(
            _let(_let(match_mask, find_zero_diagonals), advance)
        )

    initial_vn = lit(2**k - 1).cast("long")
    return aggregate(
        b,
        make_state(lit(0), band_mask - initial_vn, initial_vn, F.abs(length_diff)),
        step,
        lambda state: state["distance"],
    )


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    a, b = pair["a"], pair["b"]

    def extend_prefix(length: Column, step: Column) -> Column:
        is_common = substring(a, length + 1, step) == substring(b, length + 1, step)
        return when(is_common, length + step).otherwise(length)

    exponents = sequence(log2(octet_length(a) + 1).cast("int"), lit(0))
    prefix_length = aggregate(
        transform(exponents, lambda n: F.pow(2, n).cast("int")), lit(0), extend_prefix
    )
    return _let(
        prefix_length,
        lambda length: _make_pair(
            reverse(substr(a, length + 1)), reverse(substr(b, length + 1))
        ),
    )


def _make_pair(a: Column, b: Column) -> Column:
    return struct(a.alias("a"), b.alias("b"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return transform(array(value), body)[0]
