"""Detect credentials in text using regex rules and a randomness score.

Three regexes match well-known formats. Any other long run of key characters is scored by two character-level
Markov models, one trained on random strings and one on ordinary identifiers, and is reported if the
log-likelihood ratio reaches a threshold.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    stack,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
)

from shardfit.functions.draws import uniform
from shardfit.llm.arrays import lengths_to_offsets, lengths_to_run_ids, ranges
from shardfit.llm.frames import clean_text, make_text_udf
from shardfit.llm.words import split_words

# Maps each kind to (regex, capture group, minimum length of that group). The reported span is the full match.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*RULES, "random")

# Characters used in keys and identifiers, grouped into classes with similar statistics.
CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(CHAR_CLASSES)
# Pseudo-count: a context observed this many times has the same weight as the lower-order estimate.
SMOOTHING = 200.0
# Interpolation weight of the character-class model, which accounts for words not seen in training.
CLASS_SHARE = 0.3

_START_SYMBOL = "^"
_SYMBOLS = ALPHABET + _START_SYMBOL
_BYTE_TO_SYMBOL_INDEX = np.array([_SYMBOLS.find(chr(byte)) for byte in range(256)])
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, log_ratio: double>>"


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios ln P_random(c | a, b) - ln P_identifier(c | a, b), indexed by a, b and c."""

    log_ratios: np.ndarray


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both second-order Markov models to ``sample, is_secret`` rows. Rows with a null are ignored.

    Only character trigram counts, at most 600,000 rows, are collected to the driver. If either class has no
    samples, the models cannot be compared and only regex matches are reported.
    """
    run = explode(regexp_extract_all("sample", lit(f"[{re.escape(ALPHABET)}]+"), 0))
    runs = samples.select(col("is_secret").cast("int"), run.alias("run")).dropna()
    padded = runs.select(
        "is_secret", concat(lit(2 * _START_SYMBOL), "run").alias("run")
    )
    trigrams = padded.withColumn("at", explode(sequence(lit(1), length("run") - 2)))
    table = (
        trigrams.groupBy("is_secret", substring("run", col("at"), 3).alias("triple"))
        .count()
        .toArrow()
    )

    counts = np.zeros((2, *[len(_SYMBOLS)] * 3))
    codes = _BYTE_TO_SYMBOL_INDEX[
        np.frombuffer("".join(table["triple"].to_pylist()).encode(), np.uint8)
    ].reshape(-1, 3)
    counts[table["is_secret"].to_numpy(), *codes.T] = table["count"].to_numpy()
    p_identifier, p_random = map(_estimate_transition_probs, counts)
    return SecretModel(
        (
            np.log(p_random / p_identifier) * (counts[0].any() and counts[1].any())
        ).astype(np.float32)
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Return ``doc_id, spans`` per row. A span is ``kind, start, end, log_ratio`` in code points, end-exclusive.

    Matches of the same rule never overlap, but spans of different kinds may. A run of at least ``min_length``
    key characters that includes a letter is reported as ``random`` if it scores at least ``min_log_ratio`` and no
    regex match contains it. Spans are sorted by start, then in ``KINDS`` order. Null and empty texts have no spans.
    Duplicate rows and null ids pass through, other columns are ignored, and no shuffle is needed.
    """
    ratios_bc = docs.sparkSession.sparkContext.broadcast(model.log_ratios)
    scan_udf = make_text_udf(
        lambda: partial(_scan_texts, ratios_bc.value, min_length, min_log_ratio),
        _SPANS_SCHEMA,
    )
    return docs.select("doc_id", scan_udf().alias("spans"))


def generate_training_samples(docs: DataFrame, max_samples: int = 50_000) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus, up to about ``max_samples`` per class.

    Identifiers are built from words at random positions in the corpus, joined using common naming conventions.
    Random strings are hash digests encoded in the alphabets that keys typically use.
    """
    samples_per_doc = max_samples / max(docs.count(), 1)
    sample_idx = explode(sequence(lit(0), lit(min(math.ceil(samples_per_doc), 32) - 1)))
    sampled = docs.select("doc_id", "text", sample_idx.alias("turn"))
    sampled = sampled.filter(
        col("turn") + uniform("secret-sample", 0, "doc_id", "turn") < samples_per_doc
    )

    def random_int(limit: Column | int, salt: str) -> Column:
        return (uniform(salt, 0, "doc_id", "turn") * limit).cast("int")

    def random_choice(salt: str, *choices: Column) -> Column:
        return get(array(*choices), random_int(len(choices), salt))

    excerpt = lower(
        substring(clean_text(), random_int(length("text"), "excerpt") + 1, 80)
    )
    words = F.slice(
        regexp_extract_all(excerpt, lit("[a-z]+"), 0), 2, 2 + random_int(3, "words")
    )
    sampled = sampled.select("doc_id", "turn", words.alias("words"))
    pascal_case = array_join(transform("words", lambda word: initcap(word)), "")
    styles = [array_join("words", separator) for separator in ("", "_", "-", "/")]
    camel_case = concat(lower(left(pascal_case, lit(1))), substr(pascal_case, lit(2)))
    styles += [upper(styles[1]), pascal_case, camel_case]
    number = random_int(10 ** (1 + random_int(4, "digits")), "number").cast("string")
    suffixes = [
        number,
        concat(lit("_"), number),
        concat(lit("-"), number, lit("-")),
        *[lit("")] * 9,
    ]
    identifier = concat(
        random_choice("style", *styles), random_choice("ending", *suffixes)
    )

    digest = sha2(concat_ws(" ", "doc_id", "turn"), 512)
    base64 = regexp_replace(F.base64(unhex(digest)), r"[\s=]", "")
    base62 = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    encodings = [
        digest,
        upper(digest),
        base64,
        url_safe,
        base62,
        upper(base62),
        lower(base62),
    ]
    key = left(random_choice("alphabet", *encodings), 16 + random_int(32, "length"))
    return sampled.select(
        stack(lit(2), identifier, lit(False), key, lit(True)).alias(
            "sample", "is_secret"
        )
    )


def _estimate_transition_probs(triples: np.ndarray) -> np.ndarray:
    """Estimate P(c | a, b), smoothed towards P(c | b), which is smoothed towards a character-class bigram model."""

    def smooth(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING * prior) / (
            counts.sum(axis=-1, keepdims=True) + SMOOTHING
        )

    sizes = np.array([*map(len, CHAR_CLASSES), len(_START_SYMBOL)])
    membership = np.eye(len(sizes))[lengths_to_run_ids(sizes)]
    bigrams = triples.sum(axis=0)
    class_probs = (
        membership
        @ (smooth(membership.T @ bigrams @ membership, sizes / sizes.sum()) / sizes)
        @ membership.T
    )
    return (1 - CLASS_SHARE) * smooth(
        triples, smooth(bigrams, class_probs)
    ) + CLASS_SHARE * class_probs


def _scan_texts(
    log_ratios: np.ndarray, min_length: int, min_log_ratio: float, texts: pa.Array
) -> pa.Array:
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_group_len) in RULES.items():
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[text_idx].as_py(), re.ASCII)
            spans[text_idx] += [
                (kind, *match.span(), None)
                for match in matches
                if len(match[group]) >= min_group_len
            ]

    runs = split_words(texts, ALPHABET.__contains__)
    run_ids = np.flatnonzero(runs.lengths >= min_length)
    ratios = _compute_log_ratios(
        log_ratios, runs.data, runs.starts[run_ids], runs.lengths[run_ids]
    )
    run_ids = run_ids[ratios >= min_log_ratio]
    ratios = ratios[ratios >= min_log_ratio]
    text_ids = np.searchsorted(runs.offsets, run_ids, "right") - 1
    starts = runs.code_points(text_ids, runs.starts[run_ids])
    for text_idx, *span in zip(
        text_ids,
        starts.tolist(),
        (starts + runs.lengths[run_ids]).tolist(),
        ratios.tolist(),
    ):
        spans[text_idx].append(("random", *span))

    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "log_ratio": pa.float64(),
    }
    return pa.array(
        list(map(_sort_and_filter_spans, spans)), pa.list_(pa.struct(fields))
    )


def _compute_log_ratios(
    log_ratios: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each run's log-likelihood ratio. Runs without a letter are treated as numbers and score -inf."""
    codes = _BYTE_TO_SYMBOL_INDEX[data[ranges(starts, lengths)]]
    positions = ranges(0, lengths)
    offsets = lengths_to_offsets(lengths)[:-1]
    context = (
        np.where(positions >= lag, np.roll(codes, lag), _SYMBOLS.index(_START_SYMBOL))
        for lag in (2, 1)
    )
    has_letter = np.minimum.reduceat(codes, offsets) < len(string.ascii_letters)
    return np.where(
        has_letter,
        np.add.reduceat(log_ratios[*context, codes], offsets, dtype=float),
        -np.inf,
    )


def _sort_and_filter_spans(spans: list[tuple]) -> list[tuple]:
    """Sort spans by start and drop ``random`` spans contained in another. The input must be ordered by kind."""
    filtered, max_end = [], 0
    for span in sorted(spans, key=lambda span: span[1]):
        if span[0] != "random" or span[2] > max_end:
            filtered.append(span)
        max_end = max(max_end, span[2])
    return filtered
