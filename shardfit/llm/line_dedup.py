"""Remove lines that are exact or near duplicates (by edit distance) of an earlier line in the corpus.

Near duplicates are found with a segment-partition join (Pass-Join; Li, Deng, Wang and Feng, 2011). Each line is
indexed by ``max_edits + 1`` disjoint segments, at least one of which survives any ``max_edits`` edits. It then
probes the indexes for compatible line lengths with the few substrings that such a segment could have shifted
to. Only hashes are shuffled during candidate generation; lines that share a blocking key are then fetched and
verified. The implementation uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    exists,
    expr,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    ltrim,
    nvl,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from shardfit.functions.scalar import evaluate_once
from shardfit.llm.edit_distance import (
    bounded_edit_distance,
    character_profile,
    profile_distance,
)
from shardfit.llm.frames import broadcast_join_if_small, materialize

# Width of a length bucket. Lines in the same bucket share a segment layout and an index.
LENGTH_STEP = 16
# Approximate number of lines per block when splitting the lines that share a blocking key.
BLOCK_LINES = 512
# Character profiles are a cheap prefilter for pairs, worth computing once a key has more lines than this.
PROFILED_LINES = 8


@dataclass(frozen=True)
class Tolerance:
    """Maximum edit distance at which two lines match, based on the length of the shorter line.

    Lines under ``min_length`` characters must match exactly, since a single edit gives a different word or number.
    From there the threshold grows linearly from one edit to ``max_edits`` at ``full_length``.
    """

    max_edits: int = 3
    min_length: int = 16
    full_length: int = 24

    def __post_init__(self):
        if not 0 <= self.max_edits < LENGTH_STEP <= self.min_length:
            raise ValueError(
                f"needs 0 <= max_edits < {LENGTH_STEP} <= min_length: {self}"
            )

    @property
    def long_from(self) -> int:
        """Minimum line length at which the full ``max_edits`` are allowed."""
        return (
            max(self.min_length, self.full_length)
            if self.max_edits > 1
            else self.min_length
        )

    @property
    def short_bands(self) -> list[tuple[int, int, int]]:
        """``(min length, max length, edits)`` for each length band with a reduced edit threshold, longest first."""
        short_lengths = range(self.min_length, self.long_from)
        runs = groupby(
            short_lengths,
            lambda length: 1
            + (self.max_edits - 1)
            * (length - short_lengths.start)
            // len(short_lengths),
        )
        bands = [(list(lengths), edits) for edits, lengths in runs]
        return [(lengths[0], lengths[-1], edits) for lengths, edits in reversed(bands)]


def dedup_lines(docs: DataFrame, tolerance: Tolerance = Tolerance()) -> DataFrame:
    """Return ``doc_id, text, n_lines, n_removed`` for every row, with duplicate lines removed from the text.

    Lines are split on line feeds and ordered by ``doc_id`` and position. A line is removed if it matches any
    earlier line, even one that is itself removed. Blank lines are always kept. A null text stays null and has no
    lines, and rows with a null ``doc_id`` are not deduplicated. Rows with the same ``doc_id`` share their line
    positions, so duplicate rows get identical results. Other columns are ignored.
    """
    return _remove_duplicate_lines(docs, tolerance).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def drop_repeated_lines(
    docs: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return ``docs`` with text deduplicated by :func:`dedup_lines`, dropping rows it reduces to only blank lines."""
    deduped_df = _remove_duplicate_lines(docs, tolerance).filter("NOT is_emptied")
    return deduped_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_lines(docs: DataFrame, tolerance: Tolerance) -> DataFrame:
    text = col("text").cast("string")
    # Replace the text in the row struct with a placeholder, so a shuffle join does not carry it twice.
    row = struct("*").withField("text", lit(False))
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), row.alias("row")
    )
    duplicates = _find_duplicate_lines(
        rows.select("doc_id", "text").dropna(), tolerance
    )
    removals = duplicates.groupBy("doc_id").agg(collect_set("mark").alias("removed"))
    split_df = broadcast_join_if_small(
        rows, removals, ["doc_id"], "left", size("removed")
    ).withColumn("lines", split("text", "\n"))

    markers = transform(
        "lines",
        lambda line, line_number: _encode_line_marker(line_number, F.hash(line)),
    )
    kept_lines = transform(
        array_except(markers, "removed"),
        lambda marker: get("lines", _decode_line_number(marker)),
    )
    n_removed = nvl(array_size("lines") - array_size("kept"), lit(0))
    # Without evaluate_once, a downstream filter would split the text again for every line.
    return split_df.select(
        "*", evaluate_once(kept=when(isnotnull("removed"), kept_lines))
    ).select(
        "doc_id",
        "row",
        when(n_removed > 0, array_join("kept", "\n"))
        .otherwise(col("text"))
        .alias("text"),
        nvl(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
        ((n_removed > 0) & ~exists("kept", _is_non_blank)).alias("is_emptied"),
    )


def _find_duplicate_lines(texts: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return ``doc_id, mark`` for every line that matches an earlier line."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = lines.filter(_is_non_blank(col("line"))).withColumns(
        {"hash": xxhash64("line"), "check": F.hash("line")}
    )
    lines = lines.withColumn("place", struct("doc_id", "number"))

    # Collapse exact duplicates first, so that boilerplate lines found on every page do not cause skew.
    aggregates = [
        F.min("place").alias("first"),
        count("*").alias("count"),
        first("keys").alias("keys"),
    ]
    distinct_lines = materialize(
        _with_blocking_keys(lines, tolerance).groupBy("hash", "check").agg(*aggregates)
    )
    repeated = distinct_lines.filter("count > 1")
    occurrences = broadcast_join_if_small(
        lines,
        repeated.select("hash", "check", "first"),
        ["hash", "check"],
        counts=repeated,
    )
    exact_duplicates = occurrences.filter("place != first").select(
        "doc_id", _encode_line_marker(col("number"), col("check")).alias("mark")
    )
    return exact_duplicates.unionByName(
        _find_near_duplicates(
            _find_candidates(texts, distinct_lines, tolerance), tolerance
        )
    )


def _with_blocking_keys(lines: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Add ``keys``: the hashes of each line's own segments, followed by those of its other probe substrings.

    With k edits, segment i can be assumed to have at most i edits before it and k - i after it, and the longer
    line of a pair is the probe side. That leaves few shifts to try, and none for the first and last segments.
    Substrings are taken from the UTF-32 encoding, whose fixed width allows constant-time character indexing.
    Short lines are allowed fewer edits and so have fewer segments.
    """
    length = col("length")
    long_from = lit(tolerance.long_from)

    def build_probe_keys(
        bucket: Column, segment_size: Column, k: int = tolerance.max_edits
    ) -> Column:
        def hash_segment(i: int, shift: int) -> Column:
            start = -segment_size if 0 < i == k else i * segment_size + (4 * shift + 1)
            return xxhash64(bucket, lit(i), substring("utf32", start, segment_size))

        shifts = [
            (i, shift)
            for i in range(1, k)
            for shift in range(max(-i, i - k), i + 1)
            if shift
        ]
        return array(
            *(hash_segment(i, 0) for i in range(k + 1)),
            *(hash_segment(i, shift) for i, shift in shifts),
        )

    def get_segment_bytes(bucket_col: str) -> Column:
        return 4 * (col(bucket_col) / (tolerance.max_edits + 1)).cast("int")

    def build_band_keys(min_length: int, max_length: int, k: int) -> Column:
        keys = build_probe_keys(lit(min_length), lit(4 * (min_length // (k + 1))), k)
        return when(length.between(min_length, max_length + k), keys).otherwise(array())

    bucket_start = length - length % LENGTH_STEP
    needs_lower_bucket = greatest(length - tolerance.max_edits, long_from) < col("own")
    own_keys = when(
        length >= long_from, build_probe_keys(col("own"), col("own_size"))
    ).otherwise(array())
    below_keys = when(
        needs_lower_bucket, build_probe_keys(col("below"), col("below_size"))
    ).otherwise(array())
    short_keys = concat(
        array().cast("array<long>"),
        *(build_band_keys(*band) for band in tolerance.short_bands),
    )
    # Separate projections keep each codegen method small enough for the JVM to compile.
    return (
        lines.withColumn("utf32", encode("line", "UTF-32"))
        .withColumn("length", shiftright(F.length("utf32"), 2))
        .withColumns(
            {
                "own": greatest(bucket_start, long_from),
                "below": greatest(bucket_start - LENGTH_STEP, long_from),
            }
        )
        .withColumns(
            {
                "own_size": get_segment_bytes("own"),
                "below_size": get_segment_bytes("below"),
            }
        )
        .select("*", evaluate_once(short_keys=short_keys))
        .select("*", evaluate_once(below_keys=below_keys))
        .withColumn("keys", concat(own_keys, "below_keys", "short_keys"))
    )


def _find_candidates(
    texts: DataFrame, distinct_lines: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Return the lines for each blocking key that is shared by multiple lines and is a segment of at least one."""
    postings = distinct_lines.select("first.*", posexplode("keys").alias("slot", "key"))
    key_counts = postings.groupBy("key").agg(
        count("*").alias("size"), F.min("slot").alias("slot")
    )
    shared_keys = key_counts.filter(
        (col("size") > 1) & (col("slot") <= tolerance.max_edits)
    )
    line_refs = collect_list(struct("number", "key", "size")).alias("wanted")
    refs_by_doc = (
        broadcast_join_if_small(postings, shared_keys.drop("slot"), ["key"])
        .groupBy("doc_id")
        .agg(line_refs)
    )

    candidate_docs = broadcast_join_if_small(
        texts, refs_by_doc, ["doc_id"], values=4 * size("wanted")
    )
    split_df = candidate_docs.withColumn("lines", split("text", "\n"))
    lines = split_df.select("doc_id", "lines", inline("wanted")).withColumn(
        "line", get("lines", "number")
    )
    # Another row with the same id may have a line at this position that is too short for a near match.
    lines = lines.filter(F.length("line") >= tolerance.min_length)
    return materialize(
        lines.withColumn("n_blocks", ceil(col("size") / BLOCK_LINES)).select(
            "key",
            "n_blocks",
            pmod(xxhash64("line"), "n_blocks").alias("block"),
            struct(
                "doc_id",
                _encode_line_marker(col("number"), F.hash("line")).alias("mark"),
            ).alias("place"),
            "line",
            F.length("line").alias("length"),
            when(col("size") > PROFILED_LINES, character_profile(col("line"))).alias(
                "profile"
            ),
        )
    )


def _find_near_duplicates(candidates: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Verify candidates with semi-joins, which stop at a line's first match and never materialize pairs.

    Each line is first compared within its own block. That resolves nearly all of a large group of near
    duplicates, and only the unmatched lines are compared against the key's other blocks.
    """
    k = tolerance.max_edits
    length_diff = F.abs(col("a.length") - col("b.length"))
    allowed_edits = lit(k)
    for _, max_length, edits in tolerance.short_bands:
        allowed_edits = when(
            least("a.length", "b.length") <= max_length, edits
        ).otherwise(allowed_edits)
    passes_prefilter = (
        (length_diff <= allowed_edits)
        & (
            isnull("a.profile")
            | (
                profile_distance(col("a.profile"), col("b.profile"))
                <= 2 * allowed_edits - length_diff
            )
        )
        & (col("b.place") < col("a.place"))
    )
    is_match = when(
        passes_prefilter,
        bounded_edit_distance(col("a.line"), col("b.line"), k) <= allowed_edits,
    )

    def find_matches(probes: DataFrame) -> DataFrame:
        same_block = expr("a.key = b.key AND a.block = b.block")
        return (
            probes.alias("a")
            .join(candidates.alias("b").hint("merge"), same_block & is_match, "semi")
            .select("place")
        )

    own_block_matches = materialize(find_matches(candidates))
    unmatched = candidates.filter("n_blocks > 1").join(
        own_block_matches, "place", "anti"
    )
    other_blocks = expr("explode(array_remove(sequence(0L, n_blocks - 1), block))")
    return own_block_matches.unionByName(
        find_matches(unmatched.withColumn("block", other_blocks))
    ).select("place.*")


def _is_non_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\r\v\f")) != ""


def _encode_line_marker(line_number: Column, line_hash: Column) -> Column:
    """Pack a line number (high 32 bits) with its hash (low 32 bits), which disambiguates rows that share an id."""
    return shiftleft(line_number.cast("long"), 32) + line_hash.cast("long").bitwiseAND(
        2**32 - 1
    )


def _decode_line_number(marker: Column) -> Column:
    return shiftright(marker, 32).cast("int")
