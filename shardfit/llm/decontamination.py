"""Find benchmark items inside documents by MinHash containment search, partitioned by size.

An item contained in a long document has a very low Jaccard similarity with it, so no single signature
length suits all pairs. As in LSH Ensemble (Zhu et al., 2016), documents and items are partitioned by shingle
count, and the signature length for each pair of partitions is derived from their size bounds. Signatures are
one-permutation MinHashes (the minimum hash in each of 2^b equal bins), so one sorted set yields signatures of
every length. An item that collides with a document in any bin is verified against its full shingle set.

A small benchmark is indexed on the driver and broadcast. For a larger one, signatures are computed on the
executors and joined to the document signatures. Both strategies return the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
)

from shardfit.llm.arrays import (
    find,
    make_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
)
from shardfit.llm.frames import (
    broadcast_join_if_small,
    clean_text,
    select_id_and_text,
    materialize,
    make_text_udf,
)
from shardfit.llm.words import is_alphanumeric, build_shingle_sets, split_words
from shardfit.operators.joins import salted_join

# Maximum total size of item text for a broadcast index. A larger benchmark is joined to the documents.
INDEX_BYTES = 2**24
# Size partition p holds the sets with more than 2^(p-1) and at most 2^p shingles.
N_PARTITIONS = 32

_MATCHES_SCHEMA = "array<struct<item_id: long, n_shared: long, n_shingles: long, containment: double>>"
_SIGNATURE_SCHEMA = "size_partition long, shingles array<long>, signature array<struct<hash: long, lead_bits: long>>"


@dataclass(frozen=True)
class Containment:
    """Shingle size, minimum fraction of an item's shingles that a document must contain, and maximum false negative rate."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"needs shingle_words >= 1, threshold in (0, 1] and miss_rate in (0, 1): {self}"
            )


def find_contamination(
    docs: DataFrame, items: DataFrame, containment: Containment = Containment()
) -> DataFrame:
    """Return ``doc_id, item_id, n_shared, n_shingles, containment`` for each item (``item_id, text``) in a document.

    Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and line breaks.
    The threshold is inclusive. An item shorter than a shingle matches wherever its words appear consecutively,
    and texts that are null or have no words never match. Null ids are passed through. Duplicate document rows
    produce duplicate matches, duplicate item rows do not, and other columns are ignored. The documents are
    shuffled only if the benchmark exceeds ``INDEX_BYTES``.
    """
    items = _deduplicate_items(items)
    if _fits_in_index(items):
        return docs.select("doc_id", inline(_match_with_index(items, containment)))
    matches = _match_with_joins(docs, items, containment)
    return broadcast_join_if_small(
        docs.select("doc_id", _text_digest()), matches, ["digest"]
    ).drop("digest")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, containment: Containment = Containment()
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds an item, preserving all columns."""
    items = _deduplicate_items(items)
    if _fits_in_index(items):
        return docs.filter(size(_match_with_index(items, containment)) == 0)
    contaminated = (
        _match_with_joins(docs, items, containment).select("digest").distinct()
    )
    return broadcast_join_if_small(
        docs.select(struct("*").alias("row"), _text_digest()),
        contaminated,
        ["digest"],
        "anti",
    ).select("row.*")


def compute_bin_widths(containment: Containment) -> np.ndarray:
    """Return the largest hash bin width that satisfies the miss rate for each pair of document and item partitions."""
    max_sizes = 2.0 ** np.arange(N_PARTITIONS)
    min_shared = np.ceil(containment.threshold * (max_sizes // 2 + 1) - 1e-9)
    shingles_per_bin = (max_sizes[:, None] + max_sizes)[:, :, None] / 2.0 ** np.arange(
        1, 65
    )
    # A shared shingle is missed if another shingle from either set has a smaller hash in the same bin.
    miss_prob = 1 + np.expm1(-shingles_per_bin) / shingles_per_bin
    bits = 1 + np.count_nonzero(
        miss_prob ** min_shared[:, None] > containment.miss_rate, axis=2
    )
    return np.uint64(1) << np.maximum(64 - bits, 0).astype(np.uint64)


def _deduplicate_items(items: DataFrame) -> DataFrame:
    return materialize(
        select_id_and_text(items, "item_id")
        .distinct()
        .withColumn("item_no", monotonically_increasing_id())
    )


def _fits_in_index(items: DataFrame) -> bool:
    return (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) <= INDEX_BYTES


def _text_digest() -> Column:
    return unhex(sha2(clean_text(), 256)).alias("digest")


def _match_with_index(items: DataFrame, containment: Containment) -> Column:
    """Return a column of each text's matches in a broadcast index of all items."""
    local_index = _build_index(items.select("item_id", "text").toArrow(), containment)
    index = items.sparkSession.sparkContext.broadcast(local_index)
    return make_text_udf(
        lambda: partial(_search_index, index.value, containment), _MATCHES_SCHEMA
    )()


def _match_with_joins(
    docs: DataFrame, items: DataFrame, containment: Containment
) -> DataFrame:
    """Return the matches for each distinct text, keyed by ``digest``, without collecting the items to the driver."""

    def signature_column(finest: np.ndarray, shorter: Sequence[int] = ()) -> Column:
        return make_text_udf(
            lambda: partial(_build_signature_array, containment, finest, shorter),
            _SIGNATURE_SCHEMA,
        )().alias("signed")

    widths = compute_bin_widths(containment)
    n_words = make_text_udf(
        lambda: lambda texts: pa.array(_count_words(texts)), "long"
    )()
    shingle_length = least(n_words, lit(containment.shingle_words)).alias("run")
    items = items.select(
        "item_no", "item_id", shingle_length, signature_column(widths.min(axis=0))
    )
    items = materialize(
        items.select("item_no", "item_id", "run", "signed.*").filter("run > 0")
    )
    shingle_lengths, partitions = items.agg(
        collect_set("run"), collect_set("size_partition")
    ).first()
    finest = widths[:, partitions].min(axis=1, initial=2**63)
    shorter = sorted(set(shingle_lengths) - {containment.shingle_words})

    # Deduplicate first so that identical texts are hashed and verified only once.
    texts = docs.select(clean_text().alias("text")).distinct()
    texts = materialize(texts.withColumn("text_no", monotonically_increasing_id()))
    probes = texts.select("text_no", signature_column(finest, shorter))
    probes = probes.select(
        "text_no", "signed.size_partition", inline("signed.signature")
    )
    entries = items.select("item_no", "size_partition", inline("signature"))
    entries = entries.toDF("item_no", "item_partition", "hash", "item_lead_bits")
    width_bits = expr(f"array({', '.join(map(str, _bit_lengths(widths).ravel()))})")
    required_bits = get(
        width_bits,
        (col("size_partition") * N_PARTITIONS + col("item_partition")).cast("int"),
    )
    collisions = salted_join(probes, entries, ["hash"]).filter(
        least("lead_bits", "item_lead_bits") >= required_bits
    )
    candidates = materialize(collisions.select("text_no", "item_no").distinct())

    candidate_texts = broadcast_join_if_small(
        texts, candidates.select("text_no").distinct(), ["text_no"]
    )
    text_shingles = materialize(
        candidate_texts.select(
            "text_no",
            _text_digest(),
            signature_column(finest, shorter)["shingles"].alias("held"),
        )
    )
    item_shingles = salted_join(
        candidates, items.select("item_no", "item_id", "shingles"), ["item_no"]
    )
    overlaps = salted_join(
        item_shingles,
        text_shingles,
        ["text_no"],
        counts=candidates.groupBy("text_no").count(),
    ).selectExpr(
        "digest",
        "item_id",
        "cast(size(array_intersect(held, shingles)) AS long) AS n_shared",
        "cast(size(shingles) AS long) AS n_shingles",
    )
    scored = overlaps.withColumn("containment", col("n_shared") / col("n_shingles"))
    return scored.filter(col("containment") >= containment.threshold)


def _build_signature_array(
    containment: Containment,
    finest: np.ndarray,
    shorter: Sequence[int],
    texts: pa.Array,
) -> pa.Array:
    """Return each text's size partition, shingle set and signature at that partition's ``finest`` bin width."""
    hashes, offsets, partitions, leads = _compute_signatures(
        texts, containment, shorter
    )
    hashes = hashes.view(np.int64)
    is_bin_min = leads >= np.repeat(finest[partitions], np.diff(offsets))
    entries = pa.StructArray.from_arrays(
        [hashes[is_bin_min], _bit_lengths(leads[is_bin_min])], ["hash", "lead_bits"]
    )
    columns = [
        partitions,
        make_list_array(offsets, hashes),
        make_list_array(lengths_to_offsets(is_bin_min)[offsets], entries),
    ]
    return pa.StructArray.from_arrays(
        columns, ["size_partition", "shingles", "signature"]
    )


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Return each value's bit length. Bin widths are powers of two, so ``lead >= width`` can be tested on bit lengths."""
    return np.searchsorted(
        np.uint64(1) << np.arange(64, dtype=np.uint64), values, "right"
    )


def _count_words(texts: pa.Array) -> np.ndarray:
    return np.diff(split_words(pc.utf8_lower(texts), is_alphanumeric).offsets)


def _compute_signatures(
    texts: pa.Array, containment: Containment, shorter: Sequence[int] = ()
) -> tuple[np.ndarray, ...]:
    """Return shingle hashes, offsets, size partitions and leads.

    A hash's lead is its XOR with the previous hash in the sorted set, or 2^63 for the first. A hash is the
    minimum of its bin for any bin width up to its lead.
    """
    hashes, offsets = build_shingle_sets(
        texts, containment.shingle_words, is_alphanumeric, shorter
    )
    sizes = np.diff(offsets)
    leads = hashes ^ np.roll(hashes, 1)
    leads[offsets[:-1][sizes > 0]] = 2**63
    return (
        hashes,
        offsets,
        np.searchsorted(2 ** np.arange(N_PARTITIONS - 1), sizes),
        leads,
    )


def _build_index(items: pa.Table, containment: Containment) -> dict:
    """Build an index of the items' shingle sets and their signature entries sorted by hash."""
    texts = items["text"].combine_chunks()
    hashes, offsets, partitions, leads = _compute_signatures(texts, containment)
    order = np.argsort(hashes)
    occupied = np.zeros(8 << len(hashes).bit_length(), bool)
    occupied[hashes & np.uint64(len(occupied) - 1)] = True
    return {
        "item_ids": items["item_id"].combine_chunks(),
        "sets": hashes,
        "offsets": offsets,
        "partitions": partitions,
        "occupied": occupied,
        "hashes": hashes[order],
        "leads": leads[order],
        "items": lengths_to_run_ids(np.diff(offsets))[order].astype(np.int32),
        "widths": compute_bin_widths(containment),
        "shorter": [
            n
            for n in np.unique(_count_words(texts)).tolist()
            if 0 < n < containment.shingle_words
        ],
    }


def _search_index(index: dict, containment: Containment, texts: pa.Array) -> pa.Array:
    hashes, offsets, partitions, leads = _compute_signatures(
        texts, containment, index["shorter"]
    )
    finest = index["widths"][:, np.unique(index["partitions"])].min(
        axis=1, initial=2**63
    )
    probes = np.flatnonzero(leads >= np.repeat(finest[partitions], np.diff(offsets)))
    probes = probes[
        index["occupied"][hashes[probes] & np.uint64(len(index["occupied"]) - 1)]
    ]
    found, entry_starts = find(index["hashes"], hashes[probes])
    probes = probes[found]
    n_entries = np.searchsorted(index["hashes"], hashes[probes], "right") - entry_starts

    matches = [np.empty((3, 0), np.int64)]
    n_matches = np.zeros(len(texts), np.int64)
    for row, (start, stop) in enumerate(
        pairwise(np.searchsorted(probes, offsets).tolist())
    ):
        if start < stop:
            entries = ranges(entry_starts[start:stop], n_entries[start:stop])
            items = index["items"][entries]
            min_leads = np.minimum(
                index["leads"][entries],
                np.repeat(leads[probes[start:stop]], n_entries[start:stop]),
            )
            candidates = np.unique(
                items[
                    min_leads
                    >= index["widths"][partitions[row], index["partitions"][items]]
                ]
            )
            matches.append(
                _verify_candidates(
                    index,
                    candidates,
                    hashes[offsets[row] : offsets[row + 1]],
                    containment,
                )
            )
            n_matches[row] = matches[-1].shape[1]

    items, n_shared, sizes = np.concatenate(matches, axis=1)
    columns = [index["item_ids"].take(items), n_shared, sizes, n_shared / sizes]
    names = ["item_id", "n_shared", "n_shingles", "containment"]
    return make_list_array(
        lengths_to_offsets(n_matches), pa.StructArray.from_arrays(columns, names)
    )


def _verify_candidates(
    index: dict,
    candidates: np.ndarray,
    doc_hashes: np.ndarray,
    containment: Containment,
) -> np.ndarray:
    """Return the item index, shared shingle count and total shingle count of each candidate that meets the threshold."""
    starts = index["offsets"][candidates]
    sizes = index["offsets"][candidates + 1] - starts
    found, _ = find(doc_hashes, index["sets"][ranges(starts, sizes)])
    n_shared = np.bincount(lengths_to_run_ids(sizes)[found], minlength=len(candidates))
    return np.stack([candidates, n_shared, sizes])[
        :, n_shared / sizes >= containment.threshold
    ]
