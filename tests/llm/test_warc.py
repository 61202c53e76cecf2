"""Test WARC archives: the round trip, the file layout, and that output is independent of partitioning."""

import gzip
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from shardfit.llm.warc import ArchiveLayout, read_warc, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, collect_row_counts, prose, table

PAGE_SCHEMA = "page_id long, url string, html string"
LAYOUT = ArchiveLayout(file_bytes=6000)


def pages():
    rng = random.Random(0)
    duplicate_body = prose(rng, 400)
    header_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    bodies = (
        [prose(rng, rng.randint(1, 600)) for _ in range(60)]
        + [duplicate_body] * 40
        + [prose(rng, 50_000), header_like_body]
    )
    bodies += [*EDGE_CASE_TEXTS, "é" * 500, "x" * 999] * 2
    ids = rng.sample(range(999), 200)
    rows = [
        (i, f"https://example.org/{rng.randrange(30)}/é", body)
        for i, body in zip(ids, bodies)
    ]
    return [
        *rows,
        rows[0],
        rows[61],
        (1000, None, duplicate_body),
        (None, "https://example.org/", duplicate_body),
    ]


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, any_limits):
    write_warc(table(spark, pages(), PAGE_SCHEMA), str(tmp_path), LAYOUT)
    expected = Counter()
    for page_id, url, html in pages():
        payload = (html or "").encode()
        canonical_id = max(
            i
            for i, _, other_html in pages()
            if i is not None and (other_html or "") == (html or "")
        )
        payload_metadata = len(payload), hashlib.sha1(payload).hexdigest()
        is_revisit = len(payload) >= 1000 and page_id not in (None, canonical_id)
        record = (
            ("revisit", canonical_id, *payload_metadata, None)
            if is_revisit
            else ("response", None, *payload_metadata, payload)
        )
        expected[page_id, url, *record] += 1
    assert collect_row_counts(read_warc(spark, str(tmp_path)).drop("file")) == expected


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path, tiny_limits
):
    manifest = sorted(
        write_warc(
            table(spark, pages(), PAGE_SCHEMA), f"{tmp_path}/a", LAYOUT
        ).collect()
    )
    reordered_df = table(spark, pages()[::-1], PAGE_SCHEMA).repartition(7)
    assert (
        sorted(write_warc(reordered_df, f"{tmp_path}/b", LAYOUT).collect()) == manifest
    )
    assert len(manifest) > len({entry.shard for entry in manifest}) > 3
    assert all(
        entry.n_bytes <= LAYOUT.file_bytes or entry.n_records == 1 for entry in manifest
    )
    assert {path.name for path in (tmp_path / "a").iterdir()} == {
        "manifest",
        *(entry.file for entry in manifest),
    }

    file_contents = [(tmp_path / "a" / entry.file).read_bytes() for entry in manifest]
    assert [hashlib.sha1(data).hexdigest() for data in file_contents] == [
        entry.sha1 for entry in manifest
    ]
    decompressed = gzip.decompress(b"".join(file_contents))
    header_names = b"Target-URI", b"Record-ID", b"Refers-To"
    urls, record_ids, referenced_ids = (
        re.findall(rb"\nWARC-%b: (.*)\r" % name, decompressed) for name in header_names
    )
    assert (
        urls == sorted(urls)
        and len(set(record_ids)) == len(pages())
        and set(referenced_ids) <= set(record_ids)
    )


def test_read_uses_latest_manifest_and_detects_corruption(spark, tmp_path):
    write_warc(table(spark, [(1, "u", "old")], PAGE_SCHEMA), str(tmp_path))
    (entry,) = write_warc(
        table(spark, [(2, "a b\r\nWARC-Type: x", "new page")], PAGE_SCHEMA),
        str(tmp_path),
    ).collect()
    assert [row[:2] for row in read_warc(spark, str(tmp_path)).collect()] == [
        (2, "a%20b%0D%0AWARC-Type:%20x")
    ]
    # Simulate corruption by altering the stored payload.
    path = tmp_path / entry.file
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"new page", b"bad page")
        )
    )
    with pytest.raises(PythonException, match="does not match"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path)).count()
        == read_warc(spark, str(tmp_path)).count()
        == 0
    )


def test_null_urls_and_ids_do_not_skew_shards(spark, tmp_path, tiny_limits):
    rng = random.Random(3)
    rows = [(None, None, prose(rng, 200)) for _ in range(300)]
    manifest = write_warc(table(spark, rows, PAGE_SCHEMA), str(tmp_path)).collect()
    assert (
        sum(entry.n_records for entry in manifest) == 300
        and max(entry.n_records for entry in manifest) < 100
    )
