"""Write web pages as WARC 1.1 archives, and read them back.

Output is deterministic: the same pages produce byte-identical files regardless of input partitioning or task
retries. Records are range-partitioned and sorted by URL, with boundaries from a hash-based sample. Each shard
rolls over to a new file at a compressed size limit, and every record is a separate gzip member. A file is
committed under its final name, which includes its digest, only when it is complete, and it becomes part of
the archive only once the manifest lists it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    left,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shardfit.functions.draws import uniform
from shardfit.functions.literals import encode
from shardfit.llm.arrays import iter_text_chunks
from shardfit.llm.frames import (
    CHUNK_BYTES,
    clean_text,
    materialize,
    with_group_aggregates,
)
from shardfit.llm.storage import AtomicFile, open_file
from shardfit.operators.ranges import MAX_BOUNDARIES, Boundaries, sort_key
from shardfit.sources.tables import Table

# Small inputs are still split into up to MIN_SHARDS shards of at least MIN_SHARD_BYTES each.
MIN_SHARDS = 32
MIN_SHARD_BYTES = 2**20
SAMPLES_PER_SHARD = 16
# Length of the URL prefix in the sort key, which limits the size of the range boundaries. Ties are broken by id and
# then by a hash of the page, so that many pages with the same URL and no unique id can still be split across shards.
ORDERED_URL_LENGTH = 200

_PLACEHOLDER_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha1": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Compressed bytes per file, page bytes per shard, minimum payload size to deduplicate, and the record date."""

    file_bytes: int = 2**27
    shard_bytes: int = 2**30
    min_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` is stored as a
    response and the other ids as revisit records. A null ``html`` becomes an empty payload, a null ``url`` reads
    back as null, and whitespace and control characters in URLs are percent-encoded. A row with a null id is always
    a response. Duplicate rows each get a record, a record larger than ``file_bytes`` gets its own file, and other
    columns are ignored. Writing to the same folder again replaces the manifest and leaves existing files in place.
    """
    html = clean_text("html")
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        F.sha1(html).alias("digest"),
        html.cast("binary").alias("payload"),
    )
    metadata = materialize(
        pages.select("page_id", "url", "digest", length("payload").alias("n_bytes"))
    )
    candidates = metadata.where(
        (col("n_bytes") >= layout.min_revisit_bytes) & col("page_id").isNotNull()
    )
    original = F.max(struct("page_id", "url"))
    duplicates = with_group_aggregates(
        candidates, "digest", "page_id", "n > 1", n=count("*"), original=original
    )
    revisits = duplicates.where("page_id < original.page_id").select(
        "page_id", "url", "digest", "original"
    )

    # Each revisit marker row sorts directly before its page, so payloads are shuffled once and need no join.
    key = (
        left("url", lit(ORDERED_URL_LENGTH)),
        col("page_id"),
        xxhash64("url", "digest"),
    )
    boundaries = _compute_range_boundaries(
        metadata.select(sort_key(*key).alias("key"), "n_bytes"), layout
    )
    with_shard = boundaries.locate(
        pages.unionByName(revisits, allowMissingColumns=True), *key, name="shard"
    )
    partitioned = with_shard.repartitionById(len(boundaries.encoded) + 1, "shard")
    partitioned = partitioned.sortWithinPartitions(
        *key, "url", "digest", isnull("original")
    )
    files = partitioned.mapInArrow(
        partial(_write_shard, folder, layout), from_arrow_schema(_MANIFEST_SCHEMA)
    )
    return _manifest_table(pages.sparkSession, folder).replace(files).read()


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of all files in an archive's manifest, failing on a digest or record count mismatch.

    Columns: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload, file``. A revisit
    has the length and hexadecimal SHA-1 of the full payload, and the id of its response instead of the payload.
    If ``payloads`` is false, payloads are still validated but returned as null.
    """
    files = _manifest_table(spark, folder).read().select("file", "n_records")
    partitioned = files.repartition(max(files.count(), 1))
    return partitioned.mapInArrow(
        partial(_read_files, folder, payloads), from_arrow_schema(_RECORDS_SCHEMA)
    )


def _manifest_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/manifest")


def _compute_range_boundaries(pages: DataFrame, layout: ArchiveLayout) -> Boundaries:
    """Compute boundaries that split the pages into similarly sized ranges, using a size-weighted hash sample."""
    weight = col("n_bytes") + len(_HTTP_HEADER_TEMPLATE)
    total_bytes = pages.agg(F.sum(weight)).first()[0] or 1
    n_shards = max(
        math.ceil(total_bytes / layout.shard_bytes),
        min(MIN_SHARDS, math.ceil(total_bytes / MIN_SHARD_BYTES)),
    )
    bytes_per_sample = total_bytes / (min(n_shards, MAX_BOUNDARIES) * SAMPLES_PER_SHARD)
    sample = (
        pages.where(uniform("warc-boundary", 0, "key") * bytes_per_sample < weight)
        .select("key")
        .distinct()
    )
    keys = sample.orderBy("key").select(encode("key")).toArrow()[0]
    return Boundaries(
        keys[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD].to_pylist(),
        pages.schema["key"].dataType,
    )


def _write_shard(
    folder: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for chunk in iter_text_chunks(batches, CHUNK_BYTES, "payload")
        for row in chunk.to_pylist()
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        members = (
            zlib.compress(record, wbits=31)
            for record in _serialize_records(shard_rows, layout.date)
        )
        member, file_idx = next(members), 0
        while member:
            file = AtomicFile(folder)
            digest = hashlib.sha1()
            n_records = 0
            n_bytes = 0
            while member and (
                not n_records or n_bytes + len(member) <= layout.file_bytes
            ):
                file.stream.write(member)
                digest.update(member)
                n_records = n_records + 1
                n_bytes = n_bytes + len(member)
                member = next(members, None)
            name = f"pages-{shard:05d}-{file_idx:05d}-{digest.hexdigest()[:12]}.warc.gz"
            file.commit(name)
            file_idx += 1
            yield pa.record_batch(
                [[name], [shard], [n_records], [n_bytes], [digest.hexdigest()]],
                _MANIFEST_SCHEMA,
            )


def _serialize_records(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    for (page_id, url, digest), page_rows in groupby(
        rows, itemgetter("page_id", "url", "digest")
    ):
        original, occurrence = None, 0
        for row in page_rows:
            if row["original"]:
                original = row["original"]
                continue
            block = _HTTP_HEADER_TEMPLATE % len(row["payload"]) + (
                b"" if original else row["payload"]
            )
            fields = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": _record_id(page_id, url, digest, occurrence),
                "WARC-Date": date,
                "WARC-Target-URI": _format_target_uri(url),
                "WARC-Page-ID": page_id,
                "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
                "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
                "Content-Type": "application/http; msgtype=response",
                "Content-Length": len(block),
            }
            if original:
                fields |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": _record_id(
                        original["page_id"], original["url"], digest, 0
                    ),
                    "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
                    "WARC-Refers-To-Date": date,
                    "WARC-Refers-To-Page-ID": original["page_id"],
                }
            header = "".join(
                f"{name}: {value}\r\n"
                for name, value in fields.items()
                if value is not None
            )
            occurrence += 1
            yield b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _format_target_uri(url: str | None) -> str:
    return (
        _PLACEHOLDER_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _read_files(
    folder: str, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        records, n_bytes, n_records = [], 0, 0
        with open_file(f"{folder}/{entry['file']}") as source, gzip.GzipFile(
            fileobj=source, mode="rb"
        ) as stream:
            while record := _read_next_record(stream, entry["file"]):
                records.append(record if payloads else record | {"payload": None})
                n_bytes, n_records = (
                    n_bytes + record["payload_bytes"] + len(_HTTP_HEADER_TEMPLATE),
                    n_records + 1,
                )
                if n_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                    records, n_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} has {n_records} records, but the manifest lists {entry['n_records']}"
            )
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _read_next_record(stream: gzip.GzipFile, file_name: str) -> dict | None:
    lines = []
    while line := stream.readline().removesuffix(b"\r\n"):
        lines.append(line.decode())
    if not lines:
        return None
    fields = dict(line.split(": ", 1) for line in lines[1:])
    block = stream.read(int(fields["Content-Length"]) + 4).removesuffix(b"\r\n\r\n")
    http_header, _, payload = block.partition(b"\r\n\r\n")
    is_revisit = fields["WARC-Type"] == "revisit"
    digest_inputs = {"WARC-Block-Digest": block} | (
        {} if is_revisit else {"WARC-Payload-Digest": payload}
    )
    for name, content in digest_inputs.items():
        if fields[name] != _format_digest(hashlib.sha1(content).digest()):
            raise ValueError(
                f"record {fields['WARC-Record-ID']} of {file_name} does not match its {name}"
            )
    return {
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["WARC-Refers-To-Page-ID"]) if is_revisit else None,
        "payload_bytes": (
            int(http_header.rpartition(b"Content-Length: ")[2])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "payload": None if is_revisit else payload,
        "file": file_name,
    }
