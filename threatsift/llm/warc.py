"""WARC archives compressed record by record with a shared Zstandard dictionary (`.warc.zst`).

Each record is a separate frame, which allows random access. To recover the lost compression ratio,
a dictionary is trained on the records and stored in a skippable frame at the start of each file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import re
import struct
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm import storage
from threatsift.llm.tasks import Batches, Columns, bounded_sample, map_batches
from threatsift.runtime import materialize_lookup, materialize

# Constants defined by WARC 1.1 and its Zstandard extension.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FRAME_HEADER_FORMAT = "<II"

RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to_record string, "
    "declared_digest string, payload binary"
)
_READ_BATCH_BYTES = 4 * 1024 * 1024
_ROW_BATCH_SIZE = 256
_MIN_TRAINING_SAMPLES = 64


@dataclass(frozen=True)
class WarcSettings:
    """Deduplication and compression settings for WARC archives.

    Payloads of at least `min_revisit_bytes` are stored once, with duplicates written as revisit
    records. The dictionary is trained on a sample of at most `sample_records` records, excluding
    those whose payload and URL together exceed `max_sample_bytes`.
    """

    min_revisit_bytes: int = 0
    level: int = 3
    dictionary_bytes: int = 112 * 1024
    sample_records: int = 1024
    max_sample_bytes: int = 64 * 1024


def write_archives(
    pages: DataFrame,
    output_dir: str,
    settings: WarcSettings = WarcSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `pages` (page_id, url, html), one file per partition.

    `output_dir` must be an absolute path or URI shared by all executors. Existing files are left
    untouched. Returns a materialized index of the new records: `page_id`, `file`, `offset` and
    `length`.

    Among pages with identical payloads, the one with the smallest id (nulls last) is written as a
    response record and the rest as revisit records. Null html becomes an empty payload, and a null
    id or URL omits the corresponding header. Spaces and control characters in URLs are
    percent-encoded. Duplicate rows each get a record, extra columns are ignored, and an empty
    DataFrame produces no files.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    dictionary = _train_dictionary(pages, date, settings)
    run_id = uuid.uuid4().hex

    def write_partition(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{output_dir.rstrip('/')}/pages-{run_id}-{TaskContext.get().partitionId():05d}.warc.zst"
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            settings.level, compression_dict, write_checksum=True
        )
        with storage.create(path) as file:
            file.write(
                struct.pack(
                    _FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(dictionary)
                )
            )
            file.write(dictionary)
            for batch in itertools.chain([first_batch], batches):
                offsets, lengths = [], []
                for page in _rows(batch):
                    offsets.append(file.tell())
                    lengths.append(
                        file.write(compressor.compress(_format_record(page, date)))
                    )
                locations = {
                    "file": [path] * len(offsets),
                    "offset": offsets,
                    "length": lengths,
                }
                yield {"page_id": batch["page_id"], **locations}

    # Sort so that every task attempt writes identical bytes. The index then stays valid even if
    # a zombie attempt finishes last and overwrites the file.
    sorted_df = _with_originals(pages, settings.min_revisit_bytes).sortWithinPartitions(
        *pages.columns
    )
    index_df = map_batches(
        sorted_df,
        write_partition,
        "page_id long, file string, offset long, length long",
    )
    return materialize(index_df, "warc-index")


def read_archives(index_df: DataFrame) -> DataFrame:
    """Stream all records from the archives listed in the `file` column, using one task per file.

    The result follows `RECORD_SCHEMA`. Revisit records have a null payload and hold the original
    response's `record_id` in `refers_to_record`. A corrupt record fails the job.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        records, buffered_bytes = [], 0
        for row in itertools.chain.from_iterable(map(_rows, batches)):
            for record in read_records(row["file"]):
                records.append(record)
                buffered_bytes += len(record["payload"] or b"") + 1024
                if buffered_bytes >= _READ_BATCH_BYTES:
                    yield _as_columns(records)
                    records, buffered_bytes = [], 0
        if records:
            yield _as_columns(records)

    files_df = materialize(index_df.select("file").dropna().distinct(), "warc-files")
    return map_batches(
        files_df.repartition(max(1, files_df.count())), read_partition, RECORD_SCHEMA
    )


def read_records(path: str, offset: int | None = None) -> Iterator[dict[str, Any]]:
    """Yield the records of one file, optionally starting at an `offset` from the index."""
    with storage.open_file(path) as file:
        magic, size = struct.unpack(
            _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
        )
        if magic != DICTIONARY_FRAME_MAGIC:
            raise ValueError(f"{path} does not begin with a dictionary frame")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(file.read(size))
        )
        if offset is not None:
            file.seek(offset)
        stream = io.BufferedReader(
            decompressor.stream_reader(file, read_across_frames=True)
        )
        while stream.peek(1):
            yield _parse_record(stream)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original`, the id of the page that a duplicate refers to.

    Duplicates are found by shuffling digests rather than payloads.
    """
    digest = F.when(F.length("payload") >= min_bytes, F.unhex(F.sha2("payload", 256)))
    hashed_df = pages.withColumn("digest", digest)
    groups_df = hashed_df.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    duplicates_df = materialize_lookup(
        groups_df.filter(F.col("n") > 1).drop("n"), "warc-originals"
    )
    original_id = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    joined_df = hashed_df.join(duplicates_df, "digest", "left")
    return joined_df.select(*pages.columns, original_id.alias("original"))


def _train_dictionary(pages: DataFrame, date: str, settings: WarcSettings) -> bytes:
    size = F.length("payload") + F.coalesce(F.octet_length("url"), F.lit(0))
    sampled_pages = bounded_sample(
        pages,
        settings.sample_records,
        lambda df: df.filter(size <= settings.max_sample_bytes),
    )
    samples = [_format_record(page, date) for page in sampled_pages.to_pylist()]
    # Training fails with too few samples, so pad with empty pages, which still provide the headers.
    for page_id in range(len(samples), _MIN_TRAINING_SAMPLES):
        samples.append(
            _format_record({"page_id": page_id, "url": None, "payload": b""}, date)
        )
    dictionary = zstandard.train_dictionary(
        settings.dictionary_bytes, samples, k=256, d=8, level=settings.level
    )
    return dictionary.as_bytes()


def _format_record(page: Mapping[str, Any], date: str) -> bytes:
    payload = page["payload"]
    url = page["url"]
    original_id = page.get("original")
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    is_revisit = original_id is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_head("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _format_head(first_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _parse_record(stream: BinaryIO) -> dict[str, Any]:
    if not stream.readline().startswith(b"WARC/"):
        raise ValueError("Expected the start of a WARC record")
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        headers[name.decode().lower()] = value.strip().decode()
    block = stream.read(int(headers.get("content-length", 0)))
    if stream.read(4) != b"\r\n\r\n":
        raise ValueError("A WARC record is cut short")
    is_response = headers["warc-type"] == "response"
    return {
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "refers_to_record": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "payload": block.partition(b"\r\n\r\n")[2] if is_response else None,
    }


def _rows(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
        yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _as_columns(records: list[dict[str, Any]]) -> Columns:
    return {name: [record[name] for record in records] for name in records[0]}
