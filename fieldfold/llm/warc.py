"""Read and write ``.warc.zst`` archives of web pages on any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain
from typing import Any, TypeVar
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldfold.llm.batches import CHUNK_BYTES, iter_chunks
from fieldfold.llm.corpus import deduplicate_by_id
from fieldfold.llm.storage import scratch_space
from fieldfold.llm.warc_format import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGICS,
    BufferedFileView,
    format_digest,
    format_record,
    parse_archive,
    skippable_frame,
)
from fieldfold.operators.joins import salted_join
from fieldfold.sinks import filesystem
from fieldfold.workspace import ScratchTables

ARCHIVE_SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

# Dictionary training limits: page count, page size and dictionary size. These only affect the compression ratio.
SAMPLE_PAGES = 500
LARGEST_SAMPLE = 32 << 10
DICTIONARY_BYTES = 64 << 10
_RENAMING_THREADS = 16

Item = TypeVar("Item")


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_from: int = 1000,
    archive_bytes: int = 16 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to archives of about ``archive_bytes`` each.

    Payloads of at least ``revisit_from`` bytes are deduplicated: the page with the largest id is written as the
    response, and the others as revisit records that refer to it. A null ``html`` becomes an empty payload, a null
    ``url`` becomes ``about:blank``, and invalid URI characters are percent-encoded. Page ids are deduplicated like
    document ids. The directory ``path`` must not exist; empty input produces no records.
    """
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.withColumn("sha1", F.sha1("payload"))
    dictionary = _train_zstd_dictionary(hashed_pages, date)

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        header = skippable_frame(DICTIONARY_MAGIC, dictionary) if dictionary else b""
        # Spark has no binary writer. The text writer appends a newline to each row, which completes this last frame.
        trailer = skippable_frame(SKIPPABLE_MAGICS[0], b"\n")[:-1]
        records = (
            _serialize_page(page, date)
            for batch in iter_chunks(batches, "payload")
            for page in batch.to_pylist()
        )
        for frames in _batch_by_size(
            map(compressor.compress, records), len, archive_bytes
        ):
            yield pa.record_batch({"content": [b"".join([header, *frames, trailer])]})

    with scratch_space() as scratch:
        with_revisits = hashed_pages.join(
            _find_revisits(pages, revisit_from, scratch), "page_id", "left"
        )
        contents = with_revisits.mapInArrow(build_archives, "content binary").select(
            F.col("content").cast("string")
        )
        contents.write.option("maxRecordsPerFile", 1).text(
            path, compression="none", lineSep="\n"
        )
    _add_archive_suffix(pages.sparkSession, path)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    largest_record: int = 1 << 30,
    streaming_threshold: int = 64 << 20,
) -> DataFrame:
    """Read all archives under ``path`` as ``RECORD_SCHEMA`` rows. Empty files and directories yield no rows.

    Validates frame checksums, the version line, mandatory headers, lengths and SHA-1 digests. Corrupt data fails
    the job in ``strict`` mode; otherwise it produces a row with an ``error`` and reading continues.

    Spark loads archives of up to ``streaming_threshold`` bytes fully into memory. Larger ones, of any size, are
    streamed and must be on a file system that pyarrow supports: local, HDFS, S3, Google Cloud or Azure.
    """

    def read_records(file: Mapping[str, Any]) -> Iterator[dict[str, object]]:
        with _opened(file) as archive:
            for record in parse_archive(archive, largest_record):
                if strict and "error" in record:
                    raise ValueError(
                        f"{file['path']} is damaged at byte {record['offset']}: {record['error']}"
                    )
                yield {"archive": file["path"], **record}

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            read_records(file)
            for batch in iter_chunks(batches, "content")
            for file in batch.to_pylist()
        )
        for chunk in _batch_by_size(
            records,
            lambda record: len(record.get("payload") or b"") + 1024,
            CHUNK_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    small_files = files.where(F.col("length") <= streaming_threshold).select(
        "path", "length", "content"
    )
    large_files = files.where(F.col("length") > streaming_threshold).select(
        "path", "length", F.lit(b"").alias("content")
    )
    return small_files.union(large_files).mapInArrow(
        decode_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_archives``, or return null for other id formats."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")


@contextmanager
def _opened(file: Mapping[str, Any]) -> Iterator[bytes | BufferedFileView]:
    """Yield the file's content if it is already loaded in the row; otherwise open it and yield a buffered view."""
    if len(file["content"]) == file["length"]:
        yield file["content"]
        return
    # Hadoop uses its own URI schemes for S3 (s3a, s3n) and does not percent-encode paths.
    fs, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", file["path"]), safe="/:@")
    )
    with fs.open_input_file(path) as stream:
        yield BufferedFileView(stream)


def _add_archive_suffix(spark: SparkSession, path: str) -> None:
    """Rename the text writer's ``.txt`` output files to ``.warc.zst`` in parallel."""
    stems = [
        name.removesuffix(".txt")
        for name in filesystem.children(spark, path)
        if name.endswith(".txt")
    ]

    def rename_files(shard: int) -> None:
        for stem in stems[shard::_RENAMING_THREADS]:
            filesystem.rename(
                spark, f"{path}/{stem}.txt", f"{path}/{stem}{ARCHIVE_SUFFIX}"
            )

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(rename_files, range(_RENAMING_THREADS)))


def _find_revisits(
    pages: DataFrame, revisit_from: int, scratch: ScratchTables
) -> DataFrame:
    """Return the ``page_id`` of each revisit and the page it ``refers_to``. Only digests are shuffled.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    large_pages = pages.where(F.octet_length("payload") >= revisit_from)
    digests = scratch.store(
        large_pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")),
        "digests",
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("pages")
    )
    duplicates = salted_join(
        digests,
        scratch.store(groups.where("pages > 1"), "responses"),
        "digest",
        size="pages",
    )
    return scratch.store(
        duplicates.where("page_id != refers_to").select("page_id", "refers_to"),
        "revisits",
    )


def _train_zstd_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train a compression dictionary. Return empty bytes if there are too few pages, as the dictionary is optional."""
    sample = (
        pages.where(F.octet_length("payload") <= LARGEST_SAMPLE)
        .limit(SAMPLE_PAGES)
        .collect()
    )
    records = [_serialize_page(page.asDict(), date) for page in sample]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialize_page(page: Mapping[str, Any], date: str) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": format_digest(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    payload = bytes(page["payload"])
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if page.get("refers_to") is None:
        return format_record(headers, http_headers + payload)
    original_id = f"<urn:page:{page['refers_to']}>"
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
    }
    return format_record(headers | revisit_headers, http_headers)


def _batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each batch as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
