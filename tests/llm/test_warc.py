"""Test writing and reading WARC archives. All records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from fieldfold.llm.warc import (
    ARCHIVE_SUFFIX,
    parse_page_id,
    read_archives,
    write_archives,
)
from fieldfold.llm.warc_format import (
    DICTIONARY_MAGIC,
    BufferedFileView,
    format_digest,
    format_record,
    parse_archive,
    skippable_frame,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import random_text

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
VALID_RECORD = format_record(
    {
        **HEADERS,
        "WARC-Payload-Digest": format_digest(hashlib.sha1(b"body").hexdigest()),
    },
    b"body",
)


def compress_record(record: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(record)


def outcomes(archive: bytes) -> list:
    """Return each record's error or payload, asserting that in-memory and small-buffer file parsing agree."""
    records = list(parse_archive(archive, largest_record=1 << 20))
    assert records == list(
        parse_archive(
            BufferedFileView(io.BytesIO(archive), window=7), largest_record=1 << 20
        )
    )
    return [record.get("error") or record["payload"] for record in records]


def test_pages_round_trip_through_standard_zstd_archives(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (
            page_id,
            f"http://a.example/{page_id}",
            f"<html><p>{random_text(rng, 200, 'fr')}</p>",
        )
        for page_id in range(300)
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    write_archives(pages_df, str(tmp_path / "out"), archive_bytes=20_000)
    records_df = read_archives(spark, str(tmp_path / "out"))
    restored_df = records_df.select(
        parse_page_id("record_id"), "target_uri", records_df.payload.cast("string")
    )
    assert collect_sorted_rows(restored_df) == rows

    archives = [
        path.read_bytes() for path in (tmp_path / "out").glob(f"*{ARCHIVE_SUFFIX}")
    ]
    record_count = 0
    for archive in archives:
        magic, dict_size = struct.unpack_from("<II", archive)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
        )
        record_count += (
            decompressor.stream_reader(io.BytesIO(archive), read_across_frames=True)
            .read()
            .count(b"WARC/1.1\r\n")
        )
        assert magic == DICTIONARY_MAGIC
    assert len(archives) > 2 and record_count == len(rows)


def test_streams_archive_over_row_size_limit_alongside_small_and_empty_archives(
    spark, tmp_path
):
    hole_size = 3 << 28
    with open(tmp_path / f"large 100% é{ARCHIVE_SUFFIX}", "wb") as large_file:
        for _ in range(3):
            # Write the skippable frames as sparse file holes so they use no disk space.
            large_file.write(struct.pack("<II", 0x184D2A50, hole_size))
            large_file.seek(hole_size, io.SEEK_CUR)
            large_file.write(compress_record(VALID_RECORD))
    (tmp_path / f"small{ARCHIVE_SUFFIX}").write_bytes(compress_record(VALID_RECORD))
    (tmp_path / f"empty{ARCHIVE_SUFFIX}").touch()
    offsets = [
        0,
        *(
            i * (8 + hole_size + len(compress_record(VALID_RECORD))) + 8 + hole_size
            for i in range(3)
        ),
    ]
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "offset", "payload"
    ) == [(offset, b"body") for offset in offsets]


def test_parses_compressed_dictionary_and_mixed_frame_types():
    samples = [
        format_record(HEADERS, random_text(random.Random(seed), 50).encode())
        for seed in range(200)
    ]
    dictionary = zstandard.train_dictionary(2048, samples)
    long_payload = b"a" * 400_000
    archive = skippable_frame(
        DICTIONARY_MAGIC, compress_record(dictionary.as_bytes())
    ) + compress_record(VALID_RECORD, dict_data=dictionary)
    archive += skippable_frame(0x184D2A51, b"note") + compress_record(
        format_record(HEADERS, long_payload), write_content_size=False
    )
    assert outcomes(archive) == [b"body", long_payload]


@pytest.mark.parametrize(
    "damaged, error",
    [
        (
            compress_record(VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1")),
            "not a WARC record",
        ),
        (
            compress_record(VALID_RECORD.replace(b"WARC-Date", b"Other")),
            "lacks warc-date",
        ),
        (
            compress_record(VALID_RECORD.replace(b"Length: 4", b"Length: 5")),
            "Content-Length",
        ),
        (
            compress_record(VALID_RECORD.replace(b"Length: 4", b"Length: x")),
            "Content-Length",
        ),
        (compress_record(VALID_RECORD + VALID_RECORD), "Content-Length"),
        (compress_record(VALID_RECORD.replace(b"body", b"Body")), "digest"),
        (
            compress_record(
                format_record({**HEADERS, "WARC-Block-Digest": "sha1:" + "0" * 40}, b"")
            ),
            "digest",
        ),
        (compress_record(b"WARC/1.1\r\n"), "do not end"),
        (compress_record(format_record(HEADERS, bytes(2 << 20))), "more than"),
        (compress_record(VALID_RECORD)[:-4] + b"oops", "checksum"),
        (b"rubbish between frames", "not a Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, error):
    first, actual_error, last = outcomes(
        compress_record(VALID_RECORD) + damaged + compress_record(VALID_RECORD)
    )
    assert (first, last) == (b"body", b"body") and error in actual_error


def test_reports_error_for_frame_truncated_at_any_offset():
    for offset in range(1, len(compress_record(VALID_RECORD))):
        payload, error = outcomes(
            compress_record(VALID_RECORD) + compress_record(VALID_RECORD)[:offset]
        )
        assert payload == b"body" and isinstance(error, str)


def test_corrupt_archive_raises_unless_strict_is_disabled(spark, tmp_path):
    (tmp_path / f"cut{ARCHIVE_SUFFIX}").write_bytes(
        compress_record(VALID_RECORD) + compress_record(VALID_RECORD)[:-9]
    )
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path), strict=False), "offset", "error"
    ) == [
        (0, None),
        (len(compress_record(VALID_RECORD)), "the archive ends inside a frame"),
    ]
    with pytest.raises(PythonException, match="damaged at byte"):
        read_archives(spark, str(tmp_path)).collect()
