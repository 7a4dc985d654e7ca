"""Serialize and parse WARC 1.1 records (ISO 28500) and the Zstandard archives that contain them.

An archive may start with a skippable frame containing a compression dictionary. Each record then occupies one
frame, so records can be decoded independently and a corrupt record does not affect the others.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers from RFC 8878; the WARC convention reserves one of the skippable ones for the dictionary.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

BLANK_LINE = b"\r\n\r\n"
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_CORRUPTION_ERRORS = (ValueError, struct.error, zstandard.ZstdError)


class BufferedFileView:
    """A view of a seekable file that supports ``bytes``-style slicing and search, buffering a ``window`` at a time."""

    def __init__(self, file: BinaryIO, window: int = 8 << 20) -> None:
        self._file = file
        self._window = window
        self._size = file.seek(0, io.SEEK_END)
        self._start, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            self._start = self._file.seek(start)
            self._held = self._file.read(max(stop - start, self._window))
        return self._held[start - self._start : stop - self._start]

    def find(self, needle: bytes, start: int) -> int:
        """Return the offset of the first ``needle`` at or after ``start``, or -1 if not found."""
        for window_start in range(start, self._size, self._window):
            if (
                index := self[
                    window_start : window_start + self._window + len(needle) - 1
                ].find(needle)
            ) >= 0:
                return window_start + index
        return -1


def skippable_frame(magic: int, content: bytes) -> bytes:
    """Wrap ``content`` in a skippable frame, which decompressors ignore."""
    return struct.pack("<II", magic, len(content)) + content


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Lay out one record. Its ``Content-Length`` is added here."""
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def format_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_archive(
    archive: bytes | BufferedFileView, largest_record: int
) -> Iterator[dict[str, object]]:
    """Yield each record's frame ``offset`` with either its parsed fields or an ``error``.

    After an error, parsing resumes at the next frame. A frame that would decompress to more than
    ``largest_record`` bytes is also reported as an error.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while 0 <= offset < len(archive):
        try:
            magic, size = struct.unpack("<II", archive[offset : offset + 8])
            end = (
                offset + 8 + size
                if magic in SKIPPABLE_MAGICS
                else _find_frame_end(archive, offset)
            )
            if end > len(archive):
                raise ValueError("the archive ends inside a frame")
            if end - offset > largest_record:
                raise ValueError(f"the frame holds more than {largest_record} bytes")
            if magic not in SKIPPABLE_MAGICS:
                yield {
                    "offset": offset,
                    **parse_record(
                        _decompress_frame(
                            decompressor, archive[offset:end], largest_record
                        )
                    ),
                }
            elif magic == DICTIONARY_MAGIC and offset == 0:
                content = archive[8:end]
                dictionary = (
                    _decompress_frame(decompressor, content, largest_record)
                    if content.startswith(FRAME_MAGIC)
                    else content
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        except _CORRUPTION_ERRORS as error:
            yield {"offset": offset, "error": str(error)}
            end = archive.find(FRAME_MAGIC, offset + 1)
        offset = end


def _find_frame_end(archive: bytes | BufferedFileView, offset: int) -> int:
    """Find the end offset of a frame by scanning its block headers."""
    header = archive[offset : offset + 18]
    if not header.startswith(FRAME_MAGIC):
        raise ValueError("not a Zstandard frame")
    end = offset + zstandard.frame_header_size(header)
    is_last = False
    while not is_last and end <= len(archive):
        block_header = int.from_bytes(archive[end : end + 3], "little")
        is_last = block_header & 1
        is_rle = (block_header >> 1) & 3 == 1
        size = block_header >> 3
        end += 3 + (1 if is_rle else size)
    return end + 4 * zstandard.get_frame_parameters(header).has_checksum


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def parse_record(record: bytes) -> dict[str, object]:
    """Validate exactly one serialized record and return its fields.

    The payload of an HTTP message is its body. A revisit record has no payload, so its ``payload_bytes`` and
    ``payload_digest`` come from its headers and describe the referenced payload.
    """
    version, headers, body = _split_message(record)
    if version not in VERSIONS:
        raise ValueError("not a WARC record")
    if missing := [name for name in MANDATORY_HEADERS if name not in headers]:
        raise ValueError(f"the record lacks {', '.join(missing)}")
    block = body[: -len(BLANK_LINE)]
    if not body.endswith(BLANK_LINE) or _parse_content_length(headers) != len(block):
        raise ValueError("the record is not as long as its Content-Length says")
    _verify_digest(headers.get("warc-block-digest"), block)

    is_http = headers.get("content-type", "").startswith("application/http")
    _, http_headers, payload = (
        _split_message(block) if is_http and block else ("", {}, block)
    )
    digest_header = headers.get("warc-payload-digest")
    if headers["warc-type"] == "revisit":
        payload = None
        size = _parse_content_length(http_headers)
        digest = _parse_sha1_digest(digest_header)
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if _parse_sha1_digest(digest_header) not in (None, digest):
            raise ValueError("the payload does not match its digest")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "date": headers["warc-date"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers (keyed by lowercase name) and body."""
    header_bytes, separator, body = message.partition(BLANK_LINE)
    if not separator:
        raise ValueError("the headers do not end")
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.strip().lower(): value.strip() for name, _, value in fields},
        body,
    )


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    digits = headers.get("content-length", "")
    return (
        int(digits)
        if digits.isascii() and digits.isdigit() and len(digits) <= 18
        else None
    )


def _parse_sha1_digest(digest_header: str | None) -> str | None:
    """Parse a base32 or hex digest header into hex. Return None for algorithms other than SHA-1."""
    algorithm, _, value = (digest_header or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        bytes.fromhex(value)
        if len(value) == 40
        else base64.b32decode(value, casefold=True)
    ).hex()


def _verify_digest(digest_header: str | None, block: bytes) -> None:
    if (expected := _parse_sha1_digest(digest_header)) and expected != hashlib.sha1(
        block
    ).hexdigest():
        raise ValueError("the block does not match its digest")
