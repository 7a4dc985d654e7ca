"""Vectorized helpers for tokenizing, hashing and grouping Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-word arrays use many times more memory than the source text, so batches are processed in chunks.
CHUNK_BYTES = 4 << 20

# The multipliers of the SplitMix64 finalizer.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``size`` bytes of ``column`` each."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // size
        )
        for start, end in pairwise([*find_run_starts(chunk_ids), len(batch)]):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return unused memory to the OS. Workers outlive tasks, and Arrow and NumPy do not reuse each other's memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_lists(counts: np.ndarray) -> np.ndarray:
    """Given the lengths of flattened lists, return each element's index within its own list."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_blobs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack fixed-width values into binary blobs, with ``counts[i]`` values in blob ``i``."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary blobs into ``(values, counts)``. Inverse of ``to_blobs``."""
    return (
        np.frombuffer(b"".join(blobs.to_pylist()), dtype),
        pc.binary_length(blobs).to_numpy() // dtype.itemsize,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash non-empty strings to 64 bits, eight bytes at a time."""
    if not len(words):
        return np.empty(0, np.uint64)
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(
        words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset
    )
    padded = words.buffers()[2].to_pybytes() + bytes(8)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    byte_lengths = np.diff(offsets)
    chunk_counts = (byte_lengths + 7) // 8
    remaining_bytes = np.repeat(
        byte_lengths, chunk_counts
    ) - 8 * positions_within_lists(chunk_counts)
    excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
    chunks = (
        uint64_view[np.repeat(offsets[1:], chunk_counts) - remaining_bytes]
        << excess_bits
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes.view(np.uint64)),
        counts_to_offsets(chunk_counts)[:-1],
    )


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute an order-sensitive hash of each row across the given integer columns."""
    state = _FIRST
    for column in columns:
        state = mix64(column.astype(np.uint64, copy=False) + state)
    return state


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the sliding window of ``length`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    return hash_sequences(
        padded[offset : offset + len(hashes)] for offset in range(length)
    )


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign each distinct row a zero-based code in order of first occurrence. Columns must share a dtype."""
    rows = np.column_stack(columns)
    row_bytes = rows.itemsize * len(columns)
    row_type = {4: pa.int32(), 8: pa.int64()}.get(row_bytes, pa.binary(row_bytes))
    return (
        pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)])
        .dictionary_encode()
        .indices.to_numpy()
    )


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code produced by ``factorize_rows``."""
    return find_run_starts(np.maximum.accumulate(codes))
