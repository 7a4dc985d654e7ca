"""Shuffle one entry per word without the overhead of one Spark row per word.

A task sorts its entries, a structured array, by destination bucket and emits one *shuffle block*
per bucket: a row that holds each field as a binary string. Spark groups the blocks by ``bucket`` as usual.
There are enough buckets for each to fit in a task's memory, regardless of the number of shuffle partitions.

A large corpus has more buckets than a task has entries in memory. Blocks then go to an *intermediate bucket*, the
first of a range of buckets, where blocks from many tasks are merged and re-sorted. This costs a second shuffle, but
each has a fan-out of only the square root of the bucket count, so a block holds dozens of entries even at 100 TB.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.llm.batches import from_blobs, find_run_starts, iter_chunks, to_blobs

ENTRIES_PER_BUCKET = 500_000
# Above this many buckets, blocks would be too small to offset the per-row overhead, so a two-stage shuffle is used.
MOST_DIRECT_BUCKETS = 1 << 14

# Each entry's offset from its intermediate bucket to its destination. ``onward`` is null in directly addressed blocks.
_DESTINATION_DTYPE = np.dtype("<u4")


def choose_num_buckets(spark: SparkSession, entries: int) -> int:
    """Choose enough buckets to keep each small and every core busy. More would only make the blocks smaller."""
    return max(
        entries // ENTRIES_PER_BUCKET + 1, 4 * spark.sparkContext.defaultParallelism
    )


def shuffle_block_schema(dtype: np.dtype) -> str:
    """Return the Spark schema of shuffle blocks holding entries of ``dtype``."""
    return ", ".join(
        [
            "bucket bigint",
            "entries bigint",
            *(f"{name} binary" for name in [*dtype.names, "onward"]),
        ]
    )


def build_entries(dtype: np.dtype, size: int, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    entries = np.zeros(size, dtype)
    for name, values in fields.items():
        entries[name] = values
    return entries


def pack(entries: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.Table:
    """Hash-partition entries into shuffle blocks. Callers must pass the result through ``route_shuffle_blocks``."""
    bucket = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    if buckets <= MOST_DIRECT_BUCKETS:
        return build_shuffle_blocks(entries, bucket)
    bucket_offsets = bucket % isqrt(buckets)
    return build_shuffle_blocks(
        entries, bucket - bucket_offsets, bucket_offsets.astype(_DESTINATION_DTYPE)
    )


def build_shuffle_blocks(
    entries: np.ndarray, bucket: np.ndarray, bucket_offsets: np.ndarray | None = None
) -> pa.Table:
    """Build one shuffle block per distinct ``bucket``, preserving entry order within each block."""
    sort_indices = np.argsort(bucket, kind="stable")
    bucket = bucket[sort_indices]
    starts = find_run_starts(bucket)
    counts = np.diff(starts, append=len(bucket))
    fields = {
        name: to_blobs(np.ascontiguousarray(entries[name])[sort_indices], counts)
        for name in entries.dtype.names
    }
    fields["onward"] = (
        pa.nulls(len(starts), pa.binary())
        if bucket_offsets is None
        else to_blobs(bucket_offsets[sort_indices], counts)
    )
    return pa.table(
        {"bucket": bucket[starts].astype(np.int64), "entries": counts, **fields}
    )


def route_shuffle_blocks(
    blocks_df: DataFrame, dtype: np.dtype, buckets: int
) -> DataFrame:
    """Return the blocks from ``pack`` keyed by destination bucket, shuffling via intermediate buckets if needed.

    There are about as many producers as buckets, so a block's size estimates the load on its intermediate bucket.
    That bucket gets one salt value per ``ENTRIES_PER_BUCKET`` of load, which handles even a third of all entries.
    """
    if buckets <= MOST_DIRECT_BUCKETS:
        return blocks_df

    def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(
            batches, "onward", ENTRIES_PER_BUCKET * _DESTINATION_DTYPE.itemsize
        ):
            bucket_offsets, counts = from_blobs(chunk["onward"], _DESTINATION_DTYPE)
            yield from build_shuffle_blocks(
                unpack(chunk, dtype),
                np.repeat(chunk["bucket"].to_numpy(), counts) + bucket_offsets,
            ).to_batches()

    # A retried task has the same partition id and produces blocks of the same sizes, so it picks the same salts.
    salt = F.spark_partition_id() % F.ceil(
        F.col("entries") * buckets / ENTRIES_PER_BUCKET
    )
    intermediate_df = (
        blocks_df.withColumn("lane", salt)
        .repartition("bucket", "lane")
        .sortWithinPartitions("bucket")
    )
    return intermediate_df.mapInArrow(rebucket, shuffle_block_schema(dtype))


def unpack(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decode shuffle blocks into entries. Fields missing from the blocks are zero-filled."""
    fields = {
        name: from_blobs(blocks[name], dtype[name])[0]
        for name in dtype.names
        if name in blocks.column_names
    }
    return build_entries(dtype, sum(blocks["entries"].to_pylist()), **fields)
