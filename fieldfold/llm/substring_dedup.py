"""Substring deduplication by prefix doubling.

A window of words can be a duplicate only if all shorter windows inside it are, so only the shortest length is
counted over the full corpus. Each later level combines pairs of duplicate windows into windows of twice the
length and counts again. A level takes two shuffles: by hash, to find duplicates, and by document, to pair
adjacent windows. The texts are not rescanned.

A window's hash is computed from the hashes of its two halves. It has 64 bits at levels where a collision only
adds a false candidate, and 128 bits at the lengths that determine the output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.llm.batches import (
    first_occurrence_indices,
    factorize_rows,
    hash_sequences,
    hash_windows,
    hash_words,
    positions_within_lists,
    find_run_starts,
    iter_chunks,
    split_words,
)
from fieldfold.llm.corpus import select_document_texts
from fieldfold.llm.parcels import (
    choose_num_buckets,
    route_shuffle_blocks,
    build_entries,
    pack,
    shuffle_block_schema,
    unpack,
)
from fieldfold.llm.storage import scratch_space, store
from fieldfold.llm.text import SPANS_TYPE, WHITESPACE, remove_spans, count_span_words
from fieldfold.workspace import ScratchTables

_WINDOW_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("repeated", "?"),
    ],
    align=True,
)
_SHUFFLE_BLOCK_SCHEMA = shuffle_block_schema(_WINDOW_DTYPE)
_DOC_SPANS_SCHEMA = f"doc_id bigint, spans {SPANS_TYPE}"
# Estimate used to size buckets before words are counted. Shorter words make buckets up to three times larger.
_BYTES_PER_WORD = 6


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, sweeps: int = 2
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, spans`` and the deduplicated ``text`` for each document.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of
    ``min_words`` consecutive words that also occur at another position, even in the same document. All
    occurrences are removed. Shorter texts and the whitespace between remaining words are unchanged.

    The first level is counted in ``sweeps`` scans, each of which shuffles a subset of the windows. More
    sweeps use less disk and give the same result.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")
    texts = select_document_texts(docs)
    spans = docs.sparkSession.createDataFrame([], _DOC_SPANS_SCHEMA)
    # Longer duplicates are fully covered by their windows of ``min_words`` words, so doubling can stop there.
    lengths = sorted({-(-min_words // divisor) for divisor in (4, 2, 1)})
    with scratch_space() as scratch:
        for length, windows in _iter_duplicate_levels(
            texts, lengths, min_words, sweeps, scratch
        ):
            if length == min_words:
                spans = store(_merge_window_spans(windows, length), "spans")
    with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return with_spans.select(
        "doc_id",
        F.regexp_count("text", F.lit(f"[^{WHITESPACE}]++"))
        .cast("bigint")
        .alias("n_words"),
        count_span_words("spans").alias("n_removed"),
        "spans",
        remove_spans(F.col("text"), F.col("spans"), WHITESPACE).alias("text"),
    )


def find_duplicate_spans_by_length(
    docs: DataFrame, shortest: int = 16, sweeps: int = 2
) -> DataFrame:
    """Return ``doc_id, spans, length`` per level, doubling from ``shortest`` words until no duplicates remain.

    Use this to profile duplicate lengths in a corpus and choose ``min_words``. A document has one row for
    each length at which it contains a duplicate window.
    """
    levels = [docs.sparkSession.createDataFrame([], f"{_DOC_SPANS_SCHEMA}, length int")]
    lengths = (shortest << level for level in count())
    with scratch_space() as scratch:
        for length, windows in _iter_duplicate_levels(
            select_document_texts(docs), lengths, shortest, sweeps, scratch
        ):
            levels.append(
                store(
                    _merge_window_spans(windows, length).withColumn(
                        "length", F.lit(length)
                    ),
                    "spans",
                )
            )
    return reduce(DataFrame.union, levels)


def _iter_duplicate_levels(
    texts: DataFrame,
    lengths: Iterable[int],
    wide_hash_min_length: int,
    sweeps: int,
    scratch: ScratchTables,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with its duplicate windows, as shuffle blocks bucketed by document, until none remain.

    Each length must be at most twice the previous one. A level's tables are deleted once the next is stored.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = choose_num_buckets(texts.sparkSession, text_bytes // _BYTES_PER_WORD)
    tables, windows, prev_length = [], None, 0
    for length in lengths:
        if windows is None:
            candidate_dfs = [
                _hash_all_windows(texts, length, sweep, sweeps, buckets)
                for sweep in range(sweeps)
            ]
        else:
            candidate_dfs = [
                _extend_windows(
                    windows,
                    length - prev_length,
                    length >= wide_hash_min_length,
                    buckets,
                )
            ]
        prev_tables = tables
        tables = [
            scratch.store(_filter_duplicate_windows(df, buckets), "windows")
            for df in candidate_dfs
        ]
        scratch.release(*prev_tables)
        windows = reduce(DataFrame.union, tables)
        prev_length = length
        if windows.select("bucket").isEmpty():
            return
        yield length, windows


def _hash_all_windows(
    texts: DataFrame, length: int, sweep: int, sweeps: int, buckets: int
) -> DataFrame:
    """Hash every window of ``length`` words, and bucket this sweep's subset by hash."""

    def hash_partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, word_counts = split_words(chunk["text"])
            hashes = hash_windows(hash_words(words), length)
            start = positions_within_lists(word_counts)
            in_sweep = (hashes >> np.uint64(48)).astype(np.uint16) % sweeps == sweep
            indices = np.flatnonzero(
                in_sweep & (start + length <= np.repeat(word_counts, word_counts))
            )
            doc_id = np.repeat(chunk["doc_id"].to_numpy(), word_counts)
            windows = build_entries(
                _WINDOW_DTYPE,
                len(indices),
                high=hashes[indices],
                doc_id=doc_id[indices],
                start=start[indices],
            )
            yield from _partition_by_hash(windows, buckets).to_batches()

    # A window's bucket depends on its chunk, so a retried task must see its rows in the same order.
    return texts.sortWithinPartitions("doc_id").mapInArrow(
        hash_partition_windows, _SHUFFLE_BLOCK_SCHEMA
    )


def _partition_by_hash(windows: np.ndarray, buckets: int) -> pa.Table:
    """Route the first occurrence of each hash to that hash's bucket.

    Later occurrences are already known to be duplicates and are spread across buckets to avoid skew. Even a
    passage that makes up a third of the corpus reaches its bucket only once per chunk.
    """
    codes = factorize_rows(windows["high"], windows["low"])
    windows["repeated"] = np.bincount(codes)[codes] > 1
    partition_keys = hash_sequences([windows["doc_id"], windows["start"] >> 8])
    first_indices = first_occurrence_indices(codes)
    partition_keys[first_indices] = windows["high"][first_indices]
    return pack(windows, partition_keys, buckets)


def _filter_duplicate_windows(candidates: DataFrame, buckets: int) -> DataFrame:
    """Keep the windows whose hash occurs more than once, and bucket them by document."""

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        windows = unpack(bucket, _WINDOW_DTYPE)
        codes = factorize_rows(windows["high"], windows["low"])
        duplicates = windows[windows["repeated"] | (np.bincount(codes)[codes] > 1)]
        return pack(duplicates, hash_sequences([duplicates["doc_id"]]), buckets)

    duplicate_blocks = (
        route_shuffle_blocks(candidates, _WINDOW_DTYPE, buckets)
        .groupBy("bucket")
        .applyInArrow(filter_bucket, _SHUFFLE_BLOCK_SCHEMA)
    )
    return route_shuffle_blocks(duplicate_blocks, _WINDOW_DTYPE, buckets)


def _sort_by_position(bucket: pa.Table) -> np.ndarray:
    windows = unpack(bucket, _WINDOW_DTYPE)
    return windows.take(np.lexsort((windows["start"], windows["doc_id"])))


def _extend_windows(
    duplicates: DataFrame, step: int, use_wide_hash: bool, buckets: int
) -> DataFrame:
    """Combine each window with the one ``step`` words later, if that one and all in between are also duplicates."""

    def extend_bucket(bucket: pa.Table) -> pa.Table:
        windows = _sort_by_position(bucket)
        left, right = windows[:-step], windows[step:]
        is_contiguous = (left["doc_id"] == right["doc_id"]) & (
            left["start"] + step == right["start"]
        )
        left = left[is_contiguous]
        right = right[is_contiguous]
        hash_parts = [left["high"], left["low"], right["high"], right["low"]]
        left["high"], left["low"] = hash_sequences(hash_parts), (
            hash_sequences(reversed(hash_parts)) if use_wide_hash else 0
        )
        return _partition_by_hash(left, buckets)

    return duplicates.groupBy("bucket").applyInArrow(
        extend_bucket, _SHUFFLE_BLOCK_SCHEMA
    )


def _merge_window_spans(duplicates: DataFrame, length: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        windows = _sort_by_position(bucket)
        doc_id = windows["doc_id"]
        start = windows["start"]
        is_boundary = (doc_id[1:] != doc_id[:-1]) | (start[1:] > start[:-1] + length)
        is_span_start = np.append(True, is_boundary)
        is_span_end = np.append(is_boundary, True)
        spans = pa.StructArray.from_arrays(
            [start[is_span_start], start[is_span_end] + length], ["start", "end"]
        )
        doc_offsets = find_run_starts(doc_id[is_span_start])
        spans_per_doc = pa.ListArray.from_arrays(
            np.append(doc_offsets, len(spans)).astype(np.int32), spans
        )
        return pa.table(
            {"doc_id": doc_id[is_span_start][doc_offsets], "spans": spans_per_doc}
        )

    return duplicates.groupBy("bucket").applyInArrow(merge_bucket, _DOC_SPANS_SCHEMA)
