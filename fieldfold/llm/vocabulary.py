"""Build the exact vocabulary of a corpus and encode texts as sequences of token ids.

Ids are assigned in descending order of frequency, so a word's count can be looked up by id in a table with one
row per distinct count. A corpus of N tokens has fewer than sqrt(2N) distinct counts, so that table can be
sent to every task. The full vocabulary grows with the corpus and is only accessed through joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.llm.batches import (
    CHUNK_BYTES,
    from_blobs,
    counts_to_offsets,
    release_memory,
    iter_chunks,
    split_words,
    to_blobs,
)
from fieldfold.llm.corpus import select_document_texts
from fieldfold.llm.storage import scratch_space, store, write_compact
from fieldfold.operators.joins import salted_join
from fieldfold.operators.ordered import number_rows

# End-of-text token, represented by the empty string so that it cannot collide with a word.
END = ""
# Start-of-text id, which precedes the first word. Token ids start at 1.
START_ID = 0
# Maximum byte length of a broadcast word, so that capping the word count also bounds the broadcast size.
_MAX_COMMON_WORD_LENGTH = 48


@dataclass(frozen=True)
class TokenCounts:
    """A frequency histogram: the distinct ``counts`` in descending order and the number of ``words`` with each."""

    counts: np.ndarray
    words: np.ndarray

    @property
    def tokens(self) -> int:
        """The total number of tokens."""
        return int(self.counts @ self.words)

    @property
    def unknown_id(self) -> int:
        """The id of out-of-vocabulary words, equal to the vocabulary size plus one."""
        return int(self.words.sum()) + 1

    @property
    def id_type(self) -> np.dtype:
        """The dtype of token ids: int32 if every id fits, otherwise int64."""
        return np.dtype("<i4" if self.unknown_id < 1 << 31 else "<i8")

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each token id, or 0 for the unknown id."""
        return np.append(self.counts, 0)[np.searchsorted(np.cumsum(self.words), ids)]


class Vocabulary:
    """A materialized ``table`` of ``word, id, count``. Words are split on ASCII whitespace, with A-Z lowercased."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        histogram = sorted(
            table.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        self.counts = TokenCounts(*np.array(histogram, np.int64).reshape(-1, 2).T)
        end_row = table.where(F.col("word") == END).select("id", "count").first()
        self.end_id, self.texts = end_row or (self.counts.unknown_id, 0)

    @classmethod
    def fit(cls, docs: DataFrame, path: str) -> Vocabulary:
        """Write the word counts of ``docs``, including one ``END`` per text, to ``path``. Ties are broken by word."""

        def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, counts = (
                split_words(pc.ascii_lower(batch["text"]))[0].value_counts().flatten()
            )
            words = pa.concat_arrays([words, pa.array([END], words.type)])
            return pa.record_batch(
                {"word": words, "count": np.append(counts, len(batch))}
            )

        partial_counts = _map_large_chunks(
            select_document_texts(docs).select("text"),
            count_words,
            "word string, count bigint",
        )
        with scratch_space() as scratch:
            counts = scratch.store(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
                "words",
            )
            return cls(
                write_compact(
                    number_rows(counts, [], [F.desc("count"), "word"], "id"), path
                )
            )

    def encode(self, docs: DataFrame, common_words: int = 1 << 19) -> DataFrame:
        """Return a materialized table of ``doc_id`` and binary-packed token ``ids``, including the end token.

        The top ``common_words`` words are broadcast and looked up during the scan, which covers most tokens. The
        rest are resolved with a join, salted because a long or unknown word can still be frequent enough to cause
        skew. The result does not depend on ``common_words``.
        """
        id_type = self.counts.id_type
        end_id = self.end_id
        unknown_id = self.counts.unknown_id
        is_common = (F.col("id") <= common_words) & (
            F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        common_vocab = docs.sparkSession.sparkContext.broadcast(
            self.table.where(is_common).select("word", "id").toArrow()
        )
        unresolved_id = -1

        def encode_common_words(batch: pa.RecordBatch) -> pa.RecordBatch:
            known_ids = np.append(
                common_vocab.value["id"].to_numpy(), unresolved_id
            ).astype(id_type)
            words, counts = split_words(pc.ascii_lower(batch["text"]))
            ids = known_ids[
                pc.index_in(words, common_vocab.value["word"]).fill_null(-1).to_numpy()
            ]
            offsets = counts_to_offsets(counts)
            positions = np.flatnonzero(ids == unresolved_id)
            rare_words = pa.ListArray.from_arrays(
                np.searchsorted(positions, offsets).astype(np.int32),
                words.take(positions),
            )
            blobs = to_blobs(np.insert(ids, offsets[1:], end_id), counts + 1)
            return pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": blobs, "rare": rare_words}
            )

        def fill_rare_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, "ids"):
                ids, counts = from_blobs(batch["ids"], id_type)
                ids = ids.copy()
                ids[ids == unresolved_id] = batch["rare_ids"].flatten().to_numpy()
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": to_blobs(ids, counts)}
                )

        with scratch_space() as scratch:
            partially_encoded = _map_large_chunks(
                select_document_texts(docs),
                encode_common_words,
                "doc_id bigint, ids binary, rare array<string>",
            )
            partially_encoded = scratch.store(partially_encoded, "drafts")
            rare_words = partially_encoded.select(
                "doc_id", F.posexplode("rare").alias("place", "word")
            )
            entry = F.struct("place", F.coalesce("id", F.lit(unknown_id)).alias("id"))
            resolved_words = salted_join(
                rare_words, self.table.where(~is_common), "word", "left"
            )
            rare_ids = resolved_words.groupBy("doc_id").agg(
                F.sort_array(F.collect_list(entry))["id"].alias("rare_ids")
            )
            with_rare_ids = partially_encoded.drop("rare").join(
                rare_ids, "doc_id", "left"
            )
            return store(
                with_rare_ids.mapInArrow(fill_rare_ids, "doc_id bigint, ids binary"),
                "encoded",
            )

    def unigram_scores(self, encoded: DataFrame, pseudo_count: float) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known`` and the log10 probability ``base_score`` under additive smoothing."""
        counts = self.counts
        smoothed_total = counts.tokens + pseudo_count * counts.unknown_id

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, "ids"):
                ids, doc_lengths = from_blobs(batch["ids"], counts.id_type)
                frequencies = counts.of(ids)
                offsets = counts_to_offsets(doc_lengths)[:-1]
                n_known = np.add.reduceat(frequencies > 0, offsets, dtype=np.int64)
                scores = np.add.reduceat(
                    np.log10((frequencies + pseudo_count) / smoothed_total), offsets
                )
                columns = [
                    batch["doc_id"],
                    doc_lengths.astype(np.int64),
                    n_known,
                    scores,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_tokens", "n_known", "base_score"]
                )

        return encoded.mapInArrow(
            score_batches,
            "doc_id bigint, n_tokens bigint, n_known bigint, base_score double",
        )


def _map_large_chunks(
    texts: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks large enough to amortize the cost of building a word hash table for each."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(func, iter_chunks(batches, size=4 * CHUNK_BYTES))
        release_memory()

    return texts.mapInArrow(process_partition, schema)
