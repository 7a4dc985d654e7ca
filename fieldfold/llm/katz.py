"""An n-gram language model with Katz backoff, trained on and applied to corpora of any size.

    P(w | h) = (c(h, w) - discount) / c(h)   if h was ever followed by w
             = backoff(h) * P(w | h')        otherwise, where h' is h without its oldest token

Discounts are Good-Turing estimates. ``backoff(h)`` is the probability mass they free in h, divided by the
lower-order probability of the tokens not seen after h, so every distribution sums to exactly 1. A context
with no discounted mass gets a pseudocount of 1 for an unseen token. No n-gram is pruned.

A model is a directory of Parquet tables: ``vocabulary``, plus ``ngrams``, ``contexts`` and ``levels``, which are
partitioned by order. The n-grams are stored as one shuffle block per bucket. None of the tables is broadcast;
tokens are shuffled to the bucket that holds their n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.llm.backoff import (
    MAX_DISCOUNTED_COUNT,
    NgramLevel,
    ngram_dtype,
    good_turing_discounts,
    ngram_id_fields,
    extract_ngrams,
    sum_by_fields,
    unigram_log_probabilities,
)
from fieldfold.llm.batches import hash_sequences, release_memory, iter_chunks
from fieldfold.llm.parcels import (
    ENTRIES_PER_BUCKET,
    choose_num_buckets,
    route_shuffle_blocks,
    build_entries,
    pack,
    shuffle_block_schema,
    build_shuffle_blocks,
    unpack,
)
from fieldfold.llm.storage import scratch_space, store, write_compact
from fieldfold.llm.vocabulary import START_ID, Vocabulary
from fieldfold.workspace import ScratchTables

# Maximum number of split contexts and of replicated buckets per order, which bounds both broadcast lists.
MAX_HOT_CONTEXTS = 1 << 20

_SCORE_DTYPE = np.dtype([("doc_id", "<i8"), ("score", "<f8")])

EntryReader = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


@dataclass(frozen=True)
class _NgramTables:
    """The tables of one order: ``ngrams`` with their count, ``contexts`` with count, backoff and pieces."""

    level: NgramLevel
    ngrams: DataFrame
    contexts: DataFrame


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model: ``vocabulary`` is the unigram model, and ``orders`` holds the tables from order 2 up."""

    vocabulary: Vocabulary
    orders: tuple[_NgramTables, ...] = ()

    @classmethod
    def fit(
        cls, encoded_df: DataFrame, vocabulary: Vocabulary, order: int, path: str
    ) -> KatzModel:
        """Fit the model on the encoded texts that ``vocabulary`` was fitted on, and write it to ``path``.

        If the corpus is empty, every token is unknown and has probability 1.
        """
        model = cls(vocabulary)
        for n in range(2, order + 1):
            model = cls(
                vocabulary, (*model.orders, model._next_order(encoded_df, n, path))
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str, order: int) -> KatzModel:
        """Load a model up to ``order``. Its vocabulary must have been written to ``<path>/vocabulary``."""
        vocabulary = Vocabulary(spark.read.parquet(f"{path}/vocabulary"))
        orders = []
        for n in range(2, order + 1):
            ngrams_df, contexts_df, levels_df = (
                spark.read.parquet(f"{path}/{name}/order={n}")
                for name in ("ngrams", "contexts", "levels")
            )
            num_buckets, discounts = levels_df.first()
            hot_contexts = _collect_hot_contexts(
                contexts_df, n, vocabulary.counts.id_type
            )
            orders.append(
                _NgramTables(
                    NgramLevel(n, num_buckets, hot_contexts, np.array(discounts)),
                    ngrams_df,
                    contexts_df,
                )
            )
        return cls(vocabulary, tuple(orders))

    def ngram_counts(self, least: int = 1) -> DataFrame:
        """Return the highest-order n-grams with ``count >= least``, as ``ngram_id_fields`` and ``count`` columns."""
        if not self.orders:
            return self.vocabulary.table.where(F.col("count") >= least).selectExpr(
                "id AS w0", "count"
            )
        id_type = self.vocabulary.counts.id_type
        order = len(self.orders) + 1
        dtype = ngram_dtype(order, id_type, count="<i8")

        def filter_by_count(ngrams: np.ndarray) -> pa.Table:
            return pa.table(
                {name: ngrams[name][ngrams["count"] >= least] for name in dtype.names}
            )

        schema = f"{_id_columns_ddl(ngram_id_fields(order), id_type)}, count bigint"
        return _map_entries(
            self.orders[-1].ngrams,
            _shuffle_block_reader(dtype),
            filter_by_count,
            schema,
        )

    def score(self, encoded_df: DataFrame, sweeps: int = 2) -> DataFrame:
        """Return each ``doc_id`` with the log10 probability of its tokens, including the end token, as ``score``.

        The score is always finite; unseen words share the probability of the unknown word. Documents are split by
        hash and scored in ``sweeps`` sequential passes. More passes need less disk and give the same result.
        """
        if sweeps < 1:
            raise ValueError(f"sweeps must be at least 1, not {sweeps}")
        order = len(self.orders) + 1
        id_type = self.vocabulary.counts.id_type
        dtype = ngram_dtype(order, id_type, doc_id="<i8", log_prob="<f8", settled="?")
        id_bytes = encoded_df.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
        num_buckets = choose_num_buckets(
            encoded_df.sparkSession, id_bytes // id_type.itemsize // sweeps
        )

        def read_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                extract_ngrams(chunk, order, dtype)
                for chunk in iter_chunks(batches, "ids")
            )

        def pack_partial_scores(tokens: np.ndarray) -> pa.Table:
            sums = sum_by_fields(tokens, ["doc_id"], score=tokens["log_prob"])
            return pack(
                build_entries(_SCORE_DTYPE, len(sums["score"]), **sums),
                hash_sequences([sums["doc_id"]]),
                num_buckets,
            )

        def merge_scores(blocks: pa.Table) -> pa.Table:
            partial_scores = unpack(blocks, _SCORE_DTYPE)
            return pa.table(
                sum_by_fields(partial_scores, ["doc_id"], score=partial_scores["score"])
            )

        score_dfs = []
        for sweep in range(sweeps):
            shard_df = encoded_df.where(
                F.pmod(F.xxhash64("doc_id"), F.lit(sweeps)) == sweep
            )
            with scratch_space() as scratch:
                partial_df = self._evaluate(
                    shard_df,
                    read_ngrams,
                    dtype,
                    pack_partial_scores,
                    shuffle_block_schema(_SCORE_DTYPE),
                    scratch,
                )
                by_bucket = route_shuffle_blocks(
                    partial_df, _SCORE_DTYPE, num_buckets
                ).groupBy("bucket")
                score_dfs.append(
                    store(
                        by_bucket.applyInArrow(
                            merge_scores, "doc_id bigint, score double"
                        ),
                        "scores",
                    )
                )
        return reduce(DataFrame.union, score_dfs)

    def _evaluate(
        self,
        source_df: DataFrame,
        read_entries: EntryReader,
        dtype: np.dtype,
        aggregate: Callable[[np.ndarray], pa.Table],
        schema: str,
        scratch: ScratchTables,
    ) -> DataFrame:
        """Run the backoff recursion on the tokens read from ``source_df``, and ``aggregate`` them in arbitrary chunks.

        Each order from the highest down to 2 needs a shuffle. Order 1 does not, since a token's id determines its count.
        """
        counts = self.vocabulary.counts

        def finalize_scores(tokens: np.ndarray) -> pa.Table:
            unmatched = np.flatnonzero(~tokens["settled"])
            tokens["log_prob"][unmatched] += unigram_log_probabilities(
                counts, tokens["w0"][unmatched]
            )
            return aggregate(tokens)

        emitters = [finalize_scores, *(tables.level.pack for tables in self.orders)]
        schemas = [schema, *[shuffle_block_schema(dtype)] * len(self.orders)]
        stage_df = _map_entries(source_df, read_entries, emitters.pop(), schemas.pop())
        for tables in reversed(self.orders):
            tokens_df = scratch.store(
                route_shuffle_blocks(stage_df, dtype, tables.level.buckets), "tokens"
            )
            stage_df = _lookup_ngrams(
                tables, tokens_df, dtype, emitters.pop(), schemas.pop()
            )
        return stage_df

    def _next_order(self, encoded_df: DataFrame, order: int, path: str) -> _NgramTables:
        """Count the n-grams of ``order``, and compute backoff weights against this model, which is one order lower."""
        spark = encoded_df.sparkSession
        counts = self.vocabulary.counts
        context_cols = ngram_id_fields(order)[1:]
        num_buckets = choose_num_buckets(spark, counts.tokens)
        tokens_per_split = counts.tokens // min(num_buckets, MAX_HOT_CONTEXTS) + 1
        num_splits = F.ceil(F.col("count") / tokens_per_split).alias("pieces")
        start_context_df = spark.range(0, 1, 1, 1).select(
            *map(F.lit, [START_ID] * len(context_cols) + [self.vocabulary.texts])
        )
        frequent_df = (
            self.ngram_counts(least=tokens_per_split)
            .union(start_context_df)
            .toDF(*context_cols, "count")
        )
        level = NgramLevel(
            order,
            num_buckets,
            _collect_hot_contexts(
                frequent_df.select(*context_cols, num_splits), order, counts.id_type
            ),
        )

        ngrams_df = write_compact(
            _count_ngrams(encoded_df, level, counts.id_type),
            f"{path}/ngrams/order={order}",
        )
        counts_of_counts_df = (
            ngrams_df.select(F.posexplode("counts_of_counts")).groupBy("pos").sum("col")
        )
        level = replace(
            level, discounts=good_turing_discounts(dict(counts_of_counts_df.collect()))
        )
        metadata_cols = [
            F.lit(num_buckets).alias("buckets"),
            F.lit(level.discounts.tolist()).alias("discounts"),
        ]
        write_compact(
            spark.range(0, 1, 1, 1).select(metadata_cols),
            f"{path}/levels/order={order}",
        )

        def sum_by_context(ngrams: np.ndarray) -> pa.Table:
            count = ngrams["count"]
            return pa.table(
                sum_by_fields(
                    ngrams,
                    context_cols,
                    count=count,
                    freed=level.freed(count),
                    lower=10 ** ngrams["log_prob"],
                )
            )

        dtype = ngram_dtype(
            order, counts.id_type, count="<i8", log_prob="<f8", settled="?"
        )
        schema = f"{_id_columns_ddl(context_cols, counts.id_type)}, count bigint, freed double, lower double"
        with scratch_space() as scratch:
            partial_df = self._evaluate(
                ngrams_df,
                _shuffle_block_reader(dtype),
                dtype,
                sum_by_context,
                schema,
                scratch,
            )
            sums_df = partial_df.groupBy(context_cols).agg(
                *(F.sum(name).alias(name) for name in ("count", "freed", "lower"))
            )
            pseudocount = (F.col("freed") == 0).cast("bigint")
            total = F.col("count") + pseudocount
            backoff = (
                (F.col("freed") + pseudocount)
                / total
                / F.greatest(1 - F.col("lower"), F.lit(np.finfo(float).eps))
            )
            contexts_df = sums_df.select(
                *context_cols,
                total.alias("count"),
                backoff.alias("backoff"),
                num_splits,
            )
            return _NgramTables(
                level,
                ngrams_df,
                write_compact(contexts_df, f"{path}/contexts/order={order}"),
            )


def _id_columns_ddl(names: list[str], id_type: np.dtype) -> str:
    return ", ".join(
        f"{name} {'int' if id_type.itemsize == 4 else 'bigint'}" for name in names
    )


def _rows_to_entries(rows: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    return build_entries(
        dtype, len(rows), **{name: rows[name].to_numpy() for name in rows.column_names}
    )


def _shuffle_block_reader(dtype: np.dtype) -> EntryReader:
    return lambda batches: (
        unpack(chunk, dtype) for chunk in iter_chunks(batches, "count")
    )


def _row_reader(dtype: np.dtype) -> EntryReader:
    """Return a reader that converts plain rows to entries, about ``ENTRIES_PER_BUCKET`` at a time."""

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= ENTRIES_PER_BUCKET:
                yield _rows_to_entries(pa.Table.from_batches(buffer), dtype)
                buffer = []
        if buffer:
            yield _rows_to_entries(pa.Table.from_batches(buffer), dtype)

    return read_entries


def _map_entries(
    source_df: DataFrame,
    read_entries: EntryReader,
    emit: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(emit, read_entries(batches)):
            yield from table.to_batches()
        release_memory()

    return source_df.mapInArrow(map_partition, schema)


def _collect_hot_contexts(
    contexts_df: DataFrame, order: int, id_type: np.dtype
) -> np.ndarray:
    """Collect the contexts that are split to mitigate skew. There are at most ``MAX_HOT_CONTEXTS``."""
    hot_df = contexts_df.where("pieces > 1").select(
        *ngram_id_fields(order)[1:], "pieces"
    )
    return _rows_to_entries(hot_df.toArrow(), ngram_dtype(order, id_type, pieces="<i8"))


def _count_ngrams(
    encoded_df: DataFrame, level: NgramLevel, id_type: np.dtype
) -> DataFrame:
    """Return one block of distinct n-grams per bucket, with ``counts_of_counts`` for the low counts, starting at 0.

    Each chunk of texts is pre-aggregated before the shuffle, so a frequent n-gram is shuffled once per chunk.
    """
    id_fields = ngram_id_fields(level.order)
    dtype = ngram_dtype(level.order, id_type, count="<i8")

    def sum_counts(ngrams: np.ndarray) -> np.ndarray:
        sums = sum_by_fields(ngrams, id_fields, count=ngrams["count"])
        return build_entries(dtype, len(sums["count"]), **sums)

    def read_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            sum_counts(extract_ngrams(chunk, level.order, dtype))
            for chunk in iter_chunks(batches, "ids")
        )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        ngrams = sum_counts(unpack(blocks, dtype))
        num_bins = MAX_DISCOUNTED_COUNT + 2
        # Sorted ids compress much better.
        sorted_ngrams = ngrams.take(
            np.argsort(ngrams["w1"].astype(np.int64) << 32 | ngrams["w0"])
        )
        merged_block = build_shuffle_blocks(
            sorted_ngrams, np.full(len(ngrams), blocks["bucket"][0].as_py())
        )
        counts_of_counts = np.bincount(np.minimum(ngrams["count"], num_bins))[:num_bins]
        return merged_block.append_column("counts_of_counts", [[counts_of_counts]])

    blocks_df = route_shuffle_blocks(
        _map_entries(
            encoded_df, read_partial_counts, level.pack, shuffle_block_schema(dtype)
        ),
        dtype,
        level.buckets,
    )
    return blocks_df.groupBy("bucket").applyInArrow(
        merge_counts, f"{shuffle_block_schema(dtype)}, counts_of_counts array<bigint>"
    )


def _lookup_ngrams(
    tables: _NgramTables,
    tokens_df: DataFrame,
    dtype: np.dtype,
    emit: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup materialised token blocks with the model tables by bucket, apply one backoff step, and ``emit`` them.

    A single n-gram may account for a large fraction of the tokens. To mitigate this skew, a bucket that would get
    at least twice the target load is replicated, and its token blocks are salted across the replicas.
    """
    level = tables.level
    lookup_dtype = ngram_dtype(level.order, dtype["w0"], count="<i8", backoff="<f8")
    split_contexts_df = tables.contexts.withColumn(
        "w0", F.explode(F.sequence(F.lit(1), "pieces"))
    ).drop("pieces")
    contexts_df = _map_entries(
        split_contexts_df,
        _row_reader(lookup_dtype),
        level.pack,
        shuffle_block_schema(lookup_dtype),
    )
    contexts_df = route_shuffle_blocks(contexts_df, lookup_dtype, level.buckets)
    lookup_df = contexts_df.unionByName(
        tables.ngrams.drop("counts_of_counts"), allowMissingColumns=True
    )

    num_tokens = tokens_df.agg(F.sum("entries")).first()[0] or 0
    target_load = (
        num_tokens
        // min(choose_num_buckets(tokens_df.sparkSession, num_tokens), MAX_HOT_CONTEXTS)
        + 1
    )
    hot_buckets_df = (
        tokens_df.groupBy("bucket")
        .agg(F.floor(F.sum("entries") / target_load).alias("copies"))
        .where("copies > 1")
    )
    num_replicas = F.coalesce("copies", F.lit(1))
    lookup_df, tokens_df = (
        df.join(F.broadcast(hot_buckets_df), "bucket", "left")
        for df in (lookup_df, tokens_df)
    )
    lookup_df = lookup_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    tokens_df = tokens_df.withColumn(
        "copy", F.pmod(F.xxhash64(*dtype.names), num_replicas)
    )

    def apply_backoff_step(lookup_blocks: pa.Table, token_blocks: pa.Table) -> pa.Table:
        backoff = lookup_blocks["backoff"]
        tokens = unpack(token_blocks, dtype)
        ngrams = unpack(
            lookup_blocks.filter(backoff.is_null()).drop_columns("backoff"),
            lookup_dtype,
        )
        level.step(
            ngrams,
            unpack(lookup_blocks.filter(backoff.is_valid()), lookup_dtype),
            tokens,
        )
        return emit(tokens)

    grouped = [
        df.drop("copies").groupBy("bucket", "copy") for df in (lookup_df, tokens_df)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(apply_backoff_step, schema)
