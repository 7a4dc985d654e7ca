"""Shuffle a corpus into shards stratified by source, using only DataFrame operations.

Each source's documents are put in a seeded random order and spaced evenly over the interval from 0 to 1.
Sorting all documents by that fraction interleaves the sources proportionally, so any contiguous range, and
thus any shard or part of one, has the same source distribution as the full corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.llm.corpus import deduplicate_by_id
from fieldfold.llm.storage import store
from fieldfold.operators.joins import salted_join
from fieldfold.operators.ordered import number_rows

# Multiples of the golden ratio modulo 1 form a low-discrepancy sequence, covering the interval evenly.
_GOLDEN_RATIO = (1 + 5**0.5) / 2


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, stratify_by: str = "source"
) -> DataFrame:
    """Return each ``doc_id`` with its ``shard`` and its ``slot`` in that shard, both zero-based and contiguous.

    Shard sizes differ by at most one row, so some are empty if there are fewer documents than shards. Nulls in
    ``stratify_by`` form their own stratum, and ties go to the lower id. The result depends only on the rows and
    the ``seed``. Only ids are sorted, in range partitions, so no task holds a whole source or shard.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    doc_ids = deduplicate_by_id(
        docs.select("doc_id", "text", F.col(stratify_by).alias("source"))
    ).drop("text")
    source_sizes = (
        doc_ids.groupBy("source")
        .agg(F.count("*").alias("size"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "source"))
    )
    source_sizes = store(
        number_rows(source_sizes, [], ["size", "lot", "source"], "number"), "sources"
    )
    total_docs = source_sizes.agg(F.sum("size")).first()[0] or 1

    with_sort_key = doc_ids.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    ranked = number_rows(with_sort_key, ["source"], ["draw", "doc_id"], "rank")
    # Wrap the join key in a struct so that null sources match.
    null_safe_key = {"source": F.struct("source")}
    with_sizes = salted_join(
        ranked.withColumns(null_safe_key),
        source_sizes.withColumns(null_safe_key),
        "source",
        size="size",
    )
    # Give each source its own offset; otherwise all small sources would land in the middle shard.
    offset = F.col("number") * _GOLDEN_RATIO % 1
    fractions = with_sizes.select(
        "doc_id", ((F.col("rank") - 1 + offset) / F.col("size")).alias("fraction")
    )

    globally_ranked = number_rows(
        store(fractions, "fractions"), [], ["fraction", "doc_id"], "place"
    )
    sharded = globally_ranked.selectExpr(
        "doc_id", "place", f"(place - 1) * {shards} DIV {total_docs} AS shard"
    )
    shard_start_expr = f"(shard * {total_docs} + {shards - 1}) DIV {shards} + 1"
    return sharded.selectExpr(
        "doc_id", "int(shard) AS shard", f"place - ({shard_start_expr}) AS slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write one Parquet partition ``shard=<n>`` per shard. Reading its files in name order gives slot order.

    Any existing ``shard`` and ``slot`` columns in ``docs`` are replaced.
    """
    sharded_docs = (
        deduplicate_by_id(docs).drop("shard", "slot").join(assignment, "doc_id")
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(path, partitionBy="shard")
