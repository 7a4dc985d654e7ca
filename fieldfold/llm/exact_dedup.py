"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972), using only DataFrame operations.

Texts are split into fixed-size blocks, and each distinct block is assigned an integer id (the ``name`` column)
by sorting. Pairs of adjacent ids are then assigned ids in the same way, level by level, until each document is
reduced to one id. Two documents end with the same id at the same level if and only if their texts are equal:
hashes are used only for partitioning, never for testing equality.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfold.llm.corpus import select_document_texts
from fieldfold.llm.storage import scratch_space, store
from fieldfold.llm.text import collapse_whitespace
from fieldfold.operators.joins import salted_join

# Values are sorted within a fixed number of hash buckets, so ids do not depend on the partitioning.
NUM_BUCKETS = 1 << 20
# Maximum number of hot values per level, which bounds the data collected and broadcast.
MAX_HOT_VALUES = 1 << 14
# Sentinel that pads an unpaired trailing id. It is never assigned to a value.
NO_VALUE_ID = 0


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = collapse_whitespace,
    block_bytes: int = 1024,
    frequent_from: int = 200,
) -> DataFrame:
    """Return each ``doc_id`` with the smallest id (``keep_id``) and ``group_size`` of its duplicate group.

    Texts are compared after ``normalize``; null and empty texts are equal. A value that occurs more than
    ``frequent_from`` times may get its id through a broadcast join instead of a shuffle. ``frequent_from`` and
    ``block_bytes`` affect only performance.
    """
    dedup_keys = compute_dedup_keys(docs, normalize, block_bytes, frequent_from)
    groups = dedup_keys.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = store(groups.where("group_size > 1"), "copies")
    return salted_join(
        dedup_keys, duplicate_groups, ["level", "name"], "left", size="group_size"
    ).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def compute_dedup_keys(
    docs: DataFrame,
    normalize: Callable[[Column], Column],
    block_bytes: int,
    frequent_from: int,
) -> DataFrame:
    """Return each ``doc_id`` with a ``(level, name)`` key that uniquely identifies its normalized text."""
    with scratch_space() as scratch:
        values = scratch.store(
            _routed(_blocks(select_document_texts(docs), normalize, block_bytes)),
            "blocks",
        )
        num_blocks, max_width = values.agg(
            F.count("*"), F.coalesce(F.max("width"), F.lit(1))
        ).first()
        threshold = max(num_blocks // MAX_HOT_VALUES, frequent_from)
        keys_by_level = []
        for level in range((max_width - 1).bit_length() + 1):
            pairs = scratch.store(
                _routed(_pair_adjacent_ids(_assign_value_ids(values, threshold))),
                "pairs",
            )
            keys_by_level.append(
                pairs.where("alone").selectExpr(
                    "doc_id", f"{level} AS level", "value.left AS name"
                )
            )
            values = pairs.where("NOT alone")
        return store(reduce(DataFrame.union, keys_by_level), "identities")


def _blocks(
    texts: DataFrame, normalize: Callable[[Column], Column], block_bytes: int
) -> DataFrame:
    """Return one row per block with its ``position``, its text's block count (``width``) and its bytes (``value``)."""
    normalized = texts.select(
        "doc_id", normalize(F.col("text")).cast("binary").alias("content")
    )
    num_blocks = F.greatest(
        F.ceil(F.octet_length("content") / block_bytes), F.lit(1)
    ).cast("int")
    positions = normalized.select(
        "*", F.explode_outer(F.sequence(F.lit(0), num_blocks - 1)).alias("position")
    )
    block = F.substring("content", F.col("position") * block_bytes + 1, block_bytes)
    return positions.select(
        "doc_id", "position", num_blocks.alias("width"), block.alias("value")
    )


def _routed(values: DataFrame) -> DataFrame:
    return values.withColumn("route", F.xxhash64("value"))


def _assign_value_ids(values: DataFrame, threshold: int) -> DataFrame:
    """Replace each value with an id shared only by equal values.

    Hot values would skew their buckets, so they are deduplicated, ranked separately and given negative ids.
    Those ids are broadcast back to the matching rows to avoid a shuffle.
    """
    columns = ["doc_id", "position", "width", "name"]
    hot_hashes = [
        row.route
        for row in values.groupBy("route")
        .count()
        .where(F.col("count") > threshold)
        .collect()
    ]
    if not hot_hashes:
        return _rank_within_buckets(values).select(columns)
    is_hot = F.expr(
        f"route IN ({', '.join(f'{value_hash}L' for value_hash in hot_hashes)})"
    )
    hot_rows = values.where(is_hot)
    hot_ids = _rank_within_buckets(
        hot_rows.select("route", "value").distinct()
    ).selectExpr("value", "-name AS name")
    hot_rows_with_ids = hot_rows.join(F.broadcast(hot_ids), "value")
    return (
        _rank_within_buckets(values.where(~is_hot))
        .select(columns)
        .union(hot_rows_with_ids.select(columns))
    )


def _rank_within_buckets(values: DataFrame) -> DataFrame:
    bucket = F.pmod("route", F.lit(NUM_BUCKETS))
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy("value"))
    return values.withColumn("name", rank.cast("bigint") * NUM_BUCKETS + bucket)


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's values. ``alone`` flags a document reduced to one id, its dedup key."""

    def get_id_at(parity: int) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("position") % 2 == parity, F.col("name"))),
            F.lit(NO_VALUE_ID),
        )

    pairs = value_ids.groupBy(
        "doc_id", "width", F.shiftright("position", 1).alias("position")
    ).agg(
        F.struct(get_id_at(0).alias("left"), get_id_at(1).alias("right")).alias("value")
    )
    return pairs.withColumns(
        {"alone": F.col("width") == 1, "width": F.shiftright(F.col("width") + 1, 1)}
    )
