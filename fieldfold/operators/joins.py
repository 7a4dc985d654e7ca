"""Joins for skewed keys.

``skew_join`` relies on adaptive query execution (AQE) to detect hot keys, so it scans its input only once.
``salted_join`` and ``tiled_join`` salt hot keys based on row counts, regardless of the Spark session's config.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.workspace import materialize

# Keys with more rows than this are salted into buckets of about this size.
ROWS_PER_SALT = 50_000
# Only the largest keys are salted, which bounds the broadcast size (16 bytes per key). Any other key accounts for
# at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1 << 16


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``left`` with a materialized ``right``, such as one from ``materialize``.

    Spark knows the actual size of a materialized table and broadcasts it only if it is below the threshold.
    Otherwise AQE splits a hot key's rows across tasks, under two conditions. Both sides must be plain
    shuffles, which is why ``right`` must be materialized. No downstream step may rely on the join's output
    partitioning, which is why the join keys are wrapped in a no-op expression that hides it from the planner.
    """
    keys = _normalize_join_keys(on)
    return left.join(right, keys, how).withColumns(
        {key: F.greatest(key, key) for key in keys}
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Like ``skew_join``, but salt the hot keys in ``left`` and replicate the matching ``right`` rows per salt.

    If ``right`` has one row per key and a column with that key's row count in ``left``, pass its name as ``size``.
    Otherwise the counts take an extra scan of ``left``. ``how`` must be an inner join or any kind of left join.
    """
    keys = _normalize_join_keys(on)
    key_counts = (
        right.select(*keys, F.col(size).alias("_rows"))
        if size
        else _count_rows_per_key(left, keys)
    )
    left, right, salt_cols = _salt(
        left, right, keys, key_counts, ROWS_PER_SALT, "_salt"
    )
    return skew_join(left, right, [*keys, *salt_cols], how).drop(*salt_cols)


def salted_distinct_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], size: str
) -> DataFrame:
    """Like an inner ``salted_join``, but deduplicate ``left``. Duplicates share a salt, so one shuffle does both."""
    keys = _normalize_join_keys(on)
    key_counts = right.select(*keys, F.col(size).alias("_rows"))
    left, right, salt_cols = _salt(
        left, right, keys, key_counts, ROWS_PER_SALT, "_salt"
    )
    return (
        left.repartition(*keys, *salt_cols)
        .distinct()
        .join(right, [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], tile_rows: int = 2000
) -> DataFrame:
    """Join two materialized tables that may both be skewed, in tiles of about ``tile_rows`` rows per side."""
    keys = _normalize_join_keys(on)
    left_counts = _count_rows_per_key(left, keys)
    right_counts = _count_rows_per_key(right, keys)
    left, right, left_salt_cols = _salt(
        left, right, keys, left_counts, tile_rows, "_tile_row"
    )
    right, left, right_salt_cols = _salt(
        right, left, keys, right_counts, tile_rows, "_tile_column"
    )
    return skew_join(left, right, [*keys, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("_rows"))


def _salt(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    rows_per_salt: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add ``salt_col``, giving each ``skewed`` row one of its key's salts and exploding ``replicated`` over all of them.

    Returns both sides and the list of added columns, which is empty if there are no hot keys. The salt is a
    deterministic hash of the row, so task retries assign the same salts.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = key_counts.where(F.col("_rows") > rows_per_salt).groupBy(
        key_hash.alias("_key")
    )
    hot_keys = hot_keys.agg(F.ceil(F.max("_rows") / rows_per_salt).alias("_salts"))
    if hot_keys.isEmpty():
        return skewed, replicated, []
    hot_keys = F.broadcast(
        materialize(hot_keys.orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS), "hot-keys")
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*skewed.columns), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    skewed, replicated = (
        side.withColumn("_key", key_hash)
        .join(hot_keys, "_key", "left")
        .select(*side.columns, salt.alias(salt_col))
        for side, salt in ((skewed, row_salt), (replicated, all_salts))
    )
    return skewed, replicated, [salt_col]
