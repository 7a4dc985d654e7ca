"""Exact distinct counts of ids, using bitmaps to reduce shuffle volume.

``count_distinct`` shuffles one row per distinct id. Meta ids and session ids are dense, so each id is encoded
as one bit of a 64-bit word (its bucket), and each task ORs its words together before the shuffle. The buckets
of a skewed group are distributed across tasks, and duplicate records set the same bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap_bucket(id_column: str) -> Column:
    """Return an id's bucket number as ``word``. Group by it in addition to the grouping keys."""
    return F.shiftright(id_column, 6).alias("word")


def bitmap_agg(id_column: str, where: Column | None = None) -> Column:
    """Aggregate a group's ids within one bucket into a bitmap."""
    bit = F.expr(f"shiftleft(1L, int(`{id_column}` & 63))")
    return F.bit_or(bit if where is None else F.when(where, bit).otherwise(0))


def bitmap_count_distinct(id_column: str, where: Column | None = None) -> Column:
    """Count a group's distinct ids within one bucket. Sum over buckets to get the group's total."""
    return F.bit_count(bitmap_agg(id_column, where))


def bitmap_contains(bitmap_col: str, id_column: str) -> Column:
    """Return whether an id is set in a bitmap, which must belong to that id's bucket."""
    return F.getbit(bitmap_col, F.col(id_column).bitwiseAND(63).cast("int")) == 1


def bitmap_to_ids(bitmap_col: str) -> Column:
    """Decode a ``bitmap_agg`` result into an array of ids, using the bucket number in ``word``."""
    bit_positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(bitmap_col, pos) == 1
    )
    return F.transform(bit_positions, lambda pos: F.shiftleft("word", 6) + pos)


def count_distinct_ids(
    df: DataFrame, by: Sequence[str], id_column: str, output_col: str
) -> DataFrame:
    """Return one row per group with its distinct id count in ``output_col``."""
    bucket_counts = df.groupBy(*by, bitmap_bucket(id_column)).agg(
        bitmap_count_distinct(id_column).alias(output_col)
    )
    return bucket_counts.groupBy(*by).agg(F.sum(output_col).alias(output_col))
