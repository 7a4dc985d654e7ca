"""Top-k selection that avoids sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfold.operators.ordered import number_rows


def require_limit(limit: int, name: str) -> int:
    """Return ``limit``, raising ``ValueError`` unless it is a non-negative integer."""
    if not isinstance(limit, int) or limit < 0:
        raise ValueError(
            f"{name} must be a whole number that is not negative, not {limit!r}"
        )
    return limit


def get_window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest per-group limit that Spark applies before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group (globally if ``by`` is empty), with their rank in ``position``.

    ``order`` must have no ties. Up to the window group limit threshold, Spark applies the limit map-side before
    the shuffle. A larger limit may not reduce a group at all, so row numbers are then computed in range slices.
    """
    if limit > get_window_group_limit_threshold(df.sparkSession):
        ranked_df = number_rows(df, by, order, "position")
    else:
        ranked_df = df.withColumn(
            "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return ranked_df.where(F.col("position") <= limit).withColumn(
        "position", F.col("position").cast("int")
    )
