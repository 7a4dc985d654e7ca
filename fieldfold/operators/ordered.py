"""Skew-tolerant cumulative window operations over ordered groups.

A standard window sends an entire group to one task, which fails when a single sensor or address accounts for
much of the data. These functions range-partition rows by group and sort order into roughly equal *slices*.
Windows are evaluated within each slice, and the state carried over from preceding slices is computed from one
summary row per group and slice. In every function, ``order`` must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldfold.workspace import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and add ``SLICE_COLUMN``. Bounds are sampled, so materialize to keep the slices stable."""
    return materialize(
        df.repartitionByRange(*by, *order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        ),
        "slices",
    )


def repartition_by_slice(df: DataFrame, materialized_df: DataFrame) -> DataFrame:
    """Repartition ``df`` into one partition per slice of ``materialized_df``, avoiding hash collisions."""
    return df.repartitionById(max(len(materialized_df.inputFiles()), 1), SLICE_COLUMN)


def _within_slice_window(
    by: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return an ordered window per group and slice, starting with the seed row that holds carried-over state."""
    return Window.partitionBy(*by, SLICE_COLUMN).orderBy(
        F.desc_nulls_last("_seed"), *order
    )


def _across_slices_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's slice summaries, with at most one row per shuffle partition."""
    return Window.partitionBy(*by).orderBy(SLICE_COLUMN)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _apply_seeded_windows(
    df: DataFrame, seeds_df: DataFrame, window_exprs: Mapping[str, Column]
) -> DataFrame:
    """Union in the seed rows, evaluate the ``_within_slice_window`` expressions, then drop the seed rows."""
    seeded_df = df.unionByName(
        seeds_df.withColumn("_seed", F.lit(True)), allowMissingColumns=True
    )
    output_cols = dict.fromkeys([*df.columns, *window_exprs])
    windowed_df = repartition_by_slice(seeded_df, df).withColumns(dict(window_exprs))
    return (
        windowed_df.where(F.col("_seed").isNull())
        .select(*output_cols)
        .drop(SLICE_COLUMN)
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number per group as ``output_col``. An empty ``by`` numbers rows globally."""
    df = assign_range_slices(df, by, order)
    sizes_df = df.groupBy(*by, SLICE_COLUMN).agg(F.count("*").alias("_size"))
    offset = F.sum("_size").over(_cumulative_frame(_across_slices_window(by))) - F.col(
        "_size"
    )
    row_number = F.sum(F.coalesce("_earlier", F.lit(1))).over(
        _cumulative_frame(_within_slice_window(by, order))
    )
    return _apply_seeded_windows(
        df,
        sizes_df.select(*by, SLICE_COLUMN, offset.alias("_earlier")),
        {output_col: row_number},
    )


def fill_forward(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    own: bool = True,
) -> DataFrame:
    """Forward-fill each of ``columns`` with its last non-null value in the group, with unbounded lookback.

    With ``own=False``, the current row is excluded, which is equivalent to a ``lag`` that ignores nulls.
    """
    df = assign_range_slices(df, by, order)
    sort_key = F.struct(*order)
    last_values_df = df.groupBy(*by, SLICE_COLUMN).agg(
        *[
            F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
            for name in columns
        ]
    )
    preceding = _preceding_frame(_across_slices_window(by))
    seeds_df = last_values_df.select(
        *by,
        SLICE_COLUMN,
        *[F.last(name, True).over(preceding).alias(name) for name in columns],
    )
    frame = (_cumulative_frame if own else _preceding_frame)(
        _within_slice_window(by, order)
    )
    return _apply_seeded_windows(
        df, seeds_df, {name: F.last(name, True).over(frame) for name in columns}
    )


def number_runs(
    df: DataFrame, by: Sequence[str], order: str, label_col: str, output_col: str
) -> DataFrame:
    """Number each group's consecutive runs of equal non-null labels from 1. Labels 7, 8, 7 form three runs."""
    df = assign_range_slices(df, by, [order])

    def flag_change(window: WindowSpec) -> Column:
        return (F.lag(label_col).over(window) != F.col(label_col)).cast("bigint")

    flagged_df = repartition_by_slice(df, df).withColumn(
        "_change", flag_change(Window.partitionBy(*by, SLICE_COLUMN).orderBy(order))
    )
    slices_df = flagged_df.groupBy(*by, SLICE_COLUMN).agg(
        F.min_by(label_col, order).alias("_first"),
        F.max_by(label_col, order).alias("_last"),
        F.coalesce(F.sum("_change"), F.lit(0)).alias("_changes"),
    )
    starts_new_run = (
        ~F.lag("_last").over(_across_slices_window(by)).eqNullSafe(F.col("_first"))
    )
    slices_df = slices_df.withColumn(
        "_opened", starts_new_run.cast("bigint") + F.col("_changes")
    )
    first_run = F.sum("_opened").over(
        _cumulative_frame(_across_slices_window(by))
    ) - F.col("_changes")
    slice_window = _within_slice_window(by, [order])
    run_number = F.sum(F.coalesce("_first_run", flag_change(slice_window))).over(
        _cumulative_frame(slice_window)
    )
    return _apply_seeded_windows(
        df,
        slices_df.select(*by, SLICE_COLUMN, first_run.alias("_first_run")),
        {output_col: run_number},
    )
