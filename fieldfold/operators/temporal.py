"""Temporal joins and aggregations over sessions. Inputs hold epoch time in a ``seconds`` column.

Hot keys (addresses, users or hosts) are always partitioned by time to spread their work across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfold.functions.predicates import SessionFilter
from fieldfold.functions.times import as_seconds
from fieldfold.operators.folding import fold_sessions
from fieldfold.operators.joins import tiled_join
from fieldfold.operators.ordered import fill_forward


def get_timestamped_sessions(
    fields_df: DataFrame,
    keys: Iterable[str],
    where: SessionFilter | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the last values of ``keys`` for each session whose last ``time`` is valid, with that time as ``seconds``."""
    sessions_df = fold_sessions(fields_df, ["time", *keys], where=where, extra=extra)
    return (
        sessions_df.withColumn("seconds", as_seconds("time"))
        .drop("time")
        .where(F.col("seconds").isNotNull())
    )


def as_of_join(
    probe_df: DataFrame, events_df: DataFrame, by: Sequence[str], same_second: bool
) -> DataFrame:
    """Attach the group's latest preceding event to each probe row as the struct ``event``, or null if none exists.

    Both sides are ordered by ``seconds``, then ``session_id``. With ``same_second``, every event in the
    probe row's second counts as preceding; otherwise only those with a lower session id do. The inputs are
    unioned and forward-filled, which costs a sort and generates no row pairs. Probe rows with a null join
    key or timestamp are retained with a null event.
    """
    event_struct = F.struct(*[name for name in events_df.columns if name not in by])
    tagged_events_df = events_df.dropna(subset=[*by, "seconds"]).select(
        *by,
        "seconds",
        "session_id",
        event_struct.alias("event"),
        F.lit(0).alias("_turn"),
    )
    probe_tiebreaker = 1 if same_second else -1
    timeline_df = probe_df.withColumn("_turn", F.lit(probe_tiebreaker)).unionByName(
        tagged_events_df, allowMissingColumns=True
    )
    order = (
        ["seconds", "_turn", "session_id"]
        if same_second
        else ["seconds", "session_id", "_turn"]
    )
    return (
        fill_forward(timeline_df, by, order, ["event"])
        .where(F.col("_turn") == probe_tiebreaker)
        .drop("_turn")
    )


def forward_range_join(
    earlier_df: DataFrame, later_df: DataFrame, by: Sequence[str], max_delay: int
) -> DataFrame:
    """Join rows to those in the same group 0 to ``max_delay`` seconds later, adding ``delay_seconds``.

    Time is bucketed by ``max_delay``, so each row is compared only with its own bucket and the next. Skewed
    buckets are split further. Both inputs are read twice, so they should be materialized.
    """
    bucket = F.expr(f"seconds div {max(max_delay, 1)}")
    left_df = earlier_df.withColumn("_bucket", F.explode(F.array(bucket, bucket + 1)))
    right_df = later_df.withColumn("_bucket", bucket).withColumnRenamed(
        "seconds", "_later"
    )
    return (
        tiled_join(left_df, right_df, [*by, "_bucket"])
        .withColumn("delay_seconds", F.col("_later") - F.col("seconds"))
        .where(F.col("delay_seconds").between(0, max_delay))
        .drop("_bucket", "_later")
    )


def trailing_counts(
    df: DataFrame, by: Sequence[str], condition: Column, lookback: int
) -> DataFrame:
    """For each distinct group and timestamp, count rows matching ``condition`` 1 to ``lookback`` seconds earlier.

    Rows are pre-aggregated per second. Counts in the lookback period before a time block are replicated into
    that block, so each window partition is bounded by one block plus its lookback.
    """
    block_seconds = 64 * lookback
    counts_df = df.groupBy(*by, "seconds").agg(F.count_if(condition).alias("_tally"))
    current_block = F.expr(f"seconds div {block_seconds}")
    target_blocks = F.explode(
        F.sequence(current_block, F.expr(f"(seconds + {lookback}) div {block_seconds}"))
    )
    lookback_window = (
        Window.partitionBy(*by, "_block").orderBy("seconds").rangeBetween(-lookback, -1)
    )
    return (
        counts_df.withColumn("_block", target_blocks)
        .withColumn(
            "trailing_count",
            F.coalesce(F.sum("_tally").over(lookback_window), F.lit(0)),
        )
        .where(F.col("_block") == current_block)
        .select(*by, "seconds", "trailing_count")
    )


def label_episodes(df: DataFrame, by: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``episode_start``, starting a new episode after more than ``max_gap`` seconds of inactivity.

    Rows in the same bucket of ``max_gap + 1`` seconds share an episode, so sessionization runs over a group's
    buckets, whose count scales with the time span rather than the row count. Reads ``df`` twice.
    """
    df = df.withColumn("_bucket", F.expr(f"seconds div {max_gap + 1}"))
    buckets_df = df.groupBy(*by, "_bucket").agg(
        F.min("seconds").alias("_from"), F.max("seconds").alias("_to")
    )
    bucket_window = Window.partitionBy(*by).orderBy("_bucket")
    continues_episode = (
        F.col("_from") - F.lag("_to").over(bucket_window) <= max_gap
    ).eqNullSafe(True)
    start = F.max(F.when(~continues_episode, F.col("_from"))).over(bucket_window)
    return df.join(
        buckets_df.select(*by, "_bucket", start.alias("episode_start")),
        [*by, "_bucket"],
    ).drop("_bucket")


def gap_statistics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, exact median and median absolute deviation of gaps between a group's distinct timestamps.

    Medians are computed from a histogram of gaps. Gaps sum to the group's time span, so there are at most
    ``sqrt(2 * span)`` distinct gap lengths: about 8,000 for a year of data.
    """
    timestamps_df = (
        df.select(*by, "seconds").distinct().withColumn("previous", F.col("seconds"))
    )
    histogram_df = (
        fill_forward(timestamps_df, by, ["seconds"], ["previous"], own=False)
        .where(F.col("previous").isNotNull())
        .groupBy(*by, (F.col("seconds") - F.col("previous")).alias("gap"))
        .agg(F.count("*").alias("times"))
    )
    median = F.percentile("gap", 0.5, F.col("times")).over(Window.partitionBy(*by))
    deviation = F.percentile(
        F.abs(F.col("gap") - F.col("median_gap")), 0.5, F.col("times")
    )
    return (
        histogram_df.withColumn("median_gap", median)
        .groupBy(*by)
        .agg(
            F.sum("times").alias("gap_count"),
            F.max("median_gap").alias("median_gap"),
            deviation.alias("gap_deviation"),
        )
    )
