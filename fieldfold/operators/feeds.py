"""Operators that depend on the order in which a sensor delivered its records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldfold.functions.names import column_names
from fieldfold.operators.distinct import bitmap_bucket
from fieldfold.operators.folding import fold_sessions
from fieldfold.operators.joins import skew_join
from fieldfold.operators.ordered import fill_forward, number_runs
from fieldfold.operators.selection import summarize_spans, session_spans_per_bucket
from fieldfold.workspace import materialize


def summarize_feed_runs(fields: DataFrame, feed_col: str = "sensor_id") -> DataFrame:
    """Split each feed into runs of consecutive same-session records, numbered by ``run_no``.

    Each run has its ``record_count`` and meta id range. A session's records are pre-aggregated before the
    shuffle into one span per bucket of 64 meta ids. Only buckets in which sessions interleave fall back to
    sorting individual records.
    """
    bucket_window = Window.partitionBy(feed_col, "word").orderBy("first_id1")
    overlaps = (F.lag("last_id1").over(bucket_window) > F.col("first_id1")).eqNullSafe(
        True
    )
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans = materialize(
        session_spans_per_bucket(fields, [feed_col]).withColumn(
            "tangled", F.bool_or(overlaps).over(full_bucket_window)
        ),
        "spans",
    )
    interleaved_buckets = materialize(
        spans.where("tangled").select(feed_col, "word"), "tangled-words"
    )
    record_spans = (
        skew_join(
            fields.select("*", bitmap_bucket("id1")),
            interleaved_buckets,
            [feed_col, "word"],
            "left_semi",
        )
        .selectExpr(
            feed_col,
            "session_id",
            "1 AS record_count",
            "id1 AS first_id1",
            "id2 AS last_id2",
        )
        .distinct()
    )
    disjoint_spans = (
        spans.where(~F.col("tangled"))
        .select(*record_spans.columns)
        .unionByName(record_spans)
    )
    numbered = number_runs(
        disjoint_spans, [feed_col], "first_id1", "session_id", "run_no"
    )
    return summarize_spans(numbered, [feed_col, "run_no", "session_id"]).drop(
        "session_count"
    )


def forward_fill_sessions(
    fields: DataFrame, keys: Iterable[str], feed_col: str = "sensor_id"
) -> DataFrame:
    """Pivot records into sessions and forward-fill missing values from earlier sessions in the same feed."""
    names = column_names(keys)
    sessions = fold_sessions(
        fields,
        names,
        by=[feed_col, "session_id"],
        extra={"_start": F.min("id1")},
        keep_empty=True,
    )
    return fill_forward(sessions, [feed_col], ["_start"], list(names.values())).drop(
        "_start"
    )
