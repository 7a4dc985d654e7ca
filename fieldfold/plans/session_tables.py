"""Jobs that aggregate the entire field store into sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.aggregates import (
    Conversion,
    all_values,
    first_value,
    last_numeric_value,
    last_value,
)
from fieldfold.functions.times import as_seconds, utc_timestamp
from fieldfold.functions.values import as_number
from fieldfold.operators.feeds import summarize_feed_runs, forward_fill_sessions
from fieldfold.operators.folding import (
    fold_sessions,
    build_sparse_sessions,
    with_formatted_time,
)
from fieldfold.sources.tables import read_fields

COMMON_KEYS = (
    "sessionid",
    "time",
    "ip.src",
    "direction",
    "service",
    "action",
    "extension",
    "alias.host",
    "device.type",
    "user.src",
)

# Marks a non-null value that is not numeric. Safe as a sentinel because converted values are never negative.
_NON_NUMERIC_SENTINEL = -1


def sessions_last(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = COMMON_KEYS
) -> DataFrame:
    """Return one row per session with the last value of each key."""
    return fold_sessions(
        read_fields(spark, data_dir), keys, last_value, keep_empty=True
    )


def sessions_first(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = COMMON_KEYS
) -> DataFrame:
    """Return one row per session with the first value of each key and the formatted session time."""
    sessions_df = fold_sessions(
        read_fields(spark, data_dir), [*keys, "time"], first_value, keep_empty=True
    )
    return with_formatted_time(sessions_df)


def sessions_lists(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = COMMON_KEYS
) -> DataFrame:
    """Return one row per session with an array of all values of each key."""
    return fold_sessions(
        read_fields(spark, data_dir), keys, all_values, keep_empty=True
    )


def sessions_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with the last value of each key it contains, without a predefined key list."""
    sessions_df = build_sparse_sessions(read_fields(spark, data_dir))
    return sessions_df.select(
        "session_id", F.size("fields").alias("key_count"), "fields"
    )


def typed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with timestamp and numeric columns, listing keys that failed conversion in ``bad_keys``."""
    conversions = {
        "service": ("service", as_number),
        "size": ("size_bytes", as_number),
        "tcp.dstport": ("tcp_dstport", as_number),
        "time": ("seconds", as_seconds),
    }

    def with_sentinel(convert: Conversion) -> Conversion:
        return lambda text: F.when(
            text.isNotNull(), F.coalesce(convert(text), F.lit(_NON_NUMERIC_SENTINEL))
        )

    def sentinel_to_null(name: str) -> Column:
        return F.nullif(F.col(name), F.lit(_NON_NUMERIC_SENTINEL)).alias(name)

    aggs = [
        last_numeric_value(key, with_sentinel(convert)).alias(name)
        for key, (name, convert) in conversions.items()
    ]
    bad_keys = [
        F.when(F.col(name) == _NON_NUMERIC_SENTINEL, key)
        for key, (name, _) in sorted(conversions.items())
    ]
    return (
        read_fields(spark, data_dir)
        .groupBy("session_id")
        .agg(*aggs)
        .select(
            "session_id",
            utc_timestamp(sentinel_to_null("seconds")).alias("session_time"),
            sentinel_to_null("service"),
            sentinel_to_null("tcp_dstport"),
            sentinel_to_null("size_bytes"),
            F.array_compact(F.array(*bad_keys)).alias("bad_keys"),
        )
    )


def session_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sensor's feed into runs of consecutive same-session records to show session fragmentation."""
    runs_df = summarize_feed_runs(read_fields(spark, data_dir))
    return runs_df.select(
        "sensor_id", "run_no", "session_id", "first_id1", "last_id2", "record_count"
    )


def carry_forward(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("user.src", "alias.host", "ip.src"),
) -> DataFrame:
    """Forward-fill a session's missing user, host or address from earlier sessions of the same sensor."""
    return forward_fill_sessions(read_fields(spark, data_dir), keys)
