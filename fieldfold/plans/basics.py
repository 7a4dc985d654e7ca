"""Common queries on the stored records, each demonstrating one operator. Use them as templates for new jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.names import normalize_column_names
from fieldfold.functions.predicates import equals, equals_number, time_between
from fieldfold.operators.counts import (
    DEFAULT_VALUE_LIMIT,
    commonest,
    count_keys,
    count_values,
    pivot_counts,
)
from fieldfold.operators.folding import (
    fold_sessions,
    from_maps,
    get_last_values,
    build_session_maps,
    with_formatted_time,
)
from fieldfold.operators.selection import (
    DEFAULT_SESSION_LIMIT,
    distinct_records,
    limit_sessions,
    hydrate,
    matching_sessions,
    get_session_records,
    select_fields,
    session_spans,
    summarize_spans,
)
from fieldfold.operators.wide import (
    collect_key_columns,
    build_key_catalog,
    pivot_sessions,
)
from fieldfold.plans.session_tables import COMMON_KEYS
from fieldfold.plans.standard_hunts import (
    WATCHED_HOST,
    endpoint_actions,
    inbound_posts,
    on_host,
    outbound_posts,
    process_creations,
)
from fieldfold.sinks.files import write_json
from fieldfold.sources.tables import read_fields
from fieldfold.workspace import materialize, output_folder


def sessions_with_action(
    spark: SparkSession, data_dir: str, action: str = "post"
) -> DataFrame:
    """List the sessions that contain ``action``, even if it is not their last action."""
    return matching_sessions(read_fields(spark, data_dir), equals("action", action))


def sessions_of_service(
    spark: SparkSession, data_dir: str, service: int = 80
) -> DataFrame:
    """List the sessions that match ``service``, compared numerically."""
    return matching_sessions(
        read_fields(spark, data_dir), equals_number("service", service)
    )


def launches_on_host(
    spark: SparkSession, data_dir: str, host: str = WATCHED_HOST
) -> DataFrame:
    """List the process creation sessions that reference ``host``."""
    return matching_sessions(
        read_fields(spark, data_dir), process_creations() & on_host(host)
    )


def refused_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions with a firewall denial or a failed login."""
    denied_or_failed = equals("action", "deny") | (
        equals("action", "login") & equals("outcome", "failure")
    )
    return matching_sessions(read_fields(spark, data_dir), denied_or_failed)


def endpoint_action_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the endpoint events that have any action."""
    return matching_sessions(read_fields(spark, data_dir), endpoint_actions())


def sessions_since(
    spark: SparkSession, data_dir: str, start: str = "2020-jan-01 00:00:00"
) -> DataFrame:
    """List the sessions at or after ``start`` (UTC), with no upper bound."""
    return matching_sessions(read_fields(spark, data_dir), time_between(start))


def outbound_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outbound port-80 POSTs to PHP pages since 2020 (phase one of a two-phase fetch)."""
    return matching_sessions(read_fields(spark, data_dir), outbound_posts())


def outbound_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records of the sessions from ``outbound_post_ids`` (phase two of the fetch)."""
    return distinct_records(
        hydrate(read_fields(spark, data_dir), outbound_post_ids(spark, data_dir))
    )


def session_records(
    spark: SparkSession, data_dir: str, session_id: int = 42
) -> DataFrame:
    """Return the distinct raw records of one session."""
    return get_session_records(read_fields(spark, data_dir), session_id)


def inbound_post_records(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("ip.src",)
) -> DataFrame:
    """Return the records for ``keys`` from all inbound POSTs to PHP pages."""
    return distinct_records(
        select_fields(read_fields(spark, data_dir), inbound_posts(), keys)
    )


def inbound_posts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbound POSTs to PHP pages in wide format, with one column per observed key."""
    posts_df = materialize(
        get_last_values(select_fields(read_fields(spark, data_dir), inbound_posts())),
        "posts",
    )
    return pivot_sessions(posts_df, collect_key_columns(build_key_catalog(posts_df)))


def first_page_records(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_SESSION_LIMIT
) -> DataFrame:
    """Return all records of the first ``limit`` sessions by starting meta id."""
    return distinct_records(limit_sessions(read_fields(spark, data_dir), limit))


def sensor_id_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's session count, record count and meta-id range. The next fetch can resume from its end."""
    return summarize_spans(
        session_spans(read_fields(spark, data_dir), ["sensor_id"]), ["sensor_id"]
    )


def first_value_pivot(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("ip.src", "alias.host")
) -> DataFrame:
    """Pivot each session's first values for ``keys`` and normalize the resulting dotted column names."""
    selected_df = read_fields(spark, data_dir).where(F.col("meta_key").isin(*keys))
    return normalize_column_names(
        selected_df.groupBy("session_id")
        .pivot("meta_key", list(keys))
        .agg(F.min_by("meta_value", "id1"))
    )


def session_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a formatted timestamp for each session that has a ``time`` value."""
    return with_formatted_time(fold_sessions(read_fields(spark, data_dir), ["time"]))


def session_map_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each session into a map and return its keys and values as arrays sorted by key."""
    sessions_df = build_session_maps(read_fields(spark, data_dir))
    return sessions_df.selectExpr(
        "session_id",
        "map_keys(fields) AS meta_keys",
        "map_values(fields) AS meta_values",
    )


def session_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the session maps into long format: one row per session and key, with the last value."""
    return from_maps(build_session_maps(read_fields(spark, data_dir)))


def flat_session_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the common keys of every session as flat JSON objects and return the exported data."""
    output_path = output_folder(spark, output_dir, "flat_session_export")
    return write_json(
        fold_sessions(read_fields(spark, data_dir), COMMON_KEYS, keep_empty=True),
        f"{output_path}/sessions",
    )


def inbound_post_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound POSTs to PHP pages per source address."""
    return count_values(read_fields(spark, data_dir), "ip.src", inbound_posts())


def value_counts(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("alias.host", "action")
) -> DataFrame:
    """Count sessions per value, separately for each of ``keys``."""
    return count_values(read_fields(spark, data_dir), keys)


def wide_value_counts(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("alias.host", "action")
) -> DataFrame:
    """Pivot ``value_counts`` to one column per key."""
    return pivot_counts(value_counts(spark, data_dir, keys), keys)


def top_values(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("ip.src", "action"),
    size: int = DEFAULT_VALUE_LIMIT,
) -> DataFrame:
    """Rank the most frequent values for each of ``keys``."""
    return commonest(value_counts(spark, data_dir, keys), size)


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per key."""
    return count_keys(read_fields(spark, data_dir))
