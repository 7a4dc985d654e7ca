"""Jobs that search the field store for sessions and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.predicates import time_between
from fieldfold.functions.times import as_seconds, utc_timestamp
from fieldfold.operators.joins import skew_join
from fieldfold.operators.ordered import number_rows
from fieldfold.operators.selection import (
    distinct_records,
    filter_by_id_range,
    matching_sessions,
    get_session_records,
    search_text,
)
from fieldfold.plans.standard_hunts import (
    WATCHED_HOST,
    inbound_posts,
    on_host,
    process_creations,
)
from fieldfold.sources.tables import read_fields, read_table
from fieldfold.workspace import materialize


def scan_id_range(
    spark: SparkSession,
    data_dir: str,
    low: int | None = 20_000_000_000,
    high: int | None = 40_000_000_000,
) -> DataFrame:
    """Read the distinct records in an inclusive meta ID range; ``None`` leaves that side unbounded."""
    return distinct_records(filter_by_id_range(read_fields(spark, data_dir), low, high))


def session_by_id(
    spark: SparkSession, data_dir: str, session_id: int = 42
) -> DataFrame:
    """Return all records of one session, numbered in ``id1`` order."""
    numbered_df = number_rows(
        get_session_records(read_fields(spark, data_dir), session_id),
        [],
        ["id1"],
        "position",
    )
    return numbered_df.select(
        "id1", F.col("position").cast("int"), "meta_key", "meta_value"
    )


def hydrate_case_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each case, all stored records of the sessions that analysts attached to it."""
    case_sessions_df = (
        read_table(spark, data_dir, "case_sessions")
        .select("case_id", "session_id")
        .distinct()
    )
    joined_df = skew_join(
        read_fields(spark, data_dir),
        materialize(case_sessions_df, "cases"),
        "session_id",
    )
    return joined_df.select(
        "case_id", "id1", "session_id", "meta_key", "meta_value"
    ).distinct()


def filter_either_condition(
    spark: SparkSession, data_dir: str, host: str = WATCHED_HOST
) -> DataFrame:
    """Find sessions that match the process creation filter or the host filter, with a flag for each."""
    by_action = process_creations()
    by_host = on_host(host)
    return matching_sessions(
        read_fields(spark, data_dir),
        by_action | by_host,
        by_action=by_action,
        by_host=by_host,
    )


def filter_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inbound POSTs to PHP pages case-insensitively, flagging those that also match case-sensitively."""
    fields_df = read_fields(spark, data_dir)
    return matching_sessions(
        fields_df, inbound_posts(ignore_case=True), exact_match=inbound_posts()
    )


def filter_time_window(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2020-jan-01 00:00:00",
    end: str | None = "2020-jan-07 23:59:59",
) -> DataFrame:
    """Find sessions in an inclusive UTC time window, each with its earliest timestamp in that window."""
    in_window = time_between(start, end).records()
    earliest_time = utc_timestamp(F.min(as_seconds("meta_value")))
    return (
        read_fields(spark, data_dir)
        .where(in_window)
        .groupBy("session_id")
        .agg(earliest_time.alias("session_time"))
    )


def meta_text_search(
    spark: SparkSession, data_dir: str, term: str = "encoded"
) -> DataFrame:
    """Find sessions in which any value of any key contains the search term."""
    return search_text(read_fields(spark, data_dir), term)


def hunt_pivot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot from inbound POSTs to PHP pages to all other sessions involving their source IP addresses."""
    fields_df = read_fields(spark, data_dir)
    hits_df = materialize(matching_sessions(fields_df, inbound_posts()), "hunted")
    ips_df = fields_df.where(
        F.col("meta_key").isin("ip.src", "ip.dst") & (F.col("meta_value") != "")
    ).select(
        F.col("meta_value").alias("address"),
        "session_id",
        (F.col("meta_key") == "ip.src").alias("is_source"),
    )
    suspects_df = (
        skew_join(ips_df.where("is_source"), hits_df, "session_id", "left_semi")
        .select("address")
        .distinct()
    )
    suspect_activity_df = skew_join(
        ips_df, materialize(suspects_df, "suspects"), "address", "left_semi"
    )
    return (
        skew_join(suspect_activity_df, hits_df, "session_id", "left_anti")
        .groupBy("address", "session_id")
        .agg(
            F.bool_or("is_source").alias("as_source"),
            F.bool_or(~F.col("is_source")).alias("as_destination"),
        )
    )
