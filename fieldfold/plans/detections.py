"""Intrusion detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfold.functions.predicates import equals
from fieldfold.functions.times import as_seconds, utc_timestamp
from fieldfold.functions.values import normalize_name, as_number
from fieldfold.operators.folding import fold_sessions
from fieldfold.operators.joins import skew_join
from fieldfold.operators.temporal import (
    as_of_join,
    forward_range_join,
    gap_statistics,
    label_episodes,
    get_timestamped_sessions,
    trailing_counts,
)
from fieldfold.operators.watchlist import (
    match_domains,
    malformed_networks,
    match_networks,
)
from fieldfold.plans.standard_hunts import inbound_posts, process_creations
from fieldfold.sinks.files import write_table
from fieldfold.sources.tables import read_fields, read_table
from fieldfold.workspace import materialize, output_folder


def watchlist_domain_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hostnames matching a watchlist domain or its subdomains, per indicator and session."""
    hits = match_domains(
        read_fields(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )
    return (
        hits.select("indicator_id", "session_id", "id1", "meta_value")
        .distinct()
        .groupBy("indicator_id", "session_id")
        .agg(
            F.count("*").alias("hit_count"),
            F.min_by("meta_value", "id1").alias("first_value"),
        )
    )


def watchlist_network_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find IP addresses in watchlist networks and return the longest prefix match for each.

    Malformed watchlist networks are written to the ``malformed_networks`` table.
    """
    folder = output_folder(spark, output_dir, "watchlist_network_hits")
    watchlist = read_table(spark, data_dir, "watchlist")
    write_table(malformed_networks(watchlist), f"{folder}/malformed_networks")
    best_match = F.min_by(
        F.struct("indicator_id", "prefix_length"),
        F.struct(-F.col("prefix_length"), "indicator_id"),
    )
    return (
        match_networks(read_fields(spark, data_dir), watchlist)
        .groupBy("id1", "session_id", F.col("meta_value").alias("address"))
        .agg(best_match.alias("best"))
        .select("id1", "session_id", "address", "best.*")
    )


def rare_process_pairs(
    spark: SparkSession, data_dir: str, max_hosts: int = 2
) -> DataFrame:
    """Group process creations by parent and child, and return the pairs seen on at most ``max_hosts`` hosts."""
    keys = ["alias.host", "filename.src", "filename.dst"]
    launches = fold_sessions(
        read_fields(spark, data_dir), keys, where=process_creations()
    ).select(
        "session_id",
        normalize_name("alias_host").alias("host"),
        normalize_name("filename_src").alias("parent"),
        normalize_name("filename_dst").alias("child"),
    )
    return (
        launches.dropna()
        .groupBy("parent", "child")
        .agg(
            F.count_distinct("host").alias("host_count"),
            F.count("*").alias("session_count"),
            F.min("session_id").alias("first_session_id"),
        )
        .where(F.col("host_count") <= max_hosts)
    )


def renamed_executables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find executables whose file name differs from the most frequent name for their checksum."""
    keys = ["checksum.src", "filename.src", "checksum.dst", "filename.dst"]
    checksum_name_pairs = [
        F.struct(
            normalize_name(f"checksum_{side}").alias("checksum"),
            normalize_name(f"filename_{side}").alias("file_name"),
        )
        for side in ("src", "dst")
    ]
    name_counts = materialize(
        fold_sessions(read_fields(spark, data_dir), keys)
        .select(F.inline(F.array_distinct(F.array(*checksum_name_pairs))))
        .dropna()
        .groupBy("checksum", "file_name")
        .agg(F.count("*").alias("session_count")),
        "names",
    )
    usual_names = name_counts.groupBy("checksum").agg(
        F.min_by("file_name", F.struct(-F.col("session_count"), "file_name")).alias(
            "usual_name"
        ),
        F.max("session_count").alias("usual_count"),
    )
    joined = skew_join(name_counts, materialize(usual_names, "usual-names"), "checksum")
    return joined.where(F.col("file_name") != F.col("usual_name"))


def beacon_candidates(
    spark: SparkSession, data_dir: str, min_gaps: int = 5, min_regularity: int = 10
) -> DataFrame:
    """Find source and destination IP pairs whose outbound sessions recur at nearly constant intervals.

    The median gap must be at least ``min_regularity`` times the median absolute deviation. Unlike means,
    medians are robust to missed or extra beacons.
    """
    sessions = get_timestamped_sessions(
        read_fields(spark, data_dir), ["direction", "ip.src", "ip.dst"]
    )
    gap_stats = gap_statistics(
        sessions.where(F.col("direction") == "outbound").dropna(), ["ip_src", "ip_dst"]
    )
    is_periodic = F.col("gap_deviation") * min_regularity <= F.col("median_gap")
    return gap_stats.where((F.col("gap_count") >= min_gaps) & is_periodic)


def web_shell_followups(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Join inbound POSTs to PHP pages with the processes launched on the destination host shortly afterwards."""
    is_request = inbound_posts()
    is_launch = equals("device.type", "endpoint") & process_creations()
    sessions = get_timestamped_sessions(
        read_fields(spark, data_dir),
        ["ip.src", "ip.dst", "filename.dst"],
        where=is_request | is_launch,
        extra={"is_request": is_request.holds, "is_launch": is_launch.holds},
    )
    sessions = materialize(sessions, "sessions")
    requests = sessions.where("is_request").selectExpr(
        "session_id AS request_session_id",
        "ip_dst AS address",
        "ip_src AS visitor",
        "seconds",
    )
    launches = sessions.where("is_launch").selectExpr(
        "session_id AS launch_session_id",
        "ip_src AS address",
        "filename_dst AS program",
        "seconds",
    )
    return (
        forward_range_join(requests, launches, ["address"], within_seconds)
        .where(F.col("request_session_id") != F.col("launch_session_id"))
        .select(
            "request_session_id",
            "launch_session_id",
            "address",
            "delay_seconds",
            "visitor",
            "program",
        )
    )


def outbound_user_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each outbound session to the user most recently seen at its source IP."""
    is_outbound = F.col("direction") == "outbound"
    has_user = F.col("user_src") != ""
    sessions = fold_sessions(
        read_fields(spark, data_dir), ["time", "direction", "ip.src", "user.src"]
    )
    sessions = materialize(
        sessions.where(is_outbound | has_user).withColumn(
            "seconds", as_seconds("time")
        ),
        "sessions",
    )
    user_events = sessions.where(has_user).select(
        "session_id", "ip_src", "seconds", "user_src"
    )
    outbound_sessions = sessions.where(is_outbound).select(
        "session_id", "ip_src", "seconds"
    )
    return as_of_join(
        outbound_sessions, user_events, ["ip_src"], same_second=True
    ).select(
        "session_id",
        "ip_src",
        "event.user_src",
        (F.col("seconds") - F.col("event.seconds")).alias("age_seconds"),
    )


def logins_after_failures(
    spark: SparkSession, data_dir: str, min_failures: int = 5, within_seconds: int = 600
) -> DataFrame:
    """Find successful logins that follow a burst of failures for the same user, from any IP address."""
    sessions = get_timestamped_sessions(
        read_fields(spark, data_dir), ["action", "outcome", "user.src"]
    )
    logins = sessions.where(F.col("action") == "login").select(
        "session_id",
        normalize_name("user_src").alias("user_name"),
        "seconds",
        "outcome",
    )
    logins = materialize(logins.dropna(), "logins")
    failure_counts = trailing_counts(
        logins, ["user_name"], F.col("outcome") == "failure", within_seconds
    )
    return (
        logins.where(F.col("outcome") == "success")
        .join(
            failure_counts.where(F.col("trailing_count") >= min_failures),
            ["user_name", "seconds"],
        )
        .select(
            "session_id",
            "user_name",
            utc_timestamp("seconds").alias("login_time"),
            F.col("trailing_count").alias("failure_count"),
        )
    )


def host_activity_episodes(
    spark: SparkSession, data_dir: str, gap_seconds: int = 900
) -> DataFrame:
    """Group each host's endpoint events into activity episodes to build an investigation timeline."""
    sessions = get_timestamped_sessions(
        read_fields(spark, data_dir), ["device.type", "alias.host", "filename.dst"]
    )
    events = sessions.where(F.col("device_type") == "endpoint").select(
        normalize_name("alias_host").alias("host"), "seconds", "filename_dst"
    )
    return (
        label_episodes(
            materialize(events.dropna(subset="host"), "events"), ["host"], gap_seconds
        )
        .groupBy("host", utc_timestamp("episode_start").alias("started_at"))
        .agg(
            utc_timestamp(F.max("seconds")).alias("ended_at"),
            F.count("*").alias("session_count"),
            F.count_distinct("filename_dst").alias("target_count"),
        )
    )


def outbound_volume_spikes(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 7,
    min_days: int = 3,
    factor: int = 5,
) -> DataFrame:
    """Find spikes in daily outbound bytes per source IP, with the top destination for each spike.

    A day is a spike if its total exceeds ``factor`` times the peak of the previous ``lookback_days`` and the
    IP was active on at least ``min_days`` of them. Sessions are aggregated by day first, so the window
    contains only daily totals.
    """
    sessions = get_timestamped_sessions(
        read_fields(spark, data_dir), ["direction", "ip.src", "ip.dst", "size"]
    )
    outbound_sessions = sessions.where("direction = 'outbound'").select(
        "ip_src",
        "ip_dst",
        F.expr("seconds div 86400").alias("day"),
        as_number("size", max_digits=12).alias("bytes"),
    )
    valid_sessions = outbound_sessions.dropna(subset=["ip_src", "bytes"])
    flows = valid_sessions.groupBy("ip_src", "day", "ip_dst").agg(
        F.sum("bytes").alias("bytes")
    )
    bytes_desc = F.when(
        F.col("ip_dst").isNotNull(), F.struct(-F.col("bytes"), "ip_dst")
    )
    daily_totals = flows.groupBy("ip_src", "day").agg(
        F.sum("bytes").alias("total_bytes"),
        F.min_by("ip_dst", bytes_desc).alias("top_destination"),
    )
    window = (
        Window.partitionBy("ip_src").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    baseline_columns = {
        "earlier_peak": F.max("total_bytes").over(window),
        "active": F.count("*").over(window),
    }
    with_baseline = daily_totals.withColumns(baseline_columns)
    is_spike = (F.col("active") >= min_days) & (
        F.col("total_bytes") > F.try_multiply("earlier_peak", F.lit(factor))
    )
    traffic_day = F.date_from_unix_date(F.col("day").cast("int")).alias("traffic_day")
    return with_baseline.where(is_spike).select(
        "ip_src", traffic_day, "total_bytes", "earlier_peak", "top_destination"
    )
