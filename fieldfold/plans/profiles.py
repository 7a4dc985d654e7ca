"""Jobs that profile the keys, values and traffic in the field store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.aggregates import last_numeric_value
from fieldfold.functions.times import as_seconds, utc_timestamp
from fieldfold.functions.values import as_number
from fieldfold.operators.counts import (
    DEFAULT_VALUE_LIMIT,
    KEY_AND_VALUE,
    commonest,
    count_sessions,
    count_values,
    profile_keys,
)
from fieldfold.operators.distinct import bitmap_count_distinct, bitmap_bucket
from fieldfold.operators.folding import fold_sessions
from fieldfold.operators.joins import skew_join
from fieldfold.operators.selection import matching_sessions
from fieldfold.plans.standard_hunts import inbound_posts, outbound_posts
from fieldfold.sinks.files import write_table
from fieldfold.sources.tables import read_fields
from fieldfold.workspace import materialize, output_folder

# High-cardinality session id and timestamp keys; nearly every value is unique.
IDENTITY_KEYS = ("sessionid", "time", "event.time")

# Sizes with more digits than this are treated as sensor errors.
SIZE_DIGITS = 12


def key_counts_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and profile every key to build a catalog for the schemaless store."""
    return profile_keys(read_fields(spark, data_dir))


def top_values_all_keys(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_VALUE_LIMIT
) -> DataFrame:
    """Return the most frequent values of each key, as a starting point for an investigation.

    Occurrences are counted only for these top values.
    """
    fields = read_fields(spark, data_dir)
    top_values = materialize(commonest(count_values(fields), size), "top-values")
    occurrences = count_values(
        skew_join(fields, top_values, KEY_AND_VALUE, "left_semi"), occurrences=True
    )
    return top_values.join(occurrences, list(KEY_AND_VALUE)).select(
        *KEY_AND_VALUE, "session_count", "occurrence_count", "position"
    )


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all sessions and inbound POSTs to PHP pages per hour, zero-filling empty hours on days with data."""
    hunt = inbound_posts()
    hourly_counts = (
        read_fields(spark, data_dir)
        .where(hunt.records(also=["time"]))
        .groupBy("session_id")
        .agg(
            last_numeric_value("time", as_seconds).alias("seconds"),
            hunt.holds.alias("hunted"),
        )
        .where(F.col("seconds").isNotNull())
        .groupBy(F.expr("seconds div 3600").alias("hour"))
        .agg(
            F.struct(
                F.count("*").alias("session_count"),
                F.count_if("hunted").alias("hunt_count"),
            ).alias("counts")
        )
    )
    counts_by_day = hourly_counts.groupBy(
        F.expr("hour - hour % 24").alias("midnight")
    ).agg(F.map_from_entries(F.collect_list(F.struct("hour", "counts"))).alias("busy"))
    return (
        counts_by_day.withColumn(
            "hour", F.explode(F.sequence("midnight", F.col("midnight") + 23))
        )
        .select(
            utc_timestamp(F.col("hour") * 3600).alias("hour_start"),
            F.expr("busy[hour]").alias("counts"),
        )
        .select("hour_start", "counts.*")
        .fillna(0)
    )


def value_sightings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table of first and last seen times and session and sensor counts per key-value pair."""
    folder = output_folder(spark, output_dir, "value_sightings")
    fields = read_fields(spark, data_dir)
    session_times = fields.where(F.col("meta_key") == "time").groupBy("session_id")
    session_times = materialize(
        session_times.agg(last_numeric_value("time", as_seconds).alias("seconds")),
        "times",
    )
    values = fields.where(
        ~F.col("meta_key").isin(*IDENTITY_KEYS) & F.col("meta_value").isNotNull()
    )
    session_stats = (
        skew_join(values, session_times, "session_id", "left")
        .groupBy(*KEY_AND_VALUE, bitmap_bucket("session_id"))
        .agg(
            bitmap_count_distinct("session_id").alias("sessions"),
            F.min("seconds").alias("first"),
            F.max("seconds").alias("last"),
        )
    )
    sensor_counts = values.groupBy(*KEY_AND_VALUE, bitmap_bucket("sensor_id")).agg(
        bitmap_count_distinct("sensor_id").alias("sensors")
    )
    sightings = (
        session_stats.unionByName(sensor_counts, allowMissingColumns=True)
        .groupBy(*KEY_AND_VALUE)
        .agg(
            F.sum("sessions").alias("session_count"),
            F.sum("sensors").alias("sensor_count"),
            utc_timestamp(F.min("first")).alias("first_seen"),
            utc_timestamp(F.max("last")).alias("last_seen"),
        )
    )
    # Sort each file so lookups can skip row groups that cannot contain the value.
    return write_table(
        sightings.sortWithinPartitions(*KEY_AND_VALUE), f"{folder}/sightings"
    )


def traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and bytes for every combination of source, destination and service."""
    flow_cols = ["ip_src", "ip_dst", "service"]
    total_bytes = F.coalesce(F.sum(as_number("size", SIZE_DIGITS)), F.lit(0))
    return (
        fold_sessions(
            read_fields(spark, data_dir), ["ip.src", "ip.dst", "service", "size"]
        )
        .dropna(subset=flow_cols)
        .groupBy(*flow_cols)
        .agg(F.count("*").alias("session_count"), total_bytes.alias("total_bytes"))
    )


def hunt_value_lift(
    spark: SparkSession, data_dir: str, min_sessions: int = 5
) -> DataFrame:
    """Compute each value's lift in outbound POSTs to PHP pages relative to the whole store.

    Baseline counts are computed only for values that occur in at least ``min_sessions`` matching sessions.
    """
    fields = read_fields(spark, data_dir)
    matches = materialize(matching_sessions(fields, outbound_posts()), "hunted")
    hunt_counts = count_values(
        skew_join(fields, matches, "session_id", "left_semi")
    ).toDF(*KEY_AND_VALUE, "hunt_count")
    hunt_counts = materialize(
        hunt_counts.where(F.col("hunt_count") >= min_sessions), "hunt-values"
    )
    baseline = count_values(
        skew_join(fields, hunt_counts, KEY_AND_VALUE, "left_semi")
    ).toDF(*KEY_AND_VALUE, "all_count")
    lift = (F.col("hunt_count") / matches.count()) / (
        F.col("all_count") / count_sessions(fields)
    )
    return hunt_counts.join(baseline, list(KEY_AND_VALUE)).withColumn("lift", lift)
