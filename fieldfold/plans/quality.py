"""Data quality jobs for the field store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.aggregates import last_numeric_value
from fieldfold.functions.times import as_seconds, utc_timestamp
from fieldfold.operators.distinct import bitmap_count_distinct, bitmap_bucket
from fieldfold.operators.folding import fold_sessions
from fieldfold.operators.joins import skew_join
from fieldfold.sources.tables import read_fields, read_table
from fieldfold.workspace import materialize


def sensor_feed_health(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 3600
) -> DataFrame:
    """Report volume, duplicates and late arrivals per sensor, to rule out feed issues when a hunt has no matches."""
    fields = read_fields(spark, data_dir)
    record_stats = (
        fields.groupBy("sensor_id", bitmap_bucket("id1"))
        .agg(bitmap_count_distinct("id1").alias("records"), F.count("*").alias("rows"))
        .groupBy("sensor_id")
        .agg(
            F.sum("records").alias("record_count"),
            (F.sum("rows") - F.sum("records")).alias("repeat_count"),
        )
    )
    is_late = F.col("first_stored_at") > utc_timestamp(
        F.col("seconds") + late_after_seconds
    )
    session_stats = (
        fields.groupBy("sensor_id", "session_id")
        .agg(
            last_numeric_value("time", as_seconds).alias("seconds"),
            F.min("stored_at").alias("first_stored_at"),
            F.max("stored_at").alias("last_stored_at"),
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(F.col("seconds").isNull()).alias("untimed_sessions"),
            F.count_if(is_late).alias("late_sessions"),
            F.max("last_stored_at").alias("last_stored_at"),
        )
    )
    sensors = read_table(spark, data_dir, "sensors").select("sensor_id", "sensor_name")
    return sensors.join(
        record_stats.join(session_stats, "sensor_id"), "sensor_id", "full"
    ).fillna(0)


def duplicate_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic captured by multiple sensors under different session ids, which inflates counts.

    Each session maps to its group's canonical session, which avoids generating all pairs in large groups.
    """
    dedup_cols = ["time", "ip_src", "ip_dst", "service", "size"]
    sessions = fold_sessions(
        read_fields(spark, data_dir),
        ["time", "ip.src", "ip.dst", "service", "size"],
        extra={"sensor": F.min_by("sensor_id", "id1")},
        keep_empty=True,
    )
    sessions = materialize(sessions.dropna(subset=dedup_cols), "traffic")
    groups = sessions.groupBy(*dedup_cols).agg(
        F.min("session_id").alias("kept_session_id"),
        F.count("*").alias("group_size"),
        (F.min("sensor") < F.max("sensor")).alias("several_sensors"),
    )
    duplicate_groups = materialize(groups.where("several_sensors"), "groups")
    return skew_join(sessions, duplicate_groups, dedup_cols).select(
        "session_id", "kept_session_id", "group_size"
    )
