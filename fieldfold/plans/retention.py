"""Data retention and archiving for the field store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.times import parse_epoch_seconds, utc_timestamp
from fieldfold.operators.distinct import bitmap_count_distinct, bitmap_bucket
from fieldfold.operators.joins import skew_join
from fieldfold.plans.upkeep import STORE_FORMAT
from fieldfold.sinks.files import write_table_once
from fieldfold.sources.listing import resumable_folder
from fieldfold.sources.tables import read_fields, read_table


def session_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2020-01-01 00:00:00",
) -> DataFrame:
    """Archive whole sessions last stored before a UTC cutoff, unless they are on hold.

    A session is on hold if a case references it or its latest non-null verdict is malicious. Deduplicated records go
    to ``meta_fields.parquet`` (retained) or ``archive/meta_fields.parquet`` (archived) in the output folder; the
    input is not modified. Returns each session's retention status as ``fate``: 'current', 'held' or 'archived'.
    """
    cutoff_seconds = parse_epoch_seconds(cutoff)
    tables = ("meta_fields", "case_sessions", "session_verdicts")
    folder = resumable_folder(
        spark, output_dir, "session_retention", data_dir, *tables, cutoff=cutoff_seconds
    )
    fields = read_fields(spark, data_dir)
    cutoff_ts = utc_timestamp(F.lit(cutoff_seconds))

    bucket_stats = fields.groupBy("session_id", bitmap_bucket("id1")).agg(
        bitmap_count_distinct("id1").alias("records"),
        F.max("stored_at").alias("stored_at"),
    )
    sessions = bucket_stats.groupBy("session_id").agg(
        F.sum("records").alias("record_count"),
        F.max("stored_at").alias("last_stored_at"),
    )
    status = (
        F.when(F.col("last_stored_at") >= cutoff_ts, "current")
        .when(F.col("is_held"), "held")
        .otherwise("archived")
    )
    statuses = sessions.join(
        _get_sessions_on_hold(spark, data_dir), "session_id", "left"
    )
    statuses = statuses.select(
        "session_id", status.alias("fate"), "record_count", "last_stored_at"
    )
    statuses = write_table_once(statuses, f"{folder}/fates")

    # A record stored at or after the cutoff makes its session current, so only older records need the status join.
    old_records = fields.where(F.col("stored_at") < cutoff_ts)
    archived = statuses.where("fate = 'archived'")
    retained = fields.where(F.col("stored_at") >= cutoff_ts).unionByName(
        skew_join(old_records, archived, "session_id", "left_anti")
    )
    for records, target_dir in (
        (
            skew_join(old_records, archived, "session_id", "left_semi"),
            f"{folder}/archive",
        ),
        (retained, folder),
    ):
        deduplicated = (
            records.select(fields.columns).distinct().sortWithinPartitions("id1")
        )
        write_table_once(
            deduplicated, f"{target_dir}/meta_fields.parquet", STORE_FORMAT
        )
    return statuses


def _get_sessions_on_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    verdicts = read_table(spark, data_dir, "session_verdicts").where(
        "malicious IS NOT NULL"
    )
    malicious = (
        verdicts.groupBy("session_id")
        .agg(F.max_by("malicious", "verdict_id").alias("last"))
        .where("last = 1")
    )
    case_sessions = read_table(spark, data_dir, "case_sessions").select("session_id")
    return (
        case_sessions.union(malicious.select("session_id"))
        .distinct()
        .withColumn("is_held", F.lit(True))
    )
