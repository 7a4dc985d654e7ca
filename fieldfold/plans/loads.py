"""Jobs that load field records into tables.

Rerun a job with the same output folder to resume it. The folder is rejected if the input has changed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.aggregates import first_value
from fieldfold.operators.folding import fold_sessions, with_formatted_time
from fieldfold.operators.selection import RECORD_COLUMNS
from fieldfold.plans.answers import read_answers
from fieldfold.sinks import filesystem
from fieldfold.sinks.files import write_table_once
from fieldfold.sources.files import get_invalid_lines, usable_lines
from fieldfold.sources.listing import resumable_folder
from fieldfold.sources.tables import read_fields, read_json_table
from fieldfold.sources.wire import decode_lines, failed_responses, flatten_fields
from fieldfold.workspace import ScratchTables, cached

FILE_SESSION_KEYS = (
    "time",
    "ip.src",
    "ip.dst",
    "direction",
    "service",
    "action",
    "extension",
    "alias.host",
    "device.type",
    "user.src",
)

_CONTENT_COLUMNS = RECORD_COLUMNS[1:]

# Meta ids that differ only in this many low-order bits are merged in the same partition.
_BLOCK_BITS = 12


def _has_required_columns() -> Column:
    return F.expr(
        "id1 IS NOT NULL AND id2 IS NOT NULL AND session_id IS NOT NULL AND meta_key IS NOT NULL"
    )


def deduplicate_entries(
    entries: DataFrame, response_id_col: str, *extra_cols: str
) -> DataFrame:
    """Deduplicate overlapping responses by ``id1``, keeping the latest record and counting its copies."""
    latest = F.max_by(
        F.struct(*_CONTENT_COLUMNS, *extra_cols), F.struct(response_id_col, "position")
    )
    per_id = (
        entries.where(_has_required_columns())
        .groupBy("id1")
        .agg(latest.alias("latest"), F.count("*").alias("copies"))
    )
    return per_id.select("id1", "latest.*", "copies")


def merge_fetched(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert fetched records, returning one row per ``id1`` with its ``change`` type (null if not fetched).

    A single shuffle deduplicates the stored records and matches the two sides. It co-locates adjacent ids, which
    share a session, sensor and time and so compress much better, both in the shuffle and in output files.
    """
    incoming = fetched.select(
        *RECORD_COLUMNS,
        F.col("fetched_at").alias("stored_at"),
        F.lit(True).alias("fetched"),
    )
    combined = stored.withColumn("fetched", F.lit(False)).unionByName(
        incoming, allowMissingColumns=True
    )
    block_id = F.shiftright("id1", _BLOCK_BITS)
    record = F.struct(
        F.struct(*_CONTENT_COLUMNS).alias("content"), "sensor_id", "stored_at"
    )
    per_id = (
        combined.repartition(block_id)
        .groupBy(block_id, "id1")
        .agg(
            F.first(F.when(~F.col("fetched"), record), ignorenulls=True).alias(
                "before"
            ),
            F.first(F.when(F.col("fetched"), record), ignorenulls=True).alias("after"),
        )
    )
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before.content") == F.col("after.content"), "unchanged")
        .when(F.col("after").isNotNull(), "updated")
    )
    stored_at = F.coalesce("before.stored_at", "after.stored_at").alias("stored_at")
    return per_id.withColumn(
        "content", F.coalesce("after.content", "before.content")
    ).select(
        "id1", "content.*", "before.sensor_id", stored_at, change_type.alias("change")
    )


def ingest_query_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load overlapping saved responses into a deduplicated long-format field table, quarantining invalid input."""
    folder = resumable_folder(
        spark, output_dir, "ingest_query_responses", data_dir, "query_responses"
    )
    with cached(read_answers(spark, data_dir, "query_responses")) as responses:
        entries = flatten_fields(responses, "response_id").drop("count")
        write_table_once(failed_responses(responses), f"{folder}/bad_responses")
        write_table_once(
            entries.where(~_has_required_columns()), f"{folder}/bad_entries"
        )
        return write_table_once(
            deduplicate_entries(entries, "response_id"), f"{folder}/fields"
        )


def backfill_stored_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched sessions into a new copy of the field table, and return each fetched record's change type.

    Inserted records have a null ``sensor_id`` and use their fetch time as ``stored_at``.
    """
    folder = resumable_folder(
        spark,
        output_dir,
        "backfill_stored_fields",
        data_dir,
        "meta_fields",
        "lookup_responses",
    )
    entries = flatten_fields(
        read_answers(spark, data_dir, "lookup_responses"), "lookup_id", "fetched_at"
    )
    merged = merge_fetched(
        read_fields(spark, data_dir),
        deduplicate_entries(entries, "lookup_id", "fetched_at"),
    )
    table_path = f"{folder}/meta_fields.parquet"
    write = partial(write_table_once, options={"compression": "zstd"})
    with ScratchTables(write) as scratch:
        if not filesystem.exists(spark, table_path):
            merged = scratch.store(merged, "merged")
        changes = write(merged.dropna(subset="change"), f"{folder}/changes")
        write(merged.drop("change").sortWithinPartitions("id1"), table_path)
    return changes.select(*RECORD_COLUMNS, "change")


def field_files_to_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot exported field records into a session table with the first value per key and a formatted time."""
    folder = resumable_folder(
        spark, output_dir, "field_files_to_sessions", data_dir, "field_lines"
    )
    with cached(decode_lines(read_json_table(spark, data_dir, "field_lines"))) as lines:
        write_table_once(get_invalid_lines(lines), f"{folder}/bad_lines")
        sessions = fold_sessions(
            usable_lines(lines),
            FILE_SESSION_KEYS,
            first_value,
            keep_empty=True,
            order="line_id",
        )
        return write_table_once(with_formatted_time(sessions), f"{folder}/sessions")


def field_files_to_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate exported field records into one sparse record per session, and count lines per key."""
    folder = resumable_folder(
        spark, output_dir, "field_files_to_records", data_dir, "field_lines"
    )
    with cached(decode_lines(read_json_table(spark, data_dir, "field_lines"))) as lines:
        write_table_once(get_invalid_lines(lines), f"{folder}/bad_lines")
        fields = usable_lines(lines)
        line_count = F.count("*").alias("line_count")
        write_table_once(
            fields.groupBy("meta_key").agg(line_count), f"{folder}/key_counts"
        )
        sessions = (
            fields.groupBy("session_id", "meta_key")
            .agg(F.max_by("meta_value", "line_id").alias("meta_value"), line_count)
            .groupBy("session_id")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sort_array(F.collect_list(F.struct("meta_key", "meta_value"))).alias(
                    "fields"
                ),
            )
        )
        return write_table_once(sessions, f"{folder}/sessions")
