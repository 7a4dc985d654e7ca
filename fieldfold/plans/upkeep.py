"""Maintenance jobs that compact the field store and incrementally update the session table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldfold.functions.aggregates import last_value_with_order
from fieldfold.functions.names import column_names
from fieldfold.functions.times import week_start
from fieldfold.operators.distinct import bitmap_count_distinct, bitmap_bucket
from fieldfold.sinks.batches import AppendTable, SessionKeyedTable
from fieldfold.sinks.files import write_table, write_table_once
from fieldfold.sources.listing import filter_by_files, list_files, resumable_folder
from fieldfold.sources.tables import read_fields
from fieldfold.workspace import ScratchTables, output_folder

TABLE_KEYS = (
    "time",
    "ip.src",
    "ip.dst",
    "direction",
    "service",
    "action",
    "alias.host",
    "user.src",
)

# Parquet v2 delta-encodes increasing IDs, which make up most of a field record.
STORE_FORMAT = {"compression": "zstd", "parquet.writer.version": "v2"}

_COLUMNS = column_names(TABLE_KEYS)


def aggregate_increment(
    fields_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate records for ``SessionTable.apply`` in one scan. Each value keeps its ``id1`` for later merges."""
    group_keys = [*group_cols, "session_id"]
    value = F.when(F.col("meta_key").isin(*TABLE_KEYS), F.col("meta_value"))
    buckets = fields_df.withColumn("meta_value", value).groupBy(
        *group_keys, bitmap_bucket("id1")
    )
    buckets = buckets.agg(
        *[last_value_with_order(key).alias(name) for key, name in _COLUMNS.items()],
        bitmap_count_distinct("id1").alias("record_count"),
        F.count("*").alias("row_count"),
        F.min("stored_at").alias("first_stored_at"),
        F.max("stored_at").alias("last_stored_at"),
    )
    return buckets.groupBy(*group_keys).agg(
        *[F.max(name).alias(name) for name in [*_COLUMNS.values(), "last_stored_at"]],
        *[F.sum(name).alias(name) for name in ("record_count", "row_count")],
        F.min("first_stored_at").alias("first_stored_at"),
    )


def filter_by_weeks(fields_df: DataFrame, week_starts: Iterable[date]) -> DataFrame:
    """Filter to records stored in the given weeks, using range predicates that are pushed down to the scan."""
    predicates = [
        f"stored_at >= TIMESTAMP_NTZ '{monday}' AND stored_at < TIMESTAMP_NTZ '{monday}' + INTERVAL {num_weeks} WEEKS"
        for monday, num_weeks in _consecutive_week_ranges(sorted(week_starts))
    ]
    return fields_df.where(" OR ".join(predicates) or "false")


def _consecutive_week_ranges(week_starts: Sequence[date]) -> Iterator[tuple[date, int]]:
    """Yield the start date and number of weeks for each run of consecutive weeks."""
    for _, indexed_weeks in groupby(
        enumerate(week_starts), lambda pair: pair[1].toordinal() - 7 * pair[0]
    ):
        run = [week for _, week in indexed_weeks]
        yield run[0], len(run)


def _merge_with_existing(increment_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge each session's existing row into its incoming row. The merge is order-independent and idempotent."""
    joined_df = increment_df.join(
        existing_df.select("session_id", F.struct("*").alias("known")),
        "session_id",
        "left",
    )
    merged_counts = F.map_zip_with(
        "record_counts", "known.record_counts", lambda _, new, old: F.greatest(new, old)
    )
    return joined_df.withColumns(
        {
            **{
                name: F.greatest(name, f"known.{name}")
                for name in [*_COLUMNS.values(), "last_stored_at"]
            },
            "first_stored_at": F.least("first_stored_at", "known.first_stored_at"),
            "record_counts": F.coalesce(merged_counts, "record_counts"),
        }
    )


@dataclass(frozen=True)
class SessionTable:
    """A persistent session table to which named increments can be applied idempotently and in any order.

    Each row tracks record counts per increment, so reapplying an increment never double-counts, even if it
    has grown. An increment's rows and its completion marker are committed together.
    """

    spark: SparkSession
    path: str

    @cached_property
    def _rows(self) -> SessionKeyedTable:
        values_ddl = "".join(
            f"{name} struct<id1:bigint, meta_value:string>, "
            for name in _COLUMNS.values()
        )
        stats_ddl = "record_counts map<string,bigint>, first_stored_at timestamp_ntz, last_stored_at timestamp_ntz"
        schema = StructType.fromDDL(f"session_id bigint, {values_ddl}{stats_ddl}")
        return SessionKeyedTable(self.spark, self.path, schema, ["session_id"])

    def finished(self) -> list[tuple[str, int]]:
        """List the name and size of each applied increment, in commit order."""
        return [
            (name, int(size))
            for name, _, size in (
                label.rpartition("~") for label in self._rows.labels()
            )
        ]

    def apply(self, name: str, size: int, increment_df: DataFrame) -> None:
        """Upsert the sessions of an increment aggregated from ``size`` rows.

        Increments with different names must not share records; splitting by ``stored_at`` guarantees this.
        Only the table files that may contain one of the increment's sessions are read.
        """
        batch_id = len(self._rows.batches())
        updates_df = increment_df.withColumn(
            "record_counts", F.create_map(F.lit(name), "record_count")
        )
        if batch_id > 0:
            updates_df = _merge_with_existing(
                updates_df, self._rows.look_up(updates_df, before=batch_id)
            )
        self._rows.write_batch(updates_df, batch_id, label=f"{name}~{size}")

    def read(self) -> DataFrame:
        """Return the current row of every session."""
        value_cols = {name: F.col(name)["meta_value"] for name in _COLUMNS.values()}
        total_count = F.expr(
            "aggregate(map_values(record_counts), 0L, (total, count) -> total + count)"
        )
        sessions_df = self._rows.read().withColumns(
            {**value_cols, "record_counts": total_count}
        )
        return sessions_df.withColumnRenamed("record_counts", "record_count")


def session_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the store into a session table by calendar week, merging late-arriving fields into existing rows.

    Only weeks that appear in unprocessed files are aggregated, all in a single scan. Weeks that are missing
    from the table or have grown since they were loaded are then applied one at a time.
    """
    folder = output_folder(spark, output_dir, "session_table_upsert")
    table = SessionTable(spark, f"{folder}/sessions")
    # List files before reading, so a file that arrives in between is never marked as processed without being read.
    files_df, fields_df = list_files(
        spark, f"{data_dir}/meta_fields.parquet"
    ), read_fields(spark, data_dir)
    file_log = AppendTable(spark, f"{folder}/seen_files", files_df.schema)
    week = week_start("stored_at").alias("week")
    with ScratchTables() as scratch, ScratchTables(
        partial(write_table, partition_by=["week"])
    ) as weekly_scratch:
        run_count = len(file_log.batches())
        if run_count:
            files_df = scratch.store(files_df.subtract(file_log.read()), "files")
            weeks = [
                row.week
                for row in filter_by_files(fields_df, files_df, week)
                .select("week")
                .distinct()
                .collect()
            ]
            if not weeks:
                return table.read()
            fields_df = filter_by_weeks(fields_df, weeks)
        increments_df = weekly_scratch.store(
            aggregate_increment(fields_df.select("*", week), ["week"]), "increments"
        )
        row_counts = (
            increments_df.groupBy(F.col("week").cast("string"))
            .agg(F.sum("row_count"))
            .collect()
        )
        for name, size in sorted(set(map(tuple, row_counts)) - set(table.finished())):
            table.apply(name, size, increments_df.where(F.col("week") == name))
        file_log.write_batch(files_df, run_count)
    return table.read()


def compact_field_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and cluster the store for hunt queries, returning record and duplicate counts per key.

    Files are range-partitioned by session and sorted by key, so a filter on a few keys skips the Parquet pages
    of all others and a task can still aggregate whole sessions. The output folder can be used as a ``data_dir``.
    """
    folder = resumable_folder(
        spark, output_dir, "compact_field_store", data_dir, "meta_fields"
    )
    raw_df = read_fields(spark, data_dir)
    sorted_df = (
        raw_df.distinct()
        .repartitionByRange("session_id", "id1")
        .sortWithinPartitions("meta_key", "session_id")
    )
    compacted_df = write_table_once(
        sorted_df, f"{folder}/meta_fields.parquet", STORE_FORMAT
    )
    counts_df = compacted_df.groupBy("meta_key").agg(F.count("*").alias("record_count"))
    return counts_df.join(raw_df.groupBy("meta_key").count(), "meta_key").select(
        "meta_key",
        "record_count",
        (F.col("count") - F.col("record_count")).alias("dropped_copies"),
    )
