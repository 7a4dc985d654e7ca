"""Streaming jobs that incrementally update tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.aggregates import (
    collect_values_with_order,
    last_value_with_order,
)
from fieldfold.functions.names import column_names
from fieldfold.functions.times import hour_start
from fieldfold.functions.values import normalize_name
from fieldfold.operators.counts import DEFAULT_VALUE_LIMIT, KEY_AND_VALUE, commonest
from fieldfold.operators.distinct import bitmap_agg, bitmap_bucket
from fieldfold.sinks.batches import AppendTable, SessionKeyedTable, UpsertTable
from fieldfold.sources.tables import stream_table
from fieldfold.sources.wire import (
    decode_responses,
    failed_responses,
    flatten_fields,
    records,
)
from fieldfold.streaming.runner import (
    run_foreach_batch,
    write_stream_to_table,
    upsert_stream,
)
from fieldfold.workspace import ScratchTables, cached, output_folder


def stream_lookup_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode streaming lookup responses, appending records to a table and failures to a quarantine table."""
    output_path = output_folder(spark, output_dir, "stream_lookup_ingest")
    # Repartition first: a micro-batch is often a single file, and decoding costs far more than the shuffle.
    decoded_df = decode_responses(
        stream_table(spark, data_dir, "lookup_responses").repartition("lookup_id")
    )

    def extract_field_records(responses_df: DataFrame) -> DataFrame:
        return flatten_fields(responses_df, "lookup_id", fields=records()).drop(
            "id2", "count"
        )

    fields_table = AppendTable(
        spark, f"{output_path}/fields", extract_field_records(decoded_df).schema
    )
    quarantine_table = AppendTable(
        spark, f"{output_path}/bad_responses", failed_responses(decoded_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_table.write_batch(failed_responses(batch_df), batch_id)
            fields_table.write_batch(extract_field_records(batch_df), batch_id)

    run_foreach_batch(decoded_df, process_batch, f"{fields_table.path}.checkpoint")
    return fields_table.read()


def stream_session_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble sessions from the record stream, upserting each session as late fields arrive.

    Deduplicating in the state store would require an entry for every record ever seen. Instead, each
    micro-batch is reduced to partial aggregates in the ``parts`` table. These track their records in bitmaps,
    so merging them is idempotent. The affected sessions are then rebuilt from their partial aggregates,
    reading only the files that may contain those sessions.
    """
    output_path = output_folder(spark, output_dir, "stream_session_assembly")
    columns_by_key = column_names(["ip.src", "alias.host", "user.src"])
    stream_df = stream_table(spark, data_dir, "meta_fields")

    def build_partials(fields_df: DataFrame) -> DataFrame:
        value = F.when(
            F.col("meta_key").isin(*columns_by_key, "action"), F.col("meta_value")
        )
        return (
            fields_df.withColumn("meta_value", value)
            .groupBy("session_id", bitmap_bucket("id1"))
            .agg(
                *[
                    last_value_with_order(key).alias(name)
                    for key, name in columns_by_key.items()
                ],
                collect_values_with_order("action").alias("actions"),
                bitmap_agg("id1").alias("seen"),
            )
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("session_id", "word").agg(
            *[F.max(name).alias(name) for name in columns_by_key.values()],
            F.array_distinct(F.flatten(F.collect_set("actions"))).alias("actions"),
            F.bit_or("seen").alias("seen"),
        )

    def build_sessions(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("session_id").agg(
            *[
                F.max(name)["meta_value"].alias(name)
                for name in columns_by_key.values()
            ],
            F.sort_array(F.flatten(F.collect_set("actions")))["meta_value"].alias(
                "actions"
            ),
            F.sum(F.bit_count("seen")).alias("record_count"),
        )

    partials_table = SessionKeyedTable(
        spark,
        f"{output_path}/parts",
        build_partials(stream_df).schema,
        ["session_id", "word"],
    )
    sessions_table = UpsertTable(
        spark,
        f"{output_path}/sessions",
        build_sessions(build_partials(stream_df)).schema,
        ["session_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTables() as scratch:
            merged_df = changed_df = scratch.store(build_partials(batch_df), "parts")
            if batch_id > 0:
                merged_df = scratch.store(
                    merge_partials(
                        changed_df.unionByName(
                            partials_table.look_up(changed_df, batch_id)
                        )
                    ),
                    "parts",
                )
                changed_df = merged_df.join(
                    changed_df.select(*partials_table.key),
                    partials_table.key,
                    "left_semi",
                )
            partials_table.write_batch(changed_df, batch_id)
            sessions_table.write_batch(build_sessions(merged_df), batch_id)

    run_foreach_batch(stream_df, process_batch, f"{sessions_table.path}.checkpoint")
    return sessions_table.read()


def stream_hourly_top_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = ("ip.src", "alias.host", "action"),
    size: int = DEFAULT_VALUE_LIMIT,
) -> DataFrame:
    """Maintain the most frequent values of the given keys for each hour of the stream.

    Each micro-batch stores only the top values among the counts it updated. Counts never decrease, so a value
    ranked below ``size`` others at its last update still ranks below them, and the ranking is exact.
    """
    output_path = output_folder(spark, output_dir, "stream_hourly_top_values")
    group_columns = ["hour_start", *KEY_AND_VALUE]
    counts_df = (
        stream_table(spark, data_dir, "meta_fields")
        .where(F.col("meta_key").isin(*keys) & F.col("meta_value").isNotNull())
        .select(
            hour_start("stored_at").alias("hour_start"), *KEY_AND_VALUE, "session_id"
        )
        .dropDuplicates()
        .groupBy(*group_columns)
        .agg(F.count("*").alias("session_count"))
    )

    def get_top_values(df: DataFrame) -> DataFrame:
        return commonest(df, size, by=["hour_start"])

    return get_top_values(
        write_stream_to_table(
            counts_df,
            UpsertTable(
                spark, f"{output_path}/leaders", counts_df.schema, group_columns
            ),
            get_top_values,
        )
    )


def stream_first_seen_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = ("checksum.dst", "alias.host", "user.src"),
) -> DataFrame:
    """Track when, and in which session, each checksum, host and user was first stored."""
    output_path = output_folder(spark, output_dir, "stream_first_seen_values")
    first_seen_df = (
        stream_table(spark, data_dir, "meta_fields")
        .where(F.col("meta_key").isin(*keys))
        .withColumn("meta_value", normalize_name("meta_value"))
        .where(F.col("meta_value").isNotNull())
        .groupBy(*KEY_AND_VALUE)
        .agg(F.min(F.struct("stored_at", "id1", "session_id")).alias("first"))
        .select(
            *KEY_AND_VALUE,
            F.col("first.stored_at").alias("first_stored_at"),
            "first.session_id",
        )
    )
    return upsert_stream(first_seen_df, KEY_AND_VALUE, f"{output_path}/register")
