"""Transformations on decoded responses from the remote database.

Every window is scoped to a single response. Each response starts as one row, so window size does not
grow with the table. Each operator repartitions once by response id and needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfold.functions.names import column_name
from fieldfold.operators.counts import KEY_AND_VALUE
from fieldfold.operators.ranking import top_per_group
from fieldfold.sources.wire import entries, flatten_fields, good_responses, records


def audit_responses(decoded: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each response's ``outcome`` and, unless it failed, its counts and meta id range."""
    parsed = decoded.select(
        *keep_cols,
        "error",
        F.array_size(entries()).alias("entries"),
        records().alias("records"),
    )
    record_count = F.array_size("records")
    return parsed.select(
        *keep_cols,
        F.coalesce("error", F.when(record_count == 0, "empty").otherwise("ok")).alias(
            "outcome"
        ),
        record_count.cast("bigint").alias("record_count"),
        (F.col("entries") - record_count).cast("bigint").alias("skipped_count"),
        F.array_size(F.array_distinct("records.session_id"))
        .cast("bigint")
        .alias("session_count"),
        F.array_min("records.id1").alias("first_id1"),
        F.array_max("records.id2").alias("last_id2"),
    )


def aggregate_response_sessions(
    decoded: DataFrame, response_id_col: str, limit: Column
) -> DataFrame:
    """Return the last value per session and key for the first ``limit`` sessions of each response.

    Keys are normalized to column names. ``position`` numbers a response's sessions by first appearance.
    """
    with_limit = decoded.repartition(response_id_col).withColumn("limit", limit)
    flattened = flatten_fields(with_limit, response_id_col, "limit", fields=records())
    per_key = flattened.groupBy(
        response_id_col,
        "limit",
        "session_id",
        column_name("meta_key").alias("meta_key"),
    ).agg(
        F.max_by("meta_value", "position").alias("meta_value"),
        F.min("position").alias("start"),
    )
    return (
        per_key.withColumn(
            "start",
            F.min("start").over(Window.partitionBy(response_id_col, "session_id")),
        )
        .withColumn(
            "position",
            F.dense_rank().over(Window.partitionBy(response_id_col).orderBy("start")),
        )
        .where(F.col("position") <= F.col("limit"))
        .drop("limit", "start")
    )


def forward_fill_session_runs(decoded: DataFrame, response_id_col: str) -> DataFrame:
    """Split each response into runs of consecutive same-session records and forward-fill keys across runs.

    Returns one row per run and key, with the latest value and whether it was ``inherited`` from an earlier run.
    """
    position_window = Window.partitionBy(response_id_col).orderBy("position")
    session_changes = F.count_if(
        F.lag("session_id").over(position_window) != F.col("session_id")
    )
    run_values = (
        flatten_fields(
            decoded.repartition(response_id_col), response_id_col, fields=records()
        )
        .withColumn("own_run", (session_changes.over(position_window) + 1).cast("int"))
        .groupBy(response_id_col, "own_run", "session_id", "meta_key")
        .agg(F.max_by("meta_value", "position").alias("meta_value"))
    )
    next_update_run = F.lead("own_run").over(
        Window.partitionBy(response_id_col, "meta_key").orderBy("own_run")
    )
    last_valid_run = F.coalesce(
        next_update_run - 1, F.max("own_run").over(Window.partitionBy(response_id_col))
    )
    is_inherited = F.col("run_no") > F.col("own_run")
    run_session = F.max(F.when(~is_inherited, F.col("session_id"))).over(
        Window.partitionBy(response_id_col, "run_no")
    )
    return (
        run_values.withColumn("stands_until", last_valid_run)
        .withColumn("run_no", F.explode(F.sequence("own_run", "stands_until")))
        .select(
            response_id_col,
            "run_no",
            "meta_key",
            run_session.alias("session_id"),
            "meta_value",
            is_inherited.alias("inherited"),
        )
    )


def extract_reported_counts(decoded: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the complete entries of value-count responses, deduplicated by keeping the highest count."""
    complete_entries = flatten_fields(decoded, *keep_cols).dropna(
        subset=[*KEY_AND_VALUE, "count"]
    )
    return complete_entries.groupBy(*keep_cols, *KEY_AND_VALUE).agg(
        F.max("count").alias("session_count")
    )


def rank_response_counts(
    decoded: DataFrame, response_id_col: str, size: Column
) -> DataFrame:
    """Rank the values in each value-count response and keep the top ``size`` per key."""
    counts = extract_reported_counts(
        decoded.repartition(response_id_col).withColumn("size", size),
        response_id_col,
        "size",
    )
    rank_window = Window.partitionBy(response_id_col, "meta_key").orderBy(
        F.desc("session_count"), "meta_value"
    )
    ranked = counts.withColumn("position", F.row_number().over(rank_window))
    return ranked.where(F.col("position") <= F.col("size")).drop("size")


def merge_sensor_counts(decoded: DataFrame) -> DataFrame:
    """Sum the counts from each sensor's latest successful response, per request."""
    group_keys = ["request_id", "sensor_id"]
    successful = good_responses(decoded).select(*group_keys, "answer_id", "envelopes")
    latest = top_per_group(successful, group_keys, [F.desc("answer_id")], 1)
    return (
        extract_reported_counts(latest, *group_keys)
        .groupBy("request_id", *KEY_AND_VALUE)
        .agg(
            F.sum("session_count").alias("session_count"),
            F.count("*").alias("sensor_count"),
        )
    )


def silent_sensors(decoded: DataFrame) -> DataFrame:
    """Return the sensors with no successful response to a request, with their attempt count and last error."""
    sensor_attempts = decoded.groupBy("request_id", "sensor_id").agg(
        F.count("*").alias("attempts"),
        F.max_by("error", "answer_id").alias("last_error"),
        F.bool_or(F.col("error").isNull()).alias("answered"),
    )
    return sensor_attempts.where(~F.col("answered")).drop("answered")
