"""Approximate aggregation jobs using mergeable sketches whose size is independent of the data volume."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.values import as_number
from fieldfold.operators.folding import fold_sessions
from fieldfold.sinks.files import write_table
from fieldfold.sources.tables import read_fields, read_table
from fieldfold.workspace import output_folder

# 2**14 HLL registers give a standard error of about 0.8%, so a 5% error is extremely unlikely.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A hot key has a sketch in every input partition, so spread the merge across this many tasks.
MERGE_TASKS = 256


def _read_hashed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    # Hashes are cheaper to sort than long values. Hashing also stops the sketch from ignoring empty strings.
    fields = read_fields(spark, data_dir).where(F.col("meta_value").isNotNull())
    return fields.withColumn("value_hash", F.xxhash64("meta_value"))


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, SKETCH_BITS)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct values and sessions per sensor and key, to size an exact count before running it."""
    return (
        _read_hashed_values(spark, data_dir)
        .groupBy("sensor_id", "meta_key")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(_hll_sketch("value_hash")).alias("value_estimate"),
            F.hll_sketch_estimate(_hll_sketch("session_id")).alias("session_estimate"),
        )
    )


def approx_heavy_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: every value with at least ``share`` of its key's rows, and none below half of that.

    Both bounds are guaranteed: the sketch is sized for a worst-case error below ``share / 4``, and the
    filter threshold is midway between them.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(30 / share)
    sketch = F.expr(f"approx_top_k_accumulate(meta_value, {max_items_tracked})")
    heavy_hitters = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        _read_hashed_values(spark, data_dir)
        .withColumn("salt", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("meta_key", "salt")
        .agg(F.count("*").alias("key_rows"), sketch.alias("sketch"))
        .groupBy("meta_key")
        .agg(F.sum("key_rows").alias("key_rows"), heavy_hitters.alias("heavy"))
        .select(
            "meta_key",
            "key_rows",
            F.inline("heavy").alias("meta_value", "row_estimate"),
        )
        .where(F.col("row_estimate") >= 0.75 * share * F.col("key_rows"))
        .select("meta_key", "meta_value", "key_rows", "row_estimate")
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 session sizes per direction and service, for use as threat hunting thresholds."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    sizes = F.percentile_approx("size", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        fold_sessions(read_fields(spark, data_dir), ["direction", "service", "size"])
        .select(
            "direction",
            as_number("service").alias("service"),
            as_number("size").alias("size"),
        )
        .dropna()
        .groupBy("direction", "service")
        .agg(
            F.count("*").alias("session_count"),
            *[sizes[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def sources_between(
    daily_sketches: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Estimate distinct source IPs per site over an inclusive date range by merging the stored daily sketches."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sources")).alias(
        "source_estimate"
    )
    return (
        daily_sketches.where(F.col("stored_day").between(start_date, end_date))
        .groupBy("site")
        .agg(estimate)
    )


def approx_rolling_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct source IPs per site for each day and its trailing 7-day window, using daily HLL sketches.

    The sketches are written to ``daily_sources`` for reuse by ``sources_between``.
    """
    folder = output_folder(spark, output_dir, "approx_rolling_sources")
    sensor_sketches = (
        _read_hashed_values(spark, data_dir)
        .where(F.col("meta_key") == "ip.src")
        .groupBy("sensor_id", F.col("stored_at").cast("date").alias("stored_day"))
        .agg(_hll_sketch("value_hash").alias("sources"))
    )
    daily_sketches = (
        sensor_sketches.join(
            read_table(spark, data_dir, "sensors"), "sensor_id", "left"
        )
        .fillna({"site": "unknown"})
        .groupBy("site", "stored_day")
        .agg(F.hll_union_agg("sources").alias("sources"))
    )
    day_count = F.max(F.when(F.col("days_back") == 0, F.hll_sketch_estimate("sources")))
    return (
        write_table(daily_sketches, f"{folder}/daily_sources")
        .withColumn("days_back", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("site", F.date_add("stored_day", "days_back").alias("stored_day"))
        .agg(
            day_count.alias("day_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("week_estimate"),
        )
        .where(F.col("day_estimate").isNotNull())
    )
