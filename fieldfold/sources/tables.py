"""Source table schemas and readers. Each table is a file or folder named ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "meta_fields": (
        "id1 bigint, id2 bigint, session_id bigint, meta_key string, meta_value string, "
        "sensor_id bigint, stored_at timestamp_ntz"
    ),
    "query_responses": (
        "response_id bigint, verb string, url string, query_text string, max_records int, "
        "status int, body string, fetched_at timestamp_ntz, elapsed_ms int"
    ),
    "lookup_responses": (
        "lookup_id bigint, verb string, url string, query_text string, "
        "status int, body string, fetched_at timestamp_ntz, elapsed_ms int"
    ),
    "value_responses": (
        "answer_id bigint, request_id bigint, sensor_id bigint, field_names array<string>, "
        "where_text string, max_values int, status int, body string, fetched_at timestamp_ntz"
    ),
    "field_lines": "line_id bigint, file_name string, line_text string",
    "case_sessions": "case_id bigint, session_id bigint, added_at timestamp_ntz",
    "session_verdicts": "verdict_id bigint, session_id bigint, malicious int, judged_at timestamp_ntz",
    "sensors": "sensor_id bigint, sensor_name string, sensor_kind string, site string",
    "saved_hunts": (
        "hunt_id bigint, title string, hunt_kind string, select_keys array<string>, max_rows int, "
        "conditions array<struct<branch:int, meta_key:string, text_value:string, low:bigint, high:bigint>>"
    ),
    "watchlist": (
        "indicator_id bigint, match_kind string, meta_key string, indicator_text string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, feed string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the field records, one row per value. Rows with the same ``id1`` are duplicates."""
    return read_table(spark, data_dir, "meta_fields")


def read_json_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON strings with enough partitions to decode on every core.

    JSON compresses well and is slow to decode, so a table with fewer files than the cluster has cores is
    repartitioned by its id column first. Larger tables are decoded without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, df.columns[0])
        if len(df.inputFiles()) < num_cores
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a table as a file stream, processing about ``batch_bytes`` of backlog per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Files may arrive with an old modification time and must not be skipped.
    reader = reader.option("maxFileAge", "36500d")
    # The braces make the path a glob; otherwise the file source accepts a folder but not a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
