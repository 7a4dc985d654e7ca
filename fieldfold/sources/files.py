"""Readers for saved JSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.records import is_record
from fieldfold.sources.wire import decode_lines, decode_responses


def read_saved_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode one response body per file, keeping the source ``file_name``."""
    bodies_df = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
    )
    return decode_responses(bodies_df)


def read_field_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode JSON Lines files of field records.

    ``line_id`` sorts by file name, then by position in the file, even when a large file is split across
    tasks, so it can replace ``id1`` for files without meta IDs.
    """
    file_name = F.col("_metadata.file_path")
    line_id = F.struct(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("sequence"),
    )
    lines_df = spark.read.text(path).select(
        line_id.alias("line_id"),
        file_name.alias("file_name"),
        F.col("value").alias("line_text"),
    )
    return decode_lines(lines_df)


def usable_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the valid field records from decoded lines, each with its ``line_id``."""
    return (
        decoded_df.where(is_record(F.col("entry")))
        .select("line_id", "entry.*")
        .drop("count")
    )


def line_error_reason() -> Column:
    """Return the reason a decoded line's ``entry`` is not a valid field record, or null if it is valid."""
    return (
        F.when(F.col("entry").isNull(), "unreadable")
        .when(F.col("entry.session_id").isNull(), "no_group")
        .when(F.col("entry.meta_key").isNull(), "no_type")
    )


def get_invalid_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their error reason, as rows for a quarantine table."""
    invalid_df = decoded_df.where(~is_record(F.col("entry")))
    return invalid_df.select(
        "file_name", "line_id", "line_text", line_error_reason().alias("error")
    )
