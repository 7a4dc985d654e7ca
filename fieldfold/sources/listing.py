"""Helpers for tracking processed input files by path, size and modification time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.operators.joins import skew_join
from fieldfold.sinks import filesystem
from fieldfold.sinks.files import publish_once
from fieldfold.workspace import output_folder


def _file_metadata() -> Column:
    return F.struct(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return a ``file`` metadata struct for each data file under the paths, without opening the files."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .select(_file_metadata())
    )


def filter_by_files(
    df: DataFrame, files_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Filter a file scan to the files in the materialized ``files_df``, selecting ``file`` and ``columns``.

    Files older than the oldest listed file are pruned without being opened.
    """
    min_mtime = files_df.agg(
        F.min(F.unix_micros("file.file_modification_time"))
    ).first()[0]
    recent_df = df.where(F.unix_micros("_metadata.file_modification_time") >= min_mtime)
    return skew_join(
        recent_df.select(_file_metadata(), *columns), files_df, "file", "left_semi"
    )


def resumable_folder(
    spark: SparkSession,
    output_dir: str | None,
    job: str,
    data_dir: str,
    *tables: str,
    **job_args: object,
) -> str:
    """Like ``output_folder``, but for a job that resumes from an earlier run's completed output.

    Resuming is only safe if the input is unchanged, so the folder stores a fingerprint of the job, its
    ``job_args`` and the files of its ``tables``. A run with a different fingerprint raises ``ValueError``.
    """
    folder = output_folder(spark, output_dir, job)
    if output_dir:
        files_df = list_files(
            spark, *(f"{data_dir}/{table}.parquet" for table in tables)
        )
        file_count, digest = files_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("file"))
        ).first()
        fingerprint = f"{job} {sorted(job_args.items())} {file_count} {digest}"
        fingerprint_path = f"{folder}/_input"
        publish_once(
            spark,
            fingerprint_path,
            lambda path: filesystem.write_text(spark, path, fingerprint),
        )
        if filesystem.read_text(spark, fingerprint_path) != fingerprint:
            raise ValueError(
                f"{folder} holds the output of a run on other input; choose a new output folder"
            )
    return folder
