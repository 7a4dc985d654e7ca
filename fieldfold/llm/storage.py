"""Intermediate tables for the corpus operators, stored in the shared directory defined by ``workspace``.

These tables are about as large as the corpus, so they use stronger compression, and their upstream shuffle
files are deleted as soon as they are written. Losing an executor then requires recomputing at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldfold.session import changed_settings
from fieldfold.workspace import ScratchTables, new_folder

_PARQUET_OPTIONS = {
    "compression": "zstd",
    # A row may hold megabytes. Small row groups and frequent size checks limit writer and reader memory.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_compact(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet, clean up upstream shuffle files, and return a DataFrame that reads the output."""
    spark = rows.sparkSession
    with changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a persistent table and return a DataFrame that reads it."""
    return write_compact(rows, new_folder(rows.sparkSession, label))


def scratch_space() -> ScratchTables:
    """Return a context manager for temporary tables that last until the ``with`` block exits."""
    return ScratchTables(write_compact)
