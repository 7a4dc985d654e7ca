"""Storage locations for intermediate tables and default job outputs.

Everything is stored under ``spark.checkpoint.dir``, which all executors share, so intermediate results survive
the loss of a node. ``ScratchTables`` deletes the tables it wrote once they are superseded. Tables that back a
returned DataFrame are not deleted: use the storage system's retention policy to expire the directory.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fieldfold.session import is_local
from fieldfold.sinks import filesystem
from fieldfold.sinks.files import write_table

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldfold-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/fieldfold-{app_id}/{label}-{uuid.uuid4().hex[:16]}"


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if provided, or a unique path for this run of the job."""
    output_path = output_dir.rstrip("/") if output_dir else new_folder(spark, job_name)
    log.info("%s writes to %s", job_name, output_path)
    return output_path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a shared Parquet table and return a DataFrame that reads from it.

    Like a checkpoint, this truncates lineage and survives executor loss. Unlike a checkpoint, it allows
    downstream column pruning and gives Spark the actual table size for planning broadcast joins.
    """
    return write_table(rows, new_folder(rows.sparkSession, label))


class ScratchTables:
    """Manage intermediate tables, deleting them on release or when the ``with`` block exits."""

    def __init__(
        self, writer: Callable[[DataFrame, str], DataFrame] = write_table
    ) -> None:
        self._write = writer
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` in a new directory managed by this instance."""
        path = new_folder(rows.sparkSession, label)
        table = self._write(rows, path)
        self._folders[table] = path
        return table

    def replace(self, old_table: DataFrame, rows: DataFrame, label: str) -> DataFrame:
        """Store ``rows`` as a new table, then release ``old_table``."""
        new_table = self.store(rows, label)
        self.release(old_table)
        return new_table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            filesystem.remove(table.sparkSession, self._folders.pop(table))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block so that multiple writes can reuse them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
