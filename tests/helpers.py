"""Helpers for building small test inputs and reading job outputs."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from fieldfold.sinks import filesystem
from fieldfold.sources.tables import SCHEMAS

STORED_AT = datetime(2020, 1, 1)


def field_rows(*records: tuple[int, str, str | None]) -> list[tuple]:
    """Convert ``(session, key, value)`` triples to ``meta_fields`` rows with sequential meta ids."""
    return [
        (meta_id, meta_id, *record, 1, STORED_AT)
        for meta_id, record in enumerate(records, 1)
    ]


def make_fields(
    spark: SparkSession, *records: tuple[int, str, str | None]
) -> DataFrame:
    """Build a DataFrame from ``field_rows`` with every record duplicated, in reverse order."""
    return spark.createDataFrame(field_rows(*records)[::-1] * 2, SCHEMAS["meta_fields"])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(cell is not None, cell) for cell in row])


def evaluate(spark: SparkSession, expression: Column, texts: list[str | None]) -> list:
    """Evaluate an expression over the column ``text``."""
    return [
        row[0]
        for row in spark.createDataFrame([(text,) for text in texts], "text string")
        .select(expression)
        .collect()
    ]


def read_json_lines(folder: Path) -> list[dict]:
    """Parse a JSON Lines export with Python's ``json`` module."""
    lines = [
        line
        for part_file in sorted(folder.rglob("part-*"))
        for line in part_file.read_bytes().splitlines()
    ]
    return [json.loads(line) for line in lines]


@contextmanager
def stop_at_publishing(name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the output ``name`` is published, and expect the job to raise."""
    original_rename = filesystem.rename

    def rename_with_failure(spark: SparkSession, source: str, target: str) -> None:
        if after or not target.endswith(f"/{name}"):
            original_rename(spark, source, target)
        if target.endswith(f"/{name}"):
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(filesystem, "rename", rename_with_failure)
        yield
