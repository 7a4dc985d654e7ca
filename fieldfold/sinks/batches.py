"""Parquet tables written in numbered batches with exactly-once semantics.

Each batch is a ``batch=<n>`` partition folder, so any Parquet reader can open the table. Replaying a batch
after a restart is a no-op, providing the idempotent sink that ``foreachBatch`` and periodic loads require.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldfold.operators.joins import skew_join
from fieldfold.sinks import filesystem
from fieldfold.sinks.files import publish_once, write_table

# Per-batch metadata files: an empty label marker and an ID range index. Parquet readers skip "_"-prefixed names.
_LABEL, _RANGES = "_label-", "_ranges.json"
# For file pruning, lookup IDs are collected to the driver as at most about 2 ** _RANGE_BITS ranges.
_RANGE_BITS = 14


@dataclass(frozen=True)
class AppendTable:
    """An append-only table written in batches."""

    spark: SparkSession
    path: str
    schema: StructType

    def batches(self) -> list[int]:
        """List the committed batch IDs in ascending order."""
        names = filesystem.children(self.spark, self.path)
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return filesystem.exists(self.spark, self._folder(batch_id))

    def labels(self) -> list[str]:
        """List the labels of the committed batches, skipping unlabeled ones."""
        listings = (
            filesystem.children(self.spark, self._folder(batch_id))
            for batch_id in self.batches()
        )
        return [
            unquote(name.removeprefix(_LABEL))
            for names in listings
            for name in names
            if name.startswith(_LABEL)
        ]

    def write_batch(
        self, df: DataFrame, batch_id: int, label: str | None = None
    ) -> None:
        """Append ``df`` as batch ``batch_id``, unless that batch is already committed."""

        def write(folder: str) -> None:
            self._write_files(df.select(*self.schema.names), folder)
            if label is not None:
                filesystem.touch(
                    self.spark, f"{folder}/{_LABEL}{quote(label, safe='')}"
                )

        publish_once(self.spark, self._folder(batch_id), write)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given batches."""
        return self._scan(
            map(self._folder, self.batches() if batch_ids is None else batch_ids)
        ).drop("batch")

    def stream(self) -> DataFrame:
        """Read the committed batches as a streaming DataFrame."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.path}/batch=*")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        """Read the given table folders or files, including the ``batch`` partition column."""
        schema = StructType([*self.schema.fields, StructField("batch", LongType())])
        paths = list(paths)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table in which the current row for each ``key`` is the one from the latest batch.

    Batch IDs are consecutive from 0. Most batches are deltas of inserted and updated rows, so their cost scales
    with the change. Every ``merge_every``-th batch also compacts the deltas since the last compaction, every
    ``merge_every ** 2``-th compacts those compacted batches, and so on. Both the number of batches read and the
    number of times a row is rewritten are therefore logarithmic in the batch count.
    """

    key: Sequence[str]
    merge_every: int = 8

    def write_batch(
        self, df: DataFrame, batch_id: int, label: str | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, unless the batch is already committed."""
        if to_compact := [
            old_id
            for old_id in self._live(batch_id - 1)
            if old_id > batch_id - self._reach(batch_id)
        ]:
            updates_df = df.select(*self.schema.names, F.lit(batch_id).alias("batch"))
            df = self._latest(
                self._scan(map(self._folder, to_compact)).unionByName(updates_df)
            )
        super().write_batch(df, batch_id, label)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Return the latest row per key from the whole table, or from only the given batches."""
        batch_ids = (
            self._live(len(self.batches()) - 1)
            if batch_ids is None
            else list(batch_ids)
        )
        versions_df = self._scan(map(self._folder, batch_ids))
        return (
            self._latest(versions_df)
            if len(batch_ids) > 1
            else versions_df.drop("batch")
        )

    def _reach(self, batch_id: int) -> int:
        """Return the number of batches compacted into this batch, including itself."""
        span = 1
        while (batch_id + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _live(self, latest_id: int) -> list[int]:
        """Return the IDs of the batches that make up the table snapshot as of ``latest_id``."""
        return (
            [*self._live(latest_id - self._reach(latest_id)), latest_id]
            if latest_id >= 0
            else []
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        non_key_struct = F.struct(
            *[name for name in versions_df.columns if name not in self.key]
        )
        latest_df = versions_df.groupBy(*self.key).agg(
            F.max_by(non_key_struct, "batch").alias("latest")
        )
        return latest_df.select(*self.key, "latest.*").select(*self.schema.names)


@dataclass(frozen=True)
class SessionKeyedTable(UpsertTable):
    """An ``UpsertTable`` whose key includes ``session_id``, supporting session lookups without a full scan.

    Files are range-partitioned by session ID, and each batch stores a min/max index of its files.
    """

    def look_up(self, sessions_df: DataFrame, before: int) -> DataFrame:
        """Return the latest rows for the given sessions from batches earlier than ``before``.

        ``sessions_df`` should be materialized. Only files whose range may contain one of its IDs are opened,
        however widely the IDs are spread.
        """
        file_ranges = {
            f"{folder}/{name}": (low, high)
            for folder in map(self._folder, self._live(before - 1))
            for name, low, high in json.loads(
                filesystem.read_text(self.spark, f"{folder}/{_RANGES}")
            )
        }
        files = _prune_files_by_session(file_ranges, sessions_df) if file_ranges else []
        return self._latest(
            skew_join(
                self._scan(files),
                sessions_df.select("session_id"),
                "session_id",
                "left_semi",
            )
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        written_df = write_table(df.orderBy("session_id", *self.key), folder)
        ranges_df = written_df.groupBy("_metadata.file_name").agg(
            F.min("session_id"), F.max("session_id")
        )
        filesystem.write_text(
            self.spark, f"{folder}/{_RANGES}", json.dumps(ranges_df.collect())
        )


def _prune_files_by_session(
    file_ranges: Mapping[str, tuple[int, int]], sessions_df: DataFrame
) -> list[str]:
    """Return the files whose range may contain one of the sessions, without collecting individual IDs."""
    min_id = min(low for low, _ in file_ranges.values())
    max_id = max(high for _, high in file_ranges.values())
    bucket = F.shiftright(
        "session_id", max((max_id - min_id).bit_length() - _RANGE_BITS, 0)
    )
    buckets = sessions_df.where(F.col("session_id").between(min_id, max_id)).groupBy(
        bucket
    )
    id_ranges = sorted(
        buckets.agg(
            F.min("session_id").alias("low"), F.max("session_id").alias("high")
        ).collect()
    )
    return [
        path
        for path, (low, high) in file_ranges.items()
        if (idx := bisect_left(id_ranges, low, key=lambda row: row.high))
        < len(id_ranges)
        and id_ranges[idx].low <= high
    ]
