"""Write a stream to a table until all available source data has been processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldfold.session import changed_settings, is_local
from fieldfold.sinks.batches import AppendTable, UpsertTable

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows in the store costs a lookup per write and only feeds a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for state store settings the session has not set. A stream copies them when it starts.

    Each partition opens and commits its own state store, so local mode caps shuffle partitions at one per core.
    """
    settings = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if is_local(spark):
        partitions_key = "spark.sql.shuffle.partitions"
        settings[partitions_key] = str(
            min(
                int(spark.conf.get(partitions_key)),
                spark.sparkContext.defaultParallelism,
            )
        )
    return settings


def run_foreach_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Call ``process_batch`` with each micro-batch's new and updated rows and its id. Batches may be replayed."""
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    with changed_settings(stream.sparkSession, _state_settings(stream.sparkSession)):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream: DataFrame, path: str) -> DataFrame:
    """Append each row of the stream to a Parquet table exactly once, and return the table."""
    return write_stream_to_table(
        stream, AppendTable(stream.sparkSession, path, stream.schema)
    )


def write_stream_to_table(
    stream: DataFrame,
    table: AppendTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write each micro-batch's new and updated rows as one batch of ``table``, applying ``transform`` if given."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The state of a replayed batch is only rebuilt if its rows are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write_batch(
                batch_df if transform is None else transform(batch_df), batch_id
            )

    run_foreach_batch(stream, process_batch, f"{table.path}.checkpoint")
    return table.read()


def upsert_stream(
    stream: DataFrame, key_columns: Sequence[str], path: str
) -> DataFrame:
    """Upsert an aggregated stream into a table keyed by ``key_columns``, and return the table."""
    return write_stream_to_table(
        stream, UpsertTable(stream.sparkSession, path, stream.schema, key_columns)
    )
