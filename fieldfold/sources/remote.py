"""Build request tables for the remote database and fetch the responses.

Queries use the database's own query language. They are passed through unchanged and never parsed here.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldfold.functions.values import as_column
from fieldfold.sinks import filesystem
from fieldfold.sinks.batches import AppendTable
from fieldfold.sinks.files import publish_once
from fieldfold.sources.endpoint import Endpoint
from fieldfold.sources.transport import Transport
from fieldfold.sources.wire import (
    decoded_response_schema,
    decode_responses,
    failed_responses,
    flatten_fields,
    good_responses,
    records,
)

VERBS = ("get", "post")

# Query prefixes for the two phases of a fetch: listing session ids, then looking up each id.
ID_LIST_PREFIX = "select sessionid where"
LOOKUP_PREFIX = "select * where sessionid="

# Value-count requests over-fetch by this factor; the response is trimmed afterwards.
VALUE_SIZE_FACTOR = 8

# The column holding the hash that identifies a request across runs.
REQUEST_KEY = "request_key"

_JSON_RESPONSE_PARAM = urlencode({"force-content-type": "application/json"})


def _encode_query_param(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}="), F.url_encode(as_column(value).cast("string")))


def build_query_requests(
    queries: DataFrame,
    low: Column | None = None,
    high: Column | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Prepare rows of ``verb``, ``url`` and ``query_text`` for ``fetch``, optionally within meta-id bounds.

    Adds ``arguments`` (the query string, where a bound of 0 means unbounded) and ``rejected`` (the rejection
    reason, if any). With ``allow_empty``, rejecting empty queries is left to the database.
    """
    low, high = (F.coalesce(F.lit(bound), F.lit(0)) for bound in (low, high))
    arguments = F.concat_ws(
        "&",
        F.lit("msg=query"),
        _encode_query_param("query", "query_text"),
        _encode_query_param("id1", low),
        _encode_query_param("id2", high),
        F.lit(_JSON_RESPONSE_PARAM),
    )
    rejection_reason = F.when(~F.col("verb").isin(*VERBS).eqNullSafe(True), "bad_verb")
    if not allow_empty:
        rejection_reason = rejection_reason.when(
            F.coalesce("query_text", F.lit("")) == "", "empty_query"
        )
    return queries.select(
        "*", arguments.alias("arguments"), rejection_reason.alias("rejected")
    )


def build_value_requests(
    queries: DataFrame, endpoint: Endpoint, size: Column
) -> DataFrame:
    """Prepare rows of ``field_names`` and ``where_text`` for ``fetch``, requesting ``size`` values per key.

    Queries without keys are rejected, as are queries without a filter, which would count the whole database.
    """
    names = F.filter("field_names", lambda name: name != "")
    arguments = F.concat_ws(
        "&",
        F.lit("msg=values"),
        _encode_query_param(
            "size", F.greatest(size.cast("bigint"), F.lit(0)) * VALUE_SIZE_FACTOR
        ),
        F.transform(names, lambda name: _encode_query_param("fieldName", name)),
        _encode_query_param("where", "where_text"),
        F.lit(_JSON_RESPONSE_PARAM),
    )
    no_filter = F.coalesce("where_text", F.lit("")) == ""
    no_keys = F.coalesce(F.array_size(names), F.lit(0)) == 0
    rejection_reason = F.when(no_filter, "empty_filter").when(no_keys, "no_keys")
    return as_get_requests(queries, endpoint).select(
        "*", arguments.alias("arguments"), rejection_reason.alias("rejected")
    )


def reject_requests(requests: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark prepared requests that match ``condition`` as rejected, preserving any existing reason."""
    return requests.withColumn(
        "rejected", F.coalesce("rejected", F.when(condition, reason))
    )


def as_get_requests(df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Add the ``verb`` and ``url`` columns for a GET request to the endpoint."""
    return df.withColumns({"verb": F.lit("get"), "url": F.lit(endpoint.url)})


def build_session_lookups(
    ids: DataFrame, endpoint: Endpoint, id_column: str = "session_id"
) -> DataFrame:
    """Build the request table that fetches each listed session in full."""
    query = F.concat(F.lit(LOOKUP_PREFIX), F.col(id_column).cast("string"))
    return as_get_requests(ids.select(id_column), endpoint).withColumn(
        "query_text", query
    )


def decode_saved_id_lists(responses: DataFrame) -> DataFrame:
    """Decode the saved responses to id-list queries, the first phase of a fetch."""
    return decode_responses(
        responses.where(F.col("query_text").startswith(ID_LIST_PREFIX))
    )


def session_ids_from_lists(id_lists: DataFrame) -> DataFrame:
    """Return the distinct ``sessionid`` values in successfully decoded id-list responses."""
    return session_ids_from_fields(flatten_fields(id_lists, fields=records()))


def session_ids_from_fields(fields: DataFrame) -> DataFrame:
    """Return the distinct non-null ``sessionid`` values in the field records."""
    id_fields = fields.where(
        (F.col("meta_key") == "sessionid") & F.col("meta_value").isNotNull()
    )
    return id_fields.select(F.col("meta_value").alias("sessionid")).distinct()


@dataclass(frozen=True)
class FetchResult:
    """The result of a ``fetch`` run: its output folder, the ``attempts`` log and the run's first batch id."""

    folder: str
    requests: DataFrame
    attempts: AppendTable
    first_batch: int

    def answers(self) -> DataFrame:
        """Return each request with its latest ``attempt``, ``status``, and ``envelopes`` or ``error``."""
        return self._current(self.attempts, good_responses)

    def derive(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        on: str = REQUEST_KEY,
    ) -> DataFrame:
        """Incrementally transform successful responses into table ``name``; return the current requests' rows.

        A request succeeds at most once, so each row is written once. ``on`` is the join key to the requests.
        """
        return self._current(
            self.mirror(name, lambda batch_df: transform(good_responses(batch_df))),
            on=on,
        )

    def mirror(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> AppendTable:
        """Backfill table ``name`` by applying ``transform`` to each batch of attempts it is missing."""
        table = AppendTable(
            self.attempts.spark,
            f"{self.folder}/{name}",
            transform(self.attempts.read([])).schema,
        )
        for batch_id in sorted(set(self.attempts.batches()) - set(table.batches())):
            table.write_batch(transform(self.attempts.read([batch_id])), batch_id)
        return table

    def _current(
        self,
        table: AppendTable,
        filter_previous: Callable[[DataFrame], DataFrame] = lambda df: df,
        on: str = REQUEST_KEY,
    ) -> DataFrame:
        """Return this run's rows, plus earlier rows that pass ``filter_previous`` and match a current request."""
        current = table.read(
            [batch_id for batch_id in table.batches() if batch_id >= self.first_batch]
        )
        if not self.first_batch:
            return current
        previous = filter_previous(table.read(range(self.first_batch)))
        return current.unionByName(
            previous.join(self.requests.select(on), on, "left_semi")
        )


def fetch(
    requests: DataFrame, transport: Transport, folder: str, mark_texts: bool = False
) -> FetchResult:
    """Send each prepared request once, skipping those that already have a successful response in ``folder``.

    The first run sends every request. A rerun, to resume or to retry failures, sends only the failed and unsent
    ones; requests are identified by a hash of the whole row. Within a run, requests are repeated only if Spark
    retries a task. A rejected or failed request does not block the others.

    Writes three tables: ``requests`` (each run's queue), ``answers`` (every attempt) and ``errors`` (failed
    attempts). The queue is partitioned and written once, and each batch reads only its own partition.
    For ``mark_texts``, see ``decode_responses``.
    """
    spark = requests.sparkSession

    def fetch_batch(batch_df: DataFrame) -> DataFrame:
        accepted = batch_df.where(F.col("rejected").isNull()).drop("rejected")
        rejected = batch_df.where(F.col("rejected").isNotNull()).withColumnRenamed(
            "rejected", "error"
        )
        return decode_responses(transport.send(accepted), mark_texts).unionByName(
            rejected, allowMissingColumns=True
        )

    requests = requests.withColumn(
        REQUEST_KEY, F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    )
    pending = requests.withColumn("attempt", F.lit(1))
    attempts = AppendTable(
        spark,
        f"{folder}/answers",
        StructType([*pending.drop("rejected").schema, *decoded_response_schema()]),
    )
    first_batch = len(attempts.batches())
    if first_batch:
        history = attempts.read().groupBy(REQUEST_KEY)
        history = history.agg(
            F.max("attempt").alias("before"),
            F.bool_or(F.col("error").isNull()).alias("done"),
        )
        pending = pending.join(history, REQUEST_KEY, "left").where("done IS NOT TRUE")
        pending = pending.select(
            *requests.columns, F.expr("coalesce(before, 0) + 1").alias("attempt")
        )

    for batch_id, path in enumerate(
        _enqueue_requests(
            pending, transport.batch_count(pending), f"{folder}/requests"
        ),
        first_batch,
    ):
        attempts.write_batch(
            fetch_batch(spark.read.schema(pending.schema).parquet(path)), batch_id
        )
    result = FetchResult(folder, requests, attempts, first_batch)
    result.mirror("errors", failed_responses)
    return result


def _enqueue_requests(
    pending: DataFrame, num_partitions: int, table_path: str
) -> list[str]:
    """Write a run's requests to the table, hash-partitioned by request key, and return the partition paths."""
    spark = pending.sparkSession
    run_path = f"{table_path}/run={sum(name.startswith('run=') for name in filesystem.children(spark, table_path))}"
    df = pending.withColumn(
        "part", F.pmod(F.xxhash64(REQUEST_KEY), F.lit(num_partitions))
    )
    publish_once(
        spark,
        run_path,
        (df.repartition("part") if num_partitions > 1 else df)
        .write.partitionBy("part")
        .parquet,
    )
    return [
        f"{run_path}/{name}"
        for name in sorted(filesystem.children(spark, run_path))
        if name.startswith("part=")
    ]
