"""Ad hoc queries against the remote database, in its native query language."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.names import validate_keys
from fieldfold.operators.answers import (
    rank_response_counts,
    aggregate_response_sessions,
    forward_fill_session_runs,
)
from fieldfold.operators.counts import DEFAULT_VALUE_LIMIT, build_count_column_names
from fieldfold.operators.folding import to_maps
from fieldfold.operators.objects import count_objects, session_objects
from fieldfold.operators.ranking import require_limit
from fieldfold.operators.selection import DEFAULT_SESSION_LIMIT, RECORD_COLUMNS
from fieldfold.plans.fetches import fetch_full_sessions
from fieldfold.sinks.files import write_objects
from fieldfold.sources.endpoint import Endpoint
from fieldfold.sources.remote import (
    ID_LIST_PREFIX,
    VERBS,
    fetch,
    session_ids_from_fields,
    build_query_requests,
    build_value_requests,
)
from fieldfold.sources.shards import DEFAULT_OVERLAP, fetch_in_shards
from fieldfold.sources.transport import HttpTransport, Transport
from fieldfold.sources.wire import failed_responses
from fieldfold.workspace import new_folder, output_folder


class RemoteError(RuntimeError):
    """Raised when the remote database does not return a valid response."""


@dataclass(frozen=True)
class RemoteDatabase:
    """Client that sends queries from the executors and returns DataFrames.

    An invalid query raises ``ValueError`` before any request is sent, and a failed request
    raises ``RemoteError``, so a failure is never mistaken for an empty result.
    """

    spark: SparkSession
    endpoint: Endpoint
    transport: Transport
    verb: str = "get"

    def __post_init__(self) -> None:
        if self.verb not in VERBS:
            raise ValueError(f"the verb must be one of {VERBS}, not {self.verb!r}")

    @classmethod
    def from_session(cls, spark: SparkSession) -> RemoteDatabase:
        """Create an HTTP client for the endpoint configured in the Spark session."""
        transport = HttpTransport.from_session(spark)
        return cls(spark, transport.endpoint, transport)

    def sessions(self, query: str, limit: int = DEFAULT_SESSION_LIMIT) -> DataFrame:
        """Return the first ``limit`` sessions in the response, each with a map of the last value per key."""
        limit = require_limit(limit, "the session limit")
        values = aggregate_response_sessions(
            self._ask(build_query_requests(self._query(query))),
            "query_text",
            F.lit(limit),
        )
        return to_maps(values, ["session_id", "position"])

    def carried_records(self, query: str) -> DataFrame:
        """Return one map per consecutive run of a session's records, forward-filling values from earlier runs."""
        runs = forward_fill_session_runs(
            self._ask(build_query_requests(self._query(query))), "query_text"
        )
        return to_maps(runs, ["run_no", "session_id"])

    def export_sessions(
        self,
        query: str,
        limit: int = DEFAULT_SESSION_LIMIT,
        *,
        path: str,
        with_ids: bool = True,
    ) -> DataFrame:
        """Write the result of ``sessions`` as flat JSON objects, as ``export_sessions`` does for the store."""
        limit_col = F.lit(require_limit(limit, "the session limit"))
        response = self._ask(build_query_requests(self._query(query)), mark_texts=True)
        return write_objects(
            session_objects(response, "query_text", limit_col, with_ids), path
        )

    def fields(
        self,
        query: str,
        first_id: int,
        last_id: int,
        shards: int = 16,
        overlap: int = DEFAULT_OVERLAP,
    ) -> DataFrame:
        """Fetch a large result as field records, in parallel shards split between ``first_id`` and ``last_id``."""
        id_range = (first_id, last_id)
        folder = new_folder(self.spark, "answers")
        records, responses = fetch_in_shards(
            self._query(query),
            "query_text",
            id_range,
            shards,
            self.transport,
            folder,
            overlap,
        )
        _require_good(responses)
        return records.select(*RECORD_COLUMNS)

    def value_counts(
        self, where: str, keys: str | Iterable[str], size: int = DEFAULT_VALUE_LIMIT
    ) -> DataFrame:
        """Return server-side value counts for ``keys`` in the sessions that match ``where``."""
        response = self._ask(self._value_request(where, keys, size))
        return rank_response_counts(response, "where_text", F.lit(size)).drop(
            "where_text"
        )

    def export_value_counts(
        self,
        where: str,
        keys: str | Iterable[str],
        size: int = DEFAULT_VALUE_LIMIT,
        *,
        path: str,
    ) -> DataFrame:
        """Write value counts as ``{"<key>": value, "count": n}``, as ``export_value_counts`` does for the store."""
        response = self._ask(
            self._value_request(where, build_count_column_names(keys), size),
            mark_texts=True,
        )
        return write_objects(count_objects(response, "where_text", F.lit(size)), path)

    def full_sessions(
        self,
        where: str,
        output_dir: str | None = None,
        id_range: tuple[int, int] = (1, 1),
        shards: int = 1,
    ) -> DataFrame:
        """List the session ids that match ``where``, then fetch the full sessions in parallel.

        If the id list is too large for one response, split an ``id_range`` of meta ids into ``shards``. A failed
        session fetch does not abort the others; it is recorded under ``errors`` in the output folder and retried
        by the next call with that folder.
        """
        ids = session_ids_from_fields(
            self.fields(f"{ID_LIST_PREFIX} {_require_text(where)}", *id_range, shards)
        )
        folder = output_folder(self.spark, output_dir, "full_sessions")
        return fetch_full_sessions(ids, self.endpoint, self.transport, folder)

    def _value_request(
        self, where: str, keys: str | Iterable[str], size: int
    ) -> DataFrame:
        params_df = self._one_row(
            field_names=validate_keys(keys), where_text=_require_text(where)
        )
        return build_value_requests(
            params_df, self.endpoint, F.lit(require_limit(size, "size"))
        )

    def _one_row(self, **values: object) -> DataFrame:
        return self.spark.range(1, numPartitions=1).select(
            *[F.lit(value).alias(name) for name, value in values.items()]
        )

    def _query(self, query: str) -> DataFrame:
        return self._one_row(
            verb=self.verb, url=self.endpoint.url, query_text=_require_text(query)
        )

    def _ask(self, requests: DataFrame, mark_texts: bool = False) -> DataFrame:
        return _require_good(
            fetch(
                requests, self.transport, new_folder(self.spark, "answers"), mark_texts
            ).answers()
        )


def _require_good(responses: DataFrame) -> DataFrame:
    if (
        failure := failed_responses(responses)
        .select("error", "status", F.substring("body", 1, 200))
        .first()
    ):
        raise RemoteError("{} (status {}): {}".format(*failure))
    return responses


def _require_text(text: str) -> str:
    if not text or not text.strip():
        raise ValueError("the query must not be empty")
    return text
