"""Transports that fetch responses for a table of requests, over HTTP or by replaying saved responses."""

from __future__ import annotations

import http.client
import math
import ssl
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fieldfold.sources.endpoint import Endpoint
from fieldfold.sources.wire import decode_responses

# HTTP status codes that indicate a transient, retryable failure.
RETRY_STATUSES = frozenset({429, 502, 503, 504})


class Transport(Protocol):
    """Interface for sending requests that have a ``verb``, a ``url`` and URL-encoded ``arguments``."""

    def batch_count(self, requests: DataFrame) -> int:
        """Return the number of batches (at least one) in which to send the requests and store their responses."""

    def send(self, requests: DataFrame) -> DataFrame:
        """Return every request with a ``status`` and a ``body``; the status is null if there was no response."""


@dataclass(frozen=True)
class SavedAnswers:
    """Replays saved responses with a join. ``answers`` must be unique on the join keys in ``on``."""

    answers: DataFrame
    on: Sequence[str]

    @classmethod
    def latest(
        cls, attempts: DataFrame, on: Sequence[str], order_by: str
    ) -> SavedAnswers:
        """Replay an attempt log using each request's latest successful response, or else its latest failure."""
        priority = F.struct(F.col("error").isNull(), order_by)
        decoded = decode_responses(
            attempts.withColumn("answer", F.struct("status", "body"))
        )
        return cls(
            decoded.groupBy(*on)
            .agg(F.max_by("answer", priority).alias("best"))
            .select(*on, "best.*"),
            on,
        )

    def batch_count(self, requests: DataFrame) -> int:
        """Use a single batch, since a replay is cheap to rerun and needs no checkpoints."""
        return 1

    def send(self, requests: DataFrame) -> DataFrame:
        """Left-join the saved responses; unmatched requests get a null status and body."""
        # Bodies compress so well that their size on disk would mislead Spark into broadcasting them.
        responses = self.answers.select(*self.on, "status", "body").hint("merge")
        return requests.join(responses, list(self.on), "left")


def open_connection(endpoint: Endpoint) -> http.client.HTTPConnection:
    """Create a connection with a timeout and, for TLS, server certificate verification."""
    if not endpoint.tls:
        return http.client.HTTPConnection(
            endpoint.host, endpoint.port, timeout=endpoint.timeout_seconds
        )
    context = ssl.create_default_context(cafile=endpoint.ca_file)
    return http.client.HTTPSConnection(
        endpoint.host, endpoint.port, timeout=endpoint.timeout_seconds, context=context
    )


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors over at most ``connections`` concurrent connections.

    Each request is sent once by default. With ``attempts`` above 1, a request that gets no response or a
    retryable status is retried with exponential backoff. If there is still no response, ``body`` holds the
    error. Only requests for the endpoint's own URL are sent and redirects are not followed, so an input row
    cannot leak the credentials to another URL.
    """

    endpoint: Endpoint
    connections: int = 16
    requests_per_batch: int = 100_000
    attempts: int = 1
    pause_seconds: float = 1.0
    connect: Callable[[Endpoint], http.client.HTTPConnection] = open_connection

    def __post_init__(self) -> None:
        if min(self.connections, self.requests_per_batch, self.attempts) < 1:
            raise ValueError(
                "connections, requests_per_batch and attempts must be at least 1"
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> HttpTransport:
        """Read the endpoint, and ``spark.fieldfold.fetch.connections`` and so on; unset ones keep their defaults."""
        parsers = {
            "connections": int,
            "requests_per_batch": int,
            "attempts": int,
            "pause_seconds": float,
        }
        raw_settings = {
            name: spark.conf.get(f"spark.fieldfold.fetch.{name}", None)
            for name in parsers
        }
        settings = {
            name: parsers[name](value)
            for name, value in raw_settings.items()
            if value is not None
        }
        return cls(Endpoint.from_session(spark), **settings)

    def batch_count(self, requests: DataFrame) -> int:
        """Return a batch count that limits rework after an interruption or executor loss to about ``requests_per_batch``."""
        return max(1, math.ceil(requests.count() / self.requests_per_batch))

    def send(self, requests: DataFrame) -> DataFrame:
        """Repartition to one task per connection and send each partition's requests sequentially."""
        response_fields = [
            StructField("status", IntegerType()),
            StructField("body", StringType()),
        ]
        schema = StructType([*requests.schema.fields, *response_fields])
        return requests.repartition(self.connections).mapInArrow(
            self._send_partition, schema
        )

    def _send_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.connect(self.endpoint)) as connection:
            for batch in batches:
                for index, request in enumerate(
                    batch.select(["verb", "url", "arguments"]).to_pylist()
                ):
                    status, body = self._exchange(connection, **request)
                    # Yield each response immediately, so a task holds only one body in memory at a time.
                    with_status = batch.slice(index, 1).append_column(
                        "status", pa.array([status], pa.int32())
                    )
                    yield with_status.append_column(
                        "body", pa.array([body], pa.string())
                    )

    def _exchange(
        self,
        connection: http.client.HTTPConnection,
        verb: str,
        url: str,
        arguments: str,
    ) -> tuple[int | None, str]:
        if url != self.endpoint.url:
            return None, "not sent: the url is not that of the configured endpoint"
        headers = {"Accept": "application/json", **self.endpoint.sign_in_headers()}
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * (2**attempt - 1))
            try:
                connection.request(
                    verb.upper(),
                    f"{self.endpoint.resource}?{arguments}",
                    headers=headers,
                )
                response = connection.getresponse()
                status, body = response.status, response.read().decode(errors="replace")
            except (OSError, http.client.HTTPException) as exc:
                connection.close()
                status, body = None, f"{type(exc).__name__}: {exc}"
            if status is not None and status not in RETRY_STATUSES:
                break
        return status, body
