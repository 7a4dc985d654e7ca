"""Jobs that send requests to the remote database.

Each takes a ``transport``. Pass ``HttpTransport.from_session(spark)`` to query the live database, or omit it
to replay the responses saved in the data folder. Both modes write the ``requests``, ``answers`` and ``errors``
tables to the output folder. Rerunning a job with the same folder sends only failed or pending requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.records import triple
from fieldfold.operators.answers import rank_response_counts, audit_responses
from fieldfold.operators.counts import DEFAULT_VALUE_LIMIT
from fieldfold.operators.folding import from_maps, to_maps, collect_value_lists
from fieldfold.operators.joins import skew_join
from fieldfold.operators.objects import (
    count_objects,
    explode_object_members,
    session_objects,
)
from fieldfold.operators.ordered import number_rows
from fieldfold.operators.selection import DEFAULT_SESSION_LIMIT, matching_sessions
from fieldfold.plans.answers import read_answers
from fieldfold.plans.standard_hunts import outbound_posts
from fieldfold.sinks.files import write_objects, write_table
from fieldfold.sources.endpoint import Endpoint
from fieldfold.sources.listing import resumable_folder
from fieldfold.sources.remote import (
    fetch,
    session_ids_from_lists,
    build_query_requests,
    reject_requests,
    decode_saved_id_lists,
    as_get_requests,
    build_session_lookups,
    build_value_requests,
)
from fieldfold.sources.shards import fetch_in_shards
from fieldfold.sources.tables import read_fields, read_json_table, read_table
from fieldfold.sources.transport import SavedAnswers, Transport
from fieldfold.sources.wire import flatten_fields, records
from fieldfold.workspace import ScratchTables, materialize, output_folder


def _folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    transport: Transport | None,
    job: str,
    *tables: str,
) -> str:
    """Resolve the job's output folder.

    A live fetch accepts changed requests. A replay can resume only if the saved response ``tables`` are unchanged.
    """
    if transport is None:
        return resumable_folder(spark, output_dir, job, data_dir, *tables)
    return output_folder(spark, output_dir, job)


def fetch_full_sessions(
    ids: DataFrame, endpoint: Endpoint, transport: Transport, folder: str
) -> DataFrame:
    """Fetch all fields for each distinct ``sessionid``, and write a table with one row per session found.

    The ``fields`` column maps each key to its list of values, in arrival order.
    """
    group_keys = ["sessionid", "session_id"]

    def build_sessions(responses: DataFrame) -> DataFrame:
        fields = flatten_fields(
            responses.repartition("sessionid"), "sessionid", fields=records()
        )
        return to_maps(
            collect_value_lists(fields, group_keys, "position"),
            group_keys,
            "meta_values",
        )

    requests = build_query_requests(build_session_lookups(ids, endpoint, "sessionid"))
    return fetch(requests, transport, folder).derive(
        "sessions", build_sessions, on="sessionid"
    )


def two_phase_remote_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch every session in the saved ID lists, and collect all values of each key."""
    folder = _folder(
        spark,
        data_dir,
        output_dir,
        transport,
        "two_phase_remote_fetch",
        "lookup_responses",
    )
    ids = session_ids_from_lists(
        decode_saved_id_lists(read_json_table(spark, data_dir, "query_responses"))
    )
    if transport is None:
        attempts = read_json_table(spark, data_dir, "lookup_responses")
        transport = SavedAnswers.latest(attempts, ["query_text"], "lookup_id")
    return from_maps(
        fetch_full_sessions(ids, Endpoint.from_session(spark), transport, folder),
        "meta_values",
    )


def resume_remote_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Mark each session of an interrupted fetch as done, failed or pending, and queue the failed and pending ones.

    Use this when only the ``lookup_responses`` log remains; if the output folder still exists, rerun the original
    job instead. If ``transport`` is given, the queued requests are also sent, with results written to ``resumed``.
    """
    folder = output_folder(spark, output_dir, "resume_remote_fetch")
    endpoint = Endpoint.from_session(spark)
    ids = session_ids_from_lists(
        decode_saved_id_lists(read_json_table(spark, data_dir, "query_responses"))
    )
    attempt_summary = (
        read_answers(spark, data_dir, "lookup_responses")
        .groupBy("query_text")
        .agg(
            F.count("*").alias("attempts"),
            F.when(F.bool_or(F.col("error").isNull()), "done")
            .otherwise("failed")
            .alias("state"),
            F.max_by("status", "lookup_id").alias("last_status"),
        )
    )
    lookups = build_session_lookups(ids, endpoint, "sessionid")
    progress = lookups.join(attempt_summary, "query_text", "left").fillna(
        {"attempts": 0, "state": "pending"}
    )
    progress = write_table(progress, f"{folder}/progress")
    queue = write_table(
        progress.where(F.col("state") != "done").select(*lookups.columns),
        f"{folder}/requests",
    )
    if transport is not None:
        fetch_full_sessions(queue, endpoint, transport, f"{folder}/resumed")
    return progress.select(
        "sessionid", "query_text", "state", "attempts", "last_status"
    )


def retry_remote_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    runs: int = 3,
) -> DataFrame:
    """Run a lookup fetch ``runs`` times in the same folder, retrying only requests that have not yet succeeded.

    Records from successful responses are written to the ``records`` table exactly once. Returns each lookup's
    attempt count and last error. In a replay, the nth attempt receives the nth saved response, and ``lookup_id``
    identifies the successful one.
    """
    if runs < 1:
        raise ValueError("runs must be at least 1")
    folder = _folder(
        spark, data_dir, output_dir, transport, "retry_remote_fetch", "lookup_responses"
    )
    saved = read_table(spark, data_dir, "lookup_responses")
    attempt_keys = ["query_text", "attempt"]
    attempts = number_rows(
        saved.select("query_text", "lookup_id"),
        ["query_text"],
        ["lookup_id"],
        "attempt",
    )
    attempts = materialize(attempts, "turns")
    lookups = as_get_requests(
        attempts.where("attempt = 1").select("query_text"), Endpoint.from_session(spark)
    )
    replay_transport = SavedAnswers(
        saved.drop("query_text").hint("merge").join(attempts, "lookup_id"), attempt_keys
    )
    for _ in range(runs):
        result = fetch(
            build_query_requests(lookups, allow_empty=True),
            transport or replay_transport,
            folder,
        )
        result.derive(
            "records",
            lambda df: flatten_fields(df, "query_text", fields=records()),
            on="query_text",
        )

    outcomes = result.answers().select(
        *attempt_keys,
        "error",
        F.array_size(records()).cast("bigint").alias("record_count"),
    )
    lookup_id = F.when(
        F.col("error").isNull() & F.lit(transport is None), F.col("lookup_id")
    )
    return outcomes.join(attempts, attempt_keys, "left").select(
        "query_text",
        F.col("attempt").alias("attempts"),
        "error",
        lookup_id.alias("lookup_id"),
        "record_count",
    )


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lookup request for each outbound port-80 POST to a PHP page since 2020."""
    ids = matching_sessions(read_fields(spark, data_dir), outbound_posts())
    return build_session_lookups(ids, Endpoint.from_session(spark))


def remote_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Run a batch of lookups, and return the response records or the error for each."""
    folder = _folder(
        spark, data_dir, output_dir, transport, "remote_lookup", "lookup_responses"
    )
    saved = read_table(spark, data_dir, "lookup_responses")
    requests = build_query_requests(
        saved.select("lookup_id", "verb", "url", "query_text"), allow_empty=True
    )
    responses = fetch(
        requests, transport or SavedAnswers(saved, ["lookup_id"]), folder
    ).answers()
    return responses.select(
        "lookup_id",
        "query_text",
        "error",
        F.transform(records(), triple).alias("result"),
    )


def scan_remote_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Run a batch of session queries, and return the entries of each response in arrival order."""
    folder = _folder(
        spark, data_dir, output_dir, transport, "scan_remote_query", "query_responses"
    )
    saved = read_table(spark, data_dir, "query_responses")
    requests = build_query_requests(
        saved.select("response_id", "verb", "url", "query_text")
    )
    responses = fetch(
        requests, transport or SavedAnswers(saved, ["response_id"]), folder
    ).answers()
    return flatten_fields(responses, "response_id").drop("count")


def scan_remote_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Run a batch of value-count queries, and return the top counts per key, up to each query's limit."""
    folder = _folder(
        spark, data_dir, output_dir, transport, "scan_remote_values", "value_responses"
    )
    saved = read_table(spark, data_dir, "value_responses")
    queries = saved.select("answer_id", "field_names", "where_text", "max_values")
    limit = F.coalesce("max_values", F.lit(DEFAULT_VALUE_LIMIT))
    requests = build_value_requests(queries, Endpoint.from_session(spark), limit)
    responses = fetch(
        requests, transport or SavedAnswers(saved, ["answer_id"]), folder
    ).answers()
    return rank_response_counts(responses, "answer_id", limit)


def live_question_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Run session and value-count queries, and export the results as flat objects that preserve JSON types.

    Each query's objects are written as consecutive lines of a file under ``objects``, and the ``objects_index``
    table records their location. Reads the objects back and returns their members.
    Incomplete queries, negative limits and failed responses go to the ``errors`` tables under ``sessions`` and
    ``values``. An interrupted run can be resumed but, as with any export, completed output is not overwritten.
    """
    tables = ("query_responses", "value_responses")
    folder = _folder(
        spark, data_dir, output_dir, transport, "live_question_export", *tables
    )
    saved_queries = read_table(spark, data_dir, tables[0]).fillna(
        {"max_records": DEFAULT_SESSION_LIMIT}
    )
    saved_counts = read_table(spark, data_dir, tables[1]).fillna(
        {"max_values": DEFAULT_VALUE_LIMIT}
    )
    endpoint = Endpoint.from_session(spark)
    query_keys = ["question_kind", "question_id"]

    def fetch_objects(
        kind: str, requests: DataFrame, saved: DataFrame, limit_col: str
    ) -> DataFrame:
        key = saved.columns[0]
        to_objects = session_objects if kind == "sessions" else count_objects
        validated = reject_requests(requests, F.col(limit_col) < 0, "negative_limit")
        result = fetch(
            validated,
            transport or SavedAnswers(saved, [key]),
            f"{folder}/{kind}",
            mark_texts=True,
        )
        return (
            to_objects(result.answers(), key, F.col(limit_col))
            .select(F.lit(kind), "*")
            .toDF(*query_keys, "object_no", "object")
        )

    session_queries = as_get_requests(
        saved_queries.select("response_id", "query_text", "max_records"), endpoint
    )
    value_queries = saved_counts.select(
        "answer_id", "field_names", "where_text", "max_values"
    )
    sessions = fetch_objects(
        "sessions", build_query_requests(session_queries), saved_queries, "max_records"
    )
    values = fetch_objects(
        "values",
        build_value_requests(value_queries, endpoint, F.col("max_values")),
        saved_counts,
        "max_values",
    )
    with ScratchTables() as scratch:
        exported = write_objects(
            scratch.store(sessions.union(values), "objects"),
            f"{folder}/objects",
            query_keys,
        )
    return explode_object_members(exported, *query_keys, "object_no")


def sharded_live_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    window: tuple[int, int] | None = None,
    shards: int = 8,
) -> DataFrame:
    """Run each query over meta-ID ranges in parallel, and reassemble sessions that span shard boundaries.

    The meta-ID range ``window`` is split into ``shards`` subranges. It defaults to the ID range across all saved
    responses, so a query does not need a saved response of its own. Returns one row per record, numbered within
    its session by ``record_no``, or a row of nulls for a query with no records. If any request for a query failed,
    ``complete`` is false and ``error`` gives the reason.
    """
    folder = _folder(
        spark, data_dir, output_dir, transport, "sharded_live_scan", "query_responses"
    )
    saved = read_table(spark, data_dir, "query_responses")
    key = "response_id"
    if window is None:
        audit = audit_responses(read_answers(spark, data_dir, "query_responses"))
        window = sorted(
            max(bound or 1, 1)
            for bound in audit.agg(F.min("first_id1"), F.max("last_id2")).first()
        )
    queries = saved.select(key, "verb", "url", "query_text")
    fields, outcomes = fetch_in_shards(
        queries, key, window, shards, transport or SavedAnswers(saved, [key]), folder
    )
    numbered_fields = number_rows(
        fields, [key, "session_id"], ["id1", "position"], "record_no"
    ).drop("position")
    query_status = materialize(
        outcomes.select(key, F.col("error").isNull().alias("complete"), "error"),
        "outcomes",
    )
    without_records = query_status.join(fields.select(key).distinct(), key, "left_anti")
    return skew_join(numbered_fields, query_status, key).unionByName(
        without_records, allowMissingColumns=True
    )
