"""Tests for remote fetches over the HTTP transport, using a fake connection."""

from __future__ import annotations

import ssl
from dataclasses import replace
from functools import partial

import pytest

from fieldfold import (
    Endpoint,
    HttpTransport,
    RemoteDatabase,
    RemoteError,
    all_values,
    fold_sessions,
)
from fieldfold.expected import expand_subqueries
from fieldfold.plans.fetches import (
    fetch_full_sessions,
    request_table,
    resume_remote_fetch,
    scan_remote_values,
    sharded_live_scan,
)
from fieldfold.sources.transport import open_connection
from tests.compare import assert_matches_sql
from tests.fake_database import ENTRIES, SPANS, FakeConnection, read_logged_requests
from tests.helpers import collect_sorted_rows, stop_at_publishing
from tests.odd_tables import NOW, URL, write_tables


@pytest.fixture
def log(tmp_path):
    (tmp_path / "log").mkdir()
    return tmp_path / "log"


@pytest.fixture
def database(spark, log):
    transport = HttpTransport(
        Endpoint(), connections=3, pause_seconds=0, connect=partial(FakeConnection, log)
    )
    return RemoteDatabase(spark, Endpoint(), transport)


def test_query_is_sent_unchanged(database, log):
    query = 'select * where a="é +%&" && b exists'
    sessions = replace(database, verb="post").sessions(query, limit=2)
    assert collect_sorted_rows(sessions) == [
        (0, 1, {"alias_host": "b0", "sessionid": "0"}),
        (1, 2, {"alias_host": "b1", "sessionid": "1"}),
    ]
    (request,) = read_logged_requests(log)
    assert (request["method"], request["path"]) == ("POST", "/api")
    assert request["arguments"] == {
        "msg": ["query"],
        "query": [query],
        "id1": ["0"],
        "id2": ["0"],
        "force-content-type": ["application/json"],
    }


def test_carried_records_preserve_dotted_keys_and_last_group(database):
    assert collect_sorted_rows(database.carried_records("select *"))[-1] == (
        6,
        5,
        {"alias.host": "b5", "sessionid": "5"},
    )


def test_value_counts_are_limited_to_requested_size(database, log):
    counts = database.value_counts("service=80", ["ip.src", "count"], size=1)
    assert collect_sorted_rows(counts) == [("count", "8", 8, 1), ("ip.src", "8", 8, 1)]
    assert read_logged_requests(log)[0]["arguments"] == {
        "msg": ["values"],
        "size": ["8"],
        "fieldName": ["ip.src", "count"],
        "where": ["service=80"],
        "force-content-type": ["application/json"],
    }


def test_two_phase_fetch_sends_one_request_per_id_and_records_errors(
    spark, database, log, tmp_path
):
    sessions = database.full_sessions("service=80", str(tmp_path / "out"))
    assert sessions.count() == 5
    assert collect_sorted_rows(sessions)[0] == (
        "0",
        0,
        {"alias.host": ["a0", "b0"], "sessionid": ["0"]},
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/errors")), "sessionid", "error"
    ) == [("5", "http_error")]
    assert len(read_logged_requests(log)) == 1 + 6


def requested_session_ids(log) -> list[int]:
    return sorted(
        int(request["arguments"]["query"][0].rpartition("=")[2])
        for request in read_logged_requests(log)
    )


def test_rerun_sends_only_failed_and_pending_requests(spark, database, log, tmp_path):
    ids = spark.range(12).selectExpr("string(id) AS sessionid")
    run = partial(
        fetch_full_sessions, endpoint=Endpoint(), folder=str(tmp_path / "out")
    )
    with stop_at_publishing("answers/batch=1", after=True):
        run(ids, transport=replace(database.transport, requests_per_batch=4))
    first_run_ids = requested_session_ids(log)
    assert 0 < len(first_run_ids) < 12
    assert (
        run(ids, transport=database.transport).count()
        == run(ids, transport=database.transport).count()
        == 5
    )
    failure_count = 2 + first_run_ids.count(5)
    assert requested_session_ids(log) == sorted(
        [*range(12), *[5] * (failure_count - 1)]
    )
    errors = spark.read.parquet(str(tmp_path / "out/errors"))
    assert collect_sorted_rows(errors, "sessionid", "attempt") == [
        ("5", attempt + 1) for attempt in range(failure_count)
    ]

    other_ids = spark.createDataFrame([("1",), ("77",)], "sessionid string")
    assert collect_sorted_rows(
        run(other_ids, transport=database.transport), "sessionid"
    ) == [("1",)]
    assert requested_session_ids(log)[-2:] == [11, 77]


def test_each_batch_reads_only_its_own_request_partition(spark, database, tmp_path):
    partitions_read = []

    class SpyTransport:
        batch_count = replace(database.transport, requests_per_batch=10).batch_count

        def send(self, requests):
            partitions_read.append(
                {path.split("/")[-2] for path in requests.inputFiles()}
            )
            return database.transport.send(requests)

    fetch_full_sessions(
        spark.range(30).selectExpr("string(id) AS sessionid"),
        Endpoint(),
        SpyTransport(),
        str(tmp_path),
    )
    assert partitions_read == [{"part=0"}, {"part=1"}, {"part=2"}]


def test_resume_sends_unfinished_requests_from_log(spark, odd_dir, database, log):
    states = resume_remote_fetch(spark, odd_dir, transport=database.transport)
    sent = sorted(
        tuple(request["arguments"]["query"]) for request in read_logged_requests(log)
    )
    assert sent == collect_sorted_rows(states.where("state != 'done'"), "query_text")


def test_incomplete_value_requests_are_not_sent(
    spark, odd_dir, database, log, tmp_path
):
    scan_remote_values(spark, odd_dir, str(tmp_path / "out"), database.transport)
    sent = {
        (*request["arguments"]["where"], *request["arguments"]["fieldName"])
        for request in read_logged_requests(log)
    }
    errors = spark.read.parquet(str(tmp_path / "out/errors")).select("error").distinct()
    assert (sent, collect_sorted_rows(errors)) == (
        {("service=80", "a")},
        [("empty_filter",), ("no_keys",)],
    )


@pytest.mark.parametrize("query", SPANS)
def test_sharding_preserves_records_of_any_length(database, query):
    assert (
        collect_sorted_rows(
            database.fields(query, 1, 10_000, shards=20, overlap=10), "id1", "id2"
        )
        == SPANS[query]
    )


def test_scan_shards_new_queries_and_keeps_rows_for_failed_queries(
    spark, database, log, tmp_path
):
    queries = [
        "select *",
        "hang up",
        "hang up at the end",
        "select * where sessionid=99",
    ]
    response_rows = [
        (response_id, "get", URL, query, None, None, None, NOW, None)
        for response_id, query in enumerate(queries)
    ]
    data_dir = write_tables(tmp_path / "data", {"query_responses": response_rows})
    result = sharded_live_scan(
        spark, data_dir, transport=database.transport, window=(1, 180), shards=20
    )
    counts_per_query = result.groupBy("response_id", "complete").agg({"id1": "count"})
    assert collect_sorted_rows(counts_per_query) == [
        (0, True, 18),
        (1, False, 0),
        (2, False, 18),
        (3, True, 0),
    ]
    assert collect_sorted_rows(
        result.where("response_id = 0 AND session_id = 1"), "record_no", "id1"
    ) == [(1, 31), (2, 41), (3, 51)]
    assert (
        sum(
            request["arguments"]["query"] == ["hang up"]
            for request in read_logged_requests(log)
        )
        == 20
    )


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_no_missing_or_duplicate_records_at_shard_boundaries(database, shards):
    fields = database.fields("select *", 15, 150, shards)
    assert collect_sorted_rows(fields, "id1") == [(entry["id1"],) for entry in ENTRIES]
    sessions = fold_sessions(fields, ["alias.host"], all_values)
    assert collect_sorted_rows(sessions) == [
        (session_id, [f"a{session_id}", f"b{session_id}"]) for session_id in range(6)
    ]


def test_sharded_scan_matches_unsharded_result(spark, odd_dir):
    result = sharded_live_scan(spark, odd_dir, window=(1, 5 * 10**10)).drop(
        "record_no", "error"
    )
    unsharded_sql = """
        WITH asked AS (
            SELECT response_id, coalesce(error IS NULL AND query_text <> '' AND verb IN ('get', 'post'), false) AS good
            FROM query_responses JOIN $answers ON kind = 'query' AND id = response_id
        )
        SELECT response_id, id1, id2, session_id, meta_key, meta_value, good AS complete
        FROM asked LEFT JOIN $answer_records ON kind = 'query' AND id = response_id AND good"""
    assert assert_matches_sql(result, expand_subqueries(unsharded_sql), odd_dir) > 0


def test_http_503_is_retried_only_when_retries_are_enabled(database, log):
    with pytest.raises(RemoteError, match="503"):
        database.sessions("busy at first")
    assert len(read_logged_requests(log)) == 1
    assert (
        replace(database, transport=replace(database.transport, attempts=3))
        .sessions("busy at first")
        .count()
        == 6
    )
    assert len(read_logged_requests(log)) == 3


def test_connection_failure_raises_instead_of_returning_empty_result(database, log):
    with pytest.raises(RemoteError, match="no_answer.*ConnectionResetError"):
        database.sessions("hang up")
    assert len(read_logged_requests(log)) == 1


def test_connection_count_is_configurable(spark, configured):
    with configured({"spark.fieldfold.fetch.connections": "64"}):
        assert RemoteDatabase.from_session(spark).transport.connections == 64


def test_request_for_different_host_is_not_sent(database, log):
    with pytest.raises(RemoteError, match="not sent"):
        replace(database, endpoint=Endpoint(host="other.example")).sessions("select *")
    assert read_logged_requests(log) == []


def test_invalid_requests_are_rejected_before_sending(database, log):
    for invalid_call in (
        partial(database.sessions, " "),
        partial(database.sessions, "select *", limit=-1),
        partial(database.value_counts, "", ["ip.src"]),
        partial(database.value_counts, "service=80", []),
        partial(database.fields, "select *", 9, 1),
        partial(replace, database, verb="put"),
    ):
        with pytest.raises(ValueError):
            invalid_call()
    assert read_logged_requests(log) == []


def test_credentials_are_sent_but_not_persisted(
    spark, database, log, tmp_path, monkeypatch
):
    # These are dummy credentials for the test.
    monkeypatch.setitem(spark.sparkContext.environment, "FIELDFOLD_USER", "analyst")
    monkeypatch.setitem(spark.sparkContext.environment, "FIELDFOLD_PASSWORD", "made-up")
    database.full_sessions("service=80", str(tmp_path / "out"))
    assert {
        request["headers"]["Authorization"] for request in read_logged_requests(log)
    } == {"Basic YW5hbHlzdDptYWRlLXVw"}
    output_text = "".join(
        str(spark.read.parquet(str(table)).collect())
        for table in (tmp_path / "out").iterdir()
    )
    assert not any(
        secret in output_text for secret in ("analyst", "made-up", "YW5hbHlzd")
    )


def test_connection_verifies_certificates_and_sets_timeout():
    connection = open_connection(Endpoint(timeout_seconds=5))
    assert (connection.timeout, connection._context.verify_mode) == (
        5,
        ssl.CERT_REQUIRED,
    )


def test_url_is_built_from_endpoint_config(spark, configured, odd_dir):
    settings = {"host": "db.example", "port": "8080", "path": "/v1", "tls": "false"}
    with configured(
        {f"spark.fieldfold.endpoint.{name}": value for name, value in settings.items()}
    ):
        assert request_table(spark, odd_dir).first().url == "http://db.example:8080/v1"
    with pytest.raises(ValueError):
        Endpoint(host="someone@db.example")
