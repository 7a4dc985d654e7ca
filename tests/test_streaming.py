"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import pytest

from fieldfold.catalog import discover_jobs
from fieldfold.expected import expand_subqueries, get_expected_sql
from fieldfold.streaming.runner import STATE_SETTINGS
from tests.compare import assert_matches_sql
from tests.helpers import field_rows, collect_sorted_rows, stop_at_publishing
from tests.odd_tables import build_tables, write_part, write_tables

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
SOURCE_TABLES = ("meta_fields", "lookup_responses")


@pytest.fixture(autouse=True)
def few_state_stores(configured):
    with configured({"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one of three interleaved parts of each source and returns the data directory."""
    tables = build_tables()
    data_dir = write_tables(
        tmp_path / "data",
        {name: rows for name, rows in tables.items() if name not in SOURCE_TABLES},
    )

    def write_source_part(part: int) -> str:
        for source in SOURCE_TABLES:
            write_part(tmp_path / "data", source, tables[source][part::3], part + 1)
        return data_dir

    return write_source_part


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_each_run_processes_all_available_data(spark, deliver, tmp_path, name):
    job = STREAMING_JOBS[name]
    for part in range(3):
        data_dir = deliver(part)
        assert_matches_sql(
            job(spark, data_dir, str(tmp_path / "out")), get_expected_sql(job), data_dir
        )
    assert (
        assert_matches_sql(
            job(spark, data_dir, str(tmp_path / "out")), get_expected_sql(job), data_dir
        )
        > 0
    )
    assert not spark.streams.active
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)


@pytest.mark.parametrize(
    "name, output, after",
    [
        ("stream_lookup_ingest", "fields/batch=1", False),
        ("stream_session_assembly", "parts/batch=1", True),
        ("stream_saved_hunt_alerts", "alerts/batch=1", True),
        ("stream_hourly_top_values", "leaders/batch=1", True),
        ("stream_first_seen_values", "register/batch=1", False),
        ("stream_scan_alerts", "contacts/batch=1", False),
        ("stream_scan_alerts", "facts/batch=1", False),
        ("stream_watchlist_hits", "hits/batch=1", True),
    ],
)
def test_recovers_from_mid_batch_failure(spark, deliver, tmp_path, name, output, after):
    job = STREAMING_JOBS[name]
    output_dir = str(tmp_path / "out")
    job(spark, deliver(0), output_dir)
    with stop_at_publishing(output, after):
        job(spark, deliver(1), output_dir)
    data_dir = deliver(2)
    assert (
        assert_matches_sql(
            job(spark, data_dir, output_dir), get_expected_sql(job), data_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_empty_source_directory_produces_no_rows(spark, tmp_path, name):
    for table in ("saved_hunts", "watchlist"):
        write_part(tmp_path, table, [])
    for source in SOURCE_TABLES:
        (tmp_path / f"{source}.parquet").mkdir()
    assert STREAMING_JOBS[name](spark, str(tmp_path)).collect() == []


def test_failed_lookups_are_quarantined_once(spark, deliver, tmp_path):
    job = STREAMING_JOBS["stream_lookup_ingest"]
    output_dir = str(tmp_path / "out")
    with stop_at_publishing("bad_responses/batch=0", after=True):
        job(spark, deliver(0), output_dir)
    data_dir = deliver(1)
    job(spark, data_dir, output_dir)
    quarantined = spark.read.parquet(f"{output_dir}/bad_responses").select(
        "lookup_id", "error"
    )
    expected_sql = "SELECT id AS lookup_id, error FROM $answers WHERE kind = 'lookup' AND error IS NOT NULL"
    assert (
        assert_matches_sql(quarantined, expand_subqueries(expected_sql), data_dir) > 0
    )


def test_late_records_add_only_new_contacts(spark, tmp_path):
    initial_fields = [
        ("direction", "lateral"),
        ("ip.src", "s"),
        ("time", "600"),
        ("ip.dst", "a"),
        ("ip.dst", "b"),
    ]
    rows = field_rows(
        *[
            (1, *pair)
            for pair in [
                *initial_fields,
                ("ip.dst", "c"),
                ("ip.dst", "a"),
                ("time", "601"),
            ]
        ]
    )
    for part, batch_rows in enumerate([rows[:5], rows[5:]]):
        write_part(tmp_path / "data", "meta_fields", batch_rows, part)
        STREAMING_JOBS["stream_scan_alerts"](
            spark, str(tmp_path / "data"), str(tmp_path / "out")
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/contacts/batch=1"))
    ) == [("s", "c", 2)]
