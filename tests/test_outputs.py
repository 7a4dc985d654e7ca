"""Tests for job outputs, idempotency and recovery from interrupted runs."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fieldfold import (
    exists,
    export_full_sessions,
    export_pages,
    export_sessions,
    export_value_counts,
    read_fields,
)
from fieldfold.expected import expand_subqueries, get_expected_sql
from fieldfold.functions.times import week_start
from fieldfold.plans import (
    answers,
    basics,
    detections,
    exports,
    fetches,
    loads,
    retention,
    saved_hunts,
    upkeep,
)
from fieldfold.sinks import filesystem
from fieldfold.sinks.batches import SessionKeyedTable, UpsertTable
from fieldfold.workspace import ScratchTables, materialize, shared_folder
from tests.compare import assert_matches_sql, assert_same_rows, open_tables
from tests.helpers import (
    field_rows,
    read_json_lines,
    make_fields,
    collect_sorted_rows,
    stop_at_publishing,
)
from tests.odd_tables import NOW, write_part, write_tables


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture(scope="module")
def ask(odd_dir):
    with open_tables(odd_dir) as database:
        yield lambda sql: database.sql(expand_subqueries(sql)).fetchall()


def test_export_value_counts_uses_meta_key_as_json_field_name(spark, tmp_path):
    fields_df = make_fields(
        spark, (1, "ip.src", "080"), (2, "ip.src", "080"), (2, "action", 'a"b')
    )
    export_value_counts(
        fields_df, exists("ip.src"), ["ip.src", "action"], path=str(tmp_path / "out")
    )
    assert sorted(read_json_lines(tmp_path), key=str) == [
        {"action": 'a"b', "count": 1},
        {"ip.src": "080", "count": 2},
    ]


def test_export_sessions_omits_missing_keys(spark, tmp_path):
    fields_df = make_fields(spark, (1, "ip.src", ""), (2, "user.src", "ann"))
    export_sessions(
        fields_df, ["ip.src", "user.src"], exists("ip.src"), path=str(tmp_path / "out")
    )
    assert read_json_lines(tmp_path) == [{"session_id": 1, "ip_src": "", "position": 1}]


def test_export_full_sessions_treats_keys_as_case_sensitive(spark, tmp_path, written):
    fields_df = make_fields(
        spark, (1, "Host", "a"), (1, "host", "b"), (1, "host", "b"), (1, "note", None)
    )
    export_full_sessions(fields_df, exists("host"), path=str(tmp_path / "out"))
    assert collect_sorted_rows(written("out")) == [
        (1, {"Host": ["a"], "host": ["b", "b"], "note": []})
    ]


def test_invalid_export_arguments_are_rejected_before_reading(spark, tmp_path):
    unreadable_df = make_fields(spark, (1, "a", "b")).where(
        F.raise_error("was read").isNull()
    )
    predicate = exists("a")
    for export in (
        partial(export_value_counts, unreadable_df, None, "a"),
        partial(export_value_counts, unreadable_df, predicate, ""),
        partial(export_value_counts, unreadable_df, predicate, "a", -1),
        partial(export_value_counts, unreadable_df, predicate, ["a.b", "a_b"]),
        partial(export_value_counts, unreadable_df, predicate, "count"),
        partial(export_sessions, unreadable_df, [], predicate),
        partial(export_sessions, unreadable_df, ["a"], None),
        partial(export_sessions, unreadable_df, ["a"], predicate, -1),
        partial(export_sessions, unreadable_df, ["position"], predicate),
        partial(export_full_sessions, unreadable_df, None),
    ):
        with pytest.raises(ValueError):
            export(path=str(tmp_path / "out"))


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        export_sessions(
            make_fields(spark, (1, "a", "b")), ["a"], exists("a"), path=str(tmp_path)
        )
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)


def test_wide_table_does_not_merge_colliding_keys(
    spark, odd_dir, tmp_path, written, ask
):
    key_by_column = dict(
        collect_sorted_rows(
            exports.select_all_wide(spark, odd_dir, str(tmp_path)).where("kept"),
            "column_name",
            "meta_key",
        )
    )
    wide_df = written("sessions")
    assert sorted(wide_df.columns[1:]) == sorted(key_by_column)
    expected = [
        (session_id, *map(values.get, map(key_by_column.get, wide_df.columns[1:])))
        for session_id, values, _ in ask("FROM $sessions")
    ]
    assert_same_rows(wide_df.collect(), expected)


def test_inbound_posts_wide_has_one_column_per_key(spark, odd_dir, ask):
    matched_sessions = ask(
        "SELECT session_id, v FROM $sessions WHERE session_id IN $inbound_posts"
    )
    keys = sorted(
        {key for _, values in matched_sessions for key in values}
        - {"ip_src", "Alias.Host", "session.id"}
    )
    wide_df = basics.inbound_posts_wide(spark, odd_dir)
    assert wide_df.columns == ["session_id", *[key.replace(".", "_") for key in keys]]
    assert_same_rows(
        wide_df.collect(),
        [
            (session_id, *map(values.get, keys))
            for session_id, values in matched_sessions
        ],
    )


def test_interrupted_export_resumes_without_missing_or_duplicate_pages(
    spark, odd_dir, tmp_path, ask
):
    export = partial(
        export_pages,
        read_fields(spark, odd_dir),
        100,
        pages_per_volume=3,
        path=str(tmp_path),
    )
    with stop_at_publishing("volume=1"):
        export()
    first_volume_files = sorted((tmp_path / "pages/volume=0").iterdir())
    pages_df = export(pages_per_volume=2)
    assert sorted((tmp_path / "pages/volume=0").iterdir()) == first_volume_files
    exported = [
        session
        for volume in (tmp_path / "pages").glob("volume=*")
        for session in read_json_lines(volume)
    ]
    assert Counter(session["page_no"] for session in exported) == dict(
        collect_sorted_rows(pages_df, "page_no", "session_count")
    )
    assert_same_rows(
        [(row["session_id"], row["fields"]) for row in exported],
        ask("SELECT session_id, v FROM $sessions"),
    )


def test_interrupted_upsert_resumes_after_last_committed_batch(
    spark, odd_dir, tmp_path
):
    table = upkeep.SessionTable(spark, str(tmp_path / "sessions"))
    with stop_at_publishing("batch=2"):
        upkeep.session_table_upsert(spark, odd_dir, str(tmp_path))
    assert [week for week, _ in table.finished()] == ["2020-03-02", "2020-03-09"]
    result_df = upkeep.session_table_upsert(spark, odd_dir, str(tmp_path))
    assert (
        sum(row_count for _, row_count in table.finished())
        == read_fields(spark, odd_dir).count()
    )
    assert_matches_sql(
        result_df, get_expected_sql(upkeep.session_table_upsert), odd_dir
    )


def test_increments_are_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    fields_df = read_fields(spark, odd_dir).withColumn(
        "load", F.weekofyear(week_start("stored_at")) % 3
    )
    table = upkeep.SessionTable(spark, str(tmp_path / "sessions"))
    for load_id in random.Random(3).sample([0, 1, 2] * 2, 6):
        table.apply(
            f"load ~{load_id}/3",
            1,
            upkeep.aggregate_increment(fields_df.where(F.col("load") == load_id)),
        )
    assert set(table.finished()) == {
        ("load ~0/3", 1),
        ("load ~1/3", 1),
        ("load ~2/3", 1),
    }
    assert_matches_sql(
        table.read(), get_expected_sql(upkeep.session_table_upsert), odd_dir
    )


def test_upsert_reprocesses_week_with_late_arriving_rows(spark, tmp_path):
    rows = field_rows(
        (1, "action", "get"),
        (1, "ip.src", "a"),
        (1, "action", "post"),
        (2, "action", "put"),
    )
    for part_no, part_rows in enumerate([rows[:2], rows[1:]]):
        write_part(tmp_path / "data", "meta_fields", part_rows, part_no)
        sessions_df = upkeep.session_table_upsert(
            spark, str(tmp_path / "data"), str(tmp_path / "out")
        )
    assert collect_sorted_rows(
        sessions_df, "session_id", "ip_src", "action", "record_count"
    ) == [(1, "a", "post", 3), (2, None, "put", 1)]


def test_ingest_accounts_for_every_response_and_entry(
    spark, odd_dir, tmp_path, written, ask
):
    with stop_at_publishing("fields"):
        loads.ingest_query_responses(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        fields_df = loads.ingest_query_responses(spark, odd_dir, str(tmp_path))
        assert_matches_sql(
            fields_df, get_expected_sql(loads.ingest_query_responses), odd_dir
        )
    failed_responses = ask(
        "SELECT id, error FROM $answers WHERE kind = 'query' AND error IS NOT NULL"
    )
    assert_same_rows(
        collect_sorted_rows(written("bad_responses"), "response_id", "error"),
        failed_responses,
    )
    entry_count = (
        fields_df.agg(F.sum("copies")).first()[0] + written("bad_entries").count()
    )
    assert [(entry_count,)] == ask("SELECT count(*) FROM $entries WHERE kind = 'query'")


def test_backfill_is_idempotent(spark, odd_dir, tmp_path, written):
    changes_df = loads.backfill_stored_fields(spark, odd_dir, str(tmp_path / "one"))
    assert collect_sorted_rows(changes_df.select("change").distinct()) == [
        ("inserted",),
        ("unchanged",),
        ("updated",),
    ]
    expected = {
        row.id1: row[:5]
        for row in [*read_fields(spark, odd_dir).collect(), *changes_df.collect()]
    }
    assert_same_rows(
        [row[:5] for row in written("one/meta_fields.parquet").collect()],
        expected.values(),
    )

    (tmp_path / "one/lookup_responses.parquet").symlink_to(
        f"{odd_dir}/lookup_responses.parquet"
    )
    rerun_df = loads.backfill_stored_fields(
        spark, str(tmp_path / "one"), str(tmp_path / "two")
    )
    assert collect_sorted_rows(rerun_df.select("change").distinct()) == [("unchanged",)]
    assert_same_rows(
        written("two/meta_fields.parquet").collect(),
        written("one/meta_fields.parquet").collect(),
    )


def test_resumed_backfill_deduplicates_and_preserves_sensor_and_timestamp(
    spark, scattered, tmp_path, written
):
    stored_rows = field_rows((7, "a", "kept"), (7, "b", None), (7, "c", "old"))
    fetched_keys = {2: "b", 3: "c", 1 << 40: "d"}
    fields = [
        {"id1": record_id, "id2": record_id, "group": 7, "type": key}
        for record_id, key in fetched_keys.items()
    ]
    fetched_at = NOW.replace(year=2030)
    response = (
        1,
        "get",
        "",
        "x",
        200,
        json.dumps({"results": {"fields": fields}}),
        fetched_at,
        1,
    )
    data_dir = write_tables(
        tmp_path / "data",
        {"meta_fields": stored_rows * 3, "lookup_responses": [response]},
        parts=2,
    )
    with stop_at_publishing("meta_fields.parquet"):
        loads.backfill_stored_fields(spark, data_dir, str(tmp_path))
    expected = [
        *stored_rows[:2],
        (3, 3, 7, "c", None, *stored_rows[2][5:]),
        (1 << 40, 1 << 40, 7, "d", None, None, fetched_at),
    ]
    for _ in range(2):
        changes_df = loads.backfill_stored_fields(spark, data_dir, str(tmp_path))
        assert collect_sorted_rows(changes_df, "id1", "change") == [
            (2, "unchanged"),
            (3, "updated"),
            (1 << 40, "inserted"),
        ]
        assert collect_sorted_rows(written("meta_fields.parquet")) == expected


@pytest.mark.parametrize(
    "job", [loads.field_files_to_sessions, loads.field_files_to_records]
)
def test_invalid_lines_are_quarantined(spark, odd_dir, tmp_path, written, ask, job):
    job(spark, odd_dir, str(tmp_path))
    invalid_lines = ask(
        "SELECT file_name, line_id FROM field_lines ANTI JOIN $usable_lines USING (line_id)"
    )
    assert_same_rows(
        collect_sorted_rows(written("bad_lines"), "file_name", "line_id"), invalid_lines
    )
    if job is loads.field_files_to_records:
        assert_same_rows(
            written("key_counts").collect(),
            ask("SELECT meta_key, count(*) FROM $usable_lines GROUP BY 1"),
        )


def test_session_export_reports_failures_and_negative_limits(
    spark, odd_dir, tmp_path, written, ask
):
    result_df = answers.remote_session_export(spark, odd_dir, str(tmp_path))
    expected_sql = """
        SELECT id, coalesce(error, 'negative_limit') FROM $answers JOIN query_responses ON id = response_id
        WHERE kind = 'query' AND (error IS NOT NULL OR max_records < 0)"""
    assert_same_rows(
        collect_sorted_rows(written("errors"), "response_id", "error"),
        ask(expected_sql),
    )
    assert (
        len(read_json_lines(tmp_path / "sessions"))
        == result_df.select("response_id", "session_id").distinct().count()
    )


def test_remote_carried_records_writes_one_json_object_per_run(
    spark, odd_dir, tmp_path
):
    result_df = answers.remote_carried_records(spark, odd_dir, str(tmp_path))
    exported = [
        (run["response_id"], run["run_no"], *pair)
        for run in read_json_lines(tmp_path)
        for pair in run["fields"].items()
    ]
    assert_same_rows(
        exported,
        collect_sorted_rows(
            result_df, "response_id", "run_no", "meta_key", "meta_value"
        ),
    )


def test_reserved_count_key_is_reported_and_not_exported(
    spark, odd_dir, tmp_path, written
):
    result_df = answers.remote_value_counts_export(spark, odd_dir, str(tmp_path))
    collisions_df = result_df.where("meta_key = 'count'").select("answer_id").distinct()
    assert (
        collect_sorted_rows(
            written("errors").where("error = 'key_named_count'"), "answer_id"
        )
        == collect_sorted_rows(collisions_df)
        != []
    )
    exported = [
        (response["answer_id"], count)
        for response in read_json_lines(tmp_path / "counts")
        for count in response["counts"]
    ]
    valid_rows = result_df.where("meta_key <> 'count'").collect()
    assert_same_rows(
        exported,
        [
            (row.answer_id, {row.meta_key: row.meta_value, "count": row.session_count})
            for row in valid_rows
        ],
    )


def test_sensors_without_successful_responses_are_reported(
    spark, odd_dir, tmp_path, written, ask
):
    answers.distributed_value_counts(spark, odd_dir, str(tmp_path))
    expected_sql = """
        SELECT request_id, sensor_id FROM value_responses JOIN $answers ON kind = 'values' AND id = answer_id
        GROUP BY ALL HAVING count(error) = count(*) ORDER BY ALL"""
    assert (
        collect_sorted_rows(written("silent_sensors"), "request_id", "sensor_id")
        == ask(expected_sql)
        != []
    )


def test_only_unfinished_lookups_are_queued(spark, odd_dir, tmp_path, written):
    states_df = fetches.resume_remote_fetch(spark, odd_dir, str(tmp_path))
    assert collect_sorted_rows(states_df.select("state").distinct()) == [
        ("done",),
        ("failed",),
        ("pending",),
    ]
    assert collect_sorted_rows(
        written("requests"), "query_text"
    ) == collect_sorted_rows(states_df.where("state <> 'done'"), "query_text")


def test_rejected_requests_and_failed_responses_are_written_as_errors(
    spark, odd_dir, tmp_path, written
):
    fetches.scan_remote_query(spark, odd_dir, str(tmp_path))
    errors = {row.error for row in written("errors").collect()}
    assert errors == {
        "bad_verb",
        "empty_query",
        "no_answer",
        "http_error",
        "unreadable",
    }


@pytest.mark.parametrize("kind", ["sessions", "values"])
def test_skipped_hunts_are_reported(spark, odd_dir, tmp_path, written, ask, kind):
    getattr(saved_hunts, f"saved_hunt_{kind}")(spark, odd_dir, str(tmp_path))
    skipped = ask(
        f"SELECT hunt_id, problem FROM $checked_hunts WHERE hunt_kind = '{kind}' AND problem IS NOT NULL"
    )
    assert (
        collect_sorted_rows(written("skipped"), "hunt_id", "problem")
        == sorted(skipped)
        != []
    )


def test_malformed_networks_are_reported(spark, odd_dir, tmp_path, written):
    detections.watchlist_network_hits(spark, odd_dir, str(tmp_path))
    assert {row.indicator_text for row in written("malformed_networks").collect()} == {
        "10.0.0.0/33",
        "10.0.0/8",
        None,
    }


def test_rename_raises_if_destination_exists(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        filesystem.rename(spark, str(tmp_path / "a"), str(tmp_path / "b"))


def test_read_skips_batches_superseded_by_compaction(spark, tmp_path):
    schema = spark.createDataFrame([], "key int, value int").schema
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], merge_every=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{1: 1, 2: 1}, {2: None}, {3: 3}, {1: 4}, {}, {3: 6}]
    ):
        table.write_batch(
            spark.createDataFrame(list(changes.items()), schema), batch_id
        )
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=5",
    }


def test_session_lookup_prunes_unrelated_files(spark, scattered, tmp_path):
    sessions_df = spark.range(3000).selectExpr("id AS session_id", "id * 2 AS value")
    table = SessionKeyedTable(
        spark, str(tmp_path), sessions_df.schema, ["session_id"], merge_every=2
    )
    for batch_id in range(3):
        table.write_batch(
            sessions_df.where(f"session_id div 1000 = {batch_id}"), batch_id
        )
    matched_df = table.look_up(sessions_df.where("session_id IN (3, 2999)"), before=3)
    assert collect_sorted_rows(matched_df) == [(3, 6), (2999, 5998)]
    assert len(matched_df.inputFiles()) == 2 and len(table.read().inputFiles()) > 10


def test_upsert_skips_already_processed_files(spark, tmp_path):
    write_part(tmp_path / "data", "meta_fields", field_rows((1, "action", "get")))
    run_upsert = partial(
        upkeep.session_table_upsert,
        spark,
        str(tmp_path / "data"),
        str(tmp_path / "out"),
    )
    expected = collect_sorted_rows(run_upsert())
    # Deliberately corrupt the file, preserving its size and mtime so that it appears unchanged.
    (processed_file,) = (tmp_path / "data/meta_fields.parquet").iterdir()
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert collect_sorted_rows(run_upsert()) == expected


@pytest.mark.parametrize(
    "job",
    [
        loads.ingest_query_responses,
        upkeep.compact_field_store,
        fetches.scan_remote_query,
    ],
)
def test_output_dir_cannot_be_reused_with_different_input(
    spark, empty_dir, odd_dir, tmp_path, job
):
    job(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="other input"):
        job(spark, odd_dir, str(tmp_path))


def test_cleanup_deletes_only_scratch_tables(spark):
    with ScratchTables() as scratch:
        first_df = scratch.store(spark.range(3), "first")
        second_df = scratch.replace(first_df, first_df.where("id > 0"), "second")
        materialized_df = materialize(second_df, "lasting")
    files_exist = [
        filesystem.exists(spark, df.inputFiles()[0])
        for df in (first_df, second_df, materialized_df)
    ]
    assert files_exist == [False, False, True]


def test_value_requests_are_url_encoded_or_rejected(spark, tmp_path, written):
    requests = [
        (["ip.src", None, "", "a b"], "x=1", None),
        (["a"], None, 5),
        ([None], "x=1", 5),
    ]
    responses = [
        (response_id, 1, 1, *params, 200, "{}", NOW)
        for response_id, params in enumerate(requests)
    ]
    data_dir = write_tables(tmp_path / "data", {"value_responses": responses})
    answers.remote_value_counts_export(spark, data_dir, str(tmp_path))
    query_string = "msg=values&size=160&fieldName=ip.src&fieldName=a+b&where=x%3D1&force-content-type=application%2Fjson"
    assert collect_sorted_rows(
        written("requests"), "answer_id", "arguments", "rejected"
    ) == [
        (0, query_string, None),
        (1, None, "empty_filter"),
        (2, None, "no_keys"),
    ]


def test_live_question_export_writes_flat_json_and_preserves_types(
    spark, tmp_path, written
):
    values = {"ip.src": '"80"', "size": "1.50", "[ok]": "true", "note": "null"}
    fields = ",".join(
        f'{{"group": 7, "type": "{key}", "value": {value}}}'
        for key, value in values.items()
    )
    requests = [("put", "x", None), ("get", "", None), ("get", "x", -1)]
    body = f'{{"results": {{"fields": [{fields}]}}}}'
    responses = [
        (response_id, method, "", *params, 200, body, NOW, 1)
        for response_id, (method, *params) in enumerate(requests)
    ]
    fetches.live_question_export(
        spark,
        write_tables(tmp_path / "data", {"query_responses": responses}),
        str(tmp_path),
    )
    (part_file,) = (tmp_path / "objects").glob("question_kind=sessions/volume=0/part-*")
    assert collect_sorted_rows(written("objects_index")) == [("sessions", 0, 0, 1, 1)]
    assert (
        part_file.read_text() == '{"ip_src":"80","size":1.50,"[ok]":true,"note":null}\n'
    )
    assert collect_sorted_rows(written("sessions/errors"), "response_id", "error") == [
        (1, "empty_query"),
        (2, "negative_limit"),
    ]


def test_retries_write_each_successful_response_once(spark, odd_dir, tmp_path, written):
    outcomes_df = fetches.retry_remote_fetch(spark, odd_dir, str(tmp_path))
    attempt_count, success_count, record_count = outcomes_df.agg(
        F.sum("attempts"), F.count("lookup_id"), F.sum("record_count")
    ).first()
    assert (written("errors").count(), written("records").count()) == (
        attempt_count - success_count,
        record_count,
    )


def test_resumed_retention_archives_whole_sessions_exactly_once(
    spark, sample_dir, tmp_path, written
):
    with stop_at_publishing("archive/meta_fields.parquet", after=True):
        retention.session_retention(spark, sample_dir, str(tmp_path))
    outcomes_df = retention.session_retention(spark, sample_dir, str(tmp_path))
    retained_df = read_fields(spark, str(tmp_path))
    archived_df = read_fields(spark, str(tmp_path / "archive"))
    source_df = read_fields(spark, sample_dir).distinct()
    assert (
        retained_df.count() + archived_df.count() == source_df.count()
        and source_df.subtract(retained_df.union(archived_df)).isEmpty()
    )
    archived_counts = collect_sorted_rows(
        outcomes_df.where("fate = 'archived'"), "session_id", "record_count"
    )
    assert (
        collect_sorted_rows(archived_df.groupBy("session_id").count())
        == archived_counts
        != []
    )
    with pytest.raises(ValueError, match="other input"):
        retention.session_retention(
            spark, sample_dir, str(tmp_path), cutoff="2020-01-02 00:00:00"
        )


def test_compaction_deduplicates_records_and_clusters_files_by_session(
    spark, scattered, odd_dir, tmp_path
):
    upkeep.compact_field_store(spark, odd_dir, str(tmp_path))
    compacted_df = read_fields(spark, str(tmp_path))
    assert_same_rows(
        compacted_df.collect(), read_fields(spark, odd_dir).distinct().collect()
    )
    file_counts_df = compacted_df.groupBy("session_id").agg(
        F.count_distinct("_metadata.file_name").alias("files")
    )
    assert file_counts_df.where("files > 1").count() < len(compacted_df.inputFiles())
