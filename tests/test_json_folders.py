"""Tests for incrementally loading a folder of JSON files. The malformed lines are synthetic."""

from __future__ import annotations

import json
from functools import partial

import pytest

from fieldfold import load_json_folder
from tests.helpers import collect_sorted_rows, stop_at_publishing


def record(value: str, id1: int | None = None) -> dict:
    return {"id1": id1, "group": 1, "type": "k", "value": value}


def lines(*records: object) -> str:
    return "\n".join(map(json.dumps, records))


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def load(spark, source, tmp_path):
    run_load = partial(load_json_folder, spark, str(source), str(tmp_path / "out"))
    return lambda **options: collect_sorted_rows(
        run_load(**options), "file_name", "line_no", "meta_value", "copies"
    )


def test_incremental_load_matches_source_and_reads_only_changed_files(
    spark, source, load, tmp_path
):
    assert load() == []
    (source / "a é+.jsonl").write_text(
        lines(record("first", 7), "junk", record("no id"))
    )
    assert (
        load()
        == load()
        == [("a é+.jsonl", 1, "first", 1), ("a é+.jsonl", 3, "no id", 1)]
    )

    (source / "b.jsonl").write_text(lines(record("copy", 7)))
    with stop_at_publishing("loads/load=2", after=True):
        load()
    assert load() == [("a é+.jsonl", 3, "no id", 1), ("b.jsonl", 1, "copy", 2)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/loads/load=2/records")), "file_name"
    ) == [("b.jsonl",)]

    (source / "a é+.jsonl").write_text(lines(record("rewritten")))
    assert load() == [("a é+.jsonl", 1, "rewritten", 1), ("b.jsonl", 1, "copy", 1)]
    bad_lines_df = spark.read.parquet(str(tmp_path / "out/loads/*/bad_lines"))
    assert collect_sorted_rows(bad_lines_df) == [
        ("a é+.jsonl", 2, '"junk"', "unreadable")
    ]


def test_line_numbers_are_consecutive_across_input_splits(configured, source, load):
    (source / "large.jsonl").write_text(
        lines(*(record(str(line_no)) for line_no in range(1, 201)))
    )
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        }
    ):
        assert load() == [
            ("large.jsonl", line_no, str(line_no), 1) for line_no in range(1, 201)
        ]


def test_loads_response_bodies_and_quarantines_malformed_input(
    spark, source, load, tmp_path
):
    (source / "good.json").write_text(
        json.dumps({"results": {"fields": [{}, record("x")]}}, indent=1)
    )
    (source / "cut.json").write_text('{"results": {')
    (source / "empty.json").write_text("[]")
    assert load(bodies=True) == [("good.json", 2, "x", 1)]
    bad_lines_df = spark.read.parquet(str(tmp_path / "out/loads/load=0/bad_lines"))
    assert collect_sorted_rows(bad_lines_df, "file_name", "error") == [
        ("cut.json", "unreadable"),
        ("good.json", "no_group"),
    ]
