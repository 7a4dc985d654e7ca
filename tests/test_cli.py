"""Test the command-line interface."""

from __future__ import annotations

import shlex
from functools import partial

import pytest

from fieldfold import Endpoint, HttpTransport, RemoteDatabase
from fieldfold.catalog import discover_jobs
from fieldfold.cli import main
from tests.fake_database import FakeConnection
from tests.helpers import field_rows, read_json_lines, collect_sorted_rows
from tests.odd_tables import write_tables


@pytest.fixture
def run(spark, tmp_path):
    records = field_rows(
        (1, "service", "080"),
        (1, "ip.src", "a"),
        (1, "time", "5"),
        (2, "action", "POST"),
        (2, "ip.src", "b"),
    )
    data_dir = write_tables(tmp_path / "data", {"meta_fields": records})
    return lambda command: main(
        [*shlex.split(command.format(out=tmp_path / "out")), "--data", data_dir]
    )


def test_values_command(run, tmp_path):
    run(
        "values --keys ip.src --number service=80 --equals action=post --ignore-case --any --output {out}"
    )
    assert read_json_lines(tmp_path / "out") == [
        {"ip.src": "a", "count": 1},
        {"ip.src": "b", "count": 1},
    ]


def test_sessions_command(run, tmp_path):
    run(
        "sessions --keys ip.src --exists ip.src --until '1970-jan-01 00:00:05' --output {out}"
    )
    assert read_json_lines(tmp_path / "out") == [
        {"session_id": 1, "ip_src": "a", "position": 1}
    ]


def test_supports_mixed_and_or_filters(spark, run, tmp_path):
    run(
        "wide --equals ip.src=a --equals action=POST --or --number service=80 --exists time --output {out}"
    )
    first_values_df = spark.read.parquet(str(tmp_path / "out/first_values"))
    assert [row.asDict() for row in first_values_df.collect()] == [
        {
            "session_id": 1,
            "ip_src": "a",
            "service": "080",
            "time": "5",
            "ts": "1970-01-01 00:00:05",
        }
    ]


def test_bare_flag_outputs_only_requested_keys(run, tmp_path):
    run("sessions --keys ip.src --equals action=POST --bare --output {out}")
    assert read_json_lines(tmp_path / "out") == [{"ip_src": "b"}]


def test_load_command(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.jsonl").write_text('{"group": 1, "type": "k"}')
    main(["load", str(tmp_path / "in"), "--output", str(tmp_path / "out")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/fields")), "file_name", "line_no"
    ) == [("a.jsonl", 1)]


def test_full_command(spark, run, tmp_path):
    run("full --equals action=POST --output {out}")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (2, {"action": ["POST"], "ip.src": ["b"]})
    ]


@pytest.mark.parametrize(
    "command, objects",
    [
        (
            "sessions --remote x --limit 1",
            [{"session_id": 0, "sessionid": 0, "alias_host": "b0", "position": 1}],
        ),
        (
            "sessions --remote x --limit 2 --bare",
            [{"sessionid": n, "alias_host": f"b{n}"} for n in (0, 1)],
        ),
        (
            "values --remote service=80 --keys ip.src --size 2",
            [{"ip.src": n, "count": n} for n in (7, 8)],
        ),
    ],
)
def test_remote_queries_use_same_output_format_as_local_queries(
    spark, monkeypatch, tmp_path, command, objects
):
    transport = HttpTransport(
        Endpoint(), connections=1, connect=partial(FakeConnection, tmp_path)
    )
    monkeypatch.setattr(
        RemoteDatabase,
        "from_session",
        lambda session: RemoteDatabase(session, Endpoint(), transport),
    )
    main([*shlex.split(command), "--output", str(tmp_path / "out")])
    assert read_json_lines(tmp_path / "out") == objects


def test_run_command_passes_arguments_to_job(spark, run, tmp_path):
    run("run session_by_id --set session_id=2 --result {out}")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "meta_value"
    ) == [("POST",), ("b",)]


@pytest.mark.parametrize(
    "line",
    [
        "values --keys a --output {out}",
        "run key_counts --set nothing=1",
        "run no_such_job",
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line):
    with pytest.raises(SystemExit):
        run(line)
    assert "error:" in capsys.readouterr().err


def test_list_command_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())
    assert all(line.endswith(".") for line in lines)
