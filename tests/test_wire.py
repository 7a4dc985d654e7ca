"""Tests for decoding response bodies and JSON Lines. The malformed JSON is synthetic test data."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.errors import SparkRuntimeException

from fieldfold import first_value, fold_sessions
from fieldfold.plans.answers import response_audit
from fieldfold.sources.files import (
    read_field_files,
    read_saved_bodies,
    get_invalid_lines,
    usable_lines,
)
from fieldfold.sources.wire import (
    decode_lines,
    decode_responses,
    entries,
    fail_on_errors,
    flatten_fields,
)
from tests.helpers import collect_sorted_rows


def decode(spark, *bodies, status=200):
    rows = [(i, status, body) for i, body in enumerate(bodies)]
    return decode_responses(
        spark.createDataFrame(rows, "id int, status int, body string")
    )


def envelope(*entries: str) -> str:
    return '{"results": {"fields": [' + ", ".join(entries) + "]}}"


def test_body_must_be_json_object_or_array_of_objects(spark):
    bodies = [
        None,
        "",
        "null",
        "3",
        '"x"',
        "[3]",
        "[null]",
        "[[{}]]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "[]]",
        "[{},]",
    ]
    bodies += [
        "{'flags': 1}",
        '{"flags": NaN}',
        envelope('{"group": 1}')[:-1],
        envelope('{"group": 01, "type": "a"}'),
    ]
    bodies += [
        '[{}],"x":1',
        '[{}]],"content":[[{}],[{}]',
        "[{}],[{}]",
        '["{}"]',
        "{1: 2}",
    ]
    assert collect_sorted_rows(decode(spark, *bodies), "error", "envelopes") == [
        ("unreadable", None)
    ] * len(bodies)
    assert (
        collect_sorted_rows(decode(spark, "{}", "[]", ' \n[{"results": 3}] '), "error")
        == [(None,)] * 3
    )


@pytest.mark.parametrize("status, error", [(None, "no_answer"), (500, "http_error")])
def test_bad_status_is_an_error_even_with_valid_body(spark, status, error):
    assert collect_sorted_rows(
        decode(spark, "{}", status=status), "error", "body", "envelopes"
    ) == [(error, "{}", None)]


@pytest.mark.parametrize("neighbour", [[], ["3"]], ids=["fitting", "misfit"])
def test_numeric_literals_are_preserved_verbatim(spark, neighbour):
    literals = [
        "80",
        "-1",
        "-0",
        "1.50",
        "2.0",
        "1e3",
        "1577836800.125",
        "1" * 45,
        "true",
    ]
    body = envelope(*[f'{{"value" : {literal}}}' for literal in literals], *neighbour)
    assert [row.meta_value for row in flatten_fields(decode(spark, body)).collect()][
        : len(literals)
    ] == literals


def test_json_inside_string_value_is_preserved(spark):
    text = '{"value": 1.50, "closed": true} é\n\\'
    assert collect_sorted_rows(
        flatten_fields(decode(spark, envelope(json.dumps({"value": text})))),
        "meta_value",
    ) == [(text,)]


def test_schema_mismatch_does_not_affect_other_entries(spark):
    body = envelope(
        '{"group": "7", "type": 5, "id1": 1.0}',
        "[]",
        '{"group": 7, "type": "5", "id1": 1, "extra": {}}',
    )
    actual = collect_sorted_rows(
        flatten_fields(decode(spark, body)), "position", "id1", "session_id", "meta_key"
    )
    assert actual == [(1, None, None, None), (2, None, None, None), (3, 1, 7, "5")]


def test_duplicate_json_keys_use_last_value_alongside_schema_mismatch(spark):
    body = envelope(
        '{"group": 1, "group": 7, "type": "a", "value": 1, "value": "x"}',
        '{"group": "8", "type": "b"}',
    )
    actual = collect_sorted_rows(
        flatten_fields(decode(spark, body)),
        "position",
        "session_id",
        "meta_key",
        "meta_value",
    )
    assert actual == [(1, 7, "a", "x"), (2, None, "b", None)]


def test_json_keys_support_unicode_escapes(spark):
    body = envelope(r'{"gr\u006fup": 7, "t\u0079pe": 5, "va\u006Cue": 1.50}')
    assert collect_sorted_rows(
        flatten_fields(decode(spark, body)), "session_id", "meta_key", "meta_value"
    ) == [(7, None, "1.50")]


def test_line_must_contain_exactly_one_json_object(spark):
    record = '{"group":7,"type":"a"}'
    lines = [
        record + suffix for suffix in ("", ',"value":"x"', f",{record}", "]}", record)
    ]
    decoded = decode_lines(
        spark.createDataFrame(list(enumerate(lines)), "id int, line_text string")
    )
    assert collect_sorted_rows(decoded.where("entry IS NOT NULL"), "id") == [(0,)]


def test_mark_texts_distinguishes_strings_from_other_types(spark):
    body = envelope(
        '{"value": "80"}',
        '{"value": 80}',
        r'{"\u0076alue": ""}',
        '{"value": true}',
        "{}",
    )
    decoded = decode_responses(
        spark.createDataFrame([(200, body)], "status int, body string"), mark_texts=True
    )
    assert [row.meta_value for row in flatten_fields(decoded).collect()] == [
        '"80',
        "80",
        '"',
        "true",
        None,
    ]


def test_envelope_boundaries_do_not_affect_output(spark):
    entries = [json.dumps({"group": i // 2, "type": "k", "value": i}) for i in range(5)]
    split_bodies = [
        f'[{envelope(*entries[:i])}, {{"flags": 0}}, {envelope(*entries[i:])}]'
        for i in range(6)
    ]
    unsplit_rows = collect_sorted_rows(
        flatten_fields(decode(spark, envelope(*entries)))
    )
    assert collect_sorted_rows(flatten_fields(decode(spark, *split_bodies))) == sorted(
        unsplit_rows * len(split_bodies), key=lambda row: row[0]
    )


def reference_decode(body: str) -> list[tuple] | None:
    def int_or_none(value: object) -> int | None:
        return value if type(value) is int else None

    def parse_entry(entry: dict) -> tuple:
        key, value = entry.get("type"), entry.get("value")
        text = (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
        return (
            int_or_none(entry.get("id1")),
            int_or_none(entry.get("group")),
            key if type(key) is str else None,
            text,
        )

    try:
        content = json.loads(body, parse_float=type("NumberText", (str,), {}))
    except ValueError:
        return None
    envelopes = content if isinstance(content, list) else [content]
    if not all(isinstance(item, dict) for item in envelopes):
        return None
    field_lists = [
        item["results"].get("fields")
        for item in envelopes
        if isinstance(item.get("results"), dict)
    ]
    raw_entries = [
        entry for fields in field_lists if isinstance(fields, list) for entry in fields
    ]
    return [
        parse_entry(entry if isinstance(entry, dict) else {}) for entry in raw_entries
    ]


def test_fuzzed_bodies_match_python_reference_decoder(spark):
    rng = random.Random(5)
    valid_body = envelope(
        '{"id1": 12, "group": 70, "type": "a", "value": 1.50}',
        '{"type": "3", "x": [], "value": "b\\n"}',
    )
    bodies = []
    for _ in range(5000):
        chars = list(rng.choice([valid_body, f'[{valid_body}, {{"flags": 10}}]']))
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randrange(len(chars))
            chars[offset : offset + rng.choice([0, 1, 1, 5])] = rng.choice(
                [*'{}[]",:.e1\\ \n', "", "null", "true"]
            )
        bodies.append("".join(chars))
    for row in (
        decode(spark, *bodies).select("id", entries().alias("entries")).collect()
    ):
        actual = row.entries and [
            (entry.id1, entry.session_id, entry.meta_key, entry.meta_value)
            for entry in row.entries
        ]
        assert actual == reference_decode(bodies[row.id]), bodies[row.id]


def test_strict_mode(spark, odd_dir):
    assert fail_on_errors(decode(spark, "{}", "[]"), "id").count() == 2
    with pytest.raises(SparkRuntimeException, match="id 1 failed: unreadable"):
        fail_on_errors(decode(spark, "{}", "{"), "id").count()
    with pytest.raises(SparkRuntimeException, match="response_id"):
        response_audit(spark, odd_dir, strict=True).count()


def test_saved_bodies_support_multiline_json(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        json.dumps({"results": {"fields": [{"group": 0, "type": "a"}]}}, indent=2)
    )
    (tmp_path / "cut.json").write_text('{"results": {')
    decoded = read_saved_bodies(spark, str(tmp_path))
    assert collect_sorted_rows(decoded, "error") == [(None,), ("unreadable",)]
    assert collect_sorted_rows(flatten_fields(decoded), "session_id", "meta_key") == [
        (0, "a")
    ]


def test_field_files_preserve_line_order_across_partitions(spark, configured, tmp_path):
    for name in "ab":
        lines = [
            json.dumps({"group": i // 50, "type": "k", "value": f"{name}{i}"})
            for i in range(100)
        ]
        (tmp_path / f"{name}.jsonl").write_text(
            "\n".join([*lines, "-- cut", '{"type": "k"}', '{"group": 1}'])
        )
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    ):
        decoded = read_field_files(spark, str(tmp_path))
        first_values = fold_sessions(
            usable_lines(decoded), ["k"], first_value, order="line_id"
        )
        assert collect_sorted_rows(first_values) == [(0, "a0"), (1, "a50")]
        assert collect_sorted_rows(
            fold_sessions(usable_lines(decoded), ["k"], order="line_id")
        ) == [(0, "b49"), (1, "b99")]
        assert collect_sorted_rows(get_invalid_lines(decoded), "error") == sorted(
            [("no_group",), ("no_type",), ("unreadable",)] * 2
        )
