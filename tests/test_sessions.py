"""Tests for session aggregation, filtering and counting on tables small enough to verify manually."""

from __future__ import annotations

import pytest

from fieldfold import (
    all_values,
    commonest,
    contains,
    count_values,
    equals,
    equals_number,
    exists,
    first_value,
    fold_sessions,
    hydrate,
    last_value,
    matching_sessions,
    number_between,
    query_sessions,
    time_between,
)
from fieldfold.operators.counts import pivot_counts
from fieldfold.operators.feeds import summarize_feed_runs
from fieldfold.operators.selection import limit_sessions, filter_by_id_range
from fieldfold.operators.wide import (
    unique_column_names,
    collect_key_columns,
    build_key_catalog,
)
from tests.helpers import make_fields, collect_sorted_rows


@pytest.fixture(scope="module")
def fields(spark):
    return make_fields(
        spark,
        (7, "time", "1577836800"),
        (7, "alias.host", "b.example"),
        (0, "service", "080"),
        (7, "alias.host", "a.example"),
        (7, "alias.host", "b.example"),
        (9, "service", "n/a"),
        (9, "alias.host", "b.example"),
        (9, "alias.host", None),
        (5, "action", None),
    ).checkpoint()


@pytest.mark.parametrize(
    "pick, expected",
    [
        (last_value, [(0, None), (5, None), (7, "b.example"), (9, None)]),
        (first_value, [(0, None), (5, None), (7, "b.example"), (9, "b.example")]),
        (
            all_values,
            [
                (0, []),
                (5, []),
                (7, ["b.example", "a.example", "b.example"]),
                (9, ["b.example"]),
            ],
        ),
    ],
)
def test_session_aggregations(fields, pick, expected):
    assert (
        collect_sorted_rows(
            fold_sessions(fields, ["alias.host"], pick, keep_empty=True)
        )
        == expected
    )


def test_session_filters(fields):
    cases = [
        (equals("alias.host", "a.example"), [7]),
        (equals("alias.host", "A.Example"), []),
        (equals("alias.host", "A.Example", ignore_case=True), [7]),
        (equals_number("service", 80), [0]),
        (number_between("service", high=79), []),
        (number_between("service", 80, 81), [0]),
        (contains("service", "/A"), [9]),
        (exists("action"), []),
        (exists("service") & exists("alias.host"), [9]),
        (exists("time") | (exists("service") & exists("alias.host")), [7, 9]),
        (time_between("2020-jan-01 00:00:00", "2020-jan-01 00:00:00"), [7]),
        (time_between(end="2019-dec-31 23:59:59"), []),
        (time_between(), [7]),
    ]
    for predicate, expected in cases:
        assert [
            row[0] for row in collect_sorted_rows(matching_sessions(fields, predicate))
        ] == expected


def test_combining_filters_with_and_keyword_raises_type_error(spark):
    with pytest.raises(TypeError):
        exists("a") and exists("b")


def test_filter_matches_values_discarded_by_aggregation(fields):
    sessions = query_sessions(fields, ["alias.host"], equals("alias.host", "a.example"))
    assert collect_sorted_rows(sessions) == [(7, "b.example", 1)]


def test_session_without_selected_keys_is_excluded(fields):
    assert collect_sorted_rows(
        query_sessions(fields, ["alias.host"], exists("service"), limit=None)
    ) == [(9, None)]


@pytest.mark.parametrize(
    "limit, expected", [(0, []), (2, [1, 2, 3, 4, 5]), (5000, list(range(1, 10)))]
)
def test_limit_returns_complete_sessions(fields, limit, expected):
    assert (
        sorted({row.id1 for row in limit_sessions(fields, limit).collect()}) == expected
    )


def test_hydrate_ignores_duplicate_ids(spark, fields):
    ids = spark.createDataFrame([(0,), (0,), (99,), (None,)], "session_id bigint")
    assert hydrate(fields, ids).count() == fields.where("session_id = 0").count()


@pytest.mark.parametrize(
    "low, high, expected", [(8, None, {8, 9}), (None, 2, {1, 2}), (3, 3, {3})]
)
def test_id_range_bounds_are_optional(fields, low, high, expected):
    assert {
        row.id1 for row in filter_by_id_range(fields, low, high).collect()
    } == expected


def test_count_values_counts_distinct_sessions_by_default(fields):
    counts = count_values(fields, "alias.host")
    assert collect_sorted_rows(counts, "meta_value", "session_count") == [
        ("a.example", 1),
        ("b.example", 2),
    ]
    assert collect_sorted_rows(
        count_values(fields, "alias.host", occurrences=True), "occurrence_count"
    ) == [(1,), (3,)]


def test_pivoted_top_counts_fill_one_key_per_row_and_break_ties_by_lowest_value(fields):
    keys = ["alias.host", "service"]
    pivoted_df = pivot_counts(commonest(count_values(fields, keys), 1), keys)
    assert collect_sorted_rows(
        pivoted_df, "alias_host", "service", "session_count"
    ) == [(None, "080", 1), ("b.example", None, 2)]


def test_non_contiguous_session_produces_two_runs(fields):
    runs = collect_sorted_rows(
        summarize_feed_runs(fields), "run_no", "session_id", "record_count"
    )
    assert runs == [(1, 7, 2), (2, 0, 1), (3, 7, 2), (4, 9, 3), (5, 5, 1)]


def test_filter_applies_to_session_and_occurrence_counts(fields):
    predicate = exists("time")
    assert collect_sorted_rows(
        count_values(fields, "alias.host", predicate, occurrences=True),
        "occurrence_count",
    ) == [(1,), (2,)]
    assert collect_sorted_rows(count_values(fields, where=predicate), "meta_key") == [
        ("alias.host",),
        ("alias.host",),
        ("time",),
    ]


def test_wide_table_has_no_key_limit(spark):
    fields_df = spark.range(10_050).selectExpr(
        "0 AS session_id", "concat('key.', id) AS meta_key", "'x' AS meta_value"
    )
    assert len(collect_key_columns(build_key_catalog(fields_df))) == 10_050


def test_colliding_keys_get_unique_column_names():
    assert unique_column_names(
        ["a.b", "A_b", "a_b_2", "TS", "session.id"], ["session_id", "ts"]
    ) == {
        "A_b": "A_b",
        "TS": "TS_2",
        "a.b": "a_b_3",
        "a_b_2": "a_b_2",
        "session.id": "session_id_2",
    }
