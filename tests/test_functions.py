"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fieldfold.functions.names import (
    column_names,
    validate_keys,
    normalize_column_names,
)
from fieldfold.functions.network import ipv4_to_long, last_labels, prefix_length
from fieldfold.functions.times import (
    hour_start,
    parse_epoch_seconds,
    format_epoch_time,
    week_start,
)
from fieldfold.functions.values import (
    normalize_name,
    as_number,
    contains_ignore_case,
    equals_ignore_case,
    bit_length,
)
from tests.helpers import evaluate


def check(spark, expression, cases):
    assert evaluate(spark, expression, list(cases)) == list(cases.values())


def test_as_number_accepts_only_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "-1", "+1", " 1", "1\n", "1.0", "n/a", "٨٠", "1" * 19]
    )
    check(
        spark,
        as_number("text"),
        {"0": 0, "080": 80, "9" * 18: 10**18 - 1, **invalid_cases},
    )


def test_bit_length_counts_binary_digits(spark):
    check(spark, bit_length("text"), {"0": 1, "255": 8, "256": 9, "x": None})


def test_normalize_name_lowercases_and_trims_only_spaces(spark):
    check(
        spark,
        normalize_name("text"),
        {" Ann ": "ann", "\tAnn": "\tann", "ЖУК": "жук", "  ": None, None: None},
    )


def test_case_is_ignored_for_ascii_letters_only(spark):
    check(
        spark,
        equals_ignore_case("text", "post.é"),
        {"POST.é": True, "POST.É": False, "poſt.é": False, "postxé": False},
    )


def test_contains_ignore_case_escapes_regex_metacharacters(spark):
    check(
        spark,
        contains_ignore_case("text", "a\\E (b*"),
        {"x\nA\\e (B*y": True, "a\\E (bb": False, None: None},
    )


def test_format_epoch_time_ignores_session_time_zone_dst_gap(spark):
    cases = {
        "1583634600": "2020-03-08 02:30:00",
        "0": "1970-01-01 00:00:00",
        "9999999999": "2286-11-20 17:46:39",
    }
    check(spark, format_epoch_time("text"), {**cases, "1583634600000": None})


def test_hour_start_and_week_start_truncate_in_utc(spark):
    timestamp = F.col("text").cast("timestamp_ntz")
    check(
        spark,
        hour_start(timestamp),
        {"2020-03-08 02:59:59.999": datetime(2020, 3, 8, 2)},
    )
    check(
        spark,
        week_start(timestamp),
        {"2020-01-05 23:59:59": date(2019, 12, 30), "2020-01-06": date(2020, 1, 6)},
    )


@pytest.mark.parametrize(
    "literal", ["2020-jan-01 00:00:00", "2020-JAN-01 00:00:00", "2020-01-01 00:00:00"]
)
def test_parse_epoch_seconds_accepts_valid_literals(literal):
    assert parse_epoch_seconds(literal) == 1577836800


@pytest.mark.parametrize(
    "literal", ["", "2020-jan-01", "2020-foo-01 00:00:00", "2020-feb-30 00:00:00"]
)
def test_parse_epoch_seconds_rejects_malformed_literals(literal):
    with pytest.raises(ValueError):
        parse_epoch_seconds(literal)


def test_ipv4_to_long_converts_only_valid_addresses(spark):
    invalid_cases = dict.fromkeys(
        ["1.2.3", "1.2.3.256", "1.2.3.4.5", "1.2.3.4\n", "::1", "1.2.3.0004", None]
    )
    check(
        spark,
        ipv4_to_long("text"),
        {
            "0.0.1.1": 257,
            "010.0.0.0": 10 << 24,
            "255.255.255.255": 2**32 - 1,
            **invalid_cases,
        },
    )


def test_prefix_length_parses_only_valid_cidr_blocks(spark):
    check(
        spark,
        prefix_length("text"),
        {"1.2.3.4/0": 0, "1.2.3.4/08": 8, "1.2.3.4/33": None, "1.2.3/8": None},
    )


def test_last_labels_returns_domain_suffix(spark):
    check(
        spark,
        last_labels("text", F.lit(2)),
        {"up.bad.test": "bad.test", "test": "test"},
    )


@pytest.mark.parametrize("keys", [["a.b", "a_b"], ["Host", "host"], ["Session.Id"]])
def test_colliding_column_names_are_rejected(keys):
    with pytest.raises(ValueError, match="would share"):
        column_names(keys, reserved=["session_id"])


def test_validate_keys_deduplicates_and_rejects_empty_keys():
    assert validate_keys("ip.src") == validate_keys(["ip.src", "ip.src"]) == ["ip.src"]
    for keys in (None, [], "", ["a", ""]):
        with pytest.raises(ValueError):
            validate_keys(keys)


def test_dotted_columns_are_renamed(spark):
    assert normalize_column_names(spark.sql("SELECT 1 AS `a.b.c`, 2 AS d")).columns == [
        "a_b_c",
        "d",
    ]
