"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

from collections import Counter

import pytest

from fieldfold.expected import expand_subqueries
from fieldfold.plans import estimates
from tests.compare import open_tables
from tests.helpers import field_rows
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def varied_dir(spark, tmp_path_factory):
    """Write data whose cardinality far exceeds sketch capacity, with values just inside and outside the thresholds."""
    sizes = (
        [str(number) for number in range(39_400)] + ["999999"] * 401 + ["888888"] * 199
    )
    sessions = [
        (("size", size), ("direction", "inbound"), ("service", "80"), ("ip.src", size))
        for size in sizes
    ]
    records = [
        (session_id, *pair)
        for session_id, pairs in enumerate(sessions)
        for pair in pairs
    ]
    return write_tables(
        tmp_path_factory.mktemp("varied"),
        {"meta_fields": field_rows(*records)},
        parts=3,
    )


@pytest.fixture(params=["odd_dir", "sample_dir", "varied_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    """Return a function that runs SQL and returns the rows as a dict keyed by the first two columns."""
    with open_tables(data_dir) as database:
        yield lambda sql: {
            row[:2]: row[2:] for row in database.sql(expand_subqueries(sql)).fetchall()
        }


def collect_by_key(df):
    return {row[:2]: row[2:] for row in df.collect()}


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=3)


def test_approx_key_cardinality_is_within_tolerance(spark, data_dir, exact):
    expected = exact("""
        SELECT sensor_id, meta_key, count(*), count(DISTINCT meta_value), count(DISTINCT session_id)
        FROM meta_fields WHERE meta_value IS NOT NULL GROUP BY ALL""")
    actual = collect_by_key(estimates.approx_key_cardinality(spark, data_dir))
    assert actual == {group: close_to(counts) for group, counts in expected.items()}
    assert all(actual[group][0] == expected[group][0] for group in expected)


def test_approx_heavy_values_are_within_error_bounds(spark, data_dir, exact):
    expected = exact(
        "SELECT meta_key, meta_value, count(*) FROM meta_fields WHERE meta_value IS NOT NULL GROUP BY ALL"
    )
    totals = Counter()
    for (key, _), (count,) in expected.items():
        totals[key] += count
    actual = collect_by_key(estimates.approx_heavy_values(spark, data_dir))
    assert actual.keys() >= {
        pair for pair, (count,) in expected.items() if count >= 0.01 * totals[pair[0]]
    }
    for pair, (key_rows, estimate) in actual.items():
        assert key_rows == totals[pair[0]]
        assert (
            expected[pair][0] >= 0.005 * key_rows >= abs(estimate - expected[pair][0])
        )


def test_approx_size_quantiles_are_within_rank_error(spark, data_dir, exact):
    sizes_by_group = exact("""
        SELECT v['direction'], v['service']::BIGINT, list(v['size']::BIGINT) FROM $sessions
        WHERE v['direction'] IS NOT NULL
            AND regexp_full_match(v['service'] || ' ' || v['size'], '[0-9]{1,18} [0-9]{1,18}')
        GROUP BY ALL""")
    actual = collect_by_key(estimates.approx_size_quantiles(spark, data_dir))
    assert actual.keys() == sizes_by_group.keys()
    for group, (count, *quantiles) in actual.items():
        (sizes,) = sizes_by_group[group]
        assert count == len(sizes) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.95, 0.99), quantiles):
            assert quantile in sizes
            assert sum(size < quantile for size in sizes) / count <= probability + 0.005
            assert (
                sum(size <= quantile for size in sizes) / count >= probability - 0.005
            )


def test_approx_rolling_sources_and_daily_sketches_are_within_tolerance(
    spark, data_dir, exact, tmp_path
):
    sources_sql = """(
        SELECT DISTINCT coalesce(site, 'unknown') AS site, stored_at::DATE AS stored_day, meta_value
        FROM meta_fields LEFT JOIN sensors USING (sensor_id) WHERE meta_key = 'ip.src' AND meta_value IS NOT NULL)"""
    expected = exact(f"""
        SELECT site, today, count(DISTINCT meta_value) FILTER (stored_day = today), count(DISTINCT meta_value)
        FROM (SELECT DISTINCT site, stored_day AS today FROM {sources_sql}) JOIN {sources_sql} USING (site)
        WHERE today - stored_day BETWEEN 0 AND 6 GROUP BY ALL""")
    actual = collect_by_key(
        estimates.approx_rolling_sources(spark, data_dir, str(tmp_path))
    )
    assert actual == {group: close_to(counts) for group, counts in expected.items()}

    expected_2020 = exact(
        f"SELECT site, count(DISTINCT meta_value) FROM {sources_sql} WHERE year(stored_day) = 2020 GROUP BY ALL"
    )
    sketches_df = spark.read.parquet(str(tmp_path / "daily_sources"))
    estimates_df = estimates.sources_between(sketches_df, "2020-01-01", "2020-12-31")
    assert dict(estimates_df.collect()) == close_to(dict(list(expected_2020)))
