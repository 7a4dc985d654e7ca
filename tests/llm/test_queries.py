"""Test the corpus jobs against their reference SQL and on empty tables."""

from __future__ import annotations

import pytest

from fieldfold.expected import get_expected_sql
from fieldfold.llm import queries
from fieldfold.operators import joins
from tests.compare import assert_matches_sql
from tests.helpers import collect_sorted_rows

QUERIES_WITH_SQL = [
    "repeated_passages",
    "benchmark_overlap",
    "exact_copies",
    "archived_pages",
    "near_copy_components",
]
QUERIES_WITHOUT_SQL = [
    "document_languages",
    "language_model_scores",
    "personal_data_spans",
    "stratified_shards",
    "packed_pieces",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_data(spark, scattered, messy_dir, tidy_dir, name):
    job = getattr(queries, name)
    assert (
        assert_matches_sql(job(spark, messy_dir), get_expected_sql(job), tidy_dir) > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    job = getattr(queries, name)
    assert (
        assert_matches_sql(job(spark, sample_dir), get_expected_sql(job), sample_dir)
        > 0
    )


@pytest.mark.parametrize(
    "name",
    ["benchmark_overlap", "exact_copies", "archived_pages", "near_copy_components"],
)
def test_matches_sql_with_all_groups_salted(
    spark, scattered, monkeypatch, tidy_dir, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    job = getattr(queries, name)
    assert assert_matches_sql(job(spark, tidy_dir), get_expected_sql(job), tidy_dir) > 0


def test_salting_preserves_shard_assignments(spark, scattered, monkeypatch, tidy_dir):
    unsalted_rows = collect_sorted_rows(queries.stratified_shards(spark, tidy_dir))
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    assert (
        collect_sorted_rows(queries.stratified_shards(spark, tidy_dir)) == unsalted_rows
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_return_no_rows(spark, no_documents_dir, name):
    assert getattr(queries, name)(spark, no_documents_dir).collect() == []
