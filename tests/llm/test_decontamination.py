"""Tests for contaminated span detection, removal and the benchmark size check."""

from __future__ import annotations

import pytest

from fieldfold.llm.decontamination import (
    cut_contaminated,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_corpus

TEXTS = [
    "(Say: ONE, two; three four!) Then go on.",
    "one two four three",
    None,
    "go on, go",
]
ITEMS = [
    ("b", "one two three four"),
    ("a", "Go on"),
    ("a", "two three four"),
    (None, "say"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id string, text string")


@pytest.mark.parametrize("index_bytes", [1 << 20, 200], ids=["whole", "in_parts"])
def test_merges_matches_into_spans_and_removes_contamination(
    spark, benchmark, index_bytes
):
    docs_df = make_corpus(spark, TEXTS)
    matches_df = find_contamination(
        docs_df, benchmark, window_words=3, index_bytes=index_bytes
    )
    assert collect_sorted_rows(matches_df) == [
        (0, 8, 7, [(0, 5), (6, 8)], ["a", "b"]),
        (1, 4, 0, [], []),
        (2, 0, 0, [], []),
        (3, 3, 2, [(0, 2)], ["a"]),
    ]
    assert collect_sorted_rows(cut_contaminated(docs_df, matches_df)) == [
        (0, "(Then "),
        (1, TEXTS[1]),
        (2, ""),
        (3, "go"),
    ]
    assert collect_sorted_rows(drop_contaminated(docs_df, matches_df)) == [
        (1, TEXTS[1]),
        (2, None),
    ]


def test_empty_benchmark_produces_no_matches(spark, benchmark):
    matches_df = find_contamination(make_corpus(spark, TEXTS), benchmark.limit(0))
    assert collect_sorted_rows(matches_df, "doc_id", "n_words", "n_hit") == [
        (0, 8, 0),
        (1, 4, 0),
        (2, 0, 0),
        (3, 3, 0),
    ]
