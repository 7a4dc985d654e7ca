"""Test substring deduplication by window-length doubling against brute-force window counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from fieldfold.llm import substring_dedup
from fieldfold.llm.parcels import build_entries
from fieldfold.llm.substring_dedup import (
    remove_duplicate_substrings,
    find_duplicate_spans_by_length,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_corpus, words_of


def find_duplicate_positions(texts: list[str], length: int) -> list[set[int]]:
    windows_by_doc = [
        list(zip(*(words[offset:] for offset in range(length))))
        for words in map(words_of, texts)
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    starts_by_doc = [
        [start for start, window in enumerate(windows) if counts[window] > 1]
        for windows in windows_by_doc
    ]
    return [
        {start + offset for start in starts for offset in range(length)}
        for starts in starts_by_doc
    ]


def expand_spans(spans) -> list[int]:
    return [position for start, end in spans for position in range(start, end)]


def make_binary_vocab_texts() -> list[str]:
    """Generate texts from a two-word vocabulary, so nearly all short windows repeat by chance but few long ones do."""
    rng = random.Random(4)
    return [" ".join(rng.choices("ht", k=rng.randrange(60))) for _ in range(25)]


@pytest.mark.parametrize("min_words", [1, 13])
def test_removes_exactly_the_duplicate_windows(spark, min_words):
    texts = [*make_binary_vocab_texts(), "unique"]
    rows = collect_sorted_rows(
        remove_duplicate_substrings(make_corpus(spark, texts), min_words, sweeps=3)
    )
    for row, text, duplicate_positions in zip(
        rows, texts, find_duplicate_positions(texts, min_words), strict=True
    ):
        _, n_words, n_removed, spans, deduped_text = row
        assert (n_words, n_removed, expand_spans(spans)) == (
            len(words_of(text)),
            len(duplicate_positions),
            sorted(duplicate_positions),
        )
        assert words_of(deduped_text) == [
            word
            for position, word in enumerate(words_of(text))
            if position not in duplicate_positions
        ]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "\tKeep  this\n\none two\tthree\nand this ",
        "one  two three",
        " untouched\n",
    ]
    assert collect_sorted_rows(
        remove_duplicate_substrings(make_corpus(spark, texts), 3), "doc_id", "text"
    ) == [
        (0, "\tKeep  this\n\nand this "),
        (1, ""),
        (2, " untouched\n"),
    ]


def test_doubling_stops_when_no_duplicates_remain(spark):
    texts = make_binary_vocab_texts()
    rows = find_duplicate_spans_by_length(
        make_corpus(spark, texts), shortest=5, sweeps=1
    ).collect()
    positions_by_length = {
        length: find_duplicate_positions(texts, length) for length in (5, 10, 20, 40)
    }
    assert not any(positions_by_length[40])
    expected = {
        (doc_id, length): sorted(positions)
        for length in positions_by_length
        for doc_id, positions in enumerate(positions_by_length[length])
        if positions
    }
    assert {
        (row.doc_id, row.length): expand_spans(row.spans) for row in rows
    } == expected


def test_skewed_window_hash_is_spread_across_buckets():
    windows = build_entries(
        substring_dedup._WINDOW_DTYPE, 6000, high=7, doc_id=np.arange(6000)
    )
    assert (
        max(
            substring_dedup._partition_by_hash(windows, buckets=10)[
                "entries"
            ].to_pylist()
        )
        < 800
    )
