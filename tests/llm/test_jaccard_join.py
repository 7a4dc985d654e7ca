"""Test the Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from fieldfold.llm.jaccard_join import JaccardJoin
from fieldfold.llm.shingle_sets import (
    BOTH_SIDES,
    Tile,
    build_bitmap,
    build_shingle_sets,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    ascii_lower,
    make_corpus,
    replace_random_words,
    random_text,
    words_of,
)


def make_shingles(text: str | None, size: int) -> frozenset:
    words = words_of(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def families() -> list[str | None]:
    """Generate text variants with similarities near the thresholds and sizes on both sides of a band boundary."""
    rng = random.Random(6)
    texts = [None, "", "a", "A", "a b"]
    for num_words in (20, 68, 135):
        base_text = random_text(rng, num_words)
        for _ in range(30):
            truncated_text = " ".join(
                base_text.split(" ")[: num_words - rng.randrange(num_words // 6)]
            )
            texts.append(
                replace_random_words(
                    rng, truncated_text, rng.randrange(num_words // 20 + 1)
                )
            )
    # Sets of 20, 17 and 16 two-word shingles, giving Jaccard similarities of exactly 0.85 and 0.8 to the first.
    return texts + [
        " ".join(f"w{index}" for index in range(num_words))
        for num_words in (21, 18, 17)
    ]


@pytest.mark.parametrize(
    "size, threshold, block_sets", [(2, "0.85", 4), (5, "0.8", 1024), (1, "0.4", 9)]
)
def test_join_matches_brute_force_regardless_of_tile_size(
    spark, size, threshold, block_sets
):
    texts = families()
    shingle_sets = [make_shingles(text, size) for text in texts]
    similarity = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]) or 1,
        )
        for a, b in combinations(range(len(texts)), 2)
    }
    edges = [pair for pair in similarity if similarity[pair] >= Fraction(threshold)]
    component_labels = list(range(len(texts)))
    for a, b in edges:
        merged_labels = {component_labels[a], component_labels[b]}
        component_labels = [
            min(merged_labels) if label in merged_labels else label
            for label in component_labels
        ]

    join = JaccardJoin(make_corpus(spark, texts), size, float(threshold), block_sets)
    assert collect_sorted_rows(join.components()) == [
        (doc_id, len(shingles), component_labels[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    canonical_edges = [
        (a, b)
        for a, b in edges
        if shingle_sets.index(shingle_sets[a]) == a
        and shingle_sets.index(shingle_sets[b]) == b
    ]
    assert collect_sorted_rows(join.pairs()) == [
        (*pair, float(similarity[pair])) for pair in canonical_edges
    ]


def test_only_matching_templated_pages_are_candidates(spark):
    template = [f"t{index}" for index in range(200)]
    # Two pages match if they have at most 50 unique words in total. Only the first three qualify, the third barely.
    unique_word_counts = [10, 20, 40, *[41, 45, 49] * 30]
    texts = [
        " ".join([*template, *(f"p{page}w{index}" for index in range(count))])
        for page, count in enumerate(unique_word_counts)
    ]
    join = JaccardJoin(make_corpus(spark, texts), shingle_words=1, threshold=0.8)
    assert collect_sorted_rows(join.candidates.select("doc_id").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(join.pairs(), "a", "b") == [(0, 1), (0, 2)]


def make_tile(texts: list[str]) -> Tile:
    members = [
        {
            "component": index,
            "side": BOTH_SIDES,
            "size": len(shingles),
            "bitmap": build_bitmap(shingles, band=9),
        }
        for index, shingles in enumerate(build_shingle_sets(pa.array(texts), 5))
    ]
    return Tile(members, Fraction(4, 5))


def test_bitmap_filter_prunes_texts_sharing_only_a_passage():
    rng = random.Random(7)
    passage = random_text(rng, 280)
    assert (
        list(
            make_tile(
                [f"{passage} {random_text(rng, 120)}" for _ in range(50)]
            ).plausible_pairs()
        )
        == []
    )


def test_near_duplicate_cluster_needs_one_comparison_per_member():
    rng, comparisons = random.Random(8), []
    base_text = random_text(rng, 400)
    make_tile([replace_random_words(rng, base_text, 1) for _ in range(200)]).connect(
        lambda *pair: not comparisons.append(pair)
    )
    assert len(comparisons) == 199
