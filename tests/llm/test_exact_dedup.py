"""Test block-based exact deduplication against direct text comparison."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from fieldfold.llm import exact_dedup
from fieldfold.llm.exact_dedup import find_exact_duplicates
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_corpus

# All strings of up to seven characters over a two-letter alphabet, so most blocks and pairs occur in many texts.
TEXTS = [
    "".join(letters) for size in range(8) for letters in product("ab", repeat=size)
]
TEXTS += TEXTS[::5] + ["aébé"] * 150


def expected() -> list[tuple]:
    return [
        (doc_id, TEXTS.index(text), TEXTS.count(text))
        for doc_id, text in enumerate(TEXTS)
    ]


def test_frequent_and_rare_values_get_distinct_ids(spark, scattered):
    assert (
        collect_sorted_rows(
            find_exact_duplicates(
                make_corpus(spark, TEXTS), block_bytes=2, frequent_from=30
            )
        )
        == expected()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_routed",
        lambda df: df.withColumn("route", F.xxhash64("value") % 2),
    )
    assert (
        collect_sorted_rows(
            find_exact_duplicates(make_corpus(spark, TEXTS), block_bytes=3)
        )
        == expected()
    )
