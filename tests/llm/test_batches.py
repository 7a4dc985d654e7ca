"""Test the executor-side array helpers against pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldfold.llm.batches import (
    first_occurrence_indices,
    factorize_rows,
    hash_words,
    iter_chunks,
    split_words,
)
from fieldfold.llm.parcels import MOST_DIRECT_BUCKETS, pack, unpack
from tests.llm.corpora import words_of

quick_settings = settings(deadline=None, database=None, max_examples=60)


@quick_settings
@given(st.lists(st.text("a\x00é \t\n\x0b\x1c\x85\xa0", max_size=40), max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    words, counts = split_words(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.to_pylist() == [word for text in texts for word in words_of(text)]
    hashes = hash_words(words).tolist()
    assert (
        len(set(zip(words.to_pylist(), hashes)))
        == len(set(hashes))
        == len(words.unique())
    )


def test_hash_depends_on_length_and_order():
    words = ["a" * size for size in range(1, 30)] + [
        "\x00" * size for size in range(1, 30)
    ]
    words += ["aaaaaaaabbbbbbbb", "bbbbbbbbaaaaaaaa"]
    assert len(set(hash_words(pa.array(words)))) == len(words)


@quick_settings
@given(st.lists(st.tuples(st.integers(-2, 2), st.integers(-2, 2))))
def test_factorize_assigns_codes_in_first_occurrence_order(rows):
    codes = factorize_rows(*np.array(rows, np.int64).reshape(-1, 2).T)
    distinct_rows = list(dict.fromkeys(rows))
    assert codes.tolist() == [distinct_rows.index(row) for row in rows]
    assert first_occurrence_indices(codes).tolist() == [
        rows.index(row) for row in distinct_rows
    ]


@quick_settings
@given(
    st.lists(st.integers(0, 2**64 - 1)),
    st.sampled_from([1, 7, 256, MOST_DIRECT_BUCKETS, 70_000, 1 << 33]),
)
def test_pack_assigns_every_entry_to_its_bucket(keys, num_buckets):
    dtype = np.dtype([("key", "<u8"), ("place", "<i4")])
    packed = pack(
        np.array([(key, index) for index, key in enumerate(keys)], dtype),
        np.array(keys, "<u8"),
        num_buckets,
    )
    assert sorted(unpack(packed, dtype)["place"]) == list(range(len(keys)))
    for row, bucket in enumerate(packed["bucket"].to_pylist()):
        bucket_offsets = (
            np.frombuffer(packed["onward"][row].as_py(), "<u4")
            if num_buckets > MOST_DIRECT_BUCKETS
            else 0
        )
        assert set(
            unpack(packed.slice(row, 1), dtype)["key"] % num_buckets - bucket_offsets
        ) == {bucket}


def test_chunking_never_splits_rows():
    texts = ["", "abc", "x" * 35, "de", "fghij", ""]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=10)
    ]
    assert chunks == [["", "abc"], ["x" * 35], ["de", "fghij", ""]]
