"""Test token pieces against the reference tokenizer, and sequence packing against a brute-force search."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldfold.llm.packing import (
    pack_documents,
    assign_pieces_to_sequences,
    pack_sum_of_squares,
)
from fieldfold.llm.queries import packed_pieces
from fieldfold.llm.tokenization import TOKEN_DTYPE, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_corpus, texts


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check_packed_lengths(pieces, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_packs_each_token_exactly_once_on_messy_data(spark, scattered, messy_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts().items():
        token_ids = np.array(encode_token_ids(tokenizer, text), TOKEN_DTYPE)
        for piece, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    pieces = packed_pieces(spark, messy_dir).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sequence_lengths = check_packed_lengths(pieces, 4096)
    assert len(sequence_lengths) <= sum(sequence_lengths) // 4096 + 2


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_round_trip_document_tokens(spark, name, by_word):
    rng = random.Random(9)
    fragments = [*"aΣİé \n\x0b\x1c\x85\xa0 '1😀\x00", "'s", "<|endoftext|>"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    packing = pack_documents(
        make_corpus(spark, fuzz_texts),
        resolve_tokenizer_path(name),
        end_id=1,
        capacity=128,
        by_word=by_word,
    )
    restored = {}
    for _, tokens, doc_ids, offsets in packing.sequences().collect():
        restored.update(
            zip(
                doc_ids,
                (
                    ids.tolist()
                    for ids in np.split(np.frombuffer(tokens, TOKEN_DTYPE), offsets[1:])
                ),
            )
        )
    assert restored == {
        doc_id: encode_token_ids(tokenizer, text)
        for doc_id, text in enumerate(fuzz_texts)
    }


def test_packs_corpus_of_only_null_and_blank_texts(spark):
    packing = pack_documents(
        make_corpus(spark, [None, " "]),
        resolve_tokenizer_path("word_bpe_49k.json"),
        1,
        by_word=True,
    )
    assert collect_sorted_rows(
        packing.placed_pieces(), "doc_id", "length", "offset"
    ) == [(0, 1, 0), (1, 1, 1)]


def test_pools_use_disjoint_sequences_and_are_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "pmod(xxhash64(id), 60) + 1 AS length"
    )
    assignments_df = assign_pieces_to_sequences(pieces_df, 100, pool_pieces=1000)
    assert collect_sorted_rows(assignments_df) == collect_sorted_rows(
        assign_pieces_to_sequences(pieces_df.repartition(3), 100, pool_pieces=1000)
    )
    sequence_lengths = check_packed_lengths(
        assignments_df.join(pieces_df, ["doc_id", "piece"]).collect(), 100
    )
    assert sum(sequence_lengths) > 0.98 * 100 * len(sequence_lengths)


def test_each_assignment_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels: list[int]) -> int:
        return sum(
            count**2 for level, count in Counter(fill_levels).items() if 0 < level < 20
        )

    lengths, fill_levels = random.Random(5).choices(range(1, 21), k=300), [0]
    for length, (sequence_id, offset) in zip(lengths, pack_sum_of_squares(lengths, 20)):
        candidate_ids = [
            i for i, level in enumerate(fill_levels) if level + length <= 20
        ]
        candidate_levels = [
            [*fill_levels[:i], fill_levels[i] + length, *fill_levels[i + 1 :]]
            for i in candidate_ids
        ]
        assert fill_levels[sequence_id] == offset
        fill_levels[sequence_id] += length
        assert sum_of_squares(fill_levels) == min(map(sum_of_squares, candidate_levels))
        fill_levels += [0] * (fill_levels[-1] > 0)
