"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fieldfold.llm.batches import (
    counts_to_offsets,
    positions_within_lists,
    iter_chunks,
    split_words,
    to_blobs,
)
from fieldfold.llm.corpus import select_document_texts

TOKEN_DTYPE = np.dtype("<u4")

# Maximum entry count and word length for the per-worker token id cache. A full cache takes about 150 MB.
CACHED_WORDS, LONGEST_CACHED_WORD = 1_000_000, 32
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_piece_tokens: int,
    by_word: bool,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of at most ``max_piece_tokens``.

    Returns ``doc_id, piece, start, length, tokens``, where ``tokens`` holds little-endian unsigned 32-bit ids.
    An empty text yields only ``end_id``. The tokenizer file is read on the driver and broadcast.

    Set ``by_word`` only if the tokenizer drops whitespace and never merges across it. Each distinct word is
    then encoded once, which gives the same ids several times faster.
    """
    # Python workers reuse their copy of a broadcast value, so the cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_text(encoding="utf-8"), {})
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer_json, cache = broadcast_state.value
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word:
            # Words never contain a newline, so it can serve as a special token that delimits each word's ids.
            tokenizer.add_special_tokens(["\n"])
        for chunk in iter_chunks(batches):
            ids, token_counts = (
                _encode_with_word_cache(tokenizer, chunk["text"], cache)
                if by_word
                else _encode_texts(tokenizer, chunk["text"])
            )
            ids = np.insert(ids, counts_to_offsets(token_counts)[1:], end_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // max_piece_tokens)
            piece_index = positions_within_lists(piece_counts)
            start = piece_index * max_piece_tokens
            length = np.minimum(
                np.repeat(token_counts, piece_counts) - start, max_piece_tokens
            )
            columns = [
                np.repeat(chunk["doc_id"].to_numpy(), piece_counts),
                piece_index.astype(np.int32),
                start,
                length,
            ]
            yield pa.record_batch(
                [*columns, to_blobs(ids, length)],
                ["doc_id", "piece", "start", "length", "tokens"],
            )

    return select_document_texts(docs).mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, tokens binary",
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts, and the token count of each text."""
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])


def _encode_with_word_cache(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[str, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as ``_encode_texts``, encoding only the words missing from ``cache``."""
    words, word_counts = split_words(texts)
    dict_encoded = words.dictionary_encode()
    unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    blobs = np.array(list(map(cache.get, unique_words)), object)
    cache_misses = np.flatnonzero(np.equal(blobs, None))
    blobs[cache_misses] = _encode_words(tokenizer, unique_words[cache_misses])
    indices_to_cache = cache_misses[: CACHED_WORDS - len(cache)]
    cache.update(
        entry
        for entry in zip(unique_words[indices_to_cache], blobs[indices_to_cache])
        if len(entry[0]) <= LONGEST_CACHED_WORD
    )

    word_blobs = pa.array(blobs, pa.large_binary()).take(dict_encoded.indices)
    word_offsets = (
        np.frombuffer(word_blobs.buffers()[1], np.int64, len(word_blobs) + 1)
        // TOKEN_DTYPE.itemsize
    )
    return np.frombuffer(
        word_blobs.buffers()[2], TOKEN_DTYPE, word_offsets[-1]
    ), np.diff(word_offsets[counts_to_offsets(word_counts)])


def _encode_words(tokenizer: Tokenizer, words: np.ndarray) -> np.ndarray:
    """Return each word's token ids as a byte string."""
    batches = (
        words[offset : offset + _WORDS_PER_CALL]
        for offset in range(0, len(words), _WORDS_PER_CALL)
    )
    encoded_batches = (
        tokenizer.encode("\n".join(batch) + "\n", add_special_tokens=False).ids
        for batch in batches
    )
    ids = np.fromiter(chain.from_iterable(encoded_batches), TOKEN_DTYPE)
    is_delimiter = ids == tokenizer.token_to_id("\n")
    return to_blobs(
        ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
    ).to_numpy(zero_copy_only=False)
