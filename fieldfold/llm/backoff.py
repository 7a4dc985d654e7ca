"""Executor-side computations for a Katz backoff language model.

An n-gram is a structured array entry of token ids: ``w0`` is the token to predict, ``w1`` is the preceding token,
and so on. Backing off to a lower order therefore means ignoring the last of these fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fieldfold.llm.batches import (
    first_occurrence_indices,
    from_blobs,
    factorize_rows,
    hash_sequences,
    positions_within_lists,
)
from fieldfold.llm.parcels import build_entries, pack
from fieldfold.llm.vocabulary import START_ID, TokenCounts

# Following Katz, counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def ngram_id_fields(order: int) -> list[str]:
    """Return the token id field names for an n-gram of this order. All but the first form its context."""
    return [f"w{lag}" for lag in range(order)]


def ngram_dtype(order: int, id_type: np.dtype, **extra_fields: str) -> np.dtype:
    """Build the structured dtype for an n-gram with optional extra fields."""
    return np.dtype(
        [*((name, id_type) for name in ngram_id_fields(order)), *extra_fields.items()],
        align=True,
    )


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> np.ndarray:
    """Return the discount to subtract from each count, indexed by count. The final 0 applies to all higher counts.

    Katz's formula (1987) requires smoothly decreasing counts of counts. If duplicates or a small corpus violate
    this, the cutoff is lowered. If no cutoff works, counts up to ``MAX_DISCOUNTED_COUNT`` get an absolute
    discount of 0.5.
    """
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 2)
        mass = counts * np.array(
            [counts_of_counts.get(count, 0) for count in counts], float
        )
        if mass.all() and mass[-1] < mass[0]:
            cutoff_ratio = mass[-1] / mass[0]
            retained_ratios = (mass[1:] / mass[:-1] - cutoff_ratio) / (1 - cutoff_ratio)
            if ((0 < retained_ratios) & (retained_ratios < 1)).all():
                return np.array([0.0, *(counts[:-1] * (1 - retained_ratios)), 0.0])
    return np.array([0.0, *[0.5] * MAX_DISCOUNTED_COUNT, 0.0])


def extract_ngrams(batch: pa.RecordBatch, order: int, dtype: np.dtype) -> np.ndarray:
    """Return the n-gram ending at each token in a batch of encoded texts, with its ``doc_id`` or a ``count`` of 1."""
    ids, lengths = from_blobs(batch["ids"], dtype["w0"])
    positions = positions_within_lists(lengths)
    fields = {
        name: np.where(positions < lag, START_ID, np.roll(ids, lag))
        for lag, name in enumerate(ngram_id_fields(order))
    }
    if "doc_id" in dtype.names:
        return build_entries(
            dtype,
            len(ids),
            doc_id=np.repeat(batch["doc_id"].to_numpy(), lengths),
            **fields,
        )
    return build_entries(dtype, len(ids), count=1, **fields)


def sum_by_fields(
    entries: np.ndarray, group_keys: Sequence[str], **values: np.ndarray
) -> dict[str, np.ndarray]:
    """Group entries by ``group_keys`` and return the keys and the per-group sums of ``values`` as columns."""
    codes = factorize_rows(*(entries[name] for name in group_keys))
    first_indices = first_occurrence_indices(codes)
    sums = {
        name: np.bincount(codes, column, len(first_indices)).astype(column.dtype)
        for name, column in values.items()
    }
    return {name: entries[name][first_indices] for name in group_keys} | sums


def find(
    table: np.ndarray, entries: np.ndarray, key_fields: Sequence[str]
) -> np.ndarray:
    """Return the index of each entry's first match in ``table`` on ``key_fields``, or ``len(table)`` if unmatched."""
    codes = factorize_rows(
        *(np.concatenate([table[name], entries[name]]) for name in key_fields)
    )
    return np.append(first_occurrence_indices(codes[: len(table)]), len(table)).take(
        codes[len(table) :], mode="clip"
    )


def unigram_log_probabilities(token_counts: TokenCounts, ids: np.ndarray) -> np.ndarray:
    """Return unigram log10 probabilities, the backoff base case. The unknown token gets all discounted mass."""
    lowest_counts_slice = slice(-MAX_DISCOUNTED_COUNT - 1, None)
    discounts = good_turing_discounts(
        dict(
            zip(
                token_counts.counts[lowest_counts_slice],
                token_counts.words[lowest_counts_slice],
            )
        )
    )
    total_discount = float(
        discounts.take(token_counts.counts, mode="clip") @ token_counts.words
    )
    raw_counts = token_counts.of(ids)
    adjusted_counts = np.where(
        raw_counts > 0,
        raw_counts - discounts.take(raw_counts, mode="clip"),
        total_discount or 1,
    )
    return np.log10(adjusted_counts / (token_counts.tokens + (total_discount == 0)))


@dataclass(frozen=True)
class NgramLevel:
    """Discounts and bucketing scheme for a single n-gram order (2 or higher).

    N-grams are hash-partitioned into ``buckets`` by context, so each count is co-located with its context's
    backoff weight. Skewed contexts, listed in ``crowded``, are salted by token id into ``pieces`` splits, and
    the weight is replicated to each split.
    """

    order: int
    buckets: int
    crowded: np.ndarray
    discounts: np.ndarray | None = None

    def pack(self, entries: np.ndarray) -> pa.Table:
        """Pack each entry into the hash bucket of its n-gram."""
        context_fields = ngram_id_fields(self.order)[1:]
        num_splits = np.append(self.crowded["pieces"], 1)[
            find(self.crowded, entries, context_fields)
        ]
        bucket_hashes = hash_sequences(
            [*(entries[name] for name in context_fields), entries["w0"] % num_splits]
        )
        return pack(entries, bucket_hashes, self.buckets)

    def freed(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count."""
        return self.discounts.take(counts, mode="clip")

    def step(
        self, ngrams: np.ndarray, contexts: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Apply one backoff step to the ``tokens`` not yet ``settled``, updating their ``log_prob`` in place.

        An observed n-gram contributes its discounted conditional probability and marks the token as ``settled``.
        An unseen n-gram contributes its context's backoff weight (1 if the context is also unseen) and backs
        off to the next lower order.
        """
        id_fields = ngram_id_fields(self.order)
        context_indices = find(contexts, tokens, id_fields[1:])
        ngram_indices = find(ngrams, tokens, id_fields)
        is_observed = ngram_indices < len(ngrams)
        discounted_counts = np.append(ngrams["count"] - self.freed(ngrams["count"]), 0)
        probabilities = (
            discounted_counts[ngram_indices]
            / np.append(contexts["count"], 1)[context_indices]
        )
        factors = np.where(
            is_observed,
            probabilities,
            np.append(contexts["backoff"], 1)[context_indices],
        )
        tokens["log_prob"] += np.where(tokens["settled"], 0, np.log10(factors))
        tokens["settled"] |= is_observed
