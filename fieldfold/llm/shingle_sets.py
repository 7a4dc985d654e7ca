"""Executor-side helpers for the Jaccard join: shingle sets, bitmap filters and pair matching within a tile."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldfold.llm.batches import (
    hash_windows,
    hash_words,
    counts_to_offsets,
    find_run_starts,
    split_words,
)

# Members with this side are compared with all others in the tile; sides 1 and 2 are compared only with each other.
BOTH_SIDES = 0

Member = Mapping[str, Any]


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle yields one."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's single shingle does not extend into the next text.
    padding = shingle_words - 1
    padded_hashes = np.insert(
        hash_words(words), np.repeat(counts_to_offsets(word_counts)[1:], padding), 0
    )
    shingles = hash_windows(padded_hashes, shingle_words)
    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[offset : offset + size])
        for offset, size in zip(
            counts_to_offsets(word_counts + padding), shingle_counts
        )
    )
    return [
        doc_shingles[find_run_starts(doc_shingles)] for doc_shingles in sorted_shingles
    ]


def size_bands(size: int, threshold: Fraction) -> range:
    """Return a set's own size band and those of larger sets it could match. Band b holds sizes of bit length b."""
    return range(
        size.bit_length(),
        (size * threshold.denominator // threshold.numerator).bit_length() + 1,
    )


def select_prefix_shingles(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the prefix for prefix filtering: just enough of the rarest shingles that similar sets must share one.

    This holds for any global ordering, so inaccurate ``frequencies`` cost time but cause no false negatives.
    """
    min_overlap = -(-len(shingles) * threshold.numerator // threshold.denominator)
    frequency_order = np.argsort(
        frequencies[hash_to_cells(shingles, len(frequencies))], kind="stable"
    )
    return shingles[frequency_order[: len(shingles) - min_overlap + 1]]


def hash_to_cells(shingles: np.ndarray, num_cells: int) -> np.ndarray:
    """Map shingle hashes to cell indices. ``num_cells`` must be a power of two."""
    return shingles.view(np.int64) & (num_cells - 1)


def build_bitmap(shingles: np.ndarray, band: int) -> bytes:
    """Build a bitmap by flipping one bit per shingle. Hamming distance is at most the symmetric difference size."""
    num_bits = max(64, 2 << band)
    return np.packbits(
        np.bincount(hash_to_cells(shingles, num_bits), minlength=num_bits).astype(
            np.uint8
        )
        & 1
    ).tobytes()


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the elements common to two sorted sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )


def is_similar(overlap: Any, size_sum: Any, threshold: Fraction) -> Any:
    """Check whether Jaccard similarity meets the threshold, using integer arithmetic on scalars or arrays."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class Tile:
    """A block of sets from one size band to compare pairwise, with their known connected components."""

    def __init__(self, members: Sequence[Member], threshold: Fraction) -> None:
        self.threshold = threshold
        self.component, self.side, self.size = (
            np.array([member[name] for member in members])
            for name in ("component", "side", "size")
        )
        bitmaps = b"".join(member["bitmap"] for member in members)
        self.bitmaps = np.frombuffer(bitmaps, np.uint64).reshape(len(members), -1)

    def plausible_pairs(self) -> Iterator[tuple[int, int]]:
        """Yield candidate pairs that are in different components and pass the bitmap filter."""
        for i in range(len(self.size) - 1):
            remaining = slice(i + 1, None)
            is_comparable = (self.side[remaining] != self.side[i]) | (
                self.side[i] == BOTH_SIDES
            )
            candidates = (
                i
                + 1
                + np.flatnonzero(
                    is_comparable & (self.component[remaining] != self.component[i])
                )
            )
            hamming_distances = np.bitwise_count(
                self.bitmaps[candidates] ^ self.bitmaps[i]
            ).sum(axis=1, dtype=np.int64)
            size_sums = self.size[candidates] + self.size[i]
            for j in candidates[
                is_similar(
                    (size_sums - hamming_distances) // 2, size_sums, self.threshold
                )
            ].tolist():
                if self.component[i] != self.component[j]:
                    yield i, j

    def connect(self, verify_pair: Callable[[int, int], bool]) -> list[tuple[int, int]]:
        """Merge the components of the candidate pairs that ``verify_pair`` accepts, and return those edges.

        Already connected pairs are skipped, so n near-duplicates take about n verifications.
        """
        edges = []
        for i, j in self.plausible_pairs():
            if verify_pair(i, j):
                self.component[self.component == self.component[j]] = self.component[i]
                edges.append((i, j))
        return edges
