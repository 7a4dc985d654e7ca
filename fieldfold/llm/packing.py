"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Open sequences are counted by remaining capacity (gap). Each piece is placed where it minimises the sum of the
squares of these counts. This keeps gaps of all sizes available, so later pieces tend to find an
exact fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.llm.storage import store
from fieldfold.llm.tokenization import tokenize_into_pieces

PIECE_KEY = ["doc_id", "piece"]


@dataclass(frozen=True)
class PackedCorpus:
    """The materialised output of ``tokenize_into_pieces``, and a ``sequence_id`` and ``offset`` per ``PIECE_KEY``."""

    pieces: DataFrame
    placements: DataFrame

    def placed_pieces(self) -> DataFrame:
        """Return each piece with its tokens, ``sequence_id`` and ``offset``."""
        return self.pieces.join(self.placements, PIECE_KEY)

    def sequences(self) -> DataFrame:
        """Return each ``sequence_id`` with its ``tokens``, and the ``doc_ids`` and ``offsets`` of its pieces."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "tokens"))
        ).alias("parts")
        tokens = F.aggregate(
            "parts.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        sequences_df = (
            self.placed_pieces()
            .groupBy("sequence_id")
            .agg(sorted_pieces)
            .withColumn("tokens", tokens)
        )
        return sequences_df.selectExpr(
            "sequence_id",
            "tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    by_word: bool = False,
) -> PackedCorpus:
    """Tokenize the documents and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. A null or empty text
    yields one piece containing only ``end_id``. See ``tokenize_into_pieces`` for ``by_word``.
    """
    pieces_df = store(
        tokenize_into_pieces(docs_df, tokenizer_path, end_id, capacity, by_word),
        "pieces",
    )
    return PackedCorpus(
        pieces_df, store(assign_pieces_to_sequences(pieces_df, capacity), "placements")
    )


def assign_pieces_to_sequences(
    pieces_df: DataFrame, capacity: int, pool_pieces: int = 12_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``PIECE_KEY``. Each ``length`` must be from 1 to ``capacity``.

    The algorithm is sequential, so pieces are hash-partitioned into pools of about ``pool_pieces`` that are packed
    independently; only keys and lengths are shuffled. Each pool is packed longest first, with ties broken by key,
    so the result does not depend on the input partitioning.
    """
    num_pools = pieces_df.count() // pool_pieces + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_index, offset = np.array(
            list(pack_sum_of_squares(pool["length"].to_pylist(), capacity)), np.int64
        ).T
        sequence_id = sequence_index * num_pools + pool["pool"][0].as_py()
        return pa.table(
            [pool["doc_id"], pool["piece"], sequence_id, offset],
            [*PIECE_KEY, "sequence_id", "offset"],
        )

    pooled_df = pieces_df.select(
        *PIECE_KEY,
        "length",
        F.pmod(F.xxhash64(*PIECE_KEY), F.lit(num_pools)).alias("pool"),
    )
    return pooled_df.groupBy("pool").applyInArrow(
        pack_pool, "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    )


def pack_sum_of_squares(
    lengths: Iterable[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield a sequence index and offset for each length. Ties prefer the tightest fit, with a new sequence last."""
    gap_counts = np.zeros(capacity + 1, np.int32)
    sequences_by_gap: defaultdict[int, list[int]] = defaultdict(list)
    num_sequences = 0
    infeasible_cost = np.iinfo(np.int32).max
    for length in lengths:
        if not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        # Entry g is the change in the sum if the piece leaves a gap of g. Full and new sequences are not counted.
        cost_delta = 2 * gap_counts[: capacity - length + 1] + 1
        cost_delta[0] = 0
        candidate_counts = gap_counts[length:capacity]
        cost_delta[:-1] = np.where(
            candidate_counts > 0,
            cost_delta[:-1] - (2 * candidate_counts - 1),
            infeasible_cost,
        )
        remaining_gap = int(cost_delta.argmin())
        gap = remaining_gap + length
        if gap == capacity:
            sequence_index = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_index = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if remaining_gap:
            sequences_by_gap[remaining_gap].append(sequence_index)
            gap_counts[remaining_gap] += 1
        yield sequence_index, capacity - gap
