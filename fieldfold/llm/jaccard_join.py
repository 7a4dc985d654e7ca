"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Each stage prunes candidates without losing any similar pair:

1. Deduplication: documents with identical shingle sets are collapsed to one representative.
2. Length, prefix and positional filtering (Xiao et al., 2008): sets are compared only within a size band, and
   only if they share one of their rarest shingles early enough to reach the required overlap. Sets whose shared
   shingles have the same first document form a *candidate group*, which is split into *tiles* of bounded size.
3. Bitmap filtering (Sandes et al., 2020): within a tile, a popcount over two hashed bitmaps gives an upper bound
   on the overlap. This stage shuffles the bitmaps, at two to four bits per shingle, instead of the full sets.
4. Verification: the remaining candidates' texts are fetched, and their sorted shingle arrays are intersected.

Candidates are never capped. Pairs stay within a task and are only materialized as rows if ``pairs`` is called.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldfold.llm.batches import iter_chunks, to_blobs
from fieldfold.llm.corpus import select_document_texts
from fieldfold.llm.shingle_sets import (
    BOTH_SIDES,
    Member,
    Tile,
    build_bitmap,
    hash_to_cells,
    is_similar,
    intersection_size,
    select_prefix_shingles,
    build_shingle_sets,
    size_bands,
)
from fieldfold.llm.storage import scratch_space, store
from fieldfold.operators.graphs import connected_components
from fieldfold.operators.joins import salted_join, skew_join
from fieldfold.workspace import ScratchTables

BLOCKING_KEY = ["band", "first_id"]
# The shingle frequency table has a fixed number of cells regardless of corpus size: 8 MB when broadcast.
FREQUENCY_CELLS, _FREQUENCY_SLICES = 1 << 21, 128
# Approximate maximum number of shingles per block. A tile consists of two blocks.
BLOCK_SHINGLES = 1 << 21


class JaccardJoin:
    """An index of a corpus's shingle sets for finding all pairs with a similarity of at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    yields one shingle; a text with no words yields an empty set, which matches nothing. Shingles are compared
    by 64-bit hash. ``sets_per_block`` controls the tile size and does not affect the result.

    ``membership`` maps each ``doc_id`` to its ``n_shingles`` and its representative (``original_id``), the smallest
    id with an identical set. ``candidates`` lists the representatives that may match, once per candidate group.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        sets_per_block: int = 1024,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold}"
            )
        self._texts = select_document_texts(docs)
        self._shingle_words = shingle_words
        self._block_sets = sets_per_block
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        with scratch_space() as scratch:
            profiles = scratch.store(
                _build_set_profiles(self._texts, shingle_words, self._threshold),
                "profiles",
            )
            self.membership = store(
                _group_identical_sets(profiles, scratch), "membership"
            )
            self.candidates = store(
                _build_candidate_groups(
                    profiles, self.membership, self._threshold, scratch
                ),
                "candidates",
            )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        The first pass compares only within blocks, which resolves every candidate group that fits in one block.
        It also connects large clusters of near-duplicates at linear cost. The second pass compares documents
        that are still in different components.
        """
        group_counts = (
            self.candidates.groupBy(BLOCKING_KEY)
            .agg(F.count("*").alias("sets"))
            .where("sets > 1")
        )
        group_sizes = store(
            group_counts.withColumn("blocks", self._blocks(F.col("sets"))), "sizes"
        )
        tiles = _build_block_tiles(
            salted_join(self.candidates, group_sizes, BLOCKING_KEY, size="sets")
        )
        labels = _label_components(self._links(tiles, every_pair=False))

        multi_block_groups = group_sizes.where("blocks > 1")
        if not multi_block_groups.isEmpty():
            members = salted_join(
                self.candidates,
                multi_block_groups,
                BLOCKING_KEY,
                "left_semi",
                size="sets",
            )
            members = skew_join(members, labels, "doc_id", "left")
            labeled = store(
                members.withColumn("component", F.coalesce("component", "doc_id")),
                "crowded",
            )
            new_edges = self._links(self._cross_tiles(labeled), every_pair=False)
            if not new_edges.isEmpty():
                labels = _label_components(
                    labels.toDF("a", "b").union(new_edges.select("a", "b"))
                )

        labeled = salted_join(
            self.membership,
            labels.toDF("original_id", "component"),
            "original_id",
            "left",
        )
        return labeled.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "original_id").alias("component_id"),
        )

    def pairs(self) -> DataFrame:
        """Return every similar pair of representatives ``a < b`` with its ``similarity``.

        A cluster of n near-duplicates produces about n^2 / 2 pairs.
        """
        tiles = self._cross_tiles(
            self.candidates.withColumn("component", F.col("doc_id"))
        )
        return self._links(tiles, every_pair=True).distinct()

    def _blocks(self, num_sets: Column) -> Column:
        """Return the number of blocks needed for ``num_sets`` sets in the row's size band."""
        sets_per_block = F.least(
            F.lit(self._block_sets), F.ceil(BLOCK_SHINGLES / F.pow(2, "band"))
        )
        return F.ceil(num_sets / sets_per_block)

    def _cross_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in a candidate group, except those within its largest component.

        Blocks outside the largest component are numbered first. Each is paired with itself and every later
        block, while blocks of the largest component are never paired with each other.
        """
        component_sizes = members.groupBy(*BLOCKING_KEY, "component").agg(
            F.count("*").alias("sets")
        )
        layouts = component_sizes.groupBy(BLOCKING_KEY).agg(
            F.max(F.struct("sets", "component"))["component"].alias("largest"),
            self._blocks(F.max("sets")).alias("inner"),
            self._blocks(F.sum("sets") - F.max("sets")).alias("outer"),
            F.sum("sets").alias("sets"),
        )
        num_inner = F.col("inner")
        num_outer = F.col("outer")
        doc_hash = F.xxhash64("doc_id")
        in_largest = F.col("component") == F.col("largest")
        replicated = salted_join(
            members,
            store(layouts.where(num_outer > 0), "layouts"),
            BLOCKING_KEY,
            size="sets",
        ).select(
            "*",
            F.when(in_largest, num_outer + F.pmod(doc_hash, num_inner))
            .otherwise(F.pmod(doc_hash, num_outer))
            .alias("own"),
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1,
                )
            ).alias("other"),
        )
        own_block = F.col("own")
        other_block = F.col("other")
        side = (
            F.when(own_block < other_block, 1)
            .when(own_block > other_block, 2)
            .otherwise(BOTH_SIDES)
        )
        return _assign_tiles(
            replicated,
            [F.least(own_block, other_block), F.greatest(own_block, other_block)],
            side,
        )

    def _links(self, tiles: DataFrame, every_pair: bool) -> DataFrame:
        """Return the tiles' ``a, b, similarity`` edges: all if ``every_pair``, otherwise enough to preserve connectivity."""
        threshold = self._threshold
        shingle_words = self._shingle_words

        def apply_bitmap_filter(members: list[Member]) -> Iterator[Member]:
            """Split a tile into groups connected by pairs that pass the bitmap filter, dropping unmatched members."""
            tile = Tile(members, threshold)
            candidate_components = {
                tile.component[i] for i, _ in tile.connect(lambda *_: True)
            }
            for member, component in zip(members, tile.component):
                if component in candidate_components:
                    yield {**member, "tile": f"{member['tile']}:{component}"}

        def attach_shingle_sets(rows: Iterator[pa.RecordBatch]) -> Iterator[Member]:
            for chunk in iter_chunks(rows):
                members = chunk.drop_columns("text").to_pylist()
                for member, shingles in zip(
                    members, build_shingle_sets(chunk["text"], shingle_words)
                ):
                    yield {**member, "shingles": shingles}

        def verify_tile(members: list[Member]) -> Iterator[Member]:
            tile, edges = Tile(members, threshold), []

            def verify_pair(i: int, j: int) -> bool:
                left, right = members[i], members[j]
                overlap = intersection_size(left["shingles"], right["shingles"])
                total_size = left["size"] + right["size"]
                if is_match := is_similar(overlap, total_size, threshold):
                    a, b = sorted([left["doc_id"], right["doc_id"]])
                    edges.append(
                        {"a": a, "b": b, "similarity": overlap / (total_size - overlap)}
                    )
                return is_match

            if every_pair:
                yield from (
                    edges.pop() for pair in tile.plausible_pairs() if verify_pair(*pair)
                )
            else:
                tile.connect(verify_pair)
                yield from edges

        with scratch_space() as scratch:
            candidates = scratch.store(
                _apply_per_tile(tiles, apply_bitmap_filter, tiles.schema), "suspects"
            )
            schema = StructType.fromDDL("a bigint, b bigint, similarity double")
            return store(
                _apply_per_tile(
                    skew_join(candidates, self._texts, "doc_id"),
                    verify_tile,
                    schema,
                    attach_shingle_sets,
                ),
                "links",
            )


def _estimate_shingle_frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Estimate shingle frequencies with a fixed-size table of hashed counters, enough to identify common shingles."""
    slice_width = FREQUENCY_CELLS // _FREQUENCY_SLICES

    def count_shingles(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_CELLS, np.float32)
        for chunk in iter_chunks(rows):
            cells = hash_to_cells(
                np.concatenate(build_shingle_sets(chunk["text"], shingle_words)),
                FREQUENCY_CELLS,
            )
            counts += np.bincount(cells, minlength=FREQUENCY_CELLS)
        blobs = to_blobs(counts, np.full(_FREQUENCY_SLICES, slice_width))
        yield pa.record_batch({"slice": np.arange(_FREQUENCY_SLICES), "counts": blobs})

    def merge_counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for row in chain.from_iterable(
            chunk.to_pylist() for chunk in iter_chunks(rows, "counts")
        ):
            totals[row["slice"]] = totals.get(row["slice"], 0) + np.frombuffer(
                row["counts"], np.float32
            )
        for slice_id, total in totals.items():
            yield pa.record_batch({"slice": [slice_id], "counts": [total.tobytes()]})

    schema = "slice bigint, counts binary"
    frequencies = np.zeros((_FREQUENCY_SLICES, slice_width), np.float32)
    for slice_id, counts in (
        texts.mapInArrow(count_shingles, schema)
        .repartition("slice")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        frequencies[slice_id] = np.frombuffer(counts, np.float32)
    return frequencies.ravel()


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one profile row per shingle set and size band. Only a set's first row has a ``digest``."""
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(texts, shingle_words)
    )
    schema = "doc_id bigint, size bigint, digest binary, band int, bitmap binary, rarest array<bigint>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_profiles(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(rows):
            profiles = []
            for doc_id, shingles in zip(
                chunk["doc_id"].to_pylist(),
                build_shingle_sets(chunk["text"], shingle_words),
            ):
                digest = hashlib.sha256(shingles).digest()[:16]
                prefix = select_prefix_shingles(
                    shingles, frequencies.value, threshold
                ).view(np.int64)
                for band in size_bands(len(shingles), threshold):
                    profiles.append(
                        (
                            doc_id,
                            len(shingles),
                            digest,
                            band,
                            build_bitmap(shingles, band),
                            prefix,
                        )
                    )
                    digest = None
            yield pa.record_batch(
                [list(column) for column in zip(*profiles)], schema=arrow_schema
            )

    return texts.mapInArrow(build_profiles, schema)


def _group_identical_sets(profiles: DataFrame, scratch: ScratchTables) -> DataFrame:
    digests = profiles.where("digest IS NOT NULL").select("doc_id", "size", "digest")
    groups = (
        digests.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("sets"))
    )
    joined = salted_join(
        digests,
        scratch.store(groups.where("sets > 1"), "copies"),
        "digest",
        "left",
        size="sets",
    )
    return joined.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(first_id, doc_id) AS original_id"
    )


def _build_candidate_groups(
    profiles: DataFrame,
    membership: DataFrame,
    threshold: Fraction,
    scratch: ScratchTables,
) -> DataFrame:
    """Return each representative with its ``size`` and ``bitmap``, once per candidate group (``BLOCKING_KEY``).

    Two similar sets share most of their rare shingles. Keying each shingle by the first document that contains
    it collapses these repeated matches into one or a few groups.

    A pair only needs to match on its rarest shared shingle, in which case it shares none of the rarer ones.
    This gives a maximum partner size (``reach``) at each prefix position. Pages that share a template but are
    otherwise too different to match are therefore never compared, regardless of how many there are.
    """
    postings = profiles.select(
        "doc_id", "band", "size", F.posexplode("rarest").alias("place", "shingle")
    )
    numerator, denominator = threshold.as_integer_ratio()
    postings = postings.withColumn(
        "reach",
        F.expr(f"(size - place) * {numerator + denominator} DIV {numerator} - size"),
    )
    shingle_stats = postings.groupBy("band", "shingle").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("sets"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    shared_shingles = scratch.store(
        shingle_stats.where("sets > 1 AND smallest <= farthest"), "shared"
    )
    matches = salted_join(postings, shared_shingles, ["shingle", "band"], size="sets")
    group_members = (
        matches.where("smallest <= reach AND size <= farthest")
        .select(*BLOCKING_KEY, "doc_id")
        .distinct()
    )
    representatives = membership.where("doc_id = original_id").select("doc_id")
    bitmaps = profiles.select("doc_id", "band", "size", "bitmap")
    return group_members.join(representatives, "doc_id", "left_semi").join(
        bitmaps, ["doc_id", "band"]
    )


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Multi-block groups are hash-partitioned twice so components connect across blocks."""
    salts = F.sequence(F.lit(1), F.least("blocks", F.lit(2)))
    replicated = members.select(
        "*", F.col("doc_id").alias("component"), F.explode(salts).alias("deal")
    )
    return _assign_tiles(
        replicated,
        [F.col("deal"), F.pmod(F.xxhash64("deal", "doc_id"), "blocks")],
        F.lit(BOTH_SIDES),
    )


def _assign_tiles(
    members: DataFrame, coordinates: list[Column], side: Column
) -> DataFrame:
    tile_id = F.concat_ws(":", *BLOCKING_KEY, *coordinates)
    return members.select(
        tile_id.alias("tile"),
        side.alias("side"),
        "doc_id",
        "component",
        "size",
        "bitmap",
    )


def _iter_row_dicts(rows: Iterator[pa.RecordBatch]) -> Iterator[Member]:
    return chain.from_iterable(batch.to_pylist() for batch in rows)


def _apply_per_tile(
    tiles: DataFrame,
    func: Callable[[list[Member]], Iterable[Member]],
    schema: StructType,
    read_members: Callable[
        [Iterator[pa.RecordBatch]], Iterator[Member]
    ] = _iter_row_dicts,
) -> DataFrame:
    """Apply ``func`` to each tile. Most tiles are tiny, so they are streamed in sorted order, not sent individually."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = chain.from_iterable(
            func(list(members))
            for _, members in groupby(read_members(rows), itemgetter("tile"))
        )
        while batch_rows := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(process_partition, schema)
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in ``edges`` with ``component``, the smallest id in its connected component."""
    leaders = connected_components(edges)
    component_stats = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("nodes")
    )
    labeled = salted_join(
        leaders, store(component_stats, "smallest"), "leader", size="nodes"
    )
    return store(labeled.selectExpr("node AS doc_id", "component"), "components")
