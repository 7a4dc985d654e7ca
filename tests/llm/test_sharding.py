"""Test sharding invariants."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fieldfold.llm.queries import stratified_shards
from fieldfold.llm.sharding import assign_shards, write_shards
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import texts


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus with one large source, two small sources and 200 single-document sources."""
    source_expr = "CASE WHEN id < 1500 THEN 'web' WHEN id < 1700 THEN 'books' WHEN id >= 1803 THEN string(id) END"
    return spark.range(2003).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source", "0 AS slot"
    )


def test_stratified_shards_on_messy_data(spark, scattered, messy_dir):
    result_df = stratified_shards(spark, messy_dir)
    assert result_df.columns == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    rows = collect_sorted_rows(result_df)
    encoded = {doc_id: text.encode() for doc_id, text in texts().items()}
    assert [row[:3] for row in rows] == [
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes))
        for doc_id, text_bytes in encoded.items()
    ]
    assert_balanced_and_contiguous([row[4:6] for row in rows], 8)


def test_shards_are_stratified_by_source_and_written_in_slot_order(
    scattered, docs, tmp_path
):
    write_shards(docs, assign_shards(docs, 5), str(tmp_path / "out"))
    for shard in range(5):
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        rows = [
            row
            for part_file in part_files
            for row in pq.read_table(part_file).to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows))) and len(
            rows
        ) in (400, 401)
        source_counts = Counter(row["source"] for row in rows)
        for source, size in {"web": 1500, "books": 200, None: 103}.items():
            assert abs(source_counts.pop(source) - size / 5) <= 3
        assert 37 <= source_counts.total() <= 43


def test_shard_assignment_depends_only_on_rows_and_seed(docs):
    baseline = collect_sorted_rows(assign_shards(docs, 3, seed=1))
    assert (
        baseline
        == collect_sorted_rows(assign_shards(docs.repartition(7), 3, seed=1))
        != collect_sorted_rows(assign_shards(docs, 3, seed=2))
    )


def test_fewer_documents_than_shards(docs):
    assert_balanced_and_contiguous(
        collect_sorted_rows(
            assign_shards(docs.where("doc_id < 3"), 8), "shard", "slot"
        ),
        8,
    )
