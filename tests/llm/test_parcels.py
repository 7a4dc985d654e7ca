"""Test routing shuffle blocks through intermediate hubs, the code path used for large corpora."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.expected import get_expected_sql
from fieldfold.llm import parcels
from fieldfold.llm.batches import mix64
from fieldfold.llm.parcels import (
    route_shuffle_blocks,
    build_entries,
    pack,
    shuffle_block_schema,
    unpack,
)
from fieldfold.llm.queries import language_model_scores, repeated_passages
from tests.compare import assert_matches_sql, assert_same_rows

ENTRY_DTYPE = np.dtype([("number", "<u8"), ("key", "<u8")])
# Simulate a large corpus at small scale: as many senders as buckets, each with half as many entries as buckets.
BUCKETS, PER_SENDER = 800, 400


@pytest.fixture
def hubs(monkeypatch, scattered):
    monkeypatch.setattr(parcels, "MOST_DIRECT_BUCKETS", 1)
    monkeypatch.setattr(parcels, "ENTRIES_PER_BUCKET", PER_SENDER)


def make_parcels_df(spark, hot: bool = False) -> DataFrame:
    def generate_blocks(batches):
        for sender_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            entry_ids = np.arange(
                sender_id * PER_SENDER, (sender_id + 1) * PER_SENDER, dtype=np.uint64
            )
            keys = np.where(hot & (entry_ids % 3 == 0), np.uint64(77), mix64(entry_ids))
            yield from pack(
                build_entries(ENTRY_DTYPE, PER_SENDER, number=entry_ids, key=keys),
                keys,
                BUCKETS,
            ).to_batches()

    return spark.range(BUCKETS, numPartitions=40).mapInArrow(
        generate_blocks, shuffle_block_schema(ENTRY_DTYPE)
    )


def test_routes_each_entry_exactly_once_without_fragmenting_blocks(spark, hubs):
    routed = route_shuffle_blocks(
        make_parcels_df(spark), ENTRY_DTYPE, BUCKETS
    ).toArrow()
    entries = unpack(routed, ENTRY_DTYPE)
    assert np.array_equal(np.sort(entries["number"]), np.arange(BUCKETS * PER_SENDER))
    assert np.array_equal(
        entries["key"] % BUCKETS,
        routed["bucket"].to_numpy().repeat(routed["entries"].to_numpy()),
    )
    assert max(make_parcels_df(spark).count(), len(routed)) < len(entries) / 10


def test_skewed_hub_is_spread_across_partitions(spark, hubs, configured):
    with configured({"spark.sql.shuffle.partitions": "32"}):
        routed_df = route_shuffle_blocks(
            make_parcels_df(spark, hot=True), ENTRY_DTYPE, BUCKETS
        ).withColumn("task", F.spark_partition_id())
        partition_sizes = [
            size for _, size in routed_df.groupBy("task").sum("entries").collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_hub_routing_preserves_repeated_passages(spark, hubs, tidy_dir):
    assert (
        assert_matches_sql(
            repeated_passages(spark, tidy_dir),
            get_expected_sql(repeated_passages),
            tidy_dir,
        )
        > 0
    )


def test_hub_routing_preserves_language_model_scores(spark, tidy_dir, request):
    direct_scores = language_model_scores(spark, tidy_dir, order=3).collect()
    request.getfixturevalue("hubs")
    assert_same_rows(
        language_model_scores(spark, tidy_dir, order=3).collect(), direct_scores
    )
