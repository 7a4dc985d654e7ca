"""Fetch large results in parallel meta-id ranges without losing records that span a shard boundary.

The database returns only records that lie entirely within a request's bounds. A shard *owns* the records that
start in its range, and its request extends ``overlap`` ids further, which covers all but very long records.
A longer record leaves a gap between the records returned on either side of the boundary, so a second pass
fetches every gap wide enough to contain one.

This finds every record as long as no two share a meta id. If a response has overlapping records or records
without ids, sharding cannot guarantee completeness, and the second pass refetches that query unsharded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfold.operators.joins import skew_join
from fieldfold.sources.remote import fetch, build_query_requests
from fieldfold.sources.transport import Transport
from fieldfold.sources.wire import flatten_fields, records
from fieldfold.workspace import materialize

DEFAULT_OVERLAP = 1 << 16


def fetch_in_shards(
    queries: DataFrame,
    key: str,
    id_range: tuple[int, int],
    num_shards: int,
    transport: Transport,
    folder: str,
    overlap: int = DEFAULT_OVERLAP,
) -> tuple[DataFrame, DataFrame]:
    """Fetch each query, identified by ``key``, in ``num_shards`` ranges. Return the records and query outcomes.

    ``id_range`` only determines the shard boundaries, since the first and last ranges are open-ended. Each record
    includes its ``position`` in its response. An outcome is a query's ``key`` with the ``error``, ``status`` and
    ``body`` of a failed request, or with nulls if its records are complete.
    """
    first_id, last_id = id_range
    if not 0 < first_id <= last_id or num_shards < 1:
        raise ValueError("give a window of meta ids from 1 up, and at least one shard")

    def fetch_ranges(ranges: DataFrame, name: str) -> DataFrame:
        requests = build_query_requests(
            ranges, F.col("low"), F.try_add("high", F.lit(overlap))
        )
        return fetch(requests, transport, f"{folder}/{name}").answers()

    shard = F.col("shard").cast("bigint")
    width = (last_id - first_id) // num_shards + 1
    ranges = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    ).select(
        *queries.columns,
        F.when(shard > 0, first_id + shard * width).alias("low"),
        F.when(shard < num_shards - 1, first_id + (shard + 1) * width - 1).alias(
            "high"
        ),
    )
    responses = fetch_ranges(ranges, "shards")
    if num_shards > 1:
        gaps = materialize(
            _find_missing_ranges(_summarize_ranges(responses, key), key, overlap),
            "holes",
        )
        valid_responses = skew_join(
            responses, gaps.where("low IS NULL AND high IS NULL"), key, "left_anti"
        )
        responses = valid_responses.unionByName(
            fetch_ranges(queries.join(gaps, key), "holes")
        )

    failure = F.max(
        F.when(F.col("error").isNotNull(), F.struct("error", "status", "body"))
    ).alias("failure")
    outcomes = responses.groupBy(key).agg(failure).select(key, "failure.*")
    return (
        flatten_fields(responses, key, fields=_records_owned_by_shard()).drop("count"),
        outcomes,
    )


def _records_owned_by_shard() -> Column:
    def is_owned(record: Column) -> Column:
        return ~(
            (record["id1"] < F.col("low")) | (record["id1"] > F.col("high"))
        ).eqNullSafe(True)

    return F.filter(records(), is_owned)


def _summarize_ranges(responses: DataFrame, key: str) -> DataFrame:
    """Compute the id bounds of each range's records, flagging failures and missing or overlapping ids."""
    spans = F.sort_array(F.array_distinct(F.arrays_zip("owned.id1", "owned.id2")))
    spans_df = responses.select(
        key, "low", "error", _records_owned_by_shard().alias("owned")
    ).withColumn("spans", spans)
    return spans_df.selectExpr(
        key,
        "low",
        "error IS NOT NULL AS failed",
        "array_min(spans.id1) AS first_start",
        "array_max(spans.id1) AS last_start",
        "array_max(spans.id2) AS last_end",
        """array_contains(transform(spans, (span, place) ->
            span.id1 IS NULL OR span.id2 IS NULL OR span.id2 >= get(spans, place + 1).id1), true) AS irregular""",
    )


def _find_missing_ranges(range_stats: DataFrame, key: str, overlap: int) -> DataFrame:
    """Return the ``low`` and ``high`` bounds of the ranges still to fetch, skipping queries with a failed request."""
    window = Window.partitionBy(key)
    asc_window = window.orderBy(F.asc_nulls_first("low"))
    desc_window = window.orderBy(F.desc_nulls_last("low"))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    boundaries = range_stats.withColumns(
        {
            "before": F.max("last_start").over(preceding_window),
            "after": F.min("first_start").over(desc_window),
            "irregular": F.col("irregular")
            | (F.max("last_end").over(preceding_window) >= F.col("first_start")),
        }
    )
    flagged = boundaries.withColumns(
        {
            name: F.bool_or(name).over(window).eqNullSafe(True)
            for name in ("failed", "irregular")
        }
    )
    gaps = flagged.where("low IS NOT NULL AND NOT failed").selectExpr(
        key,
        "if(irregular, NULL, before + 1) AS low",
        "if(irregular, NULL, after - 1) AS high",
    )
    return gaps.where(f"(try_subtract(high, low) < {overlap}) IS NOT TRUE").distinct()
