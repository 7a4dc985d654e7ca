"""Filtering, pagination and search for sessions and their records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.functions.names import validate_keys
from fieldfold.functions.predicates import SessionFilter, require_filter
from fieldfold.functions.values import contains_ignore_case
from fieldfold.operators.distinct import bitmap_count_distinct, bitmap_bucket
from fieldfold.operators.folding import fold_sessions
from fieldfold.operators.joins import skew_join
from fieldfold.operators.ordered import number_rows
from fieldfold.operators.ranking import require_limit, top_per_group
from fieldfold.workspace import materialize

DEFAULT_SESSION_LIMIT = 1000

RECORD_COLUMNS = ("id1", "id2", "session_id", "meta_key", "meta_value")


def distinct_records(fields_df: DataFrame) -> DataFrame:
    """Drop the ingestion metadata columns and deduplicate the records."""
    return fields_df.select(*RECORD_COLUMNS).distinct()


def filter_by_id_range(
    fields_df: DataFrame, min_id: int | None = None, max_id: int | None = None
) -> DataFrame:
    """Return the records entirely within the inclusive meta-id range. A bound of ``None`` is unbounded."""
    if min_id is not None:
        fields_df = fields_df.where(F.col("id1") >= min_id)
    return fields_df if max_id is None else fields_df.where(F.col("id2") <= max_id)


def get_session_records(fields_df: DataFrame, session_id: int) -> DataFrame:
    """Return the distinct records of one session. The id filter is pushed down to the scan."""
    return distinct_records(fields_df.where(F.col("session_id") == session_id))


def matching_sessions(
    fields_df: DataFrame, where: SessionFilter, **flags: SessionFilter
) -> DataFrame:
    """Return the ``session_id`` of each session matching ``where``, plus a boolean column per filter in ``flags``."""
    combined_filter = require_filter(where)
    for flag in flags.values():
        combined_filter |= flag
    flag_cols = [flag.holds.alias(name) for name, flag in flags.items()]
    evaluated_df = (
        fields_df.where(combined_filter.records())
        .groupBy("session_id")
        .agg(where.holds.alias("_holds"), *flag_cols)
    )
    return evaluated_df.where("_holds").drop("_holds")


def hydrate(fields_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi-join records to the session ids in ``ids_df``. Duplicate, null and unknown ids have no effect."""
    return skew_join(
        fields_df,
        materialize(ids_df.select("session_id"), "session-ids"),
        "session_id",
        "left_semi",
    )


def select_fields(
    fields_df: DataFrame, where: SessionFilter, keys: Iterable[str] | None = None
) -> DataFrame:
    """Return the records of the matching sessions, optionally restricted to ``keys``."""
    selected_df = (
        fields_df
        if keys is None
        else fields_df.where(F.col("meta_key").isin(validate_keys(keys)))
    )
    return hydrate(selected_df, matching_sessions(fields_df, where))


def query_sessions(
    fields_df: DataFrame,
    keys: Iterable[str],
    where: SessionFilter,
    limit: int | None = DEFAULT_SESSION_LIMIT,
) -> DataFrame:
    """Return the last value of each key for the first ``limit`` matching sessions, with their ``position``.

    Sessions are ordered by their first record for ``keys``; sessions with no such record are omitted. With
    ``limit=None``, the full result is returned unordered and without ``position``.
    """
    keys = validate_keys(keys)
    if limit is not None:
        require_limit(limit, "the session limit")
    first_id = F.min(F.when(F.col("meta_key").isin(keys), F.col("id1")))
    sessions_df = fold_sessions(
        fields_df, keys, where=require_filter(where), extra={"_start": first_id}
    )
    sessions_df = sessions_df.where(F.col("_start").isNotNull())
    if limit is None:
        return sessions_df.drop("_start")
    if "position" in map(str.lower, sessions_df.columns):
        raise ValueError(
            "a key named 'position' would share its column with the sessions' position"
        )
    return top_per_group(sessions_df, [], ["_start"], limit).drop("_start")


def limit_sessions(
    fields_df: DataFrame, limit: int = DEFAULT_SESSION_LIMIT
) -> DataFrame:
    """Return all records of the first ``limit`` sessions by starting meta id, so no session is truncated."""
    require_limit(limit, "the session limit")
    first_ids_df = fields_df.groupBy("session_id").agg(F.min("id1").alias("first_id1"))
    return hydrate(fields_df, top_per_group(first_ids_df, [], ["first_id1"], limit))


def session_spans_per_bucket(fields_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute partial ``session_spans`` aggregates per session and bitmap bucket (``word``) of 64 meta ids."""
    return fields_df.groupBy(*by, "session_id", bitmap_bucket("id1")).agg(
        bitmap_count_distinct("id1").alias("record_count"),
        F.min("id1").alias("first_id1"),
        F.max("id1").alias("last_id1"),
        F.max("id2").alias("last_id2"),
    )


def session_spans(fields_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each session's ``record_count`` and its meta ids ``first_id1``, ``last_id1`` and ``last_id2``."""
    return (
        session_spans_per_bucket(fields_df, by)
        .groupBy(*by, "session_id")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_id1").alias("first_id1"),
            F.max("last_id1").alias("last_id1"),
            F.max("last_id2").alias("last_id2"),
        )
    )


def summarize_spans(spans_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate session spans into a session count, record count and meta-id range per group, such as a page."""
    return spans_df.groupBy(*by).agg(
        F.count("*").alias("session_count"),
        F.sum("record_count").alias("record_count"),
        F.min("first_id1").alias("first_id1"),
        F.max("last_id2").alias("last_id2"),
    )


def paginate(fields_df: DataFrame, page_size: int = DEFAULT_SESSION_LIMIT) -> DataFrame:
    """Return each session's span and ``page_no``, assigning pages in order of starting meta id."""
    if require_limit(page_size, "the page size") == 0:
        raise ValueError("a page must hold at least one session")
    numbered_df = number_rows(session_spans(fields_df), [], ["first_id1"], "position")
    return numbered_df.withColumn(
        "page_no", F.expr(f"(position - 1) div {page_size} + 1")
    ).drop("position")


def search_text(fields_df: DataFrame, term: str) -> DataFrame:
    """Find the sessions in which any value contains ``term``, ignoring ASCII case.

    Each row includes the ``hit_count``, the ``hit_keys`` and the first matching value as ``first_value``.
    """
    if not term:
        raise ValueError("the search term must not be empty")
    hits_df = fields_df.where(contains_ignore_case("meta_value", term))
    return (
        hits_df.select("session_id", "id1", "meta_key", "meta_value")
        .distinct()
        .groupBy("session_id")
        .agg(
            F.count("*").alias("hit_count"),
            F.sort_array(F.collect_set("meta_key")).alias("hit_keys"),
            F.min_by("meta_value", "id1").alias("first_value"),
        )
    )
