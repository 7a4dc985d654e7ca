"""Aggregation of field records into sessions, in wide, list or sparse format."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfold.functions.aggregates import all_values, last_value
from fieldfold.functions.names import column_names
from fieldfold.functions.predicates import SessionFilter
from fieldfold.functions.times import format_epoch_time

SESSION_KEY = ("session_id",)


def fold_sessions(
    fields: DataFrame,
    keys: Iterable[str],
    agg_func: Callable[[str, str], Column] = last_value,
    *,
    where: SessionFilter | None = None,
    extra: Mapping[str, Column] | None = None,
    keep_empty: bool = False,
    order: str = "id1",
    by: Sequence[str] = SESSION_KEY,
) -> DataFrame:
    """Pivot records into one row per session with a column per key, in one scan and one shuffle.

    ``agg_func`` is ``last_value``, ``first_value`` or ``all_values``. ``where`` is evaluated on all values of a
    key, not on the aggregated result. ``extra`` defines additional named aggregates over the records read.
    Sessions with none of the keys are dropped unless they match ``where`` or ``keep_empty`` is set.

    Partial aggregation reduces records to sessions before the shuffle, so a very large session causes no skew.
    """
    extra = extra or {}
    names = column_names(keys, reserved=[*by, *extra])
    aggregates = [agg_func(key, order).alias(name) for key, name in names.items()]
    aggregates += [aggregate.alias(name) for name, aggregate in extra.items()]
    if where is not None:
        sessions = (
            fields.where(where.records(also=names))
            .groupBy(*by)
            .agg(*aggregates, where.holds.alias("_holds"))
        )
        return sessions.where("_holds").drop("_holds")
    is_selected_key = F.col("meta_key").isin(*names)
    if keep_empty:
        return (
            fields.withColumn(
                "meta_value", F.when(is_selected_key, F.col("meta_value"))
            )
            .groupBy(*by)
            .agg(*aggregates)
        )
    return fields.where(is_selected_key).groupBy(*by).agg(*aggregates)


def with_formatted_time(sessions: DataFrame) -> DataFrame:
    """Add ``ts``, the ``time`` column formatted as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    return sessions.withColumn("ts", format_epoch_time("time"))


def get_last_values(
    fields: DataFrame, by: Sequence[str] = SESSION_KEY, order: str = "id1"
) -> DataFrame:
    """Return the last ``meta_value`` per session and key, even if it is null."""
    return fields.groupBy(*by, "meta_key").agg(
        F.max_by("meta_value", order).alias("meta_value")
    )


def collect_value_lists(
    fields: DataFrame, by: Sequence[str] = SESSION_KEY, order: str = "id1"
) -> DataFrame:
    """Collect the non-null values per session and key into an ordered ``meta_values`` array."""
    return fields.groupBy(*by, "meta_key").agg(
        all_values(order=order).alias("meta_values")
    )


def to_sparse(
    per_key: DataFrame, by: Sequence[str] = SESSION_KEY, value: str = "meta_value"
) -> DataFrame:
    """Collect rows that are unique per session and key into ``fields``, an array of pairs sorted by key.

    Row size is bounded by the session's number of keys, regardless of its record count.
    """
    return per_key.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("meta_key", value))).alias("fields")
    )


def to_maps(
    per_key: DataFrame, by: Sequence[str] = SESSION_KEY, value: str = "meta_value"
) -> DataFrame:
    """Like ``to_sparse``, but with ``fields`` as a map. Unlike column names, map keys preserve dots and case."""
    return to_sparse(per_key, by, value).withColumn(
        "fields", F.map_from_entries("fields")
    )


def build_sparse_sessions(fields: DataFrame) -> DataFrame:
    """Return one row per session with the last value of each of its keys, in one scan.

    Records are aggregated per key before being collected, so large sessions need no special handling.
    """
    return to_sparse(get_last_values(fields))


def build_session_maps(fields: DataFrame) -> DataFrame:
    """Return one row per session, with a ``fields`` map from each of its keys to the last value."""
    return build_sparse_sessions(fields).withColumn(
        "fields", F.map_from_entries("fields")
    )


def from_maps(sessions: DataFrame, value: str = "meta_value") -> DataFrame:
    """Explode the ``fields`` map into one row per session and key. Inverse of ``to_maps``."""
    other_cols = [name for name in sessions.columns if name != "fields"]
    return sessions.select(*other_cols, F.explode("fields").alias("meta_key", value))
