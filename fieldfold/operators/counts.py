"""Value counts, key counts and key profiling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.functions.names import column_names, validate_keys
from fieldfold.functions.predicates import SessionFilter
from fieldfold.functions.records import COUNT_FIELD
from fieldfold.functions.values import as_number
from fieldfold.operators.distinct import (
    count_distinct_ids,
    bitmap_count_distinct,
    bitmap_bucket,
)
from fieldfold.operators.ranking import require_limit, top_per_group

DEFAULT_VALUE_LIMIT = 20

KEY_AND_VALUE = ("meta_key", "meta_value")


def count_values(
    fields: DataFrame,
    keys: str | Iterable[str] | None = None,
    where: SessionFilter | None = None,
    occurrences: bool = False,
) -> DataFrame:
    """Count the non-null values of ``keys``, or of all keys, in the sessions that match ``where``.

    Keys are counted independently. ``session_count`` is the number of sessions that contain a value. With
    ``occurrences``, it is replaced by ``occurrence_count``, the number of records with that value.

    Uses one scan and no join: the aggregation that evaluates the filter also collects each session's distinct
    values for the counted keys.
    """
    id_column, count_col = (
        ("id1", "occurrence_count") if occurrences else ("session_id", "session_count")
    )
    keys = None if keys is None else validate_keys(keys)
    is_counted = F.col("meta_value").isNotNull() & (
        F.lit(True) if keys is None else F.col("meta_key").isin(keys)
    )
    if where is None:
        return count_distinct_ids(
            fields.where(is_counted), KEY_AND_VALUE, id_column, count_col
        )
    counted_entry = F.when(
        is_counted, F.struct(*KEY_AND_VALUE, *(["id1"] if occurrences else []))
    )
    relevant_fields = fields if keys is None else fields.where(where.records(also=keys))
    sessions = relevant_fields.groupBy("session_id").agg(
        where.holds.alias("holds"), F.collect_set(counted_entry).alias("counted")
    )
    return (
        sessions.where("holds")
        .select(F.inline("counted"))
        .groupBy(*KEY_AND_VALUE)
        .agg(F.count("*").alias(count_col))
    )


def commonest(
    counts: DataFrame, size: int = DEFAULT_VALUE_LIMIT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``size`` values per key by ``session_count``, breaking ties by ascending value."""
    order = [F.desc("session_count"), "meta_value"]
    return top_per_group(counts, [*by, "meta_key"], order, require_limit(size, "size"))


def build_count_column_names(keys: str | Iterable[str]) -> dict[str, str]:
    """Map each counted key to a column name, rejecting collisions with other keys or reserved columns."""
    return column_names(
        keys, reserved=[COUNT_FIELD, "session_count", "meta_key", "position"]
    )


def pivot_counts(counts: DataFrame, keys: str | Iterable[str]) -> DataFrame:
    """Replace ``meta_value`` with one column per key. Each row populates only the column for its own key."""
    value_cols = [
        F.when(F.col("meta_key") == key, F.col("meta_value")).alias(name)
        for key, name in build_count_column_names(keys).items()
    ]
    leading_cols = [
        name for name in counts.columns if name not in ("meta_value", "session_count")
    ]
    return counts.select(*leading_cols, *value_cols, "session_count")


def count_keys(fields: DataFrame) -> DataFrame:
    """Return the ``record_count`` of every key."""
    return count_distinct_ids(fields, ["meta_key"], "id1", "record_count")


def count_sessions(fields: DataFrame) -> int:
    """Return the number of distinct sessions."""
    return count_distinct_ids(fields, [], "session_id", "session_count").first()[0] or 0


def profile_keys(fields: DataFrame) -> DataFrame:
    """Profile each key: record and session counts, sessions in which it repeats, and value statistics.

    Records, sessions and values are aggregated separately, each over only the columns it needs. A single
    aggregation with three distinct counts would shuffle every record three times.
    """
    value = F.col("meta_value")
    per_bucket = fields.groupBy("meta_key", bitmap_bucket("id1")).agg(
        bitmap_count_distinct("id1").alias("records"),
        bitmap_count_distinct("id1", value.isNull()).alias("nulls"),
        bitmap_count_distinct("id1", as_number(value).isNotNull()).alias("numbers"),
    )
    per_session = fields.groupBy("meta_key", "session_id").agg(
        (F.min("id1") < F.max("id1")).alias("repeats")
    )
    per_value = (
        fields.select(*KEY_AND_VALUE)
        .distinct()
        .select("meta_key", F.length(value).alias("length"))
    )
    partial_stats = per_bucket.unionByName(per_session, allowMissingColumns=True)
    return (
        partial_stats.unionByName(per_value, allowMissingColumns=True)
        .groupBy("meta_key")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("repeats").alias("session_count"),
            F.count_if("repeats").alias("repeating_sessions"),
            F.sum("nulls").alias("null_count"),
            F.sum("numbers").alias("number_count"),
            F.count("length").alias("distinct_values"),
            F.max("length").alias("max_length"),
        )
    )
