"""Aggregate expressions that extract a key's values from a session's records.

A shuffle does not preserve row order, so "first" and "last" always use an explicit ordering column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Conversion = Callable[[Column], Column]


def _value_for_key(key: str, value: Column) -> Column:
    return F.when(F.col("meta_key") == key, value)


def last_value(key: str, order: str = "id1") -> Column:
    """Return the key's last value without skipping nulls, or null if the key is absent."""
    return F.max_by("meta_value", _value_for_key(key, F.col(order)))


def last_value_with_order(key: str, order: str = "id1") -> Column:
    """Return the key's last value as an ``(order, meta_value)`` struct, so later records compare greater."""
    return F.max(_value_for_key(key, F.struct(order, "meta_value")))


def last_numeric_value(key: str, convert: Conversion) -> Column:
    """Return the key's last value, converted to a number.

    Converting each record before aggregating keeps the aggregation buffer fixed-width, which
    lets Spark use hash aggregation instead of sort aggregation.
    """
    return F.max_by(
        _value_for_key(key, convert(F.col("meta_value"))),
        _value_for_key(key, F.col("id1")),
    )


def first_value(key: str, order: str = "id1") -> Column:
    """Return the key's first value without skipping nulls, or null if the key is absent."""
    return F.min_by("meta_value", _value_for_key(key, F.col(order)))


def collect_values_with_order(key: str | None = None, order: str = "id1") -> Column:
    """Collect the key's non-null values as a set of ``(order, meta_value)`` structs.

    If ``key`` is ``None``, collect the values of the whole group. Duplicate records are removed before the
    shuffle, while equal values from different records are preserved.
    """
    record = F.when(F.col("meta_value").isNotNull(), F.struct(order, "meta_value"))
    return F.collect_set(record if key is None else _value_for_key(key, record))


def all_values(key: str | None = None, order: str = "id1") -> Column:
    """Return the values from ``collect_values_with_order`` sorted by ``order``, or an empty array if none exist."""
    return F.sort_array(collect_values_with_order(key, order))["meta_value"]
