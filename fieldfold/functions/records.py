"""Column expressions that reshape field records within a row, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldfold.functions.values import as_column

# Name of the JSON field that holds the count in value count exports.
COUNT_FIELD = "count"


def is_record(entry: Column) -> Column:
    """Check whether a decoded entry has a non-null ``session_id`` and ``meta_key``."""
    return entry["session_id"].isNotNull() & entry["meta_key"].isNotNull()


def _select_struct_fields(entry: Column, *field_names: str) -> Column:
    return F.struct(*[entry[name].alias(name) for name in field_names])


def triple(entry: Column) -> Column:
    """Project an entry to a ``(session_id, meta_key, meta_value)`` struct."""
    return _select_struct_fields(entry, "session_id", "meta_key", "meta_value")


def field_pair(
    key: Column | str = "meta_key", value: Column | str = "meta_value"
) -> Column:
    """Return the single-entry map ``{key: value}``, or null if the key is null."""
    return F.when(as_column(key).isNotNull(), F.create_map(key, value))


def last_per_key(records: Column) -> Column:
    """Deduplicate an array of ``(meta_key, <order>, meta_value)`` structs to the last key-value pair per key.

    The result is sorted by key. Records with a null key are dropped.
    """

    def select_last_pairs(sorted_records: Column) -> Column:
        def is_last(record: Column, index: Column) -> Column:
            key = record["meta_key"]
            return key.isNotNull() & ~key.eqNullSafe(
                F.get(sorted_records, index + 1)["meta_key"]
            )

        return F.transform(
            F.filter(sorted_records, is_last),
            lambda record: _select_struct_fields(record, "meta_key", "meta_value"),
        )

    # Bind the sorted array to a lambda variable so it is sorted once rather than once per comparison.
    return F.transform(F.array(F.sort_array(records)), select_last_pairs)[0]


def merge_fields(entries: Column | str) -> Column:
    """Merge an array of entries into one key-value pair per key, keeping the last value regardless of session."""

    def add_position(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["meta_key"].alias("meta_key"),
            index.alias("place"),
            entry["meta_value"].alias("meta_value"),
        )

    return last_per_key(F.transform(entries, add_position))


def count_object(key: Column | str, value: Column | str, count: Column | str) -> Column:
    """Return ``{<key>: value, "count": count}`` as a map of variants, so ``to_json`` keeps the count numeric."""
    return F.create_map(
        key,
        as_column(value).cast("variant"),
        F.lit(COUNT_FIELD),
        as_column(count).cast("variant"),
    )
