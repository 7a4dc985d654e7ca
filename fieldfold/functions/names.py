"""Column names for meta keys: ``ip.src`` becomes ``ip_src``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_name(key: Column | str) -> Column:
    """Convert each row's meta key to a column name by replacing dots with underscores."""
    return F.replace(key, F.lit("."), F.lit("_"))


def validate_keys(keys: str | Iterable[str] | None) -> list[str]:
    """Return one or more keys as a deduplicated list. Raise ``ValueError`` if there are none or any is empty."""
    unique_keys = list(dict.fromkeys([keys] if isinstance(keys, str) else keys or ()))
    if not unique_keys or not all(unique_keys):
        raise ValueError("name at least one meta key, and no empty one")
    return unique_keys


def column_names(
    keys: str | Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to its column name.

    Raises ``ValueError`` if names collide with each other or with the ``reserved`` output columns.
    Spark resolves column names case-insensitively, so names that differ only in case also collide.
    """
    column_by_key = {key: key.replace(".", "_") for key in validate_keys(keys)}
    source_by_column = {name.lower(): name for name in reserved}
    for key, name in column_by_key.items():
        if name.lower() in source_by_column:
            raise ValueError(
                f"{key!r} and {source_by_column[name.lower()]!r} would share the column {name!r}"
            )
        source_by_column[name.lower()] = key
    return column_by_key


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace dots in column names (e.g. after a pivot) so they can be referenced without quoting."""
    return df.toDF(*column_names(df.columns).values())


def build_key_pushdown_filter(lookup_df: DataFrame, max_keys: int = 10_000) -> Column:
    """Build a predicate on a small lookup table's ``meta_key`` values that can be pushed down to the scan.

    This is only an optimization, so the caller must still perform the join. If there are more than
    ``max_keys`` distinct keys, the predicate matches every record.
    """
    keys = [
        row.meta_key
        for row in lookup_df.select("meta_key").dropna().distinct().take(max_keys + 1)
    ]
    return (
        F.col("meta_key").isin(sorted(keys)) if len(keys) <= max_keys else F.lit(True)
    )
