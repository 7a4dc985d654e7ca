"""Session tables with a column for every key that turns up, however many there are.

They are made from *cells*: a table with one row per session and key, such as ``last_values`` gives. The store
is folded into cells once, and both the list of keys and the wide table come from these.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfold.functions.names import column_name


def build_key_catalog(cells: DataFrame) -> DataFrame:
    """List the keys with their ``column_name``, ``session_count``, whether they are ``kept``, and ``filled_count``.

    Of keys whose column names differ at most in case, only the one in the most sessions gets the column.
    No key may take the name of the session id. ``filled_count`` counts the non-null cells of a kept key.
    """
    name = column_name("meta_key")
    rivals = Window.partitionBy(F.lower(name)).orderBy(
        F.desc("session_count"), "meta_key"
    )
    kept = (F.row_number().over(rivals) == 1) & (F.lower(name) != "session_id")
    keys = cells.groupBy("meta_key").agg(
        F.count("*").alias("session_count"), F.count("meta_value").alias("filled")
    )
    filled = F.when(kept, F.col("filled")).alias("filled_count")
    return keys.select(
        "meta_key",
        name.alias("column_name"),
        "session_count",
        kept.alias("kept"),
        filled,
    )


def collect_key_columns(catalog: DataFrame) -> dict[str, str]:
    """Map the kept keys to their column names. They become a schema, so they are collected."""
    return dict(
        sorted(catalog.where("kept").select("meta_key", "column_name").collect())
    )


def unique_column_names(keys: Iterable[str], reserved: Iterable[str]) -> dict[str, str]:
    """Give every key a column of its own. A name that is taken, whatever the case, gets a free number appended."""
    wanted = {key: key.replace(".", "_") for key in sorted(keys)}
    plain = {name.lower() for name in wanted.values()}
    taken = {name.lower() for name in reserved}
    columns = {}
    for key, name in wanted.items():
        numbered = (
            own
            for number in count(2)
            if (own := f"{name}_{number}").lower() not in plain
        )
        columns[key] = next(
            own for own in chain([name], numbered) if own.lower() not in taken
        )
        taken.add(columns[key].lower())
    return columns


def pivot_sessions(
    cells: DataFrame, columns: Mapping[str, str], value: str = "meta_value"
) -> DataFrame:
    """Return one row per session with the ``value`` of each key of ``columns``: a null, or an empty list, if absent.

    Sessions are gathered sparsely and widened afterwards, since a pivot would test every cell against every
    key. Keys travel as their column numbers, which are cheaper to sort and look up than text.
    """
    listed = F.posexplode(_texts(list(columns))).alias("place", "meta_key")
    # These are just the names of the columns, which every task gets with the schema anyway.
    places = F.broadcast(cells.sparkSession.range(1, numPartitions=1).select(listed))
    entry = F.when(F.col("place").isNotNull(), F.struct("place", value))
    sparse = cells.join(places, "meta_key", "left").groupBy("session_id")
    sparse = sparse.agg(F.map_from_entries(F.collect_list(entry)).alias("fields"))
    absent = "array()" if dict(cells.dtypes)[value].startswith("array") else "NULL"
    wide = sparse.selectExpr(
        "session_id",
        *[f"coalesce(fields[{place}], {absent})" for place in range(len(columns))],
    )
    return wide.toDF("session_id", *columns.values())


def columns_to_map(
    wide: DataFrame, columns: Mapping[str, str], name: str, kind: str
) -> DataFrame:
    """Undo ``wide_sessions``: replace the key columns, of SQL type ``kind``, by the map ``name``."""
    numbered = [f"_{place}" for place in range(len(columns))]
    others = wide.columns[len(columns) + 1 :]
    cells = F.map_from_arrays(
        _texts(list(columns)),
        F.expr(f"cast(array({', '.join(numbered)}) AS array<{kind}>)"),
    )
    return wide.toDF("session_id", *numbered, *others).select(
        "session_id", cells.alias(name), *others
    )


def _texts(texts: Sequence[str]) -> Column:
    return F.lit(texts).cast("array<string>")
