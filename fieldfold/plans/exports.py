"""Run session queries and value counts against the store and export the results.

The ``export_*`` functions are generic entry points that accept any filter and keys. The jobs below them
implement the most common analyst queries.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.aggregates import all_values
from fieldfold.functions.names import column_names
from fieldfold.functions.predicates import SessionFilter, require_filter
from fieldfold.functions.records import count_object
from fieldfold.functions.times import format_epoch_time
from fieldfold.operators.counts import (
    DEFAULT_VALUE_LIMIT,
    commonest,
    build_count_column_names,
    count_values,
    pivot_counts,
)
from fieldfold.operators.folding import (
    from_maps,
    get_last_values,
    build_session_maps,
    to_maps,
    collect_value_lists,
)
from fieldfold.operators.objects import ID_MEMBERS
from fieldfold.operators.ranking import require_limit
from fieldfold.operators.selection import (
    DEFAULT_SESSION_LIMIT,
    paginate,
    query_sessions,
    select_fields,
    summarize_spans,
)
from fieldfold.operators.wide import (
    unique_column_names,
    collect_key_columns,
    build_key_catalog,
    columns_to_map,
    pivot_sessions,
)
from fieldfold.plans.standard_hunts import (
    WATCHED_HOST,
    endpoint_actions,
    inbound_posts,
    on_host,
    outbound_posts,
    process_creations,
)
from fieldfold.sinks import filesystem
from fieldfold.sinks.files import publish_once, write_json, write_lines, write_table
from fieldfold.sources.listing import resumable_folder
from fieldfold.sources.tables import read_fields
from fieldfold.workspace import ScratchTables, materialize, output_folder

# Default number of volumes (batches of pages) in a paged export. An interrupted run loses at most one volume.
VOLUMES = 16

# Endpoint event keys: the user, the host, the source process (.src) and its target (.dst).
ENDPOINT_KEYS = (
    "sessionid",
    "event.time",
    "alias.host",
    "user.src",
    "directory.src",
    "filename.src",
    "param.src",
    "action",
    "directory.dst",
    "filename.dst",
    "param.dst",
    "checksum.src",
    "checksum.dst",
)


def export_value_counts(
    fields: DataFrame,
    where: SessionFilter,
    keys: str | Iterable[str],
    size: int = DEFAULT_VALUE_LIMIT,
    *,
    path: str,
) -> DataFrame:
    """Count the sessions matching ``where`` by key and value, and keep the top ``size`` values per key.

    Writes each count to ``path`` as ``{"<key>": value, "count": n}`` and returns the counts with one column
    per key. Invalid arguments raise ``ValueError`` before any data is read.
    """
    keys = list(build_count_column_names(keys))
    require_limit(size, "size")
    counts = materialize(
        commonest(count_values(fields, keys, require_filter(where)), size), "counts"
    )
    write_lines(
        counts, F.to_json(count_object("meta_key", "meta_value", "session_count")), path
    )
    return pivot_counts(counts, keys)


def export_sessions(
    fields: DataFrame,
    keys: Iterable[str],
    where: SessionFilter,
    limit: int | None = DEFAULT_SESSION_LIMIT,
    *,
    path: str,
    with_ids: bool = True,
) -> DataFrame:
    """Write the first ``limit`` matching sessions to ``path`` as flat JSON objects and return them.

    Dots in keys become underscores and missing keys are omitted. If ``with_ids`` is false, ``session_id`` and
    ``position`` are not added to the requested keys. Invalid arguments raise ``ValueError`` before any data is read.
    """
    key_columns = column_names(keys)
    sessions = query_sessions(fields, key_columns, where, limit)
    columns_to_drop = (
        []
        if with_ids
        else [name for name in ID_MEMBERS if name not in key_columns.values()]
    )
    return write_json(sessions.drop(*columns_to_drop), path)


def export_full_sessions(
    fields: DataFrame, where: SessionFilter, *, path: str
) -> DataFrame:
    """Write all fields of the sessions matching ``where`` to a table at ``path``.

    The table has one row per session, with a ``fields`` column mapping each key to its list of values.
    """
    return write_table(
        to_maps(collect_value_lists(select_fields(fields, where)), value="meta_values"),
        path,
    )


def export_wide_tables(
    fields: DataFrame, where: SessionFilter, *, path: str
) -> DataFrame:
    """Pivot the sessions matching ``where`` into two wide tables with one column per distinct key.

    ``path/lists`` holds all non-null values of each key. ``path/first_values`` holds the first value and the
    formatted timestamp ``ts``. Colliding column names are numbered, and ``path/columns`` stores the key-to-column
    mapping. Reads both tables back and returns them in long format, one row per session and key with a value.
    """
    spark = fields.sparkSession
    key_values = select_fields(fields, where).groupBy("session_id", "meta_key")
    key_values = key_values.agg(
        all_values().alias("meta_values"),
        F.min_by("meta_value", "id1").alias("meta_value"),
    )
    with ScratchTables() as scratch:
        key_values = scratch.store(key_values, "cells")
        keys = [
            row.meta_key for row in key_values.select("meta_key").distinct().collect()
        ]
        columns = unique_column_names(keys, reserved=["session_id", "ts"])
        column_mapping = spark.createDataFrame(
            list(columns.items()), "meta_key string, column_name string"
        )
        write_table(column_mapping.coalesce(1), f"{path}/columns")
        value_lists = write_table(
            pivot_sessions(key_values, columns, "meta_values"), f"{path}/lists"
        )
        ts = format_epoch_time(columns.get("time", F.lit("")))
        first_values = write_table(
            pivot_sessions(key_values, columns).withColumn("ts", ts),
            f"{path}/first_values",
        )
    value_lists = columns_to_map(value_lists, columns, "fields", "array<string>")
    first_values = columns_to_map(first_values, columns, "firsts", "string")
    non_empty = from_maps(
        value_lists.join(first_values.hint("merge"), "session_id"), "meta_values"
    ).where(F.size("meta_values") > 0)
    return non_empty.selectExpr(
        "session_id", "meta_key", "meta_values", "firsts[meta_key] AS first_value", "ts"
    )


def export_pages(
    fields: DataFrame,
    page_size: int = DEFAULT_SESSION_LIMIT,
    pages_per_volume: int | None = None,
    *,
    path: str,
) -> DataFrame:
    """Export all sessions as paginated JSON, and return each page's counts and meta-ID range.

    ``path/index`` is written first and assigns each session to exactly one page. Pages are then published to
    ``path/pages`` atomically, one volume at a time. Rerunning an interrupted export skips completed volumes
    and aggregates only the meta-ID range covering the missing ones.
    """
    spark = fields.sparkSession

    def write_index(target_path: str) -> None:
        with ScratchTables() as scratch:
            pages = scratch.store(paginate(fields, page_size), "pages")
            volume_size = pages_per_volume or pages.count() // (page_size * VOLUMES) + 1
            pages.withColumn(
                "volume", F.expr(f"(page_no - 1) div {volume_size}")
            ).write.parquet(target_path)

    publish_once(spark, f"{path}/index", write_index)
    index = spark.read.parquet(f"{path}/index")
    published_dirs = filesystem.children(spark, f"{path}/pages")
    id_ranges = (
        index.groupBy("volume").agg(F.min("first_id1"), F.max("last_id1")).collect()
    )
    if missing_ranges := sorted(
        row for row in id_ranges if f"volume={row.volume}" not in published_dirs
    ):
        volumes, lower_bounds, upper_bounds = zip(*missing_ranges)
        sessions = build_session_maps(
            fields.where(F.col("id1").between(min(lower_bounds), max(upper_bounds)))
        )
        remaining_index = index.where(F.col("volume") >= volumes[0]).select(
            "session_id", "page_no", "volume"
        )
        with ScratchTables(partial(write_table, partition_by=["volume"])) as scratch:
            staged = scratch.store(
                remaining_index.join(sessions, "session_id"), "volumes"
            )
            for volume in volumes:
                volume_sessions = staged.where(F.col("volume") == volume).drop("volume")
                publish_once(
                    spark,
                    f"{path}/pages/volume={volume}",
                    partial(write_json, volume_sessions),
                )
    return summarize_spans(index, ["page_no"])


def inbound_post_top_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top 100 source IPs by number of inbound port-80 POSTs to PHP pages."""
    folder = output_folder(spark, output_dir, "inbound_post_top_sources")
    fields = read_fields(spark, data_dir)
    counts = export_value_counts(
        fields, inbound_posts(), "ip.src", 100, path=f"{folder}/counts"
    )
    return counts.select("ip_src", "session_count", "position")


def inbound_post_source_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the source IPs of the first 1000 inbound port-80 POSTs to PHP pages."""
    folder = output_folder(spark, output_dir, "inbound_post_source_export")
    fields = read_fields(spark, data_dir)
    sessions = export_sessions(
        fields, ["ip.src"], inbound_posts(), path=f"{folder}/sessions"
    )
    return sessions.select("session_id", "position", "ip_src")


def endpoint_activity_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every endpoint event that has an action as a flat record with process, user and host fields."""
    folder = output_folder(spark, output_dir, "endpoint_activity_export")
    fields = read_fields(spark, data_dir)
    return export_sessions(
        fields, ENDPOINT_KEYS, endpoint_actions(), limit=None, path=f"{folder}/sessions"
    )


def process_creation_top_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    host: str = WATCHED_HOST,
) -> DataFrame:
    """Rank parent processes, child processes and users by number of process creations on ``host``."""
    folder = output_folder(spark, output_dir, "process_creation_top_values")
    keys = ["filename.src", "filename.dst", "user.src"]
    where = process_creations() & on_host(host)
    return export_value_counts(
        read_fields(spark, data_dir), where, keys, path=f"{folder}/counts"
    )


def outbound_post_full_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and return all keys and values of outbound port-80 POSTs to PHP pages since 2020."""
    folder = output_folder(spark, output_dir, "outbound_post_full_sessions")
    sessions = export_full_sessions(
        read_fields(spark, data_dir), outbound_posts(), path=f"{folder}/sessions"
    )
    return from_maps(sessions, "meta_values")


def hunt_wide_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot inbound POSTs to PHP pages and endpoint actions into wide tables of all values and of first values."""
    folder = output_folder(spark, output_dir, "hunt_wide_tables")
    return export_wide_tables(
        read_fields(spark, data_dir), inbound_posts() | endpoint_actions(), path=folder
    )


def paged_session_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = DEFAULT_SESSION_LIMIT,
    pages_per_volume: int | None = None,
) -> DataFrame:
    """Export the entire store in pages of complete sessions, and return each page's meta-ID range."""
    folder = resumable_folder(
        spark,
        output_dir,
        "paged_session_export",
        data_dir,
        "meta_fields",
        page_size=page_size,
    )
    return export_pages(
        read_fields(spark, data_dir), page_size, pages_per_volume, path=folder
    )


def session_json_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each session's non-null fields as a JSON object, and read the files back in long format.

    Keys are nested under ``fields`` so they cannot overwrite the session ID.
    """
    folder = output_folder(spark, output_dir, "session_json_round_trip")
    non_null_fields = F.map_filter("fields", lambda _, value: value.isNotNull())
    sessions = build_session_maps(read_fields(spark, data_dir)).withColumn(
        "fields", non_null_fields
    )
    return from_maps(write_json(sessions, f"{folder}/sessions"))


def select_all_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a session table with one column per key, and return a key catalog that reports name collisions."""
    folder = output_folder(spark, output_dir, "select_all_wide")
    with ScratchTables() as scratch:
        last_values = scratch.store(
            get_last_values(read_fields(spark, data_dir)), "cells"
        )
        catalog = write_table(build_key_catalog(last_values), f"{folder}/keys")
        write_table(
            pivot_sessions(last_values, collect_key_columns(catalog)),
            f"{folder}/sessions",
        )
    return catalog
