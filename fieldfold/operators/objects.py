"""Serialization of remote database responses as flat JSON objects, preserving each value's JSON type.

Responses must have been decoded with ``mark_texts``. As in ``answers``, every window is scoped to one response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfold.functions import json_text
from fieldfold.functions.names import column_name
from fieldfold.functions.records import COUNT_FIELD
from fieldfold.sources.wire import STRING_MARKER, flatten_fields, records

ID_MEMBERS = ("session_id", "position")


def _format_json_member() -> Column:
    """Serialize ``meta_key`` and a type-marked ``meta_value`` as a JSON object member."""
    quoted_string_sql = json_text.quote_json_string("substr(meta_value, 2)")
    value_sql = f"if(startswith(meta_value, '{STRING_MARKER}'), {quoted_string_sql}, coalesce(meta_value, 'null'))"
    return F.expr(
        f"concat({json_text.quote_json_string('meta_key')}, ':', {value_sql})"
    )


def _with_object_number(objects: DataFrame, answer: str) -> DataFrame:
    return objects.withColumn(
        "object_no", F.row_number().over(Window.partitionBy(answer).orderBy("position"))
    )


def session_objects(
    decoded: DataFrame, answer: str, limit: Column, with_ids: bool = False
) -> DataFrame:
    """Return each response's first ``limit`` sessions as ``object_no`` and ``object``, with the last value per name.

    Dots in keys become underscores. ``with_ids`` adds the ``ID_MEMBERS``; the query fails if a key collides with one.
    """
    flattened = flatten_fields(
        decoded.repartition(answer).withColumn("limit", limit),
        answer,
        "limit",
        fields=records(),
    )
    per_name = flattened.groupBy(
        answer, "limit", "session_id", column_name("meta_key").alias("meta_key")
    ).agg(
        F.max_by("meta_value", "position").alias("meta_value"),
        F.min("position").alias("position"),
    )
    member, template = _format_json_member(), "{%2$s}"
    if with_ids:
        collision_error = F.raise_error(
            F.concat(
                "meta_key", F.lit(" is a key of the answer; export it without ids")
            )
        )
        member = F.when(F.col("meta_key").isin(*ID_MEMBERS), collision_error).otherwise(
            member
        )
        template = '{"session_id":%d,%s,"position":%d}'
    members = F.sort_array(F.collect_list(F.struct("position", member.alias("text"))))[
        "text"
    ]
    sessions = per_name.groupBy(answer, "limit", "session_id").agg(
        F.array_join(members, ",").alias("members"), F.min("position").alias("position")
    )
    limited_sessions = _with_object_number(sessions, answer).where(
        F.col("object_no") <= F.col("limit")
    )
    object_json = F.format_string(template, "session_id", "members", "object_no")
    return limited_sessions.select(answer, "object_no", object_json.alias("object"))


def count_objects(decoded: DataFrame, answer: str, size: Column) -> DataFrame:
    """Return the top ``size`` counts per key as ``{"<key>": value, "count": n}``, in arrival order."""
    flattened = flatten_fields(
        decoded.repartition(answer).withColumn("size", size), answer, "size"
    )
    counts = flattened.where(
        (F.col("meta_key") != COUNT_FIELD) & F.col("count").isNotNull()
    )
    rank = F.row_number().over(
        Window.partitionBy(answer, "meta_key").orderBy(F.desc("count"), "position")
    )
    top_counts = _with_object_number(
        counts.withColumn("rank", rank).where(F.col("rank") <= F.col("size")), answer
    )
    object_json = F.format_string(
        f'{{%s,"{COUNT_FIELD}":%d}}', _format_json_member(), "count"
    )
    return top_counts.select(answer, "object_no", object_json.alias("object"))


def explode_object_members(objects: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each ``object`` into ``member_name``, ``member_value`` and an ``is_text`` flag for string values."""
    members = F.explode(
        F.from_json(F.expr(json_text.tagged("object")), "map<string,string>")
    )
    return objects.select(*keep_cols, members.alias("name", "value")).selectExpr(
        *keep_cols,
        f"{json_text.as_string('name')} AS member_name",
        f"{json_text.as_text('value')} AS member_value",
        f"{json_text.as_string('value')} IS NOT NULL AS is_text",
    )
