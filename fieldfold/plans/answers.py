"""Jobs that validate, transform and export saved responses from the remote database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.records import COUNT_FIELD, count_object, merge_fields
from fieldfold.operators.answers import (
    rank_response_counts,
    aggregate_response_sessions,
    audit_responses,
    forward_fill_session_runs,
    merge_sensor_counts,
    silent_sensors,
)
from fieldfold.operators.counts import DEFAULT_VALUE_LIMIT, commonest
from fieldfold.operators.folding import to_maps
from fieldfold.operators.selection import DEFAULT_SESSION_LIMIT
from fieldfold.sinks.files import write_json, write_table
from fieldfold.sources.endpoint import Endpoint
from fieldfold.sources.remote import build_value_requests
from fieldfold.sources.tables import read_json_table, read_table
from fieldfold.sources.wire import (
    decode_responses,
    explode_envelopes,
    fail_on_errors,
    failed_responses,
)
from fieldfold.workspace import cached, materialize, output_folder


def read_answers(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and decode one of the three saved response tables."""
    return decode_responses(read_json_table(spark, data_dir, table))


def response_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report each response's outcome, counts and meta-id range, so failures are not mistaken for empty results.

    With ``strict``, a missing, failed or malformed response fails the job instead.
    """
    decoded_df = read_answers(spark, data_dir, "query_responses")
    return audit_responses(
        fail_on_errors(decoded_df, "response_id") if strict else decoded_df,
        "response_id",
    )


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelopes of successful responses, showing which contain results and how many."""
    envelopes_df = explode_envelopes(
        read_answers(spark, data_dir, "query_responses"), "response_id"
    )
    return envelopes_df.withColumn("field_count", F.size("entries")).drop("entries")


def merge_lookup_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each lookup response's fields into one value per key, ignoring their session ids."""
    decoded_df = read_answers(spark, data_dir, "lookup_responses")
    return decoded_df.select(
        "lookup_id", F.inline(merge_fields(F.flatten("envelopes.entries")))
    )


def remote_session_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each saved response's sessions as JSON objects, up to the requested session limit.

    Failed responses and those with a negative limit are written to the ``errors`` table.
    """
    output_path = output_folder(spark, output_dir, "remote_session_export")
    limit = F.coalesce("max_records", F.lit(DEFAULT_SESSION_LIMIT))
    with cached(read_answers(spark, data_dir, "query_responses")) as decoded_df:
        validated_df = decoded_df.withColumn(
            "error", F.coalesce("error", F.when(limit < 0, "negative_limit"))
        )
        write_table(failed_responses(validated_df), f"{output_path}/errors")
        sessions_df = to_maps(
            aggregate_response_sessions(decoded_df, "response_id", limit),
            ["response_id", "session_id", "position"],
        )
        exported_df = write_json(sessions_df, f"{output_path}/sessions")
    return exported_df.select(
        "response_id",
        "session_id",
        F.explode("fields").alias("field_name", "field_value"),
        "position",
    ).select("response_id", "session_id", "field_name", "position", "field_value")


def remote_carried_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one record per consecutive session run, forward-filling values within each response.

    Intended for consumers that expect every record to include all keys seen so far. The result flags the
    forward-filled values; use ``remote_session_export`` to get only a session's own values.
    """
    output_path = output_folder(spark, output_dir, "remote_carried_records")
    runs_df = materialize(
        forward_fill_session_runs(
            read_answers(spark, data_dir, "query_responses"), "response_id"
        ),
        "runs",
    )
    write_json(
        to_maps(runs_df, ["response_id", "run_no", "session_id"]),
        f"{output_path}/records",
    )
    return runs_df


def remote_value_counts_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate each saved value-count response to the requested limit per key and export the counts as JSON.

    Each line of ``counts`` holds one response and its list of ``{"<key>": value, "count": n}`` objects. A key
    named 'count' collides with the count field and is not exported; it is still returned, and is reported in
    ``errors`` along with the failed responses. ``requests`` holds the request arguments for each response, or
    the reason the request was ``rejected`` and must not be retried.
    """
    output_path = output_folder(spark, output_dir, "remote_value_counts_export")
    limit = F.coalesce("max_values", F.lit(DEFAULT_VALUE_LIMIT))
    requests_df = build_value_requests(
        read_table(spark, data_dir, "value_responses"),
        Endpoint.from_session(spark),
        limit,
    )
    arguments = F.when(F.col("rejected").isNull(), F.col("arguments")).alias(
        "arguments"
    )
    write_table(
        requests_df.select(
            "answer_id", "sensor_id", "verb", "url", arguments, "rejected"
        ),
        f"{output_path}/requests",
    )

    is_reserved_key = F.col("meta_key") == COUNT_FIELD
    with cached(read_answers(spark, data_dir, "value_responses")) as decoded_df:
        counts_df = materialize(
            rank_response_counts(decoded_df, "answer_id", limit), "counts"
        )
        collisions_df = counts_df.where(is_reserved_key & (F.col("position") == 1))
        key_errors_df = collisions_df.select(
            "answer_id", F.lit("key_named_count").alias("error")
        )
        write_table(
            failed_responses(decoded_df).unionByName(
                key_errors_df, allowMissingColumns=True
            ),
            f"{output_path}/errors",
        )

    sorted_counts = F.sort_array(
        F.collect_list(F.struct("meta_key", "position", "meta_value", "session_count"))
    )
    count_objects = F.transform(
        sorted_counts,
        lambda row: count_object(
            row["meta_key"], row["meta_value"], row["session_count"]
        ),
    )
    write_json(
        counts_df.where(~is_reserved_key)
        .groupBy("answer_id")
        .agg(count_objects.alias("counts")),
        f"{output_path}/counts",
    )
    return counts_df


def distributed_value_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = DEFAULT_VALUE_LIMIT,
) -> DataFrame:
    """Merge value counts from multiple sensors into a single ranking per request.

    The ``silent_sensors`` table lists sensors missing from a ranking because they had no successful response.
    """
    output_path = output_folder(spark, output_dir, "distributed_value_counts")
    decoded_df = materialize(
        read_answers(spark, data_dir, "value_responses").drop("body"), "answers"
    )
    write_table(silent_sensors(decoded_df), f"{output_path}/silent_sensors")
    return commonest(merge_sensor_counts(decoded_df), size, by=["request_id"])
