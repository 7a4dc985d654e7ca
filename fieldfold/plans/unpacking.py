"""Jobs that parse and flatten saved JSON step by step, for inspecting raw database responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.records import field_pair, merge_fields, triple
from fieldfold.plans.answers import read_answers
from fieldfold.plans.fetches import remote_lookup
from fieldfold.sources.files import usable_lines
from fieldfold.sources.tables import read_json_table
from fieldfold.sources.wire import (
    decode_lines,
    entries,
    explode_envelopes,
    flatten_fields,
    good_responses,
    records,
)


def good_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookups with status 200 and a parseable body, along with their record counts."""
    valid_df = good_responses(read_answers(spark, data_dir, "lookup_responses"))
    return valid_df.select(
        "lookup_id", "query_text", F.size(records()).alias("record_count")
    )


def envelopes_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup response envelopes that contain results, excluding progress updates."""
    envelopes_df = explode_envelopes(
        read_answers(spark, data_dir, "lookup_responses"), "lookup_id"
    )
    return envelopes_df.where("has_results").select(
        "lookup_id", "envelope_no", F.size("entries").alias("field_count")
    )


def lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all valid lookup responses, numbered across their envelopes."""
    return flatten_fields(
        read_answers(spark, data_dir, "lookup_responses"), "lookup_id"
    ).drop("count")


def lookup_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookups and explode their results into rows; failed and empty lookups produce no rows."""
    return remote_lookup(spark, data_dir).select("lookup_id", F.inline("result"))


def answer_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract session, key and value from each session query response entry, with null for missing fields."""
    responses_df = read_answers(spark, data_dir, "query_responses")
    return responses_df.select("response_id", F.inline(F.transform(entries(), triple)))


def answer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each session query response record as the JSON object ``{"<key>": value}``, without grouping."""
    records_df = flatten_fields(
        read_answers(spark, data_dir, "query_responses"),
        "response_id",
        fields=records(),
    )
    return records_df.select(
        "response_id", "position", F.to_json(field_pair()).alias("pair")
    )


def lookup_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid lookup response as one flat JSON object, keeping the last value of each key."""
    valid_df = good_responses(read_answers(spark, data_dir, "lookup_responses"))
    return valid_df.select(
        "lookup_id",
        F.to_json(F.map_from_entries(merge_fields(entries()))).alias("record"),
    )


def exported_field_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid field records from exported JSON lines."""
    return usable_lines(decode_lines(read_json_table(spark, data_dir, "field_lines")))
