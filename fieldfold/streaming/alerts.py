"""Streaming jobs that raise alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldfold.functions.predicates import equals
from fieldfold.functions.times import as_seconds, utc_timestamp
from fieldfold.operators.hunts import HuntMatcher, validate_hunts
from fieldfold.operators.joins import skew_join
from fieldfold.operators.watchlist import match_values
from fieldfold.sinks.batches import AppendTable, SessionKeyedTable
from fieldfold.sources.tables import read_table, stream_table
from fieldfold.streaming.runner import append_stream, run_foreach_batch, upsert_stream
from fieldfold.workspace import ScratchTables, output_folder


def stream_saved_hunt_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved hunts against the feed, emitting one alert per hunt and matching session.

    A session's state is the set of conditions it has matched, so its records may arrive days apart. ``alerts``
    is append-only; ``raised`` holds the same rows, keyed by session for looking up updated sessions.
    """
    folder = output_folder(spark, output_dir, "stream_saved_hunt_alerts")
    # Alerts do not use the selected keys, so a hunt that selects none should not fail validation here.
    hunts = read_table(spark, data_dir, "saved_hunts").withColumn(
        "select_keys", F.array(F.lit("sessionid"))
    )
    matcher = HuntMatcher.of(validate_hunts(hunts).where(F.col("problem").isNull()))
    matched_conditions = matcher.passed_tests(
        stream_table(spark, data_dir, "meta_fields")
    )
    schema = matcher.satisfied_hunts(matched_conditions).schema
    alerts = AppendTable(spark, f"{folder}/alerts", schema)
    raised = SessionKeyedTable(spark, f"{folder}/raised", schema, schema.names)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with ScratchTables() as scratch:
            # Materialize the batch first so that state is updated even if a join is optimized away.
            updates = scratch.store(updates, "changed-sessions")
            new_alerts = matcher.satisfied_hunts(updates).join(
                raised.look_up(updates, batch_id), schema.names, "left_anti"
            )
            alerts.write_batch(new_alerts, batch_id)
            raised.write_batch(alerts.read([batch_id]), batch_id)

    run_foreach_batch(matched_conditions, process_batch, f"{alerts.path}.checkpoint")
    return alerts.read()


def stream_watchlist_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on watchlisted addresses and checksums as their records arrive. Only the hits are kept as state."""
    folder = output_folder(spark, output_dir, "stream_watchlist_hits")
    hits = match_values(
        stream_table(spark, data_dir, "meta_fields"),
        read_table(spark, data_dir, "watchlist"),
    )
    hits = hits.select("indicator_id", "id1", "session_id", "meta_value", "feed")
    return append_stream(hits.dropDuplicates(["indicator_id", "id1"]), f"{folder}/hits")


def stream_scan_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_targets: int = 10,
    step_seconds: int = 300,
) -> DataFrame:
    """Flag sources that contact at least ``min_targets`` internal hosts within a sliding window of two steps.

    A session's records may span micro-batches, so one stream maintains a ``facts`` table, with a row for each
    distinct source, target and time of a session, and appends the ``contacts`` that new facts complete. A second
    stream reads the contacts and counts distinct targets per source and window.
    """
    folder = output_folder(spark, output_dir, "stream_scan_alerts")
    step = F.floor(as_seconds("meta_value") / step_seconds).cast("string")
    fact = F.when(F.col("meta_key") == "time", step).otherwise(F.col("meta_value"))
    feed = (
        stream_table(spark, data_dir, "meta_fields")
        .where(
            equals("direction", "lateral").records(also=["ip.src", "ip.dst", "time"])
        )
        .select("session_id", "meta_key", fact.alias("fact"))
        .where("fact IS NOT NULL")
    )
    facts = SessionKeyedTable(spark, f"{folder}/facts", feed.schema, feed.columns)
    contacts = AppendTable(
        spark,
        f"{folder}/contacts",
        StructType.fromDDL("ip_src string, ip_dst string, step bigint"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTables() as scratch:
            batch_df = scratch.store(batch_df.distinct(), "facts")
            existing_facts = (
                scratch.store(facts.look_up(batch_df, batch_id), "known")
                if batch_id
                else batch_df.limit(0)
            )
            new_facts = (
                scratch.store(
                    batch_df.join(existing_facts, feed.columns, "left_anti"), "new"
                )
                if batch_id
                else batch_df
            )
            contacts.write_batch(_new_contacts(existing_facts, new_facts), batch_id)
            facts.write_batch(new_facts, batch_id)

    run_foreach_batch(feed, process_batch, f"{contacts.path}.checkpoint")
    window_starts = [
        utc_timestamp((F.col("step") - offset) * step_seconds) for offset in (0, 1)
    ]
    alerts = (
        contacts.stream()
        .select(
            "ip_src", "ip_dst", F.explode(F.array(*window_starts)).alias("window_start")
        )
        .dropDuplicates()
        .groupBy("ip_src", "window_start")
        .agg(F.count("*").alias("target_count"))
        .where(F.col("target_count") >= min_targets)
    )
    return upsert_stream(alerts, ["ip_src", "window_start"], f"{folder}/alerts")


def _new_contacts(existing_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Incrementally join each lateral session's facts, producing only combinations that include a new fact."""

    def select_facts(facts: DataFrame, key: str, alias: str) -> DataFrame:
        return facts.where(F.col("meta_key") == key).select(
            "session_id", F.col("fact").alias(alias)
        )

    existing, delta = (
        select_facts(facts, "direction", "direction")
        for facts in (existing_facts, new_facts)
    )
    for key, alias in {"ip.src": "ip_src", "time": "step", "ip.dst": "ip_dst"}.items():
        existing_with_new = skew_join(
            existing, select_facts(new_facts, key, alias), "session_id"
        )
        delta = skew_join(
            delta,
            select_facts(existing_facts.union(new_facts), key, alias),
            "session_id",
        ).union(existing_with_new)
        existing = skew_join(
            existing, select_facts(existing_facts, key, alias), "session_id"
        )
    return delta.select("ip_src", "ip_dst", F.col("step").cast("bigint")).distinct()
