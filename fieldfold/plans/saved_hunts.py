"""Jobs that run all saved analyst queries in a single batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.names import build_key_pushdown_filter
from fieldfold.operators.counts import DEFAULT_VALUE_LIMIT, KEY_AND_VALUE
from fieldfold.operators.distinct import count_distinct_ids
from fieldfold.operators.folding import from_maps, get_last_values, to_maps
from fieldfold.operators.hunts import HuntMatcher, validate_hunts
from fieldfold.operators.joins import skew_join
from fieldfold.operators.ranking import get_window_group_limit_threshold, top_per_group
from fieldfold.operators.selection import DEFAULT_SESSION_LIMIT
from fieldfold.sinks.files import write_json, write_table
from fieldfold.sources.tables import read_fields, read_table
from fieldfold.workspace import materialize, output_folder


def _load_valid_hunts(
    spark: SparkSession, data_dir: str, kind: str, default_limit: int, folder: str
) -> DataFrame:
    """Return the valid hunts of the given kind, and write the invalid ones to the ``skipped`` table."""
    hunts = validate_hunts(read_table(spark, data_dir, "saved_hunts")).where(
        F.col("hunt_kind") == kind
    )
    is_invalid = F.col("problem").isNotNull()
    write_table(
        hunts.where(is_invalid).select("hunt_id", "title", "problem"),
        f"{folder}/skipped",
    )
    return hunts.where(~is_invalid).fillna({"max_rows": default_limit})


def _apply_hunt_limits(
    df: DataFrame, hunts: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Rank rows within each group and keep up to the hunt's ``max_rows``.

    Limits within the window group limit threshold apply before the shuffle; larger ones require a full sort.
    The two sets of hunts are ranked separately so that one large limit does not slow down the rest.
    """
    exceeds_threshold = F.col("max_rows") > get_window_group_limit_threshold(
        df.sparkSession
    )
    max_limits = dict(
        hunts.groupBy(exceeds_threshold).agg(F.max("max_rows")).collect()
    ) or {False: 0}
    candidates = skew_join(df, hunts.select("hunt_id", "max_rows"), "hunt_id")
    if len(max_limits) > 1:
        candidates = materialize(candidates, "candidates")
    ranked_dfs = [
        top_per_group(candidates.where(exceeds_threshold == exceeds), by, order, limit)
        for exceeds, limit in max_limits.items()
    ]
    return (
        reduce(DataFrame.unionByName, ranked_dfs)
        .where(F.col("position") <= F.col("max_rows"))
        .drop("max_rows")
    )


def _match_sessions_with_start(fields: DataFrame, hunts: DataFrame) -> DataFrame:
    """Find each hunt's matching sessions in one scan, with the minimum ``id1`` of selected records as ``start``."""
    selections = (
        hunts.select(F.size("select_keys") == 0, F.explode_outer("select_keys"))
        .distinct()
        .collect()
    )
    keys = sorted({key for _, key in selections if key is not None})
    is_selected = (
        F.lit(True)
        if any(selects_all for selects_all, _ in selections)
        else F.col("meta_key").isin(keys)
    )
    min_ids = F.array(
        *[F.min(F.when(F.col("meta_key") == key, F.col("id1"))) for key in keys]
    )

    matcher = HuntMatcher.of(hunts)
    matches = matcher.satisfied_hunts(
        matcher.passed_tests(fields, is_selected, first=F.min("id1"), firsts=min_ids)
    )
    min_id_by_key = F.map_from_arrays(F.lit(keys).cast("array<string>"), "firsts")
    min_selected_id = F.array_min(
        F.transform("select_keys", lambda key: min_id_by_key[key])
    )
    start_id = F.when(F.size("select_keys") == 0, F.col("first")).otherwise(
        min_selected_id
    )
    matches_with_keys = skew_join(
        matches, hunts.select("hunt_id", "select_keys"), "hunt_id"
    )
    return matches_with_keys.select(
        "hunt_id", "session_id", start_id.alias("start")
    ).where("start IS NOT NULL")


def saved_hunt_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every saved hunt, and count the sessions that each valid one matches."""
    hunts = validate_hunts(read_table(spark, data_dir, "saved_hunts"))
    is_valid = F.col("problem").isNull()
    counts = (
        HuntMatcher.of(hunts.where(is_valid))
        .matches(read_fields(spark, data_dir))
        .groupBy("hunt_id")
        .count()
    )
    session_count = F.when(is_valid, F.coalesce("count", F.lit(0)))
    return hunts.join(counts, "hunt_id", "left").select(
        "hunt_id", "problem", session_count.alias("session_count")
    )


def saved_hunt_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all saved session queries, each with its own filter, keys and limit, and export the results as JSON.

    The first scan matches sessions and ranks them by meta id. The second reads values for those within the limit.
    """
    folder = output_folder(spark, output_dir, "saved_hunt_sessions")
    fields = read_fields(spark, data_dir)
    hunts = _load_valid_hunts(
        spark, data_dir, "sessions", DEFAULT_SESSION_LIMIT, folder
    )
    top_sessions = _apply_hunt_limits(
        _match_sessions_with_start(fields, hunts), hunts, ["hunt_id"], ["start"]
    )
    top_sessions = materialize(
        skew_join(top_sessions, hunts.select("hunt_id", "select_keys"), "hunt_id"),
        "sessions",
    )
    is_selected = (F.size("select_keys") == 0) | F.array_contains(
        "select_keys", F.col("meta_key")
    )
    selected_fields = skew_join(fields, top_sessions, "session_id").where(is_selected)
    group_cols = ["hunt_id", "session_id", "position"]
    exported = write_json(
        to_maps(get_last_values(selected_fields, group_cols), group_cols),
        f"{folder}/sessions",
    )
    return from_maps(exported).select(
        "hunt_id", "session_id", "meta_key", "position", "meta_value"
    )


def saved_hunt_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all saved value count queries, each with its own filter, keys and limit, and export the results as JSON."""
    folder = output_folder(spark, output_dir, "saved_hunt_values")
    fields = read_fields(spark, data_dir)
    hunts = _load_valid_hunts(spark, data_dir, "values", DEFAULT_VALUE_LIMIT, folder)
    hunt_keys = hunts.select("hunt_id", F.explode("select_keys").alias("meta_key"))
    values = fields.where(
        F.col("meta_value").isNotNull() & build_key_pushdown_filter(hunt_keys)
    )
    matches = materialize(HuntMatcher.of(hunts).matches(fields), "matches")
    hunt_values = skew_join(
        skew_join(values, matches, "session_id"),
        hunt_keys,
        ["hunt_id", "meta_key"],
        "left_semi",
    )
    counts = count_distinct_ids(
        hunt_values, ["hunt_id", *KEY_AND_VALUE], "session_id", "session_count"
    )
    top_values = _apply_hunt_limits(
        counts, hunts, ["hunt_id", "meta_key"], [F.desc("session_count"), "meta_value"]
    )
    return write_json(top_values, f"{folder}/counts")
