"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from fieldfold import read_fields
from fieldfold.catalog import discover_jobs
from fieldfold.operators import joins
from fieldfold.operators.joins import salted_join, skew_join, tiled_join
from fieldfold.operators.ordered import SLICE_COLUMN, assign_range_slices
from fieldfold.plans.upkeep import filter_by_weeks
from fieldfold.workspace import materialize


@pytest.fixture
def explain(capsys, configured):
    def capture_plan(df) -> str:
        with configured({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, odd_dir, explain):
    return lambda name: explain(discover_jobs()[name](spark, odd_dir))


@pytest.fixture(scope="module")
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("request_table", "In(meta_key, [action,direction,extension,service,time])"),
        ("traffic_matrix", "In(meta_key, [ip.dst,ip.src,service,size])"),
        ("watchlist_domain_hits", "EqualTo(meta_key,alias.host)"),
        ("watchlist_network_hits", "In(meta_key, [ip.dst,ip.src])"),
        (
            "saved_hunt_match_counts",
            "In(meta_key, [absent.key,action,alias.host,direction,service,size,time,",
        ),
        ("sessions_with_action", "EqualTo(meta_value,post)"),
        ("session_records", "EqualTo(session_id,42)"),
        (
            "scan_id_range",
            "GreaterThanOrEqual(id1,20000000000), LessThanOrEqual(id2,40000000000)",
        ),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<id1:bigint,meta_key:string>" in plan_of("key_counts")


@pytest.mark.parametrize(
    "name", ["sessions_last", "sessions_lists", "typed_sessions", "filter_ignore_case"]
)
def test_session_aggregation_scans_once_and_shuffles_partial_aggregates_once(
    plan_of, name
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_" in plan


@pytest.mark.parametrize(
    "name",
    ["response_audit", "merge_lookup_fields", "good_lookups", "exported_field_records"],
)
def test_json_is_parsed_once_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("from_json(StructField(content,") == 2
    ), "once by the schema, and once more for misfits only"
    assert "ENSURE_REQUIREMENTS" not in plan
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("name", ["inbound_post_source_counts", "sessions_sparse"])
def test_plan_has_one_scan_and_no_join(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and "meta_fields" in plan and "Join" not in plan


@pytest.fixture
def written_plans(spark, explain, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(explain(df)) or get_writer(df)),
    )
    return plans


@pytest.mark.parametrize(
    "name, scans",
    [("saved_hunt_sessions", 2), ("select_all_wide", 1), ("session_table_upsert", 1)],
)
def test_source_scan_count_across_writes(spark, odd_dir, written_plans, name, scans):
    discover_jobs()[name](spark, odd_dir)
    assert (
        len(re.findall("FileScan parquet .*meta_fields", "".join(written_plans)))
        == scans
    )


def test_backfill_scans_and_shuffles_source_once(
    spark, scattered, odd_dir, written_plans
):
    discover_jobs()["backfill_stored_fields"](spark, odd_dir)
    plans = "".join(written_plans)
    assert (
        len(re.findall("FileScan parquet .*meta_fields", plans)) == 1
        and "Join" not in plans
    )
    assert (
        len(re.findall("Exchange .*id1", plans)) == 2
    ), "once for the fetched entries, and once for the merge"


def test_lateral_movement_uses_no_python_udfs(spark, odd_dir, written_plans):
    discover_jobs()["lateral_movement_reach"](spark, odd_dir)
    assert written_plans and not re.search(
        "Python|Arrow|Pandas", "".join(written_plans)
    )


def test_outlier_scoring_scans_and_shuffles_values_once(
    spark, scattered, odd_dir, written_plans, explain
):
    final_plan = explain(discover_jobs()["session_outlier_scores"](spark, odd_dir))
    (plan,) = [
        plan
        for plan in [*written_plans, final_plan]
        if re.search("FileScan .*meta_value.*meta_fields", plan)
    ]
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d", plan) == [
        "word",
        "word",
    ]
    assert plan.count("Exchange") == 2, "once for the traits, and once for the kinds"


def test_week_filter_is_pushed_down_as_ranges(spark, odd_dir, explain):
    plan = explain(
        filter_by_weeks(
            read_fields(spark, odd_dir), [date(2020, 3, 9), date(2020, 3, 2)]
        )
    )
    assert (
        "GreaterThanOrEqual(stored_at,2020-03-02T00:00), LessThan(stored_at,2020-03-16T00:00)"
        in plan
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan_of("top_values"))


@pytest.mark.parametrize(
    "name",
    [
        "watchlist_domain_hits",
        "watchlist_network_hits",
        "saved_hunt_match_counts",
        "web_shell_followups",
    ],
)
def test_matching_uses_equi_joins_without_broadcast(scattered, plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan_of(name))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_before_aggregating_on_it(
    spark, configured, scattered, explain, hot_rows, how
):
    lookup_df = materialize(spark.range(1000).toDF("key"), "keys")
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(settings):
        totals = (
            skew_join(hot_rows, lookup_df, "key", how)
            .groupBy("key")
            .agg(F.max("load"), F.count("*"))
        )
        totals.collect()
        assert "skew=true" in explain(totals)


def largest_task_share(df) -> float:
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "how, size",
    [("inner", "count"), ("left", "count"), ("left", None), ("left_anti", None)],
)
def test_salted_join_splits_hot_key_without_aqe(
    configured, scattered, monkeypatch, hot_rows, how, size
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    key_counts = materialize(
        hot_rows.where("key % 2 = 0").groupBy("key").count(), "sizes"
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        salted = salted_join(hot_rows, key_counts, "key", how, size)
        unsalted = hot_rows.join(key_counts, "key", how)
        assert largest_task_share(salted) < 0.2
        assert salted.columns == unsalted.columns and sorted(
            salted.collect()
        ) == sorted(unsalted.collect())


@pytest.mark.parametrize("left_rows, right_rows", [(300, 200), (3, 2000), (2000, 3)])
def test_tiled_join_distributes_single_key_across_partitions(
    spark, configured, scattered, left_rows, right_rows
):
    left = spark.range(left_rows).selectExpr("0 AS key", "id AS a")
    right = spark.range(right_rows).selectExpr("0 AS key", "id AS b")
    with configured({"spark.sql.adaptive.enabled": "false"}):
        pairs = tiled_join(left, right, "key", tile_rows=20)
        assert largest_task_share(pairs) < 0.25
        assert sorted(pairs.collect()) == [
            (0, a, b) for a in range(left_rows) for b in range(right_rows)
        ]


def test_range_slices_are_balanced_for_skewed_group(scattered, hot_rows):
    sizes = [
        row["count"]
        for row in assign_range_slices(hot_rows, ["key"], ["id"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.5 * sum(sizes) / 8
