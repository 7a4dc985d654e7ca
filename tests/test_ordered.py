"""Tests that compare distributed window operators with native windows, and graph algorithms with brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldfold.operators import graphs
from fieldfold.operators.distinct import count_distinct_ids
from fieldfold.operators.graphs import (
    connected_components,
    compute_earliest_arrivals,
    page_rank,
    find_tree_roots,
)
from fieldfold.operators.ordered import fill_forward, number_rows, number_runs
from fieldfold.operators.ranking import top_per_group
from fieldfold.operators.temporal import trailing_counts
from tests.compare import assert_same_rows
from tests.helpers import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: most rows are in one group, whose sparse values and long runs span many partitions."""
    return spark.range(-1500, 1500).selectExpr(
        "id",
        "if(id % 10 = 0, nullif(id % 7, 3), 99) AS feed",
        "if(id % 1201 = 7 OR id % 30 = 0, id, NULL) AS value",
        "if(id BETWEEN 0 AND 200, id div 2 % 2, id div 1100) AS label",
    )


def feed_window():
    return Window.partitionBy("feed").orderBy("id")


@pytest.mark.parametrize("by", [[], ["feed"]])
def test_number_rows_matches_native_window(rows, by):
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy(*by).orderBy("id"))
    )
    assert_same_rows(
        number_rows(rows, by, ["id"], "n").collect(), expected_df.collect()
    )


@pytest.mark.parametrize("own", [True, False])
def test_fill_forward_matches_native_window(rows, own):
    window = feed_window().rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    expected_df = rows.withColumn("value", F.last("value", True).over(window))
    assert_same_rows(
        fill_forward(rows, ["feed"], ["id"], ["value"], own).collect(),
        expected_df.collect(),
    )


def test_number_runs_matches_native_window(rows):
    is_run_start = ~F.lag("label").over(feed_window()).eqNullSafe(F.col("label"))
    expected_df = rows.withColumn("run", F.count_if(is_run_start).over(feed_window()))
    assert_same_rows(
        number_runs(rows, ["feed"], "id", "label", "run").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("limit", [0, 3, 1500])
def test_top_per_group_matches_native_window(rows, limit):
    order_by = [F.desc("label"), "id"]
    ranked_df = rows.withColumn(
        "position", F.row_number().over(Window.partitionBy("feed").orderBy(*order_by))
    )
    assert_same_rows(
        top_per_group(rows, ["feed"], order_by, limit).collect(),
        ranked_df.where(f"position <= {limit}").collect(),
    )


def test_count_distinct_ids_handles_full_bigint_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    assert collect_sorted_rows(
        count_distinct_ids(
            spark.createDataFrame([(n,) for n in ids * 3], "id bigint"), [], "id", "n"
        )
    ) == [(8,)]


def test_trailing_counts_span_time_buckets(spark):
    rng = random.Random(1)
    events = [(rng.randrange(700), rng.random() < 0.5) for _ in range(900)]
    expected = {
        (ts, sum(counted and 1 <= ts - other_ts <= 3 for other_ts, counted in events))
        for ts, _ in events
    }
    events_df = spark.createDataFrame(events, "seconds bigint, counted boolean")
    assert collect_sorted_rows(
        trailing_counts(events_df, [], F.col("counted"), 3)
    ) == sorted(expected)


def test_find_tree_roots_handles_deep_trees(spark):
    nodes_df = spark.range(300).selectExpr(
        "id AS node", "if(id IN (0, 290), NULL, id - 1) AS parent"
    )
    expected = [
        (node, 0, node) if node < 290 else (node, 290, node - 290)
        for node in range(300)
    ]
    assert (
        collect_sorted_rows(find_tree_roots(nodes_df), "node", "root", "depth")
        == expected
    )


def test_find_tree_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_tree_roots(
            spark.createDataFrame([(1, 2), (2, 1)], "node bigint, parent bigint")
        )


def test_connected_components_handles_long_paths_star_and_self_loop(spark):
    expected = [
        list(range(1000)),
        list(range(1000, 1003)),
        list(range(2000, 2300)),
        [5000],
    ]
    edges = [
        edge for component in expected[:2] for edge in zip(component, component[1:])
    ]
    edges += [(leaf, 2000) for leaf in expected[2][1:]] + [(5000, 5000)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    members_df = components_df.groupBy("leader").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(row[1] for row in members_df.collect()) == expected


def test_earliest_arrivals_follow_long_paths_with_strictly_increasing_times(spark):
    edges = [(step, step + 1, 10 + step) for step in range(500)]
    edges += [
        (500, 600, 509),
        (0, 601, 5),
        (0, 602, 4),
        (3, 700, 900),
        (400, 700, 800),
        (999, 2, 1),
        (None, 3, 1),
    ]
    arrivals_df = compute_earliest_arrivals(
        spark.createDataFrame([(0, 5), (0, 99)], "node int, seconds bigint"),
        spark.createDataFrame(edges, "source int, node int, seconds bigint"),
    )
    assert collect_sorted_rows(arrivals_df) == [
        (0, 5),
        *[(step + 1, 10 + step) for step in range(500)],
        (700, 800),
    ]


@pytest.mark.parametrize("partitions", [2, 7])
def test_earliest_arrivals_step_count_is_independent_of_partitioning(
    spark, configured, monkeypatch, partitions
):
    calls, original_take_hops = [], graphs._take_hops
    monkeypatch.setattr(
        graphs, "_take_hops", lambda *args: calls.append(1) or original_take_hops(*args)
    )
    edges = [(0, leaf, 50) for leaf in range(1, 20)] + [
        (0, 1, 10),
        (1, 2, 11),
        (2, 30, 12),
    ]
    with configured({"spark.sql.shuffle.partitions": str(partitions)}):
        arrivals_df = compute_earliest_arrivals(
            spark.createDataFrame([(0, 5)], "node int, seconds bigint"),
            spark.createDataFrame(edges, "source int, node int, seconds bigint"),
            hops_per_piece=3,
            steps_per_iteration=1,
        )
    assert collect_sorted_rows(arrivals_df) == [
        (0, 5),
        (1, 10),
        (2, 11),
        *[(leaf, 50) for leaf in range(3, 20)],
        (30, 12),
    ]
    assert len(calls) == 4


def test_earliest_arrivals_match_brute_force_on_random_graph(spark):
    rng = random.Random(2)
    edges = [
        (node, node + rng.randint(1, 3), node + rng.randint(1, 3))
        for node in range(50)
        for _ in range(3)
    ]
    edges += [
        (rng.randrange(50), rng.randrange(50), rng.randrange(3)) for _ in range(5)
    ]
    expected = {0: 0, 1: 0}
    for source, node, seconds in sorted(edges, key=lambda edge: edge[2]):
        if expected.get(source, seconds) < seconds:
            expected.setdefault(node, seconds)
    start_nodes_df = spark.createDataFrame([(0, 0), (1, 0)], "node int, seconds bigint")
    edges_df = spark.createDataFrame(edges, "source int, node int, seconds bigint")
    assert collect_sorted_rows(
        compute_earliest_arrivals(start_nodes_df, edges_df, steps_per_iteration=2)
    ) == sorted(expected.items())


def test_page_rank_is_unchanged_by_splitting_high_degree_node(spark):
    edges = [(0, leaf) for leaf in range(1, 60)] + [
        (leaf, leaf // 2) for leaf in range(1, 30)
    ]
    scores = dict.fromkeys(range(60), 1 / 60)
    for _ in range(3):
        previous_scores = scores
        scores = dict.fromkeys(scores, 0.15 / 60)
        for node, score in previous_scores.items():
            targets = [target for source, target in edges if source == node] or list(
                scores
            )
            for target in targets:
                scores[target] += 0.85 * score / len(targets)
    ranks_df = page_rank(
        spark.createDataFrame(edges, "source int, target int"),
        3,
        0.85,
        edges_per_piece=5,
    )
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(scores)
