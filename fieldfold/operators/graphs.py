"""Graph algorithms implemented as iterative joins.

Each iteration materializes its result in the shared directory and deletes the table it replaces. This truncates
lineage, limits recomputation after executor loss to one iteration, and lets Spark split either side of a join
that is skewed by a hub (a high-degree node). The driver collects only one scalar per iteration, and there is no
iteration cap that could truncate a long chain.

The helper that runs on the executors is a nested function, so it is serialized with its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.operators.joins import skew_join
from fieldfold.workspace import ScratchTables, cached, materialize


def find_tree_roots(nodes: DataFrame) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node`` in a forest. Roots have a null ``parent``.

    Uses pointer doubling, so a chain of length n takes about log2(n) iterations. Nodes whose root is
    already resolved are not rewritten.
    """
    is_root = F.col("parent").isNull()
    initial_pointers = nodes.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("root"),
        (~is_root).cast("int").alias("depth"),
        is_root.alias("arrived"),
    )
    pointers = materialize(initial_pointers, "pointers")
    resolved = pointers.where("arrived")
    unresolved = pointers.where("NOT arrived")
    prev_remaining = None
    while remaining := unresolved.count():
        if remaining == prev_remaining:
            raise ValueError("the parents form a cycle")
        targets = resolved.unionByName(unresolved).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("target"),
        )
        next_pointers = skew_join(unresolved, targets, "root").selectExpr(
            "node",
            "parent",
            "target.root",
            "depth + target.depth AS depth",
            "target.arrived",
        )
        pointers = materialize(next_pointers, "pointers")
        resolved = resolved.unionByName(pointers.where("arrived"))
        unresolved = pointers.where("NOT arrived")
        prev_remaining = remaining
    return resolved.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` of the undirected edges ``(a, b)`` with its component's representative, ``leader``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the
    lowest hash that it is known to be connected to. The graph shrinks by a constant factor per iteration,
    even for chains, and a hub's edges are contracted in a single step.
    """
    with ScratchTables() as scratch:
        edges = scratch.store(edges.select("a", "b").distinct(), "edges")
        leader_mappings: list[DataFrame] = []
        while not leader_mappings or not edges.isEmpty():
            candidates = _find_local_leaders(edges, seed=len(leader_mappings))
            mapping = scratch.store(
                candidates.groupBy("node").agg(
                    F.min_by("leader", "rank").alias("leader")
                ),
                "merges",
            )
            leader_mappings.append(mapping)
            contracted = (
                skew_join(
                    skew_join(edges, mapping.toDF("a", "left"), "a"),
                    mapping.toDF("b", "right"),
                    "b",
                )
                .where(F.col("left") != F.col("right"))
                .select(
                    F.least("left", "right").alias("a"),
                    F.greatest("left", "right").alias("b"),
                )
            )
            edges = scratch.replace(edges, contracted.distinct(), "edges")

        leaders = leader_mappings.pop()
        for depth, mapping in reversed(list(enumerate(leader_mappings))):
            joined = skew_join(
                mapping, leaders.toDF("leader", "final"), "leader", "left"
            )
            leaders = joined.select(
                "node", F.coalesce("final", "leader").alias("leader")
            )
            if depth:
                leaders = scratch.store(leaders, "components")
        return materialize(leaders, "components")


def _find_local_leaders(
    edges: DataFrame, seed: int, batches_per_chunk: int = 200
) -> DataFrame:
    """Return candidate leaders: each node's lowest-ranked connected node within each bounded chunk of edges."""

    def assign_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            edge_table = pa.Table.from_batches(chunk)
            endpoints = [
                edge_table.select([endpoint, f"rank_{endpoint}"]).rename_columns(
                    ["leader", "rank"]
                )
                for endpoint in "ab"
            ]
            nodes = (
                pa.concat_tables(endpoints)
                .group_by(["leader", "rank"])
                .aggregate([])
                .sort_by("rank")
            )
            pairs = np.column_stack(
                [
                    pc.index_in(edge_table[endpoint], nodes["leader"]).to_numpy()
                    for endpoint in "ab"
                ]
            )
            leader = np.arange(len(nodes))
            while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
                np.minimum.at(leader, pairs.max(axis=1), pairs.min(axis=1))
                while not np.array_equal(leader, next_leader := leader[leader]):
                    leader = next_leader
                pairs = leader[pairs]
            yield from nodes.take(leader).append_column(
                "node", nodes["leader"]
            ).to_batches()

    ranked = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(
        assign_leaders, f"leader {node_type}, rank bigint, node {node_type}"
    )


def compute_earliest_arrivals(
    start_nodes: DataFrame,
    hops: DataFrame,
    hops_per_piece: int = 100_000,
    steps_per_iteration: int = 4,
) -> DataFrame:
    """Return the earliest ``seconds`` at which each ``node`` can be reached.

    ``start_nodes`` gives the initial arrival times. A hop is a temporal edge ``(source, node, seconds)`` that can
    be traversed only if its source was reached strictly earlier. Hops are partitioned once by source, with hubs
    salted, and are not reshuffled. Each step relaxes only the hops of nodes whose arrival time just improved, and
    ``steps_per_iteration`` steps run as one query. Correctness does not depend on the partitioning.

    A chain would need one step per hop, so if the search has not converged after 4, 8, 16, ... iterations,
    it uses pointer doubling to traverse the chains it has reached.
    """
    with ScratchTables() as scratch:
        hops = scratch.store(
            hops.select("source", "node", "seconds").dropna().distinct(), "hops"
        )
        salt_counts = hops.groupBy("source").agg(
            F.ceil(F.count("*") / hops_per_piece).alias("pieces")
        )
        hubs = scratch.store(salt_counts.where("pieces > 1"), "hubs")

        def with_salt_count(df: DataFrame, node_col: str) -> DataFrame:
            return skew_join(
                df, hubs.toDF(node_col, "pieces"), node_col, "left"
            ).fillna({"pieces": 1})

        salted_hops = with_salt_count(hops, "source").withColumn(
            "piece", F.pmod(F.xxhash64("node", "seconds"), "pieces")
        )
        arrival = F.struct(
            "node", "seconds", F.lit(True).alias("improved"), "pieces"
        ).alias("arrival")
        salted_links = with_salt_count(salted_hops.drop("pieces"), "node").select(
            "source", "piece", arrival
        )
        initial_arrivals = with_salt_count(
            start_nodes.groupBy("node").agg(F.min("seconds").alias("seconds")), "node"
        )
        reached = scratch.store(
            initial_arrivals.select(arrival).select("arrival.*"), "reached"
        )
        with cached(
            _partition_by_source(salted_links, hops.count(), hops_per_piece)
        ) as links:
            for iteration in count():
                if reached.where("improved").isEmpty():
                    break
                next_reached = reached
                if iteration >= 4 and iteration.bit_count() == 1:
                    chain_arrivals = (
                        with_salt_count(_follow_earliest_hops(reached, hops), "node")
                        .select(arrival)
                        .select("arrival.*")
                    )
                    next_reached = _min_arrival_per_node(
                        reached.unionByName(chain_arrivals)
                    )
                for _ in range(steps_per_iteration):
                    next_reached = _take_hops(next_reached, links)
                reached = scratch.replace(reached, next_reached, "reached")
        return materialize(reached.select("node", "seconds"), "reached")


def _take_hops(reached: DataFrame, links: DataFrame) -> DataFrame:
    """Relax the outgoing hops of ``improved`` nodes. Other nodes pass through the join, so the plan grows linearly."""
    senders = reached.selectExpr(
        "*",
        "node AS source",
        "explode(sequence(0, if(improved, pieces - 1, 0))) AS piece",
    )
    senders = senders.alias("sender")
    links = links.alias("link")
    join_condition = "sender.source = link.source AND sender.piece = link.piece AND improved AND seconds < arrival.seconds"
    candidates = senders.join(links, F.expr(join_condition), "left").selectExpr(
        "inline(array(struct(node, seconds, false AS improved, pieces), arrival))"
    )
    return _min_arrival_per_node(candidates.where("pieces IS NOT NULL"))


def _min_arrival_per_node(candidates: DataFrame) -> DataFrame:
    """Keep each node's earliest arrival, marked ``improved`` unless a non-improved candidate has the same time."""
    best_time = F.min("seconds")
    known_time = F.min(F.when(~F.col("improved"), F.col("seconds")))
    aggregates = [
        best_time.alias("seconds"),
        (~best_time.eqNullSafe(known_time)).alias("improved"),
        F.max("pieces").alias("pieces"),
    ]
    return candidates.groupBy("node").agg(*aggregates)


def _follow_earliest_hops(reached: DataFrame, hops: DataFrame) -> DataFrame:
    """Return the nodes reachable from ``reached``, at any depth, using only each node's earliest incoming hop.

    These hops form a forest, so pointer doubling finds those that lead back to a currently traversable hop.
    """
    earliest = (
        hops.groupBy("node")
        .agg(F.min(F.struct("seconds", "source")).alias("hop"))
        .select("node", "hop.*")
    )
    earliest = materialize(earliest, "earliest-hops")
    with_source_times = skew_join(
        earliest,
        reached.selectExpr("node AS source", "seconds AS since"),
        "source",
        "left",
    )
    with_source_times = skew_join(
        with_source_times,
        earliest.selectExpr("node AS source", "seconds AS at_best"),
        "source",
        "left",
    )
    is_traversable = (F.col("since") < F.col("seconds")).eqNullSafe(True)
    parent = F.when(
        ~is_traversable & (F.col("at_best") < F.col("seconds")), F.col("source")
    )
    roots = find_tree_roots(with_source_times.select("node", parent.alias("parent")))
    reachable = skew_join(
        roots,
        with_source_times.where(is_traversable).selectExpr("node AS root"),
        "root",
        "left_semi",
    )
    return earliest.join(reachable, "node", "left_semi").select("node", "seconds")


def _partition_by_source(
    edges: DataFrame, edge_count: int, edges_per_piece: int
) -> DataFrame:
    """Repartition and sort edges by ``source`` and ``piece``, so joins on these keys do not reshuffle them."""
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, edge_count // edges_per_piece + 1)
    return edges.repartition(num_partitions, "source", "piece").sortWithinPartitions(
        "source", "piece"
    )


def page_rank(
    edges: DataFrame, iterations: int, damping: float, edges_per_piece: int = 100_000
) -> DataFrame:
    """Return each ``node`` of the directed edges ``(source, target)`` with its ``in_degree`` and PageRank ``score``.

    Edges are partitioned once; after that, only scores are shuffled. A hub's edges are salted into buckets
    of about ``edges_per_piece``, and its score is replicated to each bucket.

    Scores sum to 1, so any rank mass not propagated along an edge (the teleport share and the scores of
    dangling nodes) is redistributed evenly across all nodes.
    """
    with ScratchTables() as scratch:
        edges = scratch.store(edges.select("source", "target").distinct(), "edges")
        endpoints = edges.select(
            F.posexplode(F.array("source", "target")).alias("end", "node")
        )
        degrees = endpoints.groupBy("node").agg(
            F.count_if(F.col("end") == 0).alias("out_degree"),
            F.count_if(F.col("end") == 1).alias("in_degree"),
        )
        nodes = scratch.store(degrees.withColumn("received", F.lit(0.0)), "ranks")
        node_count, edge_count = (
            total or 1 for total in nodes.agg(F.count("*"), F.sum("out_degree")).first()
        )

        salt_count = F.ceil(F.col("out_degree") / edges_per_piece)
        salted_edges = skew_join(
            edges, nodes.withColumnRenamed("node", "source"), "source"
        ).select(
            "source",
            F.pmod(F.xxhash64("target"), F.greatest(salt_count, F.lit(1))).alias(
                "piece"
            ),
            "target",
        )
        score = F.lit(1 / node_count)
        with cached(
            _partition_by_source(salted_edges, edge_count, edges_per_piece)
        ) as links:
            for _ in range(iterations):
                contributions = nodes.where(F.col("out_degree") > 0).select(
                    F.col("node").alias("source"),
                    F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("piece"),
                    (damping * score / F.col("out_degree")).alias("received"),
                )
                incoming = links.join(contributions, ["source", "piece"]).select(
                    F.col("target").alias("node"), "received"
                )
                updated = (
                    incoming.unionByName(
                        nodes.withColumn("received", F.lit(0.0)),
                        allowMissingColumns=True,
                    )
                    .groupBy("node")
                    .agg(
                        *[
                            F.sum(name).alias(name)
                            for name in ("out_degree", "in_degree", "received")
                        ]
                    )
                )
                nodes = scratch.replace(nodes, updated, "ranks")
                propagated_mass = nodes.agg(F.sum("received")).first()[0] or 0.0
                score = (1 - propagated_mass) / node_count + F.col("received")
        return materialize(
            nodes.select("node", "in_degree", score.alias("score")), "ranks"
        )
