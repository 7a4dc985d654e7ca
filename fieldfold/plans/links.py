"""Graph analysis jobs over processes, accounts and hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.predicates import equals
from fieldfold.functions.times import utc_timestamp
from fieldfold.functions.values import normalize_name
from fieldfold.operators.folding import fold_sessions
from fieldfold.operators.graphs import (
    connected_components,
    compute_earliest_arrivals,
    page_rank,
    find_tree_roots,
)
from fieldfold.operators.joins import skew_join
from fieldfold.operators.temporal import as_of_join, get_timestamped_sessions
from fieldfold.plans.standard_hunts import inbound_posts, process_creations
from fieldfold.sources.tables import read_fields
from fieldfold.workspace import materialize


def process_lineage(
    spark: SparkSession, data_dir: str, max_age_seconds: int = 3600
) -> DataFrame:
    """Reconstruct process trees from endpoint events and return each launch's parent, root and depth.

    The parent is the latest earlier launch of the source program on the same host, within ``max_age_seconds``.
    """
    keys = ["alias.host", "filename.src", "filename.dst"]
    launches = get_timestamped_sessions(
        read_fields(spark, data_dir), keys, where=process_creations()
    )
    launches = materialize(launches.dropna(subset="alias_host"), "launches")
    common_cols = ["session_id", "alias_host", "seconds"]
    children = launches.select(*common_cols, F.col("filename_src").alias("program"))
    candidate_parents = launches.select(
        *common_cols, F.col("filename_dst").alias("program")
    )
    within_max_age = F.col("seconds") - F.col("event.seconds") <= max_age_seconds
    forest = as_of_join(
        children, candidate_parents, ["alias_host", "program"], same_second=False
    ).select(
        F.col("session_id").alias("node"),
        F.when(within_max_age, F.col("event.session_id")).alias("parent"),
    )
    return find_tree_roots(forest).toDF(
        "session_id", "parent_session_id", "root_session_id", "depth"
    )


def login_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users and hosts linked by successful logins.

    Each component shows the potential reach of a compromised account and is labelled with its minimum host name.
    """
    user = normalize_name("user_src")
    host = normalize_name("alias_host")
    edges = (
        fold_sessions(
            read_fields(spark, data_dir),
            ["action", "outcome", "user.src", "alias.host"],
        )
        .where((F.col("action") == "login") & (F.col("outcome") == "success"))
        .select(
            F.concat(F.lit("user:"), user).alias("a"),
            F.concat(F.lit("host:"), host).alias("b"),
        )
        .dropna()
    )
    node_parts = F.split("node", ":", 2)
    entities = connected_components(edges).select(
        node_parts[0].alias("entity_kind"), node_parts[1].alias("entity_name"), "leader"
    )
    components = entities.groupBy("leader").agg(
        F.min(F.when(F.col("entity_kind") == "host", F.col("entity_name"))).alias(
            "component"
        ),
        F.count("*").alias("component_size"),
    )
    return skew_join(entities, materialize(components, "components"), "leader").drop(
        "leader"
    )


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse successful logins in time order, starting from servers that received inbound POSTs to PHP pages.

    Returns each host's earliest exposure time and whether such a POST caused it directly (``by_entry``).
    """
    is_entry = inbound_posts()
    is_login = equals("action", "login") & equals("outcome", "success")
    sessions = get_timestamped_sessions(
        read_fields(spark, data_dir),
        ["ip.src", "ip.dst"],
        where=is_entry | is_login,
        extra={"is_entry": is_entry.holds, "is_login": is_login.holds},
    )
    sessions = sessions.dropna(subset="ip_dst").withColumnsRenamed(
        {"ip_src": "source", "ip_dst": "node"}
    )
    sessions = materialize(sessions, "sessions")
    entry_points = (
        sessions.where("is_entry")
        .groupBy("node")
        .agg(F.min("seconds").alias("seconds"))
    )
    return (
        compute_earliest_arrivals(entry_points, sessions.where("is_login"))
        .join(
            entry_points.withColumn("entered", F.lit(True)), ["node", "seconds"], "left"
        )
        .select(
            F.col("node").alias("address"),
            utc_timestamp("seconds").alias("reached_at"),
            F.col("entered").isNotNull().alias("by_entry"),
        )
    )


def address_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Rank IP addresses by PageRank over the source-to-destination graph, to prioritise hunt results."""
    connections = fold_sessions(read_fields(spark, data_dir), ["ip.src", "ip.dst"])
    edges = connections.where(F.col("ip_src") != F.col("ip_dst")).selectExpr(
        "ip_src AS source", "ip_dst AS target"
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "address")
