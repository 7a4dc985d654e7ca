"""Grouping hosts that launch the same programs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.operators.joins import skew_join
from fieldfold.operators.ordered import number_rows
from fieldfold.workspace import materialize, new_folder


def cluster_hosts(launches: DataFrame, groups: int, starts: int = 3) -> DataFrame:
    """Cluster the hosts of ``(host, program)`` rows by their launch counts, scaled to length 1.

    Returns each host's ``launch_count``, its ``peer_group`` and its ``distance`` from the group's mean.
    K-means can settle on a poor split, so the best of several ``starts`` is taken.
    """
    counts = materialize(
        launches.groupBy("host", "program").agg(F.count("*").alias("launches")),
        "launch-counts",
    )
    hosts = materialize(_assign_clusters(counts, groups, starts), "peers")
    profiles = skew_join(counts, hosts, "host").withColumn(
        "weight", F.col("launches") / F.col("length")
    )

    # With s the sum of a group's n profiles, the squared distance of p is 1 - 2 p.s / n + s.s / n².
    sums = materialize(
        profiles.groupBy("peer_group", "program").agg(F.sum("weight").alias("total")),
        "group-sums",
    )
    spread = sums.groupBy("peer_group").agg(F.sum(F.col("total") ** 2).alias("square"))
    spread = F.broadcast(
        spread.join(hosts.groupBy("peer_group").count(), "peer_group").limit(groups)
    )
    squared = (
        1
        - 2 * F.col("product") / F.col("count")
        + F.col("square") / F.col("count") ** 2
    )
    return (
        skew_join(profiles, sums, ["peer_group", "program"])
        .groupBy("host", "peer_group")
        .agg(
            F.sum("launches").alias("launch_count"),
            F.sum(F.col("weight") * F.col("total")).alias("product"),
        )
        .join(spread, "peer_group")
        .select(
            "host",
            "launch_count",
            "peer_group",
            F.sqrt(F.greatest(squared, F.lit(0.0))).alias("distance"),
        )
    )


def _build_feature_vectors(counts: DataFrame) -> DataFrame:
    """Return each host's ``features``, a sparse vector over all programs, and the ``length`` it was divided by."""
    programs = materialize(
        number_rows(counts.select("program").distinct(), [], ["program"], "number"),
        "programs",
    )
    cell = F.struct((F.col("number") - 1).cast("int").alias("index"), "launches")
    hosts = skew_join(counts, programs, "program").groupBy("host")
    hosts = hosts.agg(
        F.sqrt(F.sum(F.col("launches") ** 2)).alias("length"),
        F.sort_array(F.collect_list(cell)).alias("cells"),
    )
    # No SQL function makes a sparse vector, but a stored struct of this layout can be read back as one.
    vector = f"""named_struct(
        'type', 0Y, 'size', {programs.count()}, 'indices', cells.index,
        'values', transform(cells, cell -> cell.launches / length))"""
    folder = new_folder(counts.sparkSession, "profiles")
    hosts.selectExpr("host", "length", f"{vector} AS features").write.parquet(folder)
    return counts.sparkSession.read.schema(
        hosts.drop("cells").schema.add("features", VectorUDT())
    ).parquet(folder)


def _assign_clusters(counts: DataFrame, groups: int, starts: int) -> DataFrame:
    """Return each host's ``peer_group`` and the ``length`` of its vector of launch counts."""
    vectors = _build_feature_vectors(counts)
    if vectors.isEmpty():
        return vectors.select("host", "length", F.lit(0).alias("peer_group"))
    # The block solver fails when there are fewer distinct profiles than groups.
    means = KMeans(k=groups, solver="row", tol=0.01, predictionCol="peer_group")
    fits = (means.fit(vectors, {means.seed: seed}) for seed in range(starts))
    model = min(fits, key=lambda fit: fit.summary.trainingCost)
    return model.transform(vectors).select("host", "length", "peer_group")
