"""Supervised and unsupervised machine learning jobs over the field store."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.functions.predicates import equals
from fieldfold.functions.values import normalize_name, as_number, bit_length
from fieldfold.models.decision_list import predict_with_decision_list
from fieldfold.models.itemsets import find_frequent_itemsets
from fieldfold.models.peers import cluster_hosts
from fieldfold.models.surprise import score_name_surprisal, score_session_surprisal
from fieldfold.models.templates import learn_templates
from fieldfold.models.verdicts import (
    score_sessions,
    extract_session_terms,
    train_classifier,
)
from fieldfold.operators.counts import count_sessions
from fieldfold.operators.distinct import count_distinct_ids
from fieldfold.operators.folding import fold_sessions
from fieldfold.operators.joins import skew_join
from fieldfold.operators.selection import select_fields
from fieldfold.plans.profiles import IDENTITY_KEYS
from fieldfold.plans.standard_hunts import process_creations
from fieldfold.sources.tables import read_fields, read_table
from fieldfold.workspace import materialize, output_folder

# Low-cardinality keys whose value combinations make useful filters.
CATEGORY_KEYS = (
    "direction",
    "service",
    "action",
    "extension",
    "device.type",
    "result.code",
    "outcome",
)

# Keys that sensors extract only for certain protocols, so their presence helps predict the service.
PROTOCOL_KEYS = ("action", "alias.host", "client")

# Keys that identify a session's kind even when `device.type` is missing. All other sessions are logs.
KIND_INDICATOR_KEYS = {
    "network": ("direction", "service", "size"),
    "endpoint": ("event.time", "filename.src", "filename.dst", "checksum.src"),
}

COMMAND_KEYS = ("param.src", "param.dst")


def _assign_split(label_col: str) -> Column:
    """Assign the train, test or unlabelled split, holding out labelled sessions whose id is divisible by 5."""
    is_holdout = F.col("session_id") % 5 == 0
    return (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def verdict_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a malicious-session classifier on the latest analyst verdicts and score stored sessions for triage.

    The model is saved under ``model`` in the output folder, for use with ``score_with_saved_model``.
    """
    folder = output_folder(spark, output_dir, "verdict_classifier")
    verdicts = read_table(spark, data_dir, "session_verdicts").dropna(
        subset="malicious"
    )
    labels = verdicts.groupBy("session_id").agg(
        F.max_by("malicious", "verdict_id").alias("label")
    )
    sessions = extract_session_terms(read_fields(spark, data_dir), IDENTITY_KEYS).join(
        labels, "session_id", "left"
    )
    sessions = materialize(
        sessions.withColumn("subset", _assign_split("label")), "sessions"
    )
    model = train_classifier(
        sessions.where((F.col("subset") == "train") & F.col("label").isin(0, 1))
    )
    model.save(f"{folder}/model")
    return score_sessions(model, sessions)


def score_with_saved_model(fields: DataFrame, model_path: str) -> DataFrame:
    """Score new sessions with a model saved by ``verdict_classifier``, without retraining."""
    return score_sessions(
        NaiveBayesModel.load(model_path), extract_session_terms(fields, IDENTITY_KEYS)
    )


def service_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each network session's service from its port, direction, size and which keys are present.

    This imputes the service for sessions the sensor did not recognise, which a service filter would miss.
    """
    keys = ["direction", "service", "tcp.dstport", "size", *PROTOCOL_KEYS]
    network_sessions = fold_sessions(read_fields(spark, data_dir), keys).dropna(
        subset="direction"
    )
    present_keys = F.concat_ws(
        ",",
        *[
            F.when(F.col(key.replace(".", "_")).isNotNull(), key)
            for key in PROTOCOL_KEYS
        ],
    )
    features = (
        as_number("tcp_dstport"),
        normalize_name("direction"),
        bit_length("size"),
        present_keys,
    )
    sessions = network_sessions.select(
        "session_id",
        F.nullif(as_number("service"), F.lit(0)).alias("known_service"),
        F.array(
            *[F.coalesce(feature.cast("string"), F.lit("")) for feature in features]
        ).alias("traits"),
    )
    sessions = materialize(
        sessions.withColumn("subset", _assign_split("known_service")), "sessions"
    )
    examples = sessions.withColumn(
        "label", F.when(F.col("subset") == "train", F.col("known_service"))
    )
    return skew_join(
        sessions,
        materialize(predict_with_decision_list(examples), "predictions"),
        "traits",
        "left",
    ).select(
        "session_id",
        "known_service",
        "subset",
        F.col("prediction").alias("predicted_service"),
    )


def host_peer_groups(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster hosts by the programs they launch, and compute each host's distance from its peer group."""
    launches = fold_sessions(
        read_fields(spark, data_dir),
        ["alias.host", "filename.dst"],
        where=process_creations(),
    )
    programs = launches.select(
        normalize_name("alias_host").alias("host"),
        normalize_name("filename_dst").alias("program"),
    )
    return cluster_hosts(programs.dropna(), num_clusters)


def odd_host_name_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a character bigram model to the host names in outbound traffic and score each name.

    Algorithmically generated names, such as malware DGA domains, get a high ``surprise`` score.
    """
    outbound_hosts = select_fields(
        read_fields(spark, data_dir), equals("direction", "outbound"), ["alias.host"]
    )
    outbound_hosts = outbound_hosts.select(
        "session_id", normalize_name("meta_value").alias("host_name")
    ).dropna()
    host_counts = materialize(
        count_distinct_ids(
            outbound_hosts, ["host_name"], "session_id", "session_count"
        ),
        "names",
    )
    return score_name_surprisal(host_counts, "host_name")


def session_outlier_scores(
    spark: SparkSession, data_dir: str, min_bits: float = 2.0
) -> DataFrame:
    """Score each session by how anomalous its keys and values are for its kind (network, endpoint or log).

    Typical sessions score 0. All others include the key and trait that contribute most to the score. A trait
    is a value, the order of magnitude of a size, or the absence of the key.
    """
    fields = read_fields(spark, data_dir)
    key = F.col("meta_key")
    value = F.col("meta_value")
    kind_cases = [
        F.when(F.bool_or(key.isin(*indicators)), kind)
        for kind, indicators in KIND_INDICATOR_KEYS.items()
    ]
    kind = F.coalesce(*kind_cases, F.lit("log")).alias("kind")
    sessions = materialize(
        fields.groupBy("session_id").agg(kind, F.count("*").alias("records")),
        "sessions",
    )
    feature = F.coalesce(
        F.when(key.isin(*IDENTITY_KEYS) & as_number(value).isNotNull(), "<number>"),
        F.when(
            key == "size", F.concat(F.lit("<below 2^"), bit_length(value), F.lit(">"))
        ),
        value,
        F.lit("<null>"),
    )
    return score_session_surprisal(
        sessions, fields.select("session_id", key, feature.alias("trait")), min_bits
    )


def command_line_templates(
    spark: SparkSession, data_dir: str, max_variants: int = 3
) -> DataFrame:
    """Group command lines that differ only in paths, ports or payloads, and count sessions per template."""
    commands = (
        read_fields(spark, data_dir)
        .where(F.col("meta_key").isin(*COMMAND_KEYS) & F.col("meta_value").rlike(r"\S"))
        .select("session_id", F.col("meta_value").alias("command"))
    )
    templates = materialize(
        learn_templates(commands.select("command").distinct(), max_variants),
        "templates",
    )
    template_stats = templates.groupBy("template").agg(
        F.count("*").alias("command_count"),
        F.min_by("command", F.struct(F.length("command"), "command")).alias("example"),
    )
    counts = count_distinct_ids(
        skew_join(commands, templates, "command"),
        ["template"],
        "session_id",
        "session_count",
    )
    return counts.join(template_stats, "template")


def frequent_value_sets(
    spark: SparkSession, data_dir: str, min_support_percent: int = 1
) -> DataFrame:
    """Mine frequent itemsets of values that co-occur in a session, as candidates for new filters."""
    fields = read_fields(spark, data_dir)
    items = fields.where(
        F.col("meta_key").isin(*CATEGORY_KEYS) & F.col("meta_value").isNotNull()
    ).select("session_id", F.concat_ws("=", "meta_key", "meta_value").alias("item"))
    return find_frequent_itemsets(
        items, max(1, -(-count_sessions(fields) * min_support_percent // 100))
    )
