"""Anomaly scoring by surprisal: the negative log probability of an observation, in bits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfold.operators.distinct import (
    bitmap_agg,
    bitmap_contains,
    bitmap_to_ids,
    bitmap_bucket,
)
from fieldfold.operators.joins import salted_distinct_join, salted_join, skew_join
from fieldfold.workspace import ScratchTables, materialize

# Size limits for the broadcast table of common features. Those not broadcast are filtered out by a shuffle join.
MOST_LISTED_TRAITS = 1 << 16
MOST_LISTED_BYTES = 256

_PLACE = ["kind", "meta_key"]
_TRAIT = ["kind", "meta_key", "trait"]


def score_name_surprisal(names: DataFrame, name_col: str) -> DataFrame:
    """Add ``surprise``, the mean surprisal of each name's character bigrams under a model fit on all the names.

    Single-character names have no bigrams and get null. ``names`` must have one row per name and is scanned twice.
    """
    chars = F.split(name_col, "")
    bigrams = F.arrays_zip(
        chars.alias("first"), F.slice(chars, 2, F.length(name_col)).alias("second")
    )
    exploded = names.select("*", F.inline(bigrams))
    # The last character of a name has a null ``second``; it counts toward the alphabet but starts no bigram.
    counts = materialize(
        exploded.groupBy("first", "second").agg(F.count("second").alias("seen")),
        "letter-pairs",
    )
    alphabet_size = counts.select("first").distinct().count()
    prefix_count = F.sum("seen").over(Window.partitionBy("first"))
    surprisals = counts.select(
        "first",
        "second",
        F.log2((prefix_count + alphabet_size) / (F.col("seen") + 1)).alias("bits"),
    )
    return (
        exploded.join(surprisals, ["first", "second"], "left")
        .groupBy(*names.columns)
        .agg(F.avg("bits").alias("surprise"))
    )


def score_session_surprisal(
    sessions: DataFrame, features: DataFrame, min_bits: float
) -> DataFrame:
    """Score each session by how unusual its features are for its ``kind``.

    ``sessions`` is a materialized table of ``(session_id, kind, records)``, where ``records`` is the
    session's number of ``(session_id, meta_key, trait)`` rows in ``features``.

    A feature contributes its surprisal within its kind minus the entropy of its key. A key whose values are all
    unique is therefore not anomalous, but a rare key is. A missing key also contributes if it is common in the
    kind. The ``score`` sums only contributions of at least ``min_bits``, which avoids a second shuffle for the
    many common features. Session sets are represented as bitmaps, as in ``distinct``.
    """
    bucket = bitmap_bucket("session_id")
    session_bitmap = bitmap_agg("session_id")
    entropy = F.log2(F.sum("holders")) - F.sum(
        F.col("holders") * F.log2("holders")
    ) / F.sum("holders")
    excess_surprisal = F.log2(F.col("of_kind") / F.col("holders")) - F.col("entropy")
    missing_key_surprisal = F.log2(
        (F.col("of_kind") + 1) / (F.col("of_kind") - F.col("with_key") + 1)
    )
    top_feature = F.max(
        F.struct(F.col("bits").cast("float"), "meta_key", "trait")
    ).alias("oddest")
    is_notable = F.col("bits") >= min_bits

    with ScratchTables() as scratch:
        kind_bitmaps = sessions.groupBy(bucket, "kind").agg(
            session_bitmap.alias("members"), F.sum("records").alias("records")
        )
        kind_bitmaps = scratch.store(kind_bitmaps, "kinds")
        features = salted_distinct_join(
            features.select(bucket, "*"), kind_bitmaps, "word", "records"
        )
        features = scratch.store(
            features.where(bitmap_contains("members", "session_id")).select(
                "session_id", *_TRAIT
            ),
            "traits",
        )
        feature_counts = scratch.store(
            features.groupBy(*_TRAIT).agg(F.count("*").alias("holders")), "trait-counts"
        )
        key_bitmaps = scratch.store(
            features.groupBy(bucket, *_PLACE).agg(session_bitmap.alias("owners")),
            "key-owners",
        )
        key_stats = scratch.store(
            key_bitmaps.groupBy(*_PLACE)
            .agg(F.sum(F.bit_count("owners")).alias("with_key"))
            .join(sessions.groupBy("kind").agg(F.count("*").alias("of_kind")), "kind")
            .join(
                feature_counts.groupBy(*_PLACE).agg(entropy.alias("entropy")), _PLACE
            ),
            "keys",
        )
        surprisals = scratch.store(
            skew_join(feature_counts, key_stats, _PLACE).select(
                *_TRAIT, "holders", excess_surprisal.alias("bits")
            ),
            "costs",
        )
        common_keys = key_stats.select(
            *_PLACE, missing_key_surprisal.alias("bits")
        ).where(is_notable)
        anomalies = _filter_notable_features(
            features, surprisals, is_notable
        ).unionByName(_find_missing_keys(kind_bitmaps, common_keys, key_bitmaps))
        scores = materialize(
            anomalies.groupBy("session_id").agg(
                F.sum("bits").alias("score"), top_feature
            ),
            "scores",
        )
    return sessions.join(scores, "session_id", "left").selectExpr(
        "session_id",
        "kind",
        "coalesce(score, 0) AS score",
        "oddest.meta_key AS oddest_key",
        "oddest.trait AS oddest_trait",
    )


def _filter_notable_features(
    features: DataFrame, surprisals: DataFrame, is_notable: Column
) -> DataFrame:
    """Keep features that satisfy ``is_notable``, dropping the most frequent of the rest before the shuffle."""
    is_short = F.octet_length("meta_key") + F.octet_length("trait") <= MOST_LISTED_BYTES
    common_features = (
        surprisals.where(~is_notable & is_short)
        .orderBy(F.desc("holders"))
        .limit(MOST_LISTED_TRAITS)
    )
    candidates = features.join(F.broadcast(common_features), _TRAIT, "left_anti")
    # Hint a sort-merge join: features compress so well that their on-disk size would trigger a broadcast.
    notable_features = skew_join(
        candidates, surprisals.where(is_notable).hint("merge"), _TRAIT
    )
    return notable_features.select("session_id", "meta_key", "trait", "bits")


def _find_missing_keys(
    kind_bitmaps: DataFrame, common_keys: DataFrame, key_bitmaps: DataFrame
) -> DataFrame:
    """Emit an '<absent>' feature for each key that is common in a session's kind but missing from the session."""
    expected = salted_join(kind_bitmaps, common_keys, "kind").join(
        key_bitmaps, ["word", *_PLACE], "left"
    )
    missing = expected.withColumn(
        "lacking", F.expr("members & ~coalesce(owners, 0)")
    ).where("lacking != 0")
    session_id = F.explode(bitmap_to_ids("lacking")).alias("session_id")
    return missing.select(
        session_id, "meta_key", F.lit("<absent>").alias("trait"), "bits"
    )
