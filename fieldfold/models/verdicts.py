"""Classify sessions as malicious or benign from their keys and values.

Uses naive Bayes, which trains in a single pass and ranks as well as logistic regression on this task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.functions.values import bit_length

FEATURE_COUNT = 1 << 17

# Terms are hashed into this range before aggregation, which bounds the row size for any session.
_TERM_RANGE = 1 << 20


def extract_session_terms(fields: DataFrame, ignored_keys: Iterable[str]) -> DataFrame:
    """Extract hashed ``terms`` for each session. Feature hashing handles unseen keys and values without a vocabulary.

    Each record contributes its key, its exact value, and a coarse value that generalizes to similar ones: the
    order of magnitude of a number, the subnet of an IP address, or the first word of a string.
    """
    key = F.col("meta_key")
    value = F.col("meta_value")
    coarse_value = F.when(
        key.startswith("ip."), F.substring_index(value, ".", 3)
    ).otherwise(
        F.coalesce(bit_length(value).cast("string"), F.substring_index(value, " ", 1))
    )
    hashes = {
        "key": F.xxhash64(key),
        "exact": F.xxhash64(key, value),
        "coarse": F.xxhash64(coarse_value, key),
    }
    is_included = ~key.isin(*ignored_keys)
    term_cols = [
        F.when(is_included, F.pmod(hash_col, _TERM_RANGE).cast("int")).alias(name)
        for name, hash_col in hashes.items()
    ]
    terms = F.concat(*map(F.collect_set, hashes))
    return (
        fields.select("session_id", *term_cols)
        .groupBy("session_id")
        .agg(terms.alias("terms"))
    )


def _with_features(sessions: DataFrame, feature_count: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=feature_count, binary=True
    ).transform(sessions)


def train_classifier(examples: DataFrame) -> NaiveBayesModel:
    """Fit the model to sessions with ``terms`` and a ``label`` of 1 or 0."""
    # Add one empty example per class so the model is still defined when the training data is single-class or empty.
    empty_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.array().cast("array<int>").alias("terms"),
        F.col("id").cast("int").alias("label"),
    )
    examples = examples.select("terms", "label").unionByName(empty_examples)
    return NaiveBayes(smoothing=0.2).fit(_with_features(examples, FEATURE_COUNT))


def score_sessions(model: NaiveBayesModel, sessions: DataFrame) -> DataFrame:
    """Replace each session's ``terms`` with a ``score`` between 0 and 1, where higher means more likely malicious.

    Terms within a session are highly correlated, so the model's probabilities saturate at 0 and 1 and
    produce ties. To avoid this, the log odds are scaled down according to the number of terms.
    """
    log_likelihoods = vector_to_array("rawPrediction")
    log_odds = (log_likelihoods[1] - log_likelihoods[0]) / F.sqrt(F.size("terms") + 1)
    passthrough_cols = [name for name in sessions.columns if name != "terms"]
    scored = model.transform(_with_features(sessions, model.numFeatures))
    return scored.select(*passthrough_cols, (1 / (1 + F.exp(-log_odds))).alias("score"))
