"""A count-based decision list classifier (Yarowsky, 1994).

Each subset of a row's few categorical features is a rule that predicts its most frequent label. A row is classified
by its most reliable matching rule. Rules are stored in a table, so label and feature cardinality is unlimited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfold.workspace import materialize


def _explode_matching_rules(df: DataFrame) -> DataFrame:
    """Explode each row into one row per matching rule. Nulls in a rule are wildcards."""
    subsets = "sequence(0, shiftleft(1, size(traits)) - 1)"
    rules = f"transform({subsets}, subset -> transform(traits, (trait, i) -> if(getbit(subset, i) = 1, trait, NULL)))"
    return df.withColumn("rule", F.explode(F.expr(rules)))


def predict_with_decision_list(df: DataFrame) -> DataFrame:
    """Train on rows with a non-null ``label`` and return a ``prediction`` per distinct ``traits`` value.

    ``traits`` is a short array of non-null strings. The all-wildcard rule matches every row, so a
    prediction is only missing if no row has a label.
    """
    label_counts = materialize(df.groupBy("traits", "label").count(), "tallies")
    votes = (
        _explode_matching_rules(label_counts.dropna())
        .groupBy("rule", "label")
        .agg(F.sum("count").alias("votes"))
    )
    # Add a pseudo-count of 2 to the denominator to avoid overconfidence in low-support rules.
    rules = votes.groupBy("rule").agg(
        (F.max("votes") / (F.sum("votes") + 2)).alias("reliability"),
        F.max_by("label", F.struct("votes", "label")).alias("prediction"),
    )
    matches = _explode_matching_rules(label_counts.select("traits").distinct()).join(
        rules, "rule"
    )
    return matches.groupBy("traits").agg(
        F.max(F.struct("reliability", "prediction"))["prediction"].alias("prediction")
    )
