"""PII detection with weak supervision. The corpus is processed with DataFrame operations only.

Regexes extract candidate spans, and the labelers in ``pii_labelers`` vote on each. For every PII kind,
expectation-maximisation estimates the labelers' accuracies from their agreement. A logistic classifier
is trained on the resulting probabilistic labels and applied to every candidate as a column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfold.llm.corpus import select_document_texts
from fieldfold.llm.pii_labelers import (
    CONTEXT_CHARS,
    PII_KINDS,
    LABELERS,
    REGEX_FEATURES,
    PiiKind,
)
from fieldfold.llm.storage import scratch_space, store
from fieldfold.llm.text import let
from fieldfold.llm.weak_supervision import estimate_accuracies, fit_logistic

VOTE_COLUMNS = [labeler.name for labeler in LABELERS]
FEATURE_COLUMNS = [*VOTE_COLUMNS, *REGEX_FEATURES, "certain"]


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic classifier for one PII kind, with its feature ``weights`` and the estimated labeler ``accuracies``."""

    accuracies: Mapping[str, float]
    weights: Mapping[str, float]
    bias: float

    def probability(self) -> Column:
        """Return the probability that a candidate is PII."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.bias),
        )
        return 1 / (1 + F.exp(-log_odds))


def detect_pii(docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return a materialised table of ``doc_id, kind, start, end, certain, probability``, with one row per span.

    Offsets are zero-based code points, and ``end`` is exclusive. Well-formed e-mail addresses, IP addresses, card
    numbers and international phone numbers are ``certain`` and always returned. Any other candidate needs a
    positive vote and a probability above ``threshold``, and must not start inside a ``certain`` span. Spans of
    different kinds may overlap. A text with no spans, including a null text, produces no rows.
    """
    with scratch_space() as scratch:
        candidates_df = scratch.store(label_candidates(docs_df), "candidates")
        classifiers = train_classifiers(candidates_df)
        probability = _dispatch_by_kind(
            lambda kind: classifiers[kind.name].probability()
        )
        scored_df = candidates_df.withColumns(
            {"probability": probability, "certain": F.col("certain") == 1}
        )
        accepted_df = scored_df.where(
            F.col("certain")
            | ((F.greatest(*VOTE_COLUMNS) > 0) & (F.col("probability") > threshold))
        )
        max_certain_end = F.max(F.when(F.col("certain"), F.col("end"))).over(
            Window.partitionBy("doc_id").orderBy("start")
        )
        spans_df = accepted_df.withColumn("reach", max_certain_end).where(
            "certain OR reach IS NULL OR reach <= start"
        )
        return store(
            spans_df.select("doc_id", "kind", "start", "end", "certain", "probability"),
            "personal",
        )


def label_candidates(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id, kind, start, end`` and the ``FEATURE_COLUMNS`` of every candidate, without any of its text."""
    prefilter_cols = {
        pattern: f"has_{index}"
        for index, pattern in enumerate(sorted({kind.needs for kind in PII_KINDS}))
    }
    flagged_df = select_document_texts(docs_df).withColumns(
        {name: F.col("text").rlike(pattern) for pattern, name in prefilter_cols.items()}
    )
    matches_by_kind = F.array(
        *(
            F.when(F.col(prefilter_cols[kind.needs]), _extract_candidates(kind))
            for kind in PII_KINDS
        )
    )
    matches_df = flagged_df.select(
        "doc_id", F.explode(matches_by_kind).alias("matches")
    ).select("doc_id", F.inline("matches"))

    votes = {labeler.name: _dispatch_by_kind(labeler.vote) for labeler in LABELERS}
    regex_features = {
        name: F.col(column).rlike(pattern).cast("int")
        for name, (column, pattern) in REGEX_FEATURES.items()
    }
    labelled_df = matches_df.withColumns(
        {**votes, **regex_features, "length": F.length("value")}
    )
    cumulative_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = labelled_df.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window).cast("int")
    )
    is_certain = F.col("kind").isin(
        [kind.name for kind in PII_KINDS if kind.certain]
    ) & (F.col("format") > 0)
    candidates_df = offsets_df.withColumns(
        {"start": F.col("end") - F.col("length"), "certain": is_certain.cast("int")}
    )
    return candidates_df.select("doc_id", "kind", "start", "end", *FEATURE_COLUMNS)


def train_classifiers(candidates_df: DataFrame) -> dict[str, SpanClassifier]:
    """Fit each kind's classifier on all its candidates. A candidate counts as negative if every labeler abstains."""
    feature_counts = sorted(
        candidates_df.groupBy("kind", *FEATURE_COLUMNS).count().collect()
    )
    prior_accuracies = np.array([labeler.assumed_accuracy for labeler in LABELERS])
    classifiers = {}
    for kind in PII_KINDS:
        kind_rows = np.array(
            [row[1:] for row in feature_counts if row.kind == kind.name], float
        ).reshape(-1, len(FEATURE_COLUMNS) + 1)
        features = kind_rows[:, :-1]
        counts = kind_rows[:, -1]
        votes = features[:, : len(VOTE_COLUMNS)]
        accuracies, soft_labels = estimate_accuracies(
            votes,
            counts,
            features[:, FEATURE_COLUMNS.index("certain")] > 0,
            prior_accuracies,
        )
        design_matrix = np.column_stack([features, np.ones(len(kind_rows))])
        *weights, bias = fit_logistic(
            design_matrix, soft_labels * votes.any(axis=1), counts
        ).tolist()
        accuracy_by_labeler = dict(zip(VOTE_COLUMNS, accuracies.tolist()))
        classifiers[kind.name] = SpanClassifier(
            accuracy_by_labeler, dict(zip(FEATURE_COLUMNS, weights)), bias
        )
    return classifiers


def redact(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return every ``doc_id`` with its ``text``, in which each span is replaced by ``[kind]``.

    Overlapping spans are merged and take the kind of the first.
    """
    span_window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    prev_max_end = F.coalesce(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    redaction = F.when(
        F.col("reach") <= F.col("start"), F.struct("reach", "start", "kind")
    )
    redactions_by_doc = spans_df.withColumn("reach", prev_max_end).groupBy("doc_id")
    redactions_by_doc = redactions_by_doc.agg(
        F.sort_array(F.collect_list(redaction)).alias("cuts"),
        F.max("end").alias("last_end"),
    )

    def apply_redactions(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def format_segment(span: Column) -> Column:
            return F.format_string(
                "%s[%s]", slice_text(span["reach"], span["start"]), span["kind"]
            )

        return F.concat(
            F.array_join(F.transform("cuts", format_segment), ""),
            slice_text(F.col("last_end"), F.size(characters)),
        )

    joined_df = select_document_texts(docs_df).join(redactions_by_doc, "doc_id", "left")
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(
        let(F.split("text", ""), apply_redactions)
    )
    return joined_df.select("doc_id", text.alias("text"))


def _dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in PII_KINDS)
    )


def _extract_candidates(kind: PiiKind) -> Column:
    """Extract an array of the candidates of one kind from ``text``.

    No built-in function returns the offsets of all matches. Splitting on the same pattern gives the gaps between
    matches, which provide their context. Offsets are then the running sum of the gap and match lengths.
    """

    def build_structs(matches: Column, gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda value, index: F.struct(
                F.lit(kind.name).alias("kind"),
                index.alias("place"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[index + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def add_context(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split("text", kind.pattern), lambda gaps: build_structs(matches, gaps)
            ),
        )

    return let(F.regexp_extract_all("text", F.lit(kind.pattern), 0), add_context)
