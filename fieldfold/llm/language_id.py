"""Hierarchical language identification: first the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs), one for each pair of classes. An SVM that
only has to tell Spanish from French can focus on the features that separate those two. Features
are the hashed byte 2-, 3- and 4-grams of the whole lower-cased text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfold.llm.batches import iter_chunks
from fieldfold.llm.corpus import deduplicate_by_id, select_document_texts
from fieldfold.llm.storage import scratch_space
from fieldfold.operators.ranking import top_per_group

UNDETERMINED = "und"

# ISO 639-1 codes by language family. A label that is not listed is a family of its own.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

FEATURE_BITS = 15
# These limits cap the model at 256 MB, which bounds the data collected and broadcast.
MOST_LANGUAGES, MOST_MACHINES = 512, 2048

# Maps every ASCII character except a to z to a space, as digits and punctuation say little about a language.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).islower() else 0x20 for byte in range(256)
)

Family = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages by family, and a column of ``weights`` for each pair in ``one_vs_one_pairs``."""

    families: Sequence[Family]
    weights: np.ndarray


def one_vs_one_pairs(families: Sequence[Family]) -> list[tuple[Family, Family]]:
    """Return the class pair of each SVM: all pairs of families, then all pairs of languages within each family."""
    language_pairs = [
        ((first,), (second,))
        for family in families
        for first, second in combinations(family, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def train_language_model(
    docs_df: DataFrame,
    per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``per_language`` documents of each language.

    Documents that have a label and contain a letter are sampled by a hash of their id. Each SVM is fitted
    in its own task. If no document qualifies, the model has no languages.
    """
    labelled_df = deduplicate_by_id(docs_df.select("doc_id", "text", "lang")).where(
        F.col("lang").isNotNull() & has_letter()
    )
    with scratch_space() as scratch:
        labels_df = scratch.store(labelled_df.drop("text"), "labels")
        doc_counts = dict(labels_df.groupBy("lang").count().take(MOST_LANGUAGES + 1))
        observed_families = _group_by_family(list(doc_counts), families)
        class_pairs = one_vs_one_pairs(observed_families)
        if len(doc_counts) > MOST_LANGUAGES or len(class_pairs) > MOST_MACHINES:
            raise ValueError(
                "too many distinct labels for one model; clean them, or group them with `families`"
            )
        weights = np.zeros((1 << FEATURE_BITS, len(class_pairs)), np.float32)
        if class_pairs:
            sampled_ids_df = scratch.store(
                _sample_per_language(labels_df, doc_counts, per_language), "sample"
            )
            sample_df = labelled_df.join(
                F.broadcast(sampled_ids_df), "doc_id", "left_semi"
            )
            for svm_index, svm_weights in _fit_pairwise_svms(
                sample_df, class_pairs
            ).collect():
                weights[:, svm_index] = np.frombuffer(svm_weights, np.float32)
    return LanguageModel(observed_families, weights)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with its ``lang_pred`` and a ``score`` from 0 to 1, based only on its text.

    The score is the product of the predicted class's lowest pairwise confidence at each stage, so a text that is
    ambiguous at both gets about 0.25. Ties go to the first label in alphabetical order. A text without a letter,
    or any text if the model has no languages, is ``und`` with score 0.
    """
    families = model.families
    weights = docs_df.sparkSession.sparkContext.broadcast(model.weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            margins = np.array(
                [
                    values @ weights.value.take(features, 0)
                    for features, values in _vectorize_texts(chunk["text"])
                ]
            )
            languages, scores = _predict_from_margins(margins, families)
            no_letters = ~chunk["has_letter"].to_numpy(zero_copy_only=False)
            languages[no_letters], scores[no_letters] = UNDETERMINED, 0.0
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": languages, "score": scores}
            )

    flagged_df = select_document_texts(docs_df).withColumn("has_letter", has_letter())
    return flagged_df.mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script, which is required to identify its language."""
    return F.col("text").rlike(r"\p{L}")


def _sample_per_language(
    ids: DataFrame, doc_counts: Mapping[str, int], per_language: int
) -> DataFrame:
    """Sample the ids with the lowest hashes per language. Prefiltering keeps large languages from causing skew."""
    unit_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    doc_count = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang")]
    prefiltered_df = ids.where(unit_hash * doc_count < 1.2 * per_language + 20)
    return top_per_group(
        prefiltered_df, ["lang"], [unit_hash, "doc_id"], per_language
    ).select("doc_id")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[Family]:
    family_by_language = {
        language: members for members in families.values() for language in members
    }
    return sorted(
        {
            tuple(
                sorted(
                    set(family_by_language.get(language, [language])) & set(languages)
                )
            )
            for language in languages
        }
    )


def _vectorize_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse unit vector per text: feature indices and the square roots of their relative frequencies."""
    for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist():
        codes = np.frombuffer(
            b" " + text.translate(_LETTERS_ONLY) + b" ", np.uint8
        ).astype(np.uint32)
        ngrams = [codes]
        for offset in range(1, 4):
            ngrams.append(ngrams[-1][:-1] << np.uint32(8) | codes[offset:])
        # Multiplicative hashing by the golden ratio.
        hashed = np.concatenate(ngrams[1:]) * np.uint32(0x9E3779B1) >> np.uint32(
            32 - FEATURE_BITS
        )
        features, counts = np.unique(hashed, return_counts=True)
        yield features, np.sqrt(counts / len(hashed), dtype=np.float32)


def _fit_pairwise_svms(
    sample_df: DataFrame, class_pairs: Sequence[tuple[Family, Family]]
) -> DataFrame:
    """Fit one SVM per class pair, on the examples whose language belongs to either class."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features, values = (
                [array.tobytes() for array in arrays]
                for arrays in zip(*_vectorize_texts(chunk["text"]))
            )
            yield pa.record_batch(
                {"lang": chunk["lang"], "features": features, "values": values}
            )

    def fit(examples: pa.Table) -> pa.Table:
        sorted_examples = examples.sort_by(
            [(name, "ascending") for name in ("sign", "features", "values")]
        )
        features = [
            np.frombuffer(blob, np.uint32)
            for blob in sorted_examples["features"].to_pylist()
        ]
        values = [
            np.frombuffer(blob, np.float32)
            for blob in sorted_examples["values"].to_pylist()
        ]
        weights = fit_svm(features, values, sorted_examples["sign"].to_pylist())
        return pa.table(
            {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
        )

    assignments = [
        (svm_index, language, label)
        for svm_index, class_pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), class_pair)
        for language in languages
    ]
    assignments_df = F.broadcast(
        sample_df.sparkSession.createDataFrame(
            assignments, "machine int, lang string, sign int"
        )
    )
    examples_df = sample_df.mapInArrow(
        vectorize, "lang string, features binary, values binary"
    ).join(assignments_df, "lang")
    return examples_df.groupBy("machine").applyInArrow(
        fit, "machine int, weights binary"
    )


def fit_svm(
    features: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    labels: Sequence[int],
    cost: float = 10.0,
    tolerance: float = 0.02,
    max_epochs: int = 50,
) -> np.ndarray:
    """Fit a linear SVM on +1/-1 labels with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            gradient = (
                labels[row] * float(values[row] @ weights.take(features[row]))
                - 1
                + ridge * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + ridge)):
                duals[row] += step
                weights[features[row]] += step * labels[row] * values[row]
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights


def _predict_from_margins(
    margins: np.ndarray, families: Sequence[Family]
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each text's row of margins, in ``one_vs_one_pairs`` order, to a language and a score."""
    languages = np.full(len(margins), UNDETERMINED, object)
    if not families:
        return languages, np.zeros(len(margins))
    margin_columns = iter(margins.T)
    predicted_family, scores = _select_maximin_class(
        len(families), margin_columns, len(margins)
    )
    for index, family in enumerate(families):
        language_indices, confidence = _select_maximin_class(
            len(family), margin_columns, len(margins)
        )
        in_family = predicted_family == index
        languages[in_family] = np.array(family, object)[language_indices[in_family]]
        scores[in_family] *= confidence[in_family]
    return languages, scores


def _select_maximin_class(
    num_classes: int, margins: Iterator[np.ndarray], num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Consume the margins of all class pairs, and select the class with the largest minimum margin for each text.

    If a class wins all its pairwise comparisons, it is selected. The confidence is 0.5 at margin 0, and
    0.98 at margin 1, the training target.
    """
    min_margins = np.full((num_classes, num_texts), np.inf)
    for (first, second), margin in zip(combinations(range(num_classes), 2), margins):
        min_margins[first], min_margins[second] = np.minimum(
            min_margins[first], margin
        ), np.minimum(min_margins[second], -margin)
    return min_margins.argmax(axis=0), (1 + np.tanh(2 * min_margins.max(axis=0))) / 2
