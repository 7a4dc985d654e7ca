"""Tests for language identification on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldfold.llm import language_id
from fieldfold.llm.corpus import read_corpus_table
from fieldfold.llm.language_id import (
    one_vs_one_pairs,
    identify_languages,
    train_language_model,
)
from fieldfold.llm.queries import document_languages
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import SYLLABLES, make_corpus, documents, random_text


@pytest.fixture(scope="module")
def labelled(spark, tidy_dir):
    return read_corpus_table(spark, tidy_dir)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    held_out_df = document_languages(spark, sample_dir).where("held_out")
    predictions_df = held_out_df.join(read_corpus_table(spark, sample_dir), "doc_id")
    assert (
        predictions_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_edge_case_rows_get_a_language_or_und(spark, scattered, messy_dir):
    rows = document_languages(spark, messy_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents())
    for doc_id, held_out, language, score in rows:
        doc = documents()[doc_id]
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        if any(character.isalpha() for character in doc["text"] or ""):
            assert (
                language in ([doc["lang"]] if doc["lang"] else SYLLABLES)
                and 0 < score <= 1
            )
        else:
            assert (language, score) == ("und", 0)


def test_classifies_language_family_first_and_uses_full_text(spark, labelled):
    model = train_language_model(labelled, per_language=10)
    assert one_vs_one_pairs(model.families) == [
        (("de", "en"), ("es", "fr")),
        (("de",), ("en",)),
        (("es",), ("fr",)),
    ]
    assert np.array_equal(
        model.weights,
        train_language_model(labelled.repartition(5), per_language=10).weights,
    )

    rng = random.Random(3)
    mostly_french_text = (
        f"{random_text(rng, 2000, 'de')} {random_text(rng, 20_000, 'fr')}"
    )
    (_, language, score), (_, _, unseen_language_score) = collect_sorted_rows(
        identify_languages(make_corpus(spark, [mostly_french_text, "日本語"]), model)
    )
    assert language == "fr" and unseen_language_score < 0.35 < score


@pytest.mark.parametrize(
    "known, expected", [("en", ("en", 1.0)), ("none", ("und", 0.0))]
)
def test_handles_zero_or_one_training_language(spark, labelled, known, expected):
    model = train_language_model(labelled.where(F.col("lang") == known))
    assert collect_sorted_rows(
        identify_languages(make_corpus(spark, ["eau"]), model)
    ) == [(0, *expected)]


def test_rejects_high_cardinality_label_column(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 20)
    with pytest.raises(ValueError, match="too many"):
        train_language_model(
            labelled.withColumn("lang", F.col("doc_id").cast("string"))
        )
