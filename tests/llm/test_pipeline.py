"""Test that each pipeline stage filters out exactly the documents it targets."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fieldfold.llm.corpus import read_corpus_table
from tests.helpers import collect_sorted_rows, stop_at_publishing
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    replace_random_words,
    random_text,
)


def test_documents_are_dropped_at_expected_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    benchmark_text = random_text(rng, 25)
    clean_rows = [
        (random_text(rng, 5000 if i == 1 else 150, lang), lang)
        for lang in SYLLABLES
        for i in range(8)
    ]
    dropped_by_stage = {
        "language_id": [(None, "en"), ("12 345", None), ("日本語のテキスト", None)],
        "exact_dedup": [clean_rows[0], (clean_rows[2][0].replace(" ", "\n\n"), None)],
        "jaccard_join": [
            (replace_random_words(rng, clean_rows[3][0], 1), "de"),
            (replace_random_words(rng, clean_rows[1][0], 40), "de"),
        ],
        "decontamination": [(f"{random_text(rng, 90)} {benchmark_text.upper()}", "en")],
    }
    rows = [(*row, "packing") for row in clean_rows] + [
        (*row, stage) for stage, dropped in dropped_by_stage.items() for row in dropped
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    records = [
        {"doc_id": doc_id, "text": row[0], "lang": row[1], "fate": row[2]}
        for doc_id, row in enumerate(rows)
    ]
    records += [records[5], {**records[6], "doc_id": None}]
    pq.write_table(
        pa.Table.from_pylist([row | extra_columns for row in records]),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    input_ids_by_stage = {}

    def spy_on_stage(name, stage):
        def run(session, docs, sf_dir):
            assert docs.dtypes == read_corpus_table(spark, sf_dir).dtypes
            input_ids_by_stage[name] = [row.doc_id for row in docs.collect()]
            return stage(session, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    stages = list(input_ids_by_stage)
    for index, name in enumerate(stages[1:], 1):
        assert sorted(input_ids_by_stage[name]) == [
            doc_id for doc_id, row in enumerate(rows) if row[2] in stages[index:]
        ]
    assert {piece.doc_id for piece in pieces} == set(range(len(clean_rows))) and len(
        pieces
    ) > len(clean_rows)
    assert all(
        len(piece.tokens) == 4 * piece.length and piece.offset + piece.length <= 4096
        for piece in pieces
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tidy_dir, messy_dir, tmp_path, monkeypatch
):
    expected = collect_sorted_rows(corpus_pipeline.run(spark, tidy_dir))
    output_dir = str(tmp_path / "output")
    with stop_at_publishing("jaccard_join"):
        corpus_pipeline.publish(spark, tidy_dir, output_dir)

    completed_stages = [
        (name, lambda *_: pytest.fail("a finished stage ran again"))
        for name, _ in corpus_pipeline.STAGES[:2]
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", completed_stages + corpus_pipeline.STAGES[2:]
    )
    corpus_pipeline.main([tidy_dir, output_dir])
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/packing")) == expected
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.publish(spark, messy_dir, output_dir)


def test_language_filter_keeps_prose_in_unlabeled_corpus(spark):
    rows = [(1, "some prose", None), (2, "12 345", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert (
        collect_sorted_rows(corpus_pipeline.keep_identified(spark, docs, ""))
        == rows[:1]
    )


def test_empty_corpus_returns_no_rows(spark, no_documents_dir):
    assert corpus_pipeline.run(spark, no_documents_dir).collect() == []
