"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. Filter stages return the retained documents with their schema unchanged. Null texts,
duplicate or null ids and extra columns are handled as described in ``fieldfold.llm``. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.llm.corpus import (
    read_corpus_table,
    select_document_texts,
    exclude_documents,
)
from fieldfold.llm.decontamination import drop_contaminated, find_contamination
from fieldfold.llm.exact_dedup import find_exact_duplicates
from fieldfold.llm.jaccard_join import JaccardJoin
from fieldfold.llm.language_id import (
    UNDETERMINED,
    has_letter,
    identify_languages,
    train_language_model,
)
from fieldfold.llm.queries import pack_for_training
from fieldfold.llm.storage import scratch_space, write_compact
from fieldfold.session import build_session
from fieldfold.sinks.files import publish_once
from fieldfold.sources.listing import resumable_folder

# For reference, a text with 50% confidence in both its language family and its language scores 0.25.
MIN_LANGUAGE_SCORE = 0.3


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    The model is trained on the labels in ``lang``. If no document is labeled, language identification is
    skipped and every document that contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.families:
        return exclude_documents(docs, select_document_texts(docs).where(~has_letter()))
    predictions_df = identify_languages(docs, model)
    is_rejected = (F.col("lang_pred") == UNDETERMINED) | (
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return exclude_documents(docs, predictions_df.where(is_rejected))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences between words and keeping the lowest id."""
    return exclude_documents(
        docs, find_exact_duplicates(docs).where("doc_id != keep_id")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles) and keep the lowest id per cluster."""
    components_df = JaccardJoin(docs, shingle_words=5, threshold=0.8).components()
    return exclude_documents(docs, components_df.where("doc_id != component_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a sequence of at most 4096 tokens."""
    return pack_for_training(docs).placed_pieces()


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet for the next stage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with scratch_space() as scratch:
        for stage_index, (name, stage) in enumerate(filter_stages):
            filtered_df = stage(spark, docs, sf_dir)
            docs = (
                scratch.replace(docs, filtered_df, name)
                if stage_index
                else scratch.store(filtered_df, name)
            )
        return final_stage(spark, docs, sf_dir)


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Like ``run``, but write each stage's output to ``<output_dir>/<stage>`` and return the tables by name.

    Tables are published atomically, so an interrupted run resumes after its last completed stage. Raises
    ``ValueError`` if the output directory was populated from different input.
    """
    output_root = resumable_folder(
        spark, output_dir, "corpus_pipeline", sf_dir, "documents", "benchmark"
    )
    docs, tables = read_corpus_table(spark, sf_dir), {}
    for name, stage in STAGES:
        publish_once(
            spark,
            f"{output_root}/{name}",
            lambda path: write_compact(stage(spark, docs, sf_dir), path),
        )
        docs = tables[name] = spark.read.parquet(f"{output_root}/{name}")
    return tables


def main(arguments: Sequence[str] | None = None) -> None:
    """Publish each stage's table and print its row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for a table per stage; name it again to resume a stopped run",
    )
    options = parser.parse_args(arguments)
    for name, table in publish(build_session(), options.data, options.output).items():
        print(f"{name:20}{table.count():>16,} rows")


if __name__ == "__main__":
    main()
