"""Helpers for reading corpus tables and deduplicating documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.llm.storage import store


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the lexicographically greatest text for each id.

    Duplicate ids are rare, so an initial check for them shuffles only the id column.
    """
    df = df.where(F.col(id_column).isNotNull())
    if (
        df.groupBy(id_column)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .isEmpty()
    ):
        return df
    row = F.col("row")
    max_row = F.max_by(row, F.struct(row[text_column], F.to_json(row))).alias("chosen")
    return store(
        df.select(F.struct("*").alias("row"))
        .groupBy(row[id_column])
        .agg(max_row)
        .select("chosen.*"),
        "rows",
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with one row per document and no nulls."""
    return deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
        )
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_docs``, preserving all columns.

    The ids are materialized first so Spark knows their actual size. If they are small enough to broadcast,
    the texts are not shuffled.
    """
    excluded_ids = store(excluded_docs.select("doc_id"), "dropped")
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        excluded_ids, unique_docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
