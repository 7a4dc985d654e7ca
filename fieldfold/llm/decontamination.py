"""Detect and remove benchmark contamination in a corpus using only DataFrame operations.

The benchmark's word windows (n-grams) are broadcast as a hash table. Each corpus window probes it in the
task that scans the text, and hash matches are verified by comparing the words. Only hits are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfold.llm.corpus import select_document_texts, exclude_documents
from fieldfold.llm.storage import store
from fieldfold.llm.text import ascii_lower, remove_spans, count_span_words
from fieldfold.operators.joins import salted_join

# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Per-window overhead in the broadcast tables, excluding the text itself.
_ENTRY_BYTES = 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    index_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids``, describing each document's benchmark window matches.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are compared after ASCII lowercasing. An item with
    fewer than ``window_words`` words yields one window, and an item with no words yields none. Rows with the same
    item id belong to one item. Items with a null id still match but are omitted from ``item_ids``. ``spans``
    holds the merged ranges of matched words.

    The benchmark's size is estimated before it is broadcast. If it exceeds ``index_bytes``, it is split into
    partitions of about that size, and the corpus is scanned once per partition.
    """
    windows = store(_build_benchmark_windows(benchmark, window_words), "benchmark")
    total_bytes, min_length = windows.agg(
        F.sum(F.octet_length("phrase") + _ENTRY_BYTES), F.min("length")
    ).first()
    num_partitions = (total_bytes or 0) // index_bytes + 1
    tokenized_docs = select_document_texts(docs).select(
        "doc_id", _normalize_words("text").alias("words")
    )
    scans = [
        _scan(
            tokenized_docs,
            windows.where(F.pmod(F.xxhash64("phrase"), F.lit(num_partitions)) == i),
            min_length or window_words,
        )
        for i in range(num_partitions)
    ]
    hits = store(reduce(DataFrame.union, scans), "hits")

    item_hits = salted_join(
        hits.where("phrase IS NOT NULL"), windows.select("phrase", "item_id"), "phrase"
    )
    items_by_doc = item_hits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    contamination = _merge_hit_spans(hits).join(items_by_doc, "doc_id", "left")
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return contamination.select(
        "doc_id", "n_words", count_span_words("spans").alias("n_hit"), "spans", item_ids
    )


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Return the documents with no ``find_contamination`` hits, preserving all columns."""
    return exclude_documents(docs, contamination.where("n_hit > 0"))


def cut_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for every document, with the ``find_contamination`` spans removed."""
    spans = store(contamination.where("n_hit > 0").select("doc_id", "spans"), "spans")
    docs_with_spans = select_document_texts(docs).join(spans, "doc_id", "left")
    return docs_with_spans.select(
        "doc_id", remove_spans(F.col("text"), F.col("spans"), SEPARATORS).alias("text")
    )


def _normalize_words(text_column: str) -> Column:
    return F.array_remove(F.split(ascii_lower(text_column), f"[{SEPARATORS}]++"), "")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as a space-joined ``phrase`` and its ``length`` in words."""
    items = benchmark.select("item_id", _normalize_words("text").alias("words")).where(
        F.size("words") > 0
    )
    length = F.least(F.size("words"), F.lit(window_words))
    starts = items.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("first"),
    )
    phrase = F.array_join(F.slice("words", F.col("first"), length), " ")
    return starts.select(
        "item_id", phrase.alias("phrase"), length.alias("length")
    ).distinct()


def _scan(tokenized_docs: DataFrame, windows: DataFrame, min_length: int) -> DataFrame:
    """Return all window matches, with at least one row per document to preserve its ``n_words``.

    Windows vary in length. To keep the cost at one probe per position, the next ``min_length`` words are
    first looked up in a prefix index, which gives the candidate window lengths.
    """

    def slice_words(length: Column) -> Column:
        return F.slice("words", F.col("start") + 1, length)

    phrase_words = F.split("phrase", " ")
    prefix_index = windows.select(
        F.xxhash64(F.slice(phrase_words, 1, min_length)).alias("opening"), "length"
    ).distinct()
    phrase_index = windows.select(
        F.xxhash64(phrase_words).alias("key"), "phrase"
    ).distinct()

    positions = tokenized_docs.select(
        "doc_id", "words", F.posexplode_outer("words").alias("start", "word")
    )
    is_first = F.coalesce("start", F.lit(0)) == 0
    end = F.col("start") + F.col("length")
    prefix_matches = (
        F.xxhash64(slice_words(F.lit(min_length))) == F.col("opening")
    ) & (end <= F.size("words"))
    candidates = positions.join(
        F.broadcast(prefix_index), prefix_matches, "left"
    ).where(is_first | F.col("length").isNotNull())

    window = slice_words(F.col("length"))
    phrase_matches = (F.xxhash64(window) == F.col("key")) & (
        F.array_join(window, " ") == F.col("phrase")
    )
    is_hit = F.col("phrase").isNotNull()
    hits = candidates.join(F.broadcast(phrase_index), phrase_matches, "left").where(
        is_first | is_hit
    )
    return hits.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        "phrase",
        F.when(is_hit, F.col("start")).alias("start"),
        F.when(is_hit, end).alias("end"),
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hit spans within each document."""
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = hits.select(
        "doc_id",
        "n_words",
        "start",
        "end",
        F.max("end").over(preceding_rows).alias("reach"),
    )
    span_start = F.when(F.col("start") > F.coalesce("reach", F.lit(-1)), F.col("start"))
    labeled = with_max_end.withColumn(
        "start",
        F.max(span_start).over(Window.partitionBy("doc_id").orderBy("start", "end")),
    )
    spans = labeled.groupBy("doc_id", "n_words", "start").agg(F.max("end").alias("end"))
    span = F.when(F.col("start").isNotNull(), F.struct("start", "end"))
    return spans.groupBy("doc_id", "n_words").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
