"""Jobs that run each corpus operator on a data directory with its production parameters.

These are audit jobs: they return one compact row per document, with digests instead of texts. Call the
operators directly to get the texts, spans, archives and token sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfold.llm.corpus import read_corpus_table, select_document_texts
from fieldfold.llm.decontamination import find_contamination
from fieldfold.llm.exact_dedup import find_exact_duplicates
from fieldfold.llm.jaccard_join import JaccardJoin
from fieldfold.llm.katz import KatzModel
from fieldfold.llm.language_id import identify_languages, train_language_model
from fieldfold.llm.packing import PIECE_KEY, PackedCorpus, pack_documents
from fieldfold.llm.pii import detect_pii
from fieldfold.llm.pii_labelers import PII_KINDS
from fieldfold.llm.sharding import assign_shards
from fieldfold.llm.substring_dedup import remove_duplicate_substrings
from fieldfold.llm.text import collapse_whitespace
from fieldfold.llm.tokenization import resolve_tokenizer_path
from fieldfold.llm.vocabulary import Vocabulary
from fieldfold.llm.warc import parse_page_id, read_archives, write_archives
from fieldfold.workspace import output_folder


def _is_held_out(num_folds: int) -> Column:
    """Return true for the one in ``num_folds`` documents that is held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~_is_held_out(5)))
    )
    return predictions.select(
        "doc_id", _is_held_out(5).alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 35
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_words`` words and return a digest of each remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), min_words
    )
    digest = F.sha2(F.trim(collapse_whitespace("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and the benchmark items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Score each document with a Katz model and a unigram baseline, holding out 10% from training."""
    docs = read_corpus_table(spark, data_dir)
    model_dir = output_folder(spark, output_dir, "language_model")
    vocabulary = Vocabulary.fit(
        docs.where(~_is_held_out(10)), f"{model_dir}/vocabulary"
    )
    encoded = vocabulary.encode(docs)
    model = KatzModel.fit(
        encoded.where(~_is_held_out(10)), vocabulary, order, model_dir
    )
    scores = vocabulary.unigram_scores(encoded, pseudo_count=0.1).join(
        model.score(encoded), "doc_id"
    )
    held_out = _is_held_out(10).alias("held_out")
    train_tokens = F.lit(vocabulary.counts.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those flagged ``certain``."""
    docs = read_corpus_table(spark, data_dir)
    kind_rank = F.array_position(
        F.lit([kind.name for kind in PII_KINDS]), F.col("kind")
    )
    span = F.struct(
        "start", kind_rank, F.concat_ws(":", "kind", "start", "end").alias("label")
    )

    def concat_span_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span)))["label"], ","
        )

    is_certain = F.col("certain")
    certain_kinds = [kind.name for kind in PII_KINDS if kind.certain]
    counts = [
        F.count_if(is_certain & (F.col("kind") == name)).alias(f"n_{name}")
        for name in certain_kinds
    ]
    spans = (
        select_document_texts(docs)
        .select("doc_id")
        .join(detect_pii(docs), "doc_id", "left")
    )
    return spans.groupBy("doc_id").agg(
        *counts,
        F.sha2(concat_span_labels(is_certain), 256).alias("base_sha256"),
        concat_span_labels(is_certain.isNotNull()).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after collapsing whitespace, and mark the first document of each group as kept."""
    docs = read_corpus_table(spark, data_dir)
    digests = select_document_texts(docs).select(
        "doc_id", F.sha2(collapse_whitespace("text"), 256).alias("text_sha256")
    )
    return (
        find_exact_duplicates(docs)
        .withColumn("kept", F.col("doc_id") == F.col("keep_id"))
        .join(digests, "doc_id")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to Zstandard WARC archives, then read them back and return each record's metadata."""
    archive_dir = f"{output_folder(spark, output_dir, 'archived_pages')}/archives"
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, revisit_from=1000
    )
    return read_archives(spark, archive_dir).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity of at least 0.85 on 4-word shingles) into connected components."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    ).components()


def stratified_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of equal row counts, stratified by source."""
    docs = read_corpus_table(spark, data_dir)
    doc_metadata = select_document_texts(docs).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return doc_metadata.join(assign_shards(docs, shards), "doc_id").withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def pack_for_training(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> PackedCorpus:
    """Pack documents into 4096-token sequences using the word-level BPE tokenizer and end-of-document id 1."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return pack_documents(docs, tokenizer_path, end_id=1, capacity=4096, by_word=True)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each piece's placement and token id checksum."""
    packed_corpus = pack_for_training(read_corpus_table(spark, data_dir), tokenizer_dir)
    checksums = packed_corpus.pieces.select(
        *PIECE_KEY, "start", "length", F.crc32("tokens").alias("ids_crc32")
    )
    return checksums.join(packed_corpus.placements, PIECE_KEY)
