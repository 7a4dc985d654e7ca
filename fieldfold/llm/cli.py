"""Command-line interface for the corpus operators. Each command reads one table and writes one result."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from fieldfold.llm.corpus import exclude_documents
from fieldfold.llm.decontamination import (
    cut_contaminated,
    drop_contaminated,
    find_contamination,
)
from fieldfold.llm.exact_dedup import find_exact_duplicates
from fieldfold.llm.jaccard_join import JaccardJoin
from fieldfold.llm.katz import KatzModel
from fieldfold.llm.language_id import identify_languages, train_language_model
from fieldfold.llm.packing import pack_documents
from fieldfold.llm.pii import detect_pii, redact
from fieldfold.llm.sharding import assign_shards, write_shards
from fieldfold.llm.storage import write_compact
from fieldfold.llm.substring_dedup import remove_duplicate_substrings
from fieldfold.llm.vocabulary import Vocabulary
from fieldfold.llm.warc import read_archives, write_archives
from fieldfold.session import build_session
from fieldfold.sinks import filesystem

Options = argparse.Namespace


def _run_language_id(spark: SparkSession, options: Options) -> None:
    """Predict the language of each document."""
    model = train_language_model(
        spark.read.parquet(options.labelled or options.input), options.per_language
    )
    write_compact(
        identify_languages(spark.read.parquet(options.input), model), options.output
    )


def _run_exact_dedup(spark: SparkSession, options: Options) -> None:
    """Keep the first of the documents whose texts differ only in the white space between words."""
    docs = spark.read.parquet(options.input)
    write_compact(
        exclude_documents(docs, find_exact_duplicates(docs).where("doc_id != keep_id")),
        options.output,
    )


def _run_near_dedup(spark: SparkSession, options: Options) -> None:
    """Keep the first document of each group of similar ones."""
    docs = spark.read.parquet(options.input)
    components = JaccardJoin(
        docs, options.shingle_words, options.threshold
    ).components()
    write_compact(
        exclude_documents(docs, components.where("doc_id != component_id")),
        options.output,
    )


def _run_substring_dedup(spark: SparkSession, options: Options) -> None:
    """Remove the passages that occur more than once."""
    write_compact(
        remove_duplicate_substrings(
            spark.read.parquet(options.input), options.min_words, options.sweeps
        ),
        options.output,
    )


def _run_decontaminate(spark: SparkSession, options: Options) -> None:
    """Drop the documents that hold a passage of a benchmark."""
    docs = spark.read.parquet(options.input)
    decontaminate = cut_contaminated if options.cut else drop_contaminated
    contamination = find_contamination(
        docs, spark.read.parquet(options.benchmark), options.window_words
    )
    write_compact(decontaminate(docs, contamination), options.output)


def _run_redact(spark: SparkSession, options: Options) -> None:
    """Replace personal data by the name of its kind."""
    docs = spark.read.parquet(options.input)
    write_compact(redact(docs, detect_pii(docs, options.threshold)), options.output)


def _run_train(spark: SparkSession, options: Options) -> None:
    """Fit an n-gram language model to the documents."""
    docs = spark.read.parquet(options.input)
    vocabulary = Vocabulary.fit(docs, f"{options.output}/vocabulary")
    KatzModel.fit(vocabulary.encode(docs), vocabulary, options.order, options.output)


def _run_score(spark: SparkSession, options: Options) -> None:
    """Give each document its log10 probability under a trained model."""
    model = KatzModel.load(spark, options.model, options.order)
    encoded = model.vocabulary.encode(spark.read.parquet(options.input))
    write_compact(model.score(encoded, options.sweeps), options.output)


def _run_shard(spark: SparkSession, options: Options) -> None:
    """Shuffle the documents into shards that all have the same mixture of sources."""
    docs = spark.read.parquet(options.input)
    write_shards(
        docs,
        assign_shards(docs, options.shards, options.seed, options.stratum),
        options.output,
    )


def _run_pack(spark: SparkSession, options: Options) -> None:
    """Tokenise the documents and pack them into training sequences."""
    docs = spark.read.parquet(options.input)
    packing = pack_documents(
        docs, options.tokenizer, options.end_id, options.capacity, options.by_word
    )
    write_compact(packing.sequences(), options.output)


def _run_archive(spark: SparkSession, options: Options) -> None:
    """Write a table of pages to Zstandard WARC archives."""
    write_archives(spark.read.parquet(options.input), options.output)


def _run_extract(spark: SparkSession, options: Options) -> None:
    """Read a folder of Zstandard WARC archives into a table of records."""
    write_compact(
        read_archives(spark, options.input, strict=not options.lenient), options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m fieldfold.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[SparkSession, Options], None], **defaults: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("input", help="what to read")
        subparser.add_argument("output", help="a path that does not exist yet")
        for option, value in defaults.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=type(value),
                default=value,
                help=f"default: {value}",
            )
        subparser.set_defaults(command=command)
        return subparser

    languages_parser = add_command("languages", _run_language_id, per_language=1000)
    languages_parser.add_argument(
        "--labelled", help="learn from the `lang` of this table instead of the input's"
    )
    add_command("drop-copies", _run_exact_dedup)
    add_command("drop-near-copies", _run_near_dedup, shingle_words=5, threshold=0.8)
    add_command("cut-repeats", _run_substring_dedup, min_words=50, sweeps=2)
    decontaminate_parser = add_command(
        "decontaminate", _run_decontaminate, window_words=10
    )
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="table of `item_id` and `text`"
    )
    decontaminate_parser.add_argument(
        "--cut", action="store_true", help="remove only the passages"
    )
    add_command("redact", _run_redact, threshold=0.5)
    add_command("train", _run_train, order=2)
    add_command("score", _run_score, order=2, sweeps=2).add_argument(
        "--model", required=True, help="the output of `train`"
    )
    add_command("shard", _run_shard, seed=0, stratum="source").add_argument(
        "--shards", type=int, required=True
    )
    pack_parser = add_command("pack", _run_pack, capacity=4096)
    pack_parser.add_argument(
        "--tokenizer", required=True, help="local JSON file of the `tokenizers` library"
    )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="the token that ends each document"
    )
    pack_parser.add_argument(
        "--by-word",
        action="store_true",
        help="faster, if the tokenizer drops white space",
    )
    add_command("archive", _run_archive)
    add_command("extract", _run_extract).add_argument(
        "--lenient", action="store_true", help="give damage a row instead of failing"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = build_session()
    if filesystem.exists(spark, options.output):
        parser.error(f"{options.output} already exists")
    options.command(spark, options)
