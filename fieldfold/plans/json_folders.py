"""Incrementally load a folder of JSON files into the long-format field table.

Each run that detects a change reads only the new or modified files and writes a ``loads/load=<n>`` subfolder of
the output folder. It holds a snapshot of the source listing (``files``), plus the ``records`` and ``bad_lines``
from the files read. The current field table is ``fields/load=<n>`` for the highest n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfold.functions.records import is_record
from fieldfold.operators.joins import skew_join
from fieldfold.operators.selection import RECORD_COLUMNS
from fieldfold.sinks import filesystem
from fieldfold.sinks.files import publish_once, write_table_once
from fieldfold.sources.files import line_error_reason
from fieldfold.sources.listing import filter_by_files, list_files
from fieldfold.sources.wire import decode_lines, decode_responses, entries
from fieldfold.workspace import ScratchTables, output_folder

LINE_POSITION_COLUMNS = ("file_name", "line_no")


def load_json_folder(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    bodies: bool = False,
) -> DataFrame:
    """Load the files under ``source`` as JSON Lines or, if ``bodies`` is true, as one response body per file.

    Returns each record with its ``file_name`` (relative to ``source``) and ``line_no`` (the entry number for a
    response body). Records are deduplicated on ``id1``, keeping the last by file name and line number, with the
    occurrence count in ``copies``. The result always reflects the folder's current contents: stale records from
    modified or deleted files are dropped.
    """
    folder = output_folder(spark, output_dir, "load_json_folder")
    load_count = sum(
        name.startswith("load=")
        for name in filesystem.children(spark, f"{folder}/loads")
    )

    def read_load_table(table: str, load_id: int | str = "*") -> DataFrame:
        return spark.read.parquet(f"{folder}/loads/load={load_id}/{table}")

    with ScratchTables() as scratch:
        files = scratch.store(list_files(spark, source), "files")

        def write_load(target_path: str) -> None:
            pending_files = (
                scratch.store(files.subtract(read_load_table("files")), "unseen")
                if load_count
                else files
            )
            lines = (
                _read_response_entries(spark, source, pending_files)
                if bodies
                else _read_numbered_lines(spark, source, pending_files, scratch)
            )
            lines = scratch.store(
                lines.withColumn("file_name", _relative_file_path(spark, source)),
                "lines",
            )
            lines.where("error IS NULL").select(
                "file", *LINE_POSITION_COLUMNS, "entry.*"
            ).write.parquet(f"{target_path}/records")
            lines.where("error IS NOT NULL").select(
                *LINE_POSITION_COLUMNS, "line_text", "error"
            ).write.parquet(f"{target_path}/bad_lines")
            files.write.parquet(f"{target_path}/files")

        if not load_count or _file_lists_differ(
            files, read_load_table("files", load_count - 1)
        ):
            publish_once(spark, f"{folder}/loads/load={load_count}", write_load)
            load_count += 1
        current_records = skew_join(
            read_load_table("records"), files, "file", "left_semi"
        ).select(*LINE_POSITION_COLUMNS, *RECORD_COLUMNS)
        return write_table_once(
            _deduplicate_by_id(current_records),
            f"{folder}/fields/load={load_count - 1}",
        )


def _file_lists_differ(current_files: DataFrame, previous_files: DataFrame) -> bool:
    return (
        not current_files.union(previous_files)
        .groupBy("file")
        .count()
        .where("count = 1")
        .isEmpty()
    )


def _read_numbered_lines(
    spark: SparkSession, source: str, files: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Decode the lines of the given files and assign per-file line numbers.

    Large files are split into blocks that are read by separate tasks. Each task numbers its own lines, and only
    the per-block line counts are combined to compute each block's offset.
    """
    text = spark.read.text(source, recursiveFileLookup=True)
    block = F.col("_metadata.file_block_start").alias("block")
    sequence = F.monotonically_increasing_id()
    lines = filter_by_files(
        text,
        files,
        block,
        sequence.alias("sequence"),
        F.col("value").alias("line_text"),
    )
    lines = scratch.store(lines, "text")
    block_stats = lines.groupBy("file", "block").agg(
        F.count("*").alias("lines"), F.max("sequence").alias("last")
    )
    offset = F.sum("lines").over(Window.partitionBy("file").orderBy("block")) - F.col(
        "last"
    )
    block_offsets = scratch.store(
        block_stats.select("file", "block", offset.alias("shift")), "blocks"
    )
    lines_with_offsets = skew_join(lines, block_offsets, ["file", "block"])
    decoded = decode_lines(
        lines_with_offsets.selectExpr(
            "file", "sequence + shift AS line_no", "line_text"
        )
    )
    invalid_line_text = F.when(~is_record(F.col("entry")), F.col("line_text"))
    return decoded.withColumns(
        {"error": line_error_reason(), "line_text": invalid_line_text}
    )


def _read_response_entries(
    spark: SparkSession, source: str, files: DataFrame
) -> DataFrame:
    """Decode and number the entries of saved responses, as ``_read_numbered_lines`` does for lines.

    An unparseable response produces a single error row with a null ``line_no``.
    """
    text = spark.read.text(source, wholetext=True, recursiveFileLookup=True)
    decoded = decode_responses(
        filter_by_files(
            text, files, F.lit(200).alias("status"), F.col("value").alias("body")
        )
    )
    exploded = decoded.select(
        "file", "body", "error", F.posexplode_outer(entries()).alias("place", "entry")
    )
    return exploded.where("place IS NOT NULL OR error IS NOT NULL").select(
        "file",
        (F.col("place") + 1).cast("bigint").alias("line_no"),
        F.when(
            ~is_record(F.col("entry")), F.coalesce("body", F.to_json("entry"))
        ).alias("line_text"),
        "entry",
        F.coalesce("error", line_error_reason()).alias("error"),
    )


def _relative_file_path(spark: SparkSession, source: str) -> Column:
    encoded = F.regexp_replace("file.file_path", "^[^/]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    root = filesystem.absolute_path(spark, source)
    relative_path = F.substr(path, F.lit(len(root.rstrip("/")) + 2))
    return F.when(path == root, F.substring_index(path, "/", -1)).otherwise(
        relative_path
    )


def _deduplicate_by_id(records: DataFrame) -> DataFrame:
    last_record = F.max_by(F.struct("*"), F.struct(*LINE_POSITION_COLUMNS)).alias(
        "last"
    )
    deduplicated = (
        records.where("id1 IS NOT NULL")
        .groupBy("id1")
        .agg(last_record, F.count("*").alias("copies"))
    )
    return deduplicated.select("last.*", "copies").union(
        records.where("id1 IS NULL").withColumn("copies", F.lit(1))
    )
