"""Readers for source CSV files.

Each file has a header and one record per line, terminated by LF or CRLF. Files are read in blocks in a
single pass. ``multi_line`` also allows line breaks inside quoted fields, at the cost of extra passes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.operators.ordering import row_index_in_partition
from starmill.operators.skew import broadcast_if_small
from starmill.schemas import BIGINT, BRONZE
from starmill.session import clone_session
from starmill.sources.csv_lines import (
    HEADER_LINE,
    format_parse_error,
    merge_multiline_records,
    parse_lines,
)
from starmill.sources.folders import Folder
from starmill.sources.scratch import materialize
from starmill.sources.tables import LazyTables, Tables

# Extensions of CSV files, uncompressed or using a codec Spark supports. Backups such as .csv.bak are excluded.
CSV_SUFFIXES = (
    ".csv",
    ".csv.bz2",
    ".csv.deflate",
    ".csv.gz",
    ".csv.lz4",
    ".csv.snappy",
    ".csv.zst",
)

# Broadcast limit for line offsets: about a million blocks, or 128 TB of text. Above it the join shuffles the text.
MAX_BROADCAST_BLOCK_BYTES = 32 * 2**20


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV files in fail-fast mode: any action raises on a malformed line, reporting its location and cause."""
    parsed_df = parse_lines(
        read_lines(spark, {"files": [path]}, multi_line)["files"], schema
    )
    offset_note = F.when(
        F.col("block_start") > 0,
        F.format_string("(counting from byte %d)", "block_start"),
    )
    error_message = F.concat_ws(" ", format_parse_error(), offset_note)
    is_valid = F.when(F.col("reason").isNull(), True).otherwise(
        F.raise_error(error_message)
    )
    return parsed_df.filter(is_valid).select(*schema.names)


def read_delivery(
    spark: SparkSession, source_folder: str, multi_line: bool = False
) -> Tables:
    """Read the raw lines of each source table that has files in ``source_folder``.

    For example, ``crm_cust_info`` reads files matching ``*crm/cust_info*.csv`` (case-insensitive)
    and all files under a folder named after the table.
    """
    paths = {
        table: _source_paths(Folder(spark, source_folder), table) for table in BRONZE
    }
    return read_lines(
        spark,
        {table: table_paths for table, table_paths in paths.items() if table_paths},
        multi_line,
    )


def read_lines(
    spark: SparkSession, paths: Mapping[str, Sequence[str]], multi_line: bool = False
) -> Tables:
    """Read each named group of text files as ``file_name``, ``block_start``, ``line_no`` and ``line_text``.

    Spark reads the blocks of a large file in parallel, so ``line_no`` is relative to the line containing byte
    offset ``block_start``. That line is read with the previous block, so only headers have line number 1.
    """
    # Force one task per block, so that a line's index in its partition is also its index in its block.
    block_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    reader_settings = {
        "spark.sql.files.openCostInBytes": block_bytes,
        "spark.sql.files.maxPartitionNum": None,
    }
    reader_session = clone_session(spark, reader_settings)

    def read_group(name: str) -> DataFrame:
        lines = _scan(reader_session, paths[name])
        return _strip_line_endings(
            merge_multiline_records(with_file_line_numbers(lines))
            if multi_line
            else lines
        )

    return LazyTables(paths, read_group)


def with_file_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert the block-relative ``line_no`` from ``read_lines`` to a file line number. Requires an extra pass."""
    running_window = Window.partitionBy("file_name").orderBy("block_start")
    offsets_df = materialize(
        lines.groupBy("file_name", "block_start")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first"))
        .select(
            _block_id(),
            (
                F.sum("lines").over(running_window)
                - F.col("lines")
                - F.col("first")
                + 1
            ).alias("shift"),
        )
    )
    joined_df = lines.select("*", _block_id()).join(
        broadcast_if_small(offsets_df, MAX_BROADCAST_BLOCK_BYTES), "block", "left"
    )
    offset = F.coalesce(
        "shift",
        F.raise_error(
            F.concat("file_name", F.lit(" changed while it was being read."))
        ),
    )
    updated_cols = {
        "line_no": F.col("line_no") + offset,
        "block_start": F.lit(0).cast(BIGINT),
    }
    return joined_df.withColumns(updated_cols).select(*lines.columns)


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    block_start = F.col("_metadata.file_block_start")
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        block_start.alias("block_start"),
        (row_index_in_partition() + F.when(block_start == 0, 1).otherwise(2)).alias(
            "line_no"
        ),
        F.col("value").alias("line_text"),
    )


def _strip_line_endings(lines: DataFrame) -> DataFrame:
    """Strip the CR from CRLF. A CR-only file reads as one line, which is numbered 0 so it is not skipped as a header."""
    text = F.col("line_text")
    line_no = F.col("line_no")
    has_cr_line_endings = (line_no == HEADER_LINE) & text.rlike(
        r'\A(?:[^"\r]++|"[^"]*+")*+\r[^\r]'
    )
    trimmed = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return lines.withColumns(
        {
            "line_no": F.when(has_cr_line_endings, 0).otherwise(line_no),
            "line_text": trimmed,
        }
    )


def _block_id() -> Column:
    return F.xxhash64("file_name", "block_start").alias("block")


def _source_paths(source_folder: Folder, table: str) -> list[str]:
    source_system, file_prefix = table.split("_", 1)
    files = source_folder.find(
        _case_insensitive_glob(f"*{source_system}/{file_prefix}*")
    )
    matches = [
        file for file in files if file.path.lower().endswith(CSV_SUFFIXES)
    ] + source_folder.find(f"*{table}")
    return [path.pattern for path in matches]


def _case_insensitive_glob(glob: str) -> str:
    return "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in glob
    )
