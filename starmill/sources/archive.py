"""The raw archive: a table with one row per CSV line across all dated extracts."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmill.functions.csv_fields import passes_fast_validation
from starmill.functions.logic import first_match
from starmill.operators.frames import union_all
from starmill.operators.ordering import row_index_in_partition
from starmill.schemas import ARCHIVE, ARCHIVE_SCHEMA, BRONZE, LINE_ORIGIN, TEXT
from starmill.sources.csv_lines import (
    filter_accepted,
    is_data_line,
    parse_lines,
    filter_rejected,
)
from starmill.sources.scratch import materialize, scratch_folder
from starmill.sources.tables import LazyTables, Tables, read_table

# Use CRLF so that a line whose text ends in CR round-trips unchanged.
LINE_END = "\r\n"


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archived lines."""
    return read_table(spark, folder, ARCHIVE, ARCHIVE_SCHEMA)


def known_source_lines(archive_df: DataFrame) -> DataFrame:
    """Filter the archive to the six source tables, ignoring files that map to no table."""
    return archive_df.filter(F.col("source_table").isin(*BRONZE))


def source_lines(archive_df: DataFrame, table: str) -> DataFrame:
    """Filter the archive to one source table. Predicate pushdown skips the row groups of other tables."""
    return archive_df.filter(F.col("source_table") == table)


def parse_source(archive_df: DataFrame, table: str) -> DataFrame:
    """Parse and validate the data lines of one source table with ``parse_lines``."""
    return parse_lines(source_lines(archive_df, table), BRONZE[table])


def typed_rows(archive_df: DataFrame, table: str) -> DataFrame:
    """Return a source table's valid lines as bronze rows, with file name, line number and extract date."""
    return filter_accepted(parse_source(archive_df, table)).select(
        *LINE_ORIGIN.names, *BRONZE[table].names
    )


def rejected_lines(archive_df: DataFrame) -> DataFrame:
    """Return the lines from all sources that would fail a load, with ``reason`` and ``column_name``.

    A single fast validation scan filters out clearly valid lines, so only the rest are fully parsed.
    """
    passes_fast_check = first_match(
        (
            F.col("source_table") == table,
            passes_fast_validation(F.col("line_text"), schema),
        )
        for table, schema in BRONZE.items()
    )
    suspect_df = materialize(
        known_source_lines(archive_df).filter(is_data_line() & ~passes_fast_check)
    )
    return union_all(
        filter_rejected(parse_source(suspect_df, table), schema)
        for table, schema in BRONZE.items()
    )


def loadable_extracts(archive_df: DataFrame) -> list[date]:
    """Return the dates of extracts with all six sources and no rejected lines, oldest first."""
    sources_df = known_source_lines(archive_df).select("extract_date", "source_table")
    rejected_df = rejected_lines(archive_df).select("extract_date", "reason")
    valid_extracts_df = (
        sources_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("extract_date")
        .agg(
            F.count_distinct("source_table").alias("sources"),
            F.count("reason").alias("faults"),
        )
        .filter((F.col("sources") == len(BRONZE)) & (F.col("faults") == 0))
    )
    return sorted(row.extract_date for row in valid_extracts_df.collect())


def extract_delivery(archive_df: DataFrame, extract_date: date) -> Tables:
    """Return one extract's lines by source table, in the same format as ``read_delivery``."""
    extract_df = archive_df.filter(F.col("extract_date") == extract_date).withColumn(
        "block_start", F.lit(0)
    )
    return LazyTables(BRONZE, lambda table: source_lines(extract_df, table))


def unpack_extracts(archive_df: DataFrame) -> dict[date, str | Tables]:
    """Export the archive to CSV files and return each extract's folder, oldest first.

    No shuffle is needed: each task writes its own file, with a header, for each extract and source.
    Lines with embedded line feeds cannot round-trip through a file, so their extracts use ``extract_delivery``.
    """
    extract_dates = sorted(
        row.extract_date
        for row in archive_df.select("extract_date").distinct().collect()
    )
    if not extract_dates:
        return {}
    date_col = F.col("extract_date")
    source_col = F.col("source_table")
    text_col = F.col("line_text")
    # Each branch has its own counter, so a task's lines are numbered separately per extract and source.
    row_index = first_match(
        (
            date_col == extract_date,
            first_match(
                (source_col == table, row_index_in_partition()) for table in BRONZE
            ),
        )
        for extract_date in extract_dates
    )
    header = first_match(
        (source_col == table, F.lit(",".join(schema.names)))
        for table, schema in BRONZE.items()
    )
    is_first_row = F.col("place") == 0
    observation = Observation()
    landing_folder = scratch_folder(archive_df.sparkSession) / "extracts"
    (
        known_source_lines(archive_df)
        .observe(
            observation,
            F.collect_set(F.when(text_col.contains("\n"), date_col.cast(TEXT))).alias(
                "with_line_feeds"
            ),
        )
        .select(
            date_col,
            source_col,
            F.when(is_data_line(), text_col).alias("line_text"),
            row_index.alias("place"),
        )
        .filter(is_first_row | text_col.isNotNull())
        .sortWithinPartitions(date_col, source_col, "place")
        .select(
            date_col,
            source_col,
            F.concat_ws(LINE_END, F.when(is_first_row, header), text_col),
        )
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("extract_date", "source_table")
        .text(landing_folder.path, lineSep=LINE_END)
    )
    multiline_dates = map(date.fromisoformat, observation.get["with_line_feeds"])
    folders = {
        extract_date: (landing_folder / f"extract_date={extract_date}").path
        for extract_date in extract_dates
    }
    return folders | {
        extract_date: extract_delivery(archive_df, extract_date)
        for extract_date in multiline_dates
    }
