"""Simulate a crash to show that a load can be killed midway and safely rerun."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.plans.bronze import replace_bronze
from starmill.schemas import BRONZE, DATE
from starmill.sources.archive import extract_delivery, loadable_extracts, read_archive
from starmill.sources.tables import LazyTables, Tables, row_counts
from starmill.sources.warehouse import Warehouse


class LoadInterrupted(BaseException):
    """Simulates a kill signal during a load. It does not subclass ``Exception``, so cleanup is skipped."""


def interrupt_after(source_tables: Tables, num_tables: int) -> Tables:
    """Wrap ``source_tables`` so that a load is interrupted after writing ``num_tables`` tables."""
    allowed_tables = list(source_tables)[:num_tables]

    def read_or_interrupt(table: str) -> DataFrame:
        if table not in allowed_tables:
            raise LoadInterrupted(table)
        return source_tables[table]

    return LazyTables(source_tables, read_or_interrupt)


def restart_stopped_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    stop_after: int = len(BRONZE) // 2,
) -> DataFrame:
    """Load the archive's valid extracts, interrupting the latest after ``stop_after`` tables and then rerunning it.

    Returns each table's extract date and row count as seen by a new reader after the interruption and the restart.
    """
    if not 0 < stop_after < len(BRONZE):
        raise ValueError(f"The load must stop after 1 to {len(BRONZE) - 1} tables.")
    archive_df = read_archive(spark, source)
    extract_dates = loadable_extracts(archive_df)
    root = Warehouse(spark, target).root.path

    for extract_date in extract_dates[:-1]:
        replace_bronze(
            Warehouse(spark, root),
            extract_delivery(archive_df, extract_date),
            extract_date=extract_date,
        )
    for extract_date in extract_dates[-1:]:
        with suppress(LoadInterrupted):
            failing_source = interrupt_after(
                extract_delivery(archive_df, extract_date), stop_after
            )
            replace_bronze(
                Warehouse(spark, root), failing_source, extract_date=extract_date
            )
    stopped_snapshot = Warehouse(spark, root).bronze.current()

    for extract_date in extract_dates[-1:]:
        replace_bronze(
            Warehouse(spark, root),
            extract_delivery(archive_df, extract_date),
            extract_date=extract_date,
        )
    restarted_snapshot = Warehouse(spark, root).bronze.current()

    return row_counts(
        rows_after_stop=stopped_snapshot, rows_after_restart=restarted_snapshot
    ).select(
        "table_name",
        F.lit(stopped_snapshot.notes.get("extract_date"))
        .cast(DATE)
        .alias("extract_after_stop"),
        "rows_after_stop",
        F.lit(restarted_snapshot.notes.get("extract_date"))
        .cast(DATE)
        .alias("extract_after_restart"),
        "rows_after_restart",
    )
