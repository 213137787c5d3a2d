"""Bronze layer ingestion: load the six CSV sources into typed raw tables, replacing them atomically."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmill.functions.reuse import built_once
from starmill.operators.frames import create_small_df
from starmill.schemas import BIGINT, BRONZE, CUSTOMERS, DATE, PRODUCTS, TEXT, columns
from starmill.session import run_in_parallel
from starmill.sources.archive import read_archive, typed_rows, unpack_extracts
from starmill.sources.audit import LOADED, REFUSED
from starmill.sources.csv_files import read_delivery
from starmill.sources.csv_lines import (
    ERROR_FORMAT,
    filter_accepted,
    describe_cause,
    parse_lines,
)
from starmill.sources.layers import LoadRefused
from starmill.sources.scratch import scratch_scope
from starmill.sources.tables import Tables, row_counts
from starmill.sources.warehouse import Warehouse

LOAD_ATTEMPTS_SCHEMA = columns(
    extract_date=DATE,
    table_name=TEXT,
    status=TEXT,
    data_lines=BIGINT,
    bad_lines=BIGINT,
    rows_after=BIGINT,
)


@dataclass(frozen=True)
class SourceStats:
    """Line counts for one table in a delivery, and the ``problem`` that prevents loading it, if any."""

    data_lines: int
    bad_lines: int
    problem: str | None


NOT_DELIVERED = SourceStats(0, 0, "not delivered")


class DeliveryRejectedError(LoadRefused):
    """Raised when a delivery is missing a source or has a line that does not match its table's schema."""

    def __init__(self, stats_by_table: Mapping[str, SourceStats]):
        super().__init__(
            "; ".join(
                f"{table}: {stats.problem}"
                for table, stats in stats_by_table.items()
                if stats.problem
            )
        )
        self.tallies = stats_by_table


def replace_bronze(
    warehouse: Warehouse,
    delivery: str | Tables,
    multi_line: bool = False,
    **metadata: object,
) -> Mapping[str, SourceStats]:
    """Replace all six raw tables with a delivery, or raise ``DeliveryRejectedError`` and leave them unchanged.

    ``delivery`` is a directory of CSV files, or their lines keyed by source table. Lines are validated and counted
    during the write, in one pass without a shuffle. If a source is missing, they are counted but not written.
    """
    spark = warehouse.spark
    with scratch_scope(spark), warehouse.bronze.load(**metadata) as load:
        lines = (
            delivery
            if isinstance(delivery, Mapping)
            else read_delivery(spark, delivery, multi_line)
        )
        write_fn = (
            load.replace if all(table in lines for table in BRONZE) else _write_noop
        )
        stats_by_table = dict(
            zip(
                BRONZE,
                run_in_parallel(
                    spark, lambda table: _stage_source(write_fn, lines, table), BRONZE
                ),
            )
        )
        if any(stats.problem for stats in stats_by_table.values()):
            raise DeliveryRejectedError(stats_by_table)
    return stats_by_table


def load_bronze(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the CSV files of each archived extract in date order, and report every attempt per table."""
    warehouse = Warehouse(spark, target)
    initial_snapshot = warehouse.bronze.current()
    stored_counts = (
        dict(row_counts(rows=initial_snapshot).collect())
        if initial_snapshot.loaded
        else dict.fromkeys(BRONZE, 0)
    )
    attempts = []
    with scratch_scope(spark):
        for extract_date, delivery in unpack_extracts(
            read_archive(spark, source)
        ).items():
            try:
                status, stats_by_table = LOADED, replace_bronze(
                    warehouse, delivery, extract_date=extract_date
                )
                stored_counts = {
                    table: stats.data_lines for table, stats in stats_by_table.items()
                }
            except DeliveryRejectedError as error:
                status, stats_by_table = REFUSED, error.tallies
            attempts += [
                (
                    extract_date,
                    table,
                    status,
                    stats.data_lines,
                    stats.bad_lines,
                    stored_counts[table],
                )
                for table, stats in stats_by_table.items()
            ]
    return create_small_df(spark, attempts, LOAD_ATTEMPTS_SCHEMA)


def csv_read_customers(spark: SparkSession, source: str) -> DataFrame:
    """Read every valid customer line in the archive as a typed raw row, without cleansing."""
    return typed_rows(read_archive(spark, source), CUSTOMERS)


def csv_read_products(spark: SparkSession, source: str) -> DataFrame:
    """Read every valid product line in the archive as a typed raw row. Costs remain strings."""
    return typed_rows(read_archive(spark, source), PRODUCTS)


def _stage_source(
    write_fn: Callable[[str, DataFrame], object], delivery: Tables, table: str
) -> SourceStats:
    if table not in delivery:
        return NOT_DELIVERED
    input_metrics = Observation()
    validation_metrics = Observation()
    lines = delivery[table].observe(input_metrics, F.count("*").alias("lines"))
    write_fn(
        table,
        filter_accepted(
            parse_lines(lines, BRONZE[table]).observe(
                validation_metrics, *_line_metrics()
            )
        ),
    )
    if not input_metrics.get["lines"]:
        return NOT_DELIVERED
    data_lines, bad_lines, first_error = (
        validation_metrics.get[name]
        for name in ("data_lines", "bad_lines", "first_fault")
    )
    return SourceStats(
        data_lines,
        bad_lines,
        first_error
        and _describe_error_location(delivery[table], **json.loads(first_error)),
    )


@built_once
def _line_metrics() -> list[Column]:
    error = F.struct(
        "file_name", "block_start", "line_no", describe_cause().alias("cause")
    )
    first_error = F.to_json(F.min(F.when(F.col("reason").isNotNull(), error)))
    return [
        F.count("*").alias("data_lines"),
        F.count("reason").alias("bad_lines"),
        first_error.alias("first_fault"),
    ]


def _describe_error_location(
    lines: DataFrame, file_name: str, block_start: int, line_no: int, cause: str
) -> str:
    """Format an error with its line number in the whole file. Only errors past the first block need a line count."""
    if block_start:
        line_no += (
            lines.filter(
                (F.col("file_name") == file_name) & (F.col("block_start") < block_start)
            ).count()
            - 1
        )
    return ERROR_FORMAT % (file_name, line_no, cause)


def _write_noop(table: str, rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()
