"""Streaming jobs for sales lines. Jobs accept a ``target`` and the ``Stream.start`` options."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.amounts import is_valid_sale
from starmill.functions.dates import is_implausible_int_date, is_out_of_sequence
from starmill.functions.logic import any_of, total
from starmill.functions.text import is_untrimmed
from starmill.operators.frames import create_empty_df
from starmill.plans.cleansing import SALES_DATES, SALES_MEASURES, ValidationResult
from starmill.plans.inputs import open_silver
from starmill.plans.star import Star, build_dimensions
from starmill.schemas import (
    ARCHIVE,
    BIGINT,
    BRONZE,
    CLEANSED,
    DATE,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD,
    LINE_ORIGIN,
    SALES,
    TEXT,
    columns,
    concat_schemas,
)
from starmill.session import run_in_parallel
from starmill.sources.archive import parse_source
from starmill.sources.csv_lines import filter_accepted, filter_rejected
from starmill.sources.layers import Load
from starmill.streaming.runner import QUARANTINE, Batch, Stream, with_quarantine

DAILY_SALES = "daily_sales"
CHECK_COUNTS = "check_counts"
DAILY_SALES_SCHEMA = columns(
    order_date=DATE,
    product_number=TEXT,
    line_count=BIGINT,
    total_sales=BIGINT,
    total_quantity=BIGINT,
)
CHECK_COUNTS_SCHEMA = columns(check_name=TEXT, rows_checked=BIGINT, violations=BIGINT)


def sales_line_checks() -> dict[str, Column]:
    """Return the violation condition for each data quality check on raw sales lines."""
    date_cols = [F.col(name) for name in SALES_DATES]
    return {
        "untrimmed_order_number": is_untrimmed(F.col("sls_ord_num")),
        "invalid_date": any_of(map(is_implausible_int_date, date_cols)),
        "out_of_sequence": is_out_of_sequence(*date_cols),
        "inconsistent_amount": ~is_valid_sale(*map(F.col, SALES_MEASURES)),
    }


def count_violations(sales: DataFrame) -> DataFrame:
    """Count the rows checked and the violations for each check in a single scan of the raw sales lines."""
    counts = (
        F.struct(F.lit(name), F.count("*"), F.count_if(failed))
        for name, failed in sales_line_checks().items()
    )
    return (
        sales.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .toDF(*CHECK_COUNTS_SCHEMA.names)
    )


def _ingest_lines(batch: Batch) -> None:
    parsed_df = parse_source(batch.rows, SALES)
    tables = {
        SALES: filter_accepted(parsed_df),
        QUARANTINE: filter_rejected(parsed_df, BRONZE[SALES]),
    }
    run_in_parallel(
        batch.rows.sparkSession,
        lambda table: batch.append(table, tables[table]),
        tables,
    )


def _append_cleansed(batch: Batch, sales: ValidationResult) -> None:
    batch.append(SALES, sales.converted)


def _publish_dimensions(load: Load, source: str) -> None:
    """Store the dimensions alongside the fact table so that surrogate keys stay stable across restarts."""
    dimensions = zip(
        (DIM_CUSTOMERS, DIM_PRODUCTS), build_dimensions(open_silver(load.spark, source))
    )
    run_in_parallel(
        load.spark, lambda name_and_df: load.replace(*name_and_df), dimensions
    )


def _append_facts(batch: Batch, sales: ValidationResult) -> None:
    snapshot = batch.load.base
    star = Star.from_dimensions(
        snapshot[DIM_CUSTOMERS], snapshot[DIM_PRODUCTS], sales.converted
    )
    batch.append(FACT_SALES, star.sales())


def _add_to_daily_totals(batch: Batch, sales: ValidationResult) -> None:
    date_col, product_col, *measure_cols = DAILY_SALES_SCHEMA.names
    lines_df = sales.converted.select(
        "sls_order_dt", "sls_prd_key", F.lit(1), "sls_sales", "sls_quantity"
    )

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(date_col, product_col).agg(
            *(total(name).alias(name) for name in measure_cols)
        )

    batch.merge(
        DAILY_SALES,
        lines_df.toDF(date_col, product_col, *measure_cols),
        [date_col, product_col],
        sum_measures,
    )


def _initialize_check_counts(load: Load, source: str) -> None:
    load.replace(
        CHECK_COUNTS, count_violations(create_empty_df(load.spark, BRONZE[SALES]))
    )


def _update_check_counts(batch: Batch) -> None:
    counts_df = count_violations(batch.rows).unionByName(batch.load.base[CHECK_COUNTS])
    sums = (F.sum(name).alias(name) for name in ("rows_checked", "violations"))
    batch.load.replace(CHECK_COUNTS, counts_df.groupBy("check_name").agg(*sums))


BRONZE_INGEST = Stream(
    "live_bronze_sales",
    ARCHIVE,
    {SALES: concat_schemas(LINE_ORIGIN, BRONZE[SALES])},
    _ingest_lines,
)
SILVER_SALES = Stream(
    "live_silver_sales",
    SALES,
    {SALES: CLEANSED[SALES]},
    with_quarantine(SALES, _append_cleansed),
)
FACTS = Stream(
    "live_gold",
    SALES,
    GOLD,
    with_quarantine(SALES, _append_facts),
    prepare=_publish_dimensions,
)
DAILY_TOTALS = Stream(
    "live_daily_sales",
    SALES,
    {DAILY_SALES: DAILY_SALES_SCHEMA},
    with_quarantine(SALES, _add_to_daily_totals),
)
QUALITY_MONITOR = Stream(
    "live_sales_quality",
    SALES,
    {CHECK_COUNTS: CHECK_COUNTS_SCHEMA},
    _update_check_counts,
    prepare=_initialize_check_counts,
)


def stream_bronze_ingest(spark: SparkSession, source: str, **options) -> DataFrame:
    """Parse incoming sales CSV lines into a typed bronze table, quarantining rejected lines with their reasons."""
    return BRONZE_INGEST.catch_up(spark, source, **options)[SALES]


def stream_silver_sales(spark: SparkSession, source: str, **options) -> DataFrame:
    """Cleanse incoming sales lines, and quarantine those that cannot be cleansed."""
    return SILVER_SALES.catch_up(spark, source, **options)[SALES]


def stream_fact_sales(spark: SparkSession, source: str, **options) -> DataFrame:
    """Append incoming sales lines to the fact table, looking up their keys in dimensions that are built once."""
    return FACTS.catch_up(spark, source, **options)[FACT_SALES]


def stream_daily_sales(spark: SparkSession, source: str, **options) -> DataFrame:
    """Maintain sales totals by order date and product. Late rows update their order date's totals, however old."""
    return DAILY_TOTALS.catch_up(spark, source, **options)[DAILY_SALES]


def stream_sales_quality(spark: SparkSession, source: str, **options) -> DataFrame:
    """Maintain running violation counts for each data quality check on incoming raw sales lines."""
    return QUALITY_MONITOR.catch_up(spark, source, **options)[CHECK_COUNTS]
