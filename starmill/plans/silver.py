"""Load the silver layer: cleansed, timestamped tables that are overwritten atomically."""

import re
from collections.abc import Sequence
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starmill.functions.dates import timestamp_ntz_literal
from starmill.periods import REPORTING_DATE, REPORTING_TIME
from starmill.plans.cleansing import CLEANSING_ERROR_PREFIX, cleanse
from starmill.plans.gold import refresh_from_silver
from starmill.plans.inputs import open_raw
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER,
)
from starmill.session import run_in_parallel
from starmill.sources.layers import LoadRefused, Snapshot
from starmill.sources.scratch import scratch_scope
from starmill.sources.tables import Tables, row_counts
from starmill.sources.warehouse import Warehouse

# Matches the message of a conversion error raised in a task, regardless of how Spark wraps it.
CLEANSING_ERROR = re.compile(
    rf"\[USER_RAISED_EXCEPTION\] ({CLEANSING_ERROR_PREFIX} .*?': \w+\.)", re.DOTALL
)


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load timestamp column."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, timestamp_ntz_literal(load_time))


def replace_silver(
    warehouse: Warehouse,
    raw: Tables | None = None,
    as_of: date | None = None,
    load_time: datetime | None = None,
    tables: Sequence[str] = tuple(SILVER),
) -> Snapshot:
    """Cleanse ``tables`` from ``raw`` (default: the bronze layer) and overwrite them atomically in silver.

    The load time defaults to now and the as-of date to today. A value that cannot be cleansed raises
    ``LoadRefused``. If the load fails for any reason, all tables are left unchanged. An existing gold
    layer is republished after the load.
    """
    load_time = load_time or datetime.now()
    as_of = as_of or date.today()
    raw = warehouse.bronze.current() if raw is None else raw
    cleansed = cleanse(raw, as_of)
    metadata = (raw.notes if isinstance(raw, Snapshot) else {}) | {
        "as_of": as_of,
        "load_time": load_time,
    }
    with scratch_scope(warehouse.spark), warehouse.silver.load(**metadata) as load:
        try:
            run_in_parallel(
                warehouse.spark,
                lambda t: load.replace(t, with_load_time(cleansed[t], load_time)),
                tables,
            )
        except (PySparkException, Py4JJavaError) as error:
            if error_match := CLEANSING_ERROR.search(str(error)):
                raise LoadRefused(error_match.group(1)) from error
            raise
    refresh_from_silver(warehouse)
    return warehouse.silver.current()


def load_silver(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Cleanse all six raw tables in one load (by default as of now) and return the counts of rows read and loaded."""
    raw = open_raw(spark, source)
    load_time = load_time or datetime.now()
    silver = replace_silver(Warehouse(spark, target), raw, as_of, load_time)
    return with_load_time(row_counts(rows_read=raw, rows_loaded=silver), load_time)


def load_silver_at_reporting_date(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run ``load_silver`` with ``as_of`` and ``load_time`` pinned to the reporting date for reproducible output."""
    return load_silver(spark, source, target, REPORTING_DATE, REPORTING_TIME)


def load_silver_table(
    spark: SparkSession,
    source: str,
    table: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
    load_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Overwrite and return one silver table, leaving the others unchanged."""
    return replace_silver(
        Warehouse(spark, target), open_raw(spark, source), as_of, load_time, [table]
    )[table]


def silver_customers(spark: SparkSession, source: str, **options) -> DataFrame:
    """Load the latest version of each customer, with trimmed names and decoded marital status and gender."""
    return load_silver_table(spark, source, CUSTOMERS, **options)


def silver_products(spark: SparkSession, source: str, **options) -> DataFrame:
    """Load the product versions with split keys, numeric costs, decoded product lines and recomputed end dates."""
    return load_silver_table(spark, source, PRODUCTS, **options)


def silver_sales(spark: SparkSession, source: str, **options) -> DataFrame:
    """Load the sales lines with parsed dates and repaired amounts and prices."""
    return load_silver_table(spark, source, SALES, **options)


def silver_demographics(spark: SparkSession, source: str, **options) -> DataFrame:
    """Load the ERP demographics with aligned keys, nullified future birthdates and decoded gender."""
    return load_silver_table(spark, source, DEMOGRAPHICS, **options)


def silver_locations(spark: SparkSession, source: str, **options) -> DataFrame:
    """Load the ERP locations with aligned keys and standardized country names."""
    return load_silver_table(spark, source, LOCATIONS, **options)


def silver_categories(spark: SparkSession, source: str, **options) -> DataFrame:
    """Load the product categories, which need no cleansing, with the load timestamp."""
    return load_silver_table(spark, source, CATEGORIES, **options)
