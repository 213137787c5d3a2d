"""Read a job's input tables from its ``source``.

A source is either a warehouse, whose stored layers are read, or a directory with the raw tables as
``<table>.parquet``, from which the downstream layers are derived for the current job only.
"""

from datetime import date

from pyspark.sql import SparkSession

from starmill.periods import REPORTING_DATE
from starmill.plans.cleansing import cleanse
from starmill.plans.star import Star
from starmill.schemas import BRONZE, FACT_SALES, LOAD_TIMESTAMP_COLUMN
from starmill.sources.tables import LazyTables, Tables, read_table
from starmill.sources.warehouse import Warehouse

# Metadata key under which every gold load records the warehouse's silver version at load time.
SILVER_VERSION = "silver_version"


def open_raw(spark: SparkSession, source: str) -> Tables:
    """Return the six raw tables, from the bronze layer or from Parquet files."""
    warehouse = Warehouse(spark, source)
    bronze = warehouse.bronze.current()
    if bronze.loaded or (bronze.version and not warehouse.root.names("*.parquet")):
        return bronze
    return LazyTables(
        BRONZE, lambda table: read_table(spark, source, table, BRONZE[table])
    )


def open_silver(
    spark: SparkSession, source: str, as_of: date = REPORTING_DATE
) -> Tables:
    """Return the six cleansed tables without the load timestamp. Missing tables are derived as of ``as_of``."""
    stored = Warehouse(spark, source).silver.current()
    derived = cleanse(open_raw(spark, source), as_of)
    return LazyTables(
        derived,
        lambda name: (
            stored[name].drop(LOAD_TIMESTAMP_COLUMN)
            if name in stored.loaded
            else derived[name]
        ),
    )


def open_star(spark: SparkSession, source: str, as_of: date = REPORTING_DATE) -> Star:
    """Return the star schema from gold, or derive it from silver if gold is missing or stale."""
    warehouse = Warehouse(spark, source)
    if has_current_star(warehouse):
        return Star.from_gold(warehouse.gold.current())
    return Star.from_silver(open_silver(spark, source, as_of))


def has_current_star(warehouse: Warehouse) -> bool:
    """Return whether the full star schema has been published since silver was last loaded."""
    gold = warehouse.gold.current()
    silver = warehouse.silver.current()
    return FACT_SALES in gold.loaded and (
        not silver.loaded or gold.notes.get(SILVER_VERSION) == str(silver.version)
    )
