"""Publish the star schema and the denormalized sales mart built on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.skew import is_small
from starmill.plans.inputs import (
    SILVER_VERSION,
    has_current_star,
    open_silver,
    open_star,
)
from starmill.plans.star import Star, customer_dimension, product_dimension
from starmill.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD
from starmill.session import run_in_parallel
from starmill.sources.scratch import scratch_scope
from starmill.sources.tables import LazyTables, Tables
from starmill.sources.warehouse import Warehouse

DIMENSION_BUILDERS = {
    DIM_CUSTOMERS: customer_dimension,
    DIM_PRODUCTS: product_dimension,
}

MART_LAYER, MART_TABLE = "marts", "sales_mart"
MART_CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
)
MART_PRODUCT_COLUMNS = (
    "product_number",
    "product_name",
    "category",
    "subcategory",
    "product_line",
    "cost",
)

# Sorting this many wide rows takes about 500 MB, which a task can handle without spilling.
MART_ROWS_PER_TASK = 1_500_000

# Shuffling sales rows joined with customer columns dominates the cost, so raise the broadcast threshold for products.
MART_BROADCAST_FACTOR = 3


def publish_star(
    warehouse: Warehouse,
    silver: Tables | None = None,
    relations: Sequence[str] = tuple(GOLD),
) -> Tables:
    """Write gold relations built from ``silver`` (default: the stored layer) and return the gold layer.

    Surrogate keys can change with the data, so the fact table is always published with its dimensions,
    and previously published relations are rebuilt in the same atomic load. Unless this is a trial
    run, the warehouse's tables are also registered in the catalog.
    """
    stored_silver = warehouse.silver.current()
    silver, source_metadata = (
        (stored_silver, stored_silver.notes) if silver is None else (silver, {})
    )
    with scratch_scope(warehouse.spark), warehouse.gold.load(
        **source_metadata, **{SILVER_VERSION: stored_silver.version}
    ) as load:
        names = {*relations, *load.base.loaded}
        if FACT_SALES in names:
            tables = Star.from_silver(silver).tables()
        else:
            tables = LazyTables(names, lambda name: DIMENSION_BUILDERS[name](silver))
        run_in_parallel(
            warehouse.spark, lambda name: load.replace(name, tables[name]), tables
        )
    if not warehouse.is_trial:
        warehouse.sql_prefix()
    return warehouse.gold.current()


def ensure_published(warehouse: Warehouse) -> Tables:
    """Publish the star schema from the stored silver layer if it is missing or stale, and return the gold layer."""
    return (
        warehouse.gold.current()
        if has_current_star(warehouse)
        else publish_star(warehouse)
    )


def publish_from(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    relations: Sequence[str] = tuple(GOLD),
) -> Tables:
    """Publish gold relations built from a job's source, which may be the warehouse itself."""
    source_is_target = Warehouse(spark, source).root.path == warehouse.root.path
    return publish_star(
        warehouse, None if source_is_target else open_silver(spark, source), relations
    )


def refresh_from_silver(warehouse: Warehouse) -> None:
    """Rebuild any published gold relations from the stored silver layer to keep them in sync."""
    if warehouse.gold.current().version:
        publish_star(
            warehouse, relations=warehouse.gold.current().loaded or tuple(GOLD)
        )


def denormalize_sales(star: Star) -> DataFrame:
    """Join the sales fact with customer and product attributes, and add the order year."""
    attributes = *MART_CUSTOMER_COLUMNS, *MART_PRODUCT_COLUMNS
    wide_df = star.sales(
        *attributes,
        rows_per_task=MART_ROWS_PER_TASK,
        broadcast_factor=MART_BROADCAST_FACTOR,
    )
    return wide_df.withColumn("order_year", F.year("order_date"))


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the customer dimension: CRM customers enriched with ERP attributes, with surrogate keys 1 to N."""
    return _publish_relation(spark, source, target, DIM_CUSTOMERS)


def dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the product dimension: current products and their categories, with surrogate keys 1 to N."""
    return _publish_relation(spark, source, target, DIM_PRODUCTS)


def fact_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the sales fact: every cleansed sales line with the keys of its customer and current product."""
    return _publish_relation(spark, source, target, FACT_SALES)


def sales_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the denormalized reporting table, partitioned by order year to allow partition pruning."""
    marts = Warehouse(spark, target).layer(MART_LAYER)
    with scratch_scope(spark), marts.load() as load:
        star = open_star(spark, source)
        # Don't repartition by year first: each year would be written by a single task.
        load.replace(
            MART_TABLE,
            denormalize_sales(star),
            ["order_year"],
            sort_by=_file_sort_columns(star),
            compression="zstd",
        )
    return marts.current()[MART_TABLE]


def _file_sort_columns(star: Star) -> list[str]:
    """Return sort columns led by the shuffle key, so that the matching dimension's columns compress well."""
    products_df = star.products.select("product_key", *MART_PRODUCT_COLUMNS)
    sort_by_customer = is_small(products_df, MART_BROADCAST_FACTOR)
    return (
        ["customer_key", "order_number"]
        if sort_by_customer
        else ["product_key", "customer_key"]
    )


def _publish_relation(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    return publish_from(spark, source, Warehouse(spark, target), [name])[name]
