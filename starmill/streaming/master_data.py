"""Streaming upserts of customer and product versions. Jobs accept a ``target`` and the ``Stream.start`` options.

Versions are ordered by their raw values, which are lost during cleansing. Each stored row therefore keeps its
source record in the ``raw`` column, and a merge cleanses those records again together with the incoming rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.plans.cleansing import (
    ValidationResult,
    cleanse_customers,
    cleanse_products,
)
from starmill.schemas import (
    BRONZE,
    CLEANSED,
    CUSTOMERS,
    PRODUCTS,
    columns,
    concat_schemas,
)
from starmill.streaming.runner import Batch, Stream, with_quarantine

SCHEMAS_WITH_RAW = {
    table: concat_schemas(CLEANSED[table], columns(raw=BRONZE[table]))
    for table in (CUSTOMERS, PRODUCTS)
}


def _merge_versions(
    batch: Batch,
    table: str,
    key: str,
    versions_df: DataFrame,
    cleanse_table: Callable[[DataFrame], DataFrame],
) -> None:
    updates_df = versions_df.select(F.struct(*versions_df.columns).alias("raw"))
    batch.merge(
        table,
        updates_df,
        [f"raw.{key}"],
        lambda df: cleanse_table(df.select("raw.*", "raw")),
    )


def _merge_customers(batch: Batch) -> None:
    _merge_versions(batch, CUSTOMERS, "cst_id", batch.rows, cleanse_customers)


def _merge_products(batch: Batch, products: ValidationResult) -> None:
    _merge_versions(batch, PRODUCTS, "prd_key", products.sound, cleanse_products)


CUSTOMER_UPSERTS = Stream(
    "live_silver_customers",
    CUSTOMERS,
    {CUSTOMERS: SCHEMAS_WITH_RAW[CUSTOMERS]},
    _merge_customers,
)
PRODUCT_VERSIONS = Stream(
    "live_silver_products",
    PRODUCTS,
    {PRODUCTS: SCHEMAS_WITH_RAW[PRODUCTS]},
    with_quarantine(PRODUCTS, _merge_products),
)


def stream_customer_upsert(spark: SparkSession, source: str, **options) -> DataFrame:
    """Upsert one cleansed row per customer, ignoring versions older than the stored one."""
    return CUSTOMER_UPSERTS.catch_up(spark, source, **options)[CUSTOMERS].drop("raw")


def stream_product_versions(spark: SparkSession, source: str, **options) -> DataFrame:
    """Maintain product validity ranges as versions arrive in any order. Quarantine rows with unparseable costs."""
    return PRODUCT_VERSIONS.catch_up(spark, source, **options)[PRODUCTS].drop("raw")
