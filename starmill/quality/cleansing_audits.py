"""Value-level audits of how cleansing changes the raw data, for reviewing the cleansing rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.amounts import is_valid_sale, repair_amount, repair_price
from starmill.functions.logic import asc_nulls_last_columns, first_match
from starmill.operators.frames import union_all
from starmill.operators.ordering import row_number_by_key
from starmill.operators.profiling import value_domain
from starmill.operators.versions import with_validity_end
from starmill.plans.cleansing import (
    CODED_COLUMNS,
    SALES_MEASURES,
    customer_recency,
    product_succession,
    standard_value,
)
from starmill.plans.inputs import open_raw
from starmill.schemas import BRONZE, CUSTOMERS, PRODUCTS, SALES
from starmill.sources.tables import Tables


def rank_customer_versions(customers: DataFrame) -> DataFrame:
    """Add ``flag_last``, which ranks each customer's versions by recency. Deduplication keeps rank 1."""
    return row_number_by_key(customers, "cst_id", customer_recency(), "flag_last")


def customer_version_ranks(
    spark: SparkSession, source: str, customer_id: int | None = None
) -> DataFrame:
    """Rank raw customer versions by recency, optionally for a single ``customer_id``."""
    customers = open_raw(spark, source)[CUSTOMERS]
    return rank_customer_versions(
        customers
        if customer_id is None
        else customers.filter(F.col("cst_id") == customer_id)
    )


def audit_codes(raw: Tables) -> DataFrame:
    """Return each distinct value of the coded columns with its standardized label and row count."""
    columns_by_table = {
        table: [name for name in schema.names if name in CODED_COLUMNS]
        for table, schema in BRONZE.items()
    }
    label = first_match(
        (F.col("column_name") == name, standard_value(name, "raw_value"))
        for name in CODED_COLUMNS
    )
    value_counts = union_all(
        value_domain(raw[table], columns)
        for table, columns in columns_by_table.items()
        if columns
    )
    return value_counts.select(
        "column_name", "raw_value", label.alias("standard_value"), "row_count"
    )


def code_mapping_audit(spark: SparkSession, source: str) -> DataFrame:
    """List every raw code with the label that cleansing maps it to."""
    return audit_codes(open_raw(spark, source))


def audit_repairs(sales: DataFrame) -> DataFrame:
    """Return the raw sales lines whose amount or price is repaired. A repaired line may still be inconsistent."""
    amount, quantity, price = map(F.col, SALES_MEASURES)
    repairs = sales.select(
        "sls_ord_num",
        "sls_prd_key",
        quantity,
        amount.alias("old_sales"),
        repair_amount(amount, quantity, price).alias("new_sales"),
        price.alias("old_price"),
        repair_price(amount, quantity, price).alias("new_price"),
    )
    new_sales = F.col("new_sales")
    new_price = F.col("new_price")
    is_unchanged = new_sales.eqNullSafe(F.col("old_sales")) & new_price.eqNullSafe(
        F.col("old_price")
    )
    return repairs.filter(~is_unchanged).withColumn(
        "is_consistent", is_valid_sale(new_sales, quantity, new_price)
    )


def sales_repair_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the old and new amount and price of every sales line that cleansing changes."""
    return audit_repairs(open_raw(spark, source)[SALES])


def compare_validity_orders(products: DataFrame) -> DataFrame:
    """Compare each raw version's derived end date when ordering by end date (as in silver) and by start date."""
    # Assign row numbers first so that duplicate rows keep the same relative order in both orderings.
    ranked = row_number_by_key(products, "prd_key", product_succession(), "place")
    version_columns = ["prd_id", "prd_key", "prd_start_dt"]
    sort_orders = {
        "end_by_end_order": asc_nulls_last_columns("place"),
        "end_by_start_order": asc_nulls_last_columns("prd_start_dt", "place"),
    }
    versions = ranked.select(*version_columns, "place")
    for name, sort_order in sort_orders.items():
        versions = with_validity_end(
            versions, ["prd_key"], sort_order, "prd_start_dt", name
        )
    end_dates_match = F.col("end_by_end_order").eqNullSafe(F.col("end_by_start_order"))
    return versions.select(
        *version_columns, *sort_orders, (~end_dates_match).alias("differs")
    )


def product_validity_by_start(spark: SparkSession, source: str) -> DataFrame:
    """Flag the product versions whose end date would change if they were ordered by start date."""
    return compare_validity_orders(open_raw(spark, source)[PRODUCTS])
