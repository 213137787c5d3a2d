"""Data quality checks for the raw tables. Each ``find_`` function returns violations; the job below runs it on a source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.amounts import parse_cost
from starmill.functions.logic import any_of, asc_nulls_last_columns, total
from starmill.functions.text import extract_category_id, product_number
from starmill.operators import checks
from starmill.operators.frames import union_with_label
from starmill.operators.joins import matched_keys, unmatched_keys
from starmill.operators.ordering import number_rows
from starmill.operators.skew import bounded_partitions, find_hot_keys
from starmill.periods import REPORTING_DATE
from starmill.plans.cleansing import SALES_DATES, SALES_MEASURES
from starmill.plans.inputs import open_raw
from starmill.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, PRODUCTS, SALES
from starmill.sources.tables import Tables

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}
SALES_GRAIN = ("sls_ord_num", "sls_prd_key")
ORDER_HEADER = {"customers_differ": "sls_cust_id", "dates_differ": "sls_order_dt"}
TRIMMED_COLUMNS = {
    CUSTOMERS: ["cst_firstname", "cst_lastname", "cst_gndr"],
    PRODUCTS: ["prd_nm"],
    SALES: ["sls_ord_num"],
}


def find_bad_keys(raw: Tables) -> DataFrame:
    """Return one row per table and duplicate or null primary key. A table's null keys are grouped into one row."""
    return union_with_label(
        {
            table: checks.find_invalid_primary_keys(raw[table], key)
            for table, key in PRIMARY_KEYS.items()
        },
        "table_name",
    )


def duplicate_or_null_keys(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate or null customer and product ids, with their row counts."""
    return find_bad_keys(open_raw(spark, source))


def find_untrimmed_values(raw: Tables) -> DataFrame:
    """Return one row per untrimmed value in ``TRIMMED_COLUMNS``. Tabs and non-breaking spaces are not flagged."""
    violations = {
        table: checks.untrimmed(raw[table], column_names)
        for table, column_names in TRIMMED_COLUMNS.items()
    }
    return union_with_label(violations, "table_name")


def untrimmed_values(spark: SparkSession, source: str) -> DataFrame:
    """List the names, codes and order numbers with leading or trailing spaces."""
    return find_untrimmed_values(open_raw(spark, source))


def find_bad_costs(raw: Tables) -> DataFrame:
    """Return product versions whose parsed ``cost`` is negative or null (missing or unparseable). Zero is valid."""
    costs = raw[PRODUCTS].select(
        "prd_id", "prd_key", "prd_cost", parse_cost(F.col("prd_cost")).alias("cost")
    )
    return checks.find_null_or_negative(costs, "cost")


def null_or_negative_costs(spark: SparkSession, source: str) -> DataFrame:
    """List the product versions whose cost is null, not an integer, or negative."""
    return find_bad_costs(open_raw(spark, source))


def find_inverted_ranges(raw: Tables) -> DataFrame:
    """Return product versions whose raw end date precedes the start date. One-day and open-ended ranges are valid."""
    return checks.find_out_of_sequence(raw[PRODUCTS], "prd_start_dt", "prd_end_dt")


def inverted_validity_ranges(spark: SparkSession, source: str) -> DataFrame:
    """List the product versions whose start date is after their end date."""
    return find_inverted_ranges(open_raw(spark, source))


def find_invalid_dates(raw: Tables) -> DataFrame:
    """Return one row per invalid date, up to three per sales line. Nulls are not flagged."""
    return checks.find_invalid_int_dates(raw[SALES], SALES_DATES, keep=SALES_GRAIN)


def invalid_sales_dates(spark: SparkSession, source: str) -> DataFrame:
    """List the yyyymmdd sales dates that are zero, negative, of the wrong length or implausible."""
    return find_invalid_dates(open_raw(spark, source))


def find_out_of_order_dates(raw: Tables) -> DataFrame:
    """Return sales lines with out-of-order dates. Raw integers are compared, so a ship date of 0 is also flagged."""
    return checks.find_out_of_sequence(raw[SALES], *SALES_DATES)


def out_of_sequence_orders(spark: SparkSession, source: str) -> DataFrame:
    """List the sales lines whose order date is after their ship date or due date."""
    return find_out_of_order_dates(open_raw(spark, source))


def find_inconsistent_amounts(raw: Tables) -> DataFrame:
    """Return distinct measure combinations with a null or non-positive value, or where amount != quantity * price."""
    return (
        checks.find_inconsistent_sales(raw[SALES], *SALES_MEASURES)
        .select(*SALES_MEASURES)
        .distinct()
    )


def inconsistent_amounts(spark: SparkSession, source: str) -> DataFrame:
    """List the inconsistent combinations of amount, quantity and price, sorted and numbered."""
    combinations = find_inconsistent_amounts(open_raw(spark, source))
    return number_rows(
        combinations, asc_nulls_last_columns(*SALES_MEASURES), "sort_position"
    ).orderBy("sort_position")


def find_future_birthdates(raw: Tables, as_of: date) -> DataFrame:
    """Return rows with a birthdate strictly after ``as_of``."""
    return checks.find_future_dates(raw[DEMOGRAPHICS], "bdate", as_of)


def future_birthdates(
    spark: SparkSession, source: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List the ERP customers born after ``as_of``. Cleansing sets these birthdates to null."""
    return find_future_birthdates(open_raw(spark, source), as_of)


def find_unknown_categories(raw: Tables) -> DataFrame:
    """Return product versions whose category is ``NOT IN`` the ERP categories, with both parsed key parts."""
    return unmatched_keys(
        _with_key_parts(raw[PRODUCTS]), "cat_id", raw[CATEGORIES].select("id")
    )


def products_without_category(spark: SparkSession, source: str) -> DataFrame:
    """List the product versions with no matching ERP category. The result is empty if any ERP category id is null."""
    return find_unknown_categories(open_raw(spark, source))


def find_unknown_products(raw: Tables) -> DataFrame:
    """Return sales lines whose product number is ``NOT IN`` the product table, including historical versions."""
    return unmatched_keys(
        raw[SALES],
        "sls_prd_key",
        raw[PRODUCTS].select(product_number(F.col("prd_key"))),
    )


def sales_without_product(spark: SparkSession, source: str) -> DataFrame:
    """List the sales lines with no matching product version. The result is empty if any product has a null key."""
    return find_unknown_products(open_raw(spark, source))


def find_unknown_customers(raw: Tables) -> DataFrame:
    """Return sales lines whose customer id is ``NOT IN`` the non-null ids that cleansing retains."""
    customer_ids = raw[CUSTOMERS].select("cst_id").filter(F.col("cst_id").isNotNull())
    return unmatched_keys(raw[SALES], "sls_cust_id", customer_ids)


def sales_without_customer(spark: SparkSession, source: str) -> DataFrame:
    """List the sales lines whose customer id has no match in the CRM."""
    return find_unknown_customers(open_raw(spark, source))


def find_sold_versions(raw: Tables) -> DataFrame:
    """Return product versions whose product number appears in sales on any date, with both parsed key parts."""
    return matched_keys(
        _with_key_parts(raw[PRODUCTS]),
        "product_number",
        raw[SALES].select("sls_prd_key"),
    )


def product_versions_with_sales(spark: SparkSession, source: str) -> DataFrame:
    """List every version of the products that appear in sales, to confirm that the join keys match."""
    return find_sold_versions(open_raw(spark, source))


def find_duplicate_lines(raw: Tables) -> DataFrame:
    """Return the row count, distinct row count and total quantity for each duplicated (order, product) key.

    The key is nearly unique, so map-side aggregation would hold a whole input split in memory for no benefit.
    Rows are first repartitioned by order into bounded partitions, except for hot orders too large for one task.
    """
    sales = raw[SALES].filter(
        F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()
    )
    num_partitions = bounded_partitions(sales, raw[SALES].count())
    hot_keys = find_hot_keys(sales, "sls_ord_num", num_partitions)
    is_hot = hot_keys.contains(F.col("sls_ord_num"))
    duplicates = _count_duplicates(
        sales.filter(~is_hot).repartition(num_partitions, "sls_ord_num")
    )
    return (
        duplicates.unionByName(_count_duplicates(sales.filter(is_hot)))
        if hot_keys
        else duplicates
    )


def repeated_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """List the products that appear more than once in an order. ``distinct_rows`` is 1 for exact duplicates."""
    return find_duplicate_lines(open_raw(spark, source))


def find_order_conflicts(raw: Tables) -> DataFrame:
    """Return orders with conflicting header values, with a line count and a flag per ``ORDER_HEADER`` column."""
    # Comparing min and max detects conflicts without a distinct count, so only one shuffle is needed.
    flags = {
        flag: F.coalesce(F.min(name) != F.max(name), F.lit(False))
        for flag, name in ORDER_HEADER.items()
    }
    return (
        raw[SALES]
        .filter(F.col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(
            F.count("*").alias("line_count"),
            *(has_conflict.alias(flag) for flag, has_conflict in flags.items())
        )
        .filter(any_of(map(F.col, flags)))
    )


def conflicting_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """List the orders whose lines have different customers or order dates. Nulls are ignored."""
    return find_order_conflicts(open_raw(spark, source))


def _count_duplicates(sales: DataFrame) -> DataFrame:
    non_key_struct = F.struct(
        *(name for name in sales.columns if name not in SALES_GRAIN)
    )
    return (
        sales.groupBy(*SALES_GRAIN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(non_key_struct).alias("distinct_rows"),
            total("sls_quantity").alias("total_quantity"),
        )
        .filter(F.col("row_count") > 1)
    )


def _with_key_parts(products: DataFrame) -> DataFrame:
    key = F.col("prd_key")
    key_parts = extract_category_id(key).alias("cat_id"), product_number(key).alias(
        "product_number"
    )
    return products.select(
        "prd_id", "prd_key", *key_parts, *products.drop("prd_id", "prd_key").columns
    )
