"""Data profiling of column values and key formats, to identify what needs cleansing."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.checks import find_matching_keys
from starmill.operators.frames import union_with_label
from starmill.operators.profiling import (
    key_formats,
    profile_columns,
    schema_report,
    value_domain,
)
from starmill.operators.sketches import distinct_estimates, frequent_values
from starmill.periods import REPORTING_DATE
from starmill.plans.cleansing import DEMOGRAPHICS_KEY_PREFIX, latest_customers
from starmill.plans.inputs import open_raw, open_silver
from starmill.plans.silver import replace_silver
from starmill.plans.star import (
    join_customer_source_counts,
    build_product_attributes,
    resolved_gender,
)
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER,
    TEXT,
)
from starmill.sources.tables import Tables
from starmill.sources.warehouse import Warehouse

LOW_CARDINALITY_COLUMNS = {
    CUSTOMERS: ["cst_gndr", "cst_marital_status"],
    LOCATIONS: ["cntry"],
    CATEGORIES: ["id"],
}
PRODUCT_LABELS = ["category", "subcategory", "maintenance", "product_line"]
TEXT_KEYS = {
    CUSTOMERS: ["cst_key"],
    PRODUCTS: ["prd_key"],
    SALES: ["sls_ord_num", "sls_prd_key"],
    DEMOGRAPHICS: ["cid"],
    LOCATIONS: ["cid"],
    CATEGORIES: ["id"],
}
NUMERIC_KEYS = {CUSTOMERS: ["cst_id"], PRODUCTS: ["prd_id"], SALES: ["sls_cust_id"]}

# The counter account exists in every source system, so its customer number shows each system's key format.
COUNTER_ACCOUNT_NUMBER = "QV00001000000"


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every raw column: row, null, blank and exact distinct counts, and value range."""
    raw = open_raw(spark, source)
    return union_with_label(
        {table: profile_columns(df) for table, df in raw.items()}, "table_name"
    )


def value_domains(spark: SparkSession, source: str) -> DataFrame:
    """Count each distinct value of the low-cardinality columns."""
    return _profile_tables(
        open_raw(spark, source), LOW_CARDINALITY_COLUMNS, value_domain
    )


def dimension_value_domains(spark: SparkSession, source: str) -> DataFrame:
    """Count each label of the dimension columns that reports group by, to show which remain after cleansing."""
    silver = open_silver(spark, source)
    labels = {
        "gender": resolved_gender(),
        "marital_status": F.col("cst_marital_status"),
        "country": F.col("cntry"),
    }
    customers = join_customer_source_counts(silver, "gen", "cntry").withColumns(labels)
    domains = {
        DIM_CUSTOMERS: value_domain(customers, list(labels), weight="row_count"),
        DIM_PRODUCTS: value_domain(build_product_attributes(silver), PRODUCT_LABELS),
    }
    return union_with_label(domains, "table_name")


def silver_schema_report(spark: SparkSession, source: str) -> DataFrame:
    """List each stored silver column with its actual and declared types and its null and nonconforming counts.

    A source with no silver layer is loaded into a temporary warehouse first.
    """
    silver = Warehouse(spark, source).silver.current()
    if not silver.loaded:
        silver = replace_silver(
            Warehouse(spark), open_raw(spark, source), REPORTING_DATE
        )
    return union_with_label(
        {
            table: schema_report(silver.as_stored(table), SILVER[table])
            for table in SILVER
        },
        "table_name",
    )


def key_format_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the alphanumeric patterns of each text key, to decide how to normalize keys across systems."""
    return _profile_tables(open_raw(spark, source), TEXT_KEYS, key_formats)


def key_pattern_search(
    spark: SparkSession,
    source: str,
    prefix: str = DEMOGRAPHICS_KEY_PREFIX,
    suffix: str = COUNTER_ACCOUNT_NUMBER,
    infix: str = DEMOGRAPHICS_KEY_PREFIX,
) -> DataFrame:
    """Search ERP customer numbers by prefix and suffix, and current CRM ones by infix, for format mismatches."""
    raw = open_raw(spark, source)
    searches = {
        "erp_prefix": find_matching_keys(raw[DEMOGRAPHICS], "cid", "prefix", prefix),
        "erp_suffix": find_matching_keys(raw[DEMOGRAPHICS], "cid", "suffix", suffix),
        "crm_infix": find_matching_keys(
            latest_customers(raw[CUSTOMERS]), "cst_key", "infix", infix
        ),
    }
    return union_with_label(searches, "search_name")


def approx_key_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of every raw key column, as a quick check after a load."""
    key_columns = {
        table: [*NUMERIC_KEYS.get(table, []), *columns]
        for table, columns in TEXT_KEYS.items()
    }
    return _profile_tables(open_raw(spark, source), key_columns, distinct_estimates)


def approx_dominant_sales_keys(
    spark: SparkSession, source: str, min_share: float = 0.0075
) -> DataFrame:
    """Estimate the hot customer and product keys, such as catch-all accounts, with ``min_share`` of the sales lines."""
    key_columns = ["sls_cust_id", "sls_prd_key"]
    key_value = F.coalesce(*(F.col(name).cast(TEXT) for name in key_columns)).alias(
        "key_value"
    )
    hot_keys = frequent_values(open_raw(spark, source)[SALES], key_columns, min_share)
    return hot_keys.select(
        "column_name", key_value, "row_estimate", "total_rows"
    ).dropna(subset="key_value")


def _profile_tables(
    tables: Tables,
    columns_by_table: Mapping[str, Sequence[str]],
    profiler: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    return union_with_label(
        {
            table: profiler(tables[table], columns_by_table[table])
            for table in columns_by_table
        },
        "table_name",
    )
