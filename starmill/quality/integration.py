"""Source integration checks for the star schema: coverage, join fan-out, orphans and reconciliation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import int_to_date
from starmill.functions.logic import any_of, asc_nulls_last_columns, total
from starmill.operators.checks import find_duplicate_keys
from starmill.operators.frames import union_with_label
from starmill.operators.joins import Lookup, enrich
from starmill.plans.inputs import open_raw, open_silver, open_star
from starmill.plans.star import (
    Star,
    join_customer_source_counts,
    build_product_attributes,
    resolved_gender,
)
from starmill.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    LOCATIONS,
    SALES,
    TEXT,
)
from starmill.sources.scratch import materialize
from starmill.sources.tables import Tables

# Maps each count column of the coverage report to its source table and key column.
CUSTOMER_SOURCES = {
    "crm_rows": (CUSTOMERS, "cst_key"),
    "demographic_rows": (DEMOGRAPHICS, "cid"),
    "location_rows": (LOCATIONS, "cid"),
}


def find_coverage_gaps(silver: Tables) -> DataFrame:
    """Return the customer numbers that do not appear exactly once in each of the three sources, with row counts."""
    keys_by_source = {
        name: silver[table]
        .select(F.col(key).alias("customer_number"))
        .filter(F.col("customer_number").isNotNull())
        for name, (table, key) in CUSTOMER_SOURCES.items()
    }
    return (
        union_with_label(keys_by_source, "source")
        .groupBy("customer_number")
        .agg(
            *(
                F.count_if(F.col("source") == name).alias(name)
                for name in keys_by_source
            )
        )
        .filter(any_of(F.col(name) != 1 for name in keys_by_source))
    )


def customer_source_coverage(spark: SparkSession, source: str) -> DataFrame:
    """List the customer numbers that are missing or duplicated in any source after key normalization."""
    return find_coverage_gaps(open_silver(spark, source))


def find_join_fanout(silver: Tables) -> DataFrame:
    """Return the duplicate natural ids in each dimension. Surrogate keys are not needed, so none are assigned."""
    customers = join_customer_source_counts(silver).select(
        F.col("cst_id").alias("key_value"), "row_count"
    )
    duplicates = {
        DIM_CUSTOMERS: customers.filter(F.col("row_count") > 1),
        DIM_PRODUCTS: find_duplicate_keys(
            build_product_attributes(silver), "product_id"
        ),
    }
    return union_with_label(duplicates, "dimension_name").withColumnRenamed(
        "key_value", "natural_id"
    )


def dimension_join_fanout(spark: SparkSession, source: str) -> DataFrame:
    """List the customers and current products that fan out when joined to the ERP tables."""
    return find_join_fanout(open_silver(spark, source))


def find_duplicate_product_numbers(silver: Tables) -> DataFrame:
    """Return the duplicate product numbers in the dimension, with the number of extra fact rows they cause."""
    products = build_product_attributes(silver).select("product_number", "category_id")
    lines = silver[SALES].select(
        F.col("sls_prd_key").alias("product_number"), F.lit(True).alias("is_sale")
    )
    return (
        products.unionByName(lines, allowMissingColumns=True)
        .filter(F.col("product_number").isNotNull())
        .groupBy("product_number")
        .agg(
            F.count("category_id").alias("dimension_rows"),
            F.count_distinct("category_id").alias("category_ids"),
            F.count("is_sale").alias("sales_lines"),
        )
        .filter(F.col("dimension_rows") > 1)
        .withColumn(
            "extra_fact_rows", (F.col("dimension_rows") - 1) * F.col("sales_lines")
        )
    )


def shared_product_numbers(spark: SparkSession, source: str) -> DataFrame:
    """List the product numbers that cause fan-out in the fact table, and how many rows each adds."""
    return find_duplicate_product_numbers(open_silver(spark, source))


def compare_genders(silver: Tables) -> DataFrame:
    """Return each CRM and ERP gender pair with its sort position, resolved gender and row count."""
    pairs = (
        join_customer_source_counts(silver, "gen")
        .groupBy("cst_gndr", "gen")
        .agg(
            resolved_gender().alias("resolved_gender"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumnsRenamed({"cst_gndr": "crm_gender", "gen": "erp_gender"})
    )
    # An unpartitioned window is safe here: at most 12 rows (3 CRM labels by 3 ERP labels or null).
    position = F.row_number().over(
        Window.orderBy(*asc_nulls_last_columns("crm_gender", "erp_gender"))
    )
    return pairs.select(position.alias("sort_position"), "*")


def gender_source_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compare CRM and ERP gender, and show the resolved value used in the customer dimension."""
    return compare_genders(open_silver(spark, source))


def find_orphans(star: Star) -> DataFrame:
    """Return the fact rows with a missing customer or product, with a flag for each."""
    flagged_star = replace(
        star,
        customers=star.customers.withColumn("missing_customer", F.lit(False)),
        products=star.products.withColumn("missing_product", F.lit(False)),
    )
    flags = ["missing_customer", "missing_product"]
    return (
        flagged_star.sales(*flags).fillna(True, flags).filter(any_of(map(F.col, flags)))
    )


def orphan_facts(spark: SparkSession, source: str) -> DataFrame:
    """List the fact rows that have no match in at least one dimension."""
    return find_orphans(open_star(spark, source))


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Return the published fact rows that have a ``customer_key_fault`` or a ``product_key_fault``.

    A key is ``absent`` if it is null or not in its dimension, and ``surplus`` if a lower key has the
    same customer id or product number. The first pass validates the distinct keys of both dimensions.
    Violations are usually rare, in which case the second pass selects their rows without shuffling the fact.
    """
    dimensions = {
        "customer_key": (star.customers, "customer_id"),
        "product_key": (star.products, "product_number"),
    }
    key_pairs = {
        key: df.select(key, F.col(natural_key).cast(TEXT)).toDF("key", "own")
        for key, (df, natural_key) in dimensions.items()
    }
    dim_keys = union_with_label(key_pairs, "name")
    keys_by_role = {
        "used": star.lines.unpivot([], list(dimensions), "name", "key"),
        "known": dim_keys.select("name", "key"),
        "first": dim_keys.groupBy("name", "own")
        .agg(F.min("key").alias("key"))
        .drop("own"),
    }
    is_referenced, in_dimension, is_min_key = (
        F.bool_or(F.col("role") == role) for role in keys_by_role
    )
    violation_type = F.when(is_referenced & ~in_dimension, "absent").when(
        is_referenced & ~is_min_key, "surplus"
    )
    violations = materialize(
        union_with_label(keys_by_role, "role")
        .groupBy("name", "key")
        .agg(violation_type.alias("fault"))
        .dropna()
    )

    def build_violation_lookup(key: str) -> Lookup:
        return Lookup(
            violations.filter(F.col("name") == key)
            .drop("name")
            .toDF(key, f"{key}_fault"),
            key,
        )

    flags = {
        f"{key}_fault": F.nvl2(key, F.col(f"{key}_fault"), F.lit("absent"))
        for key in dimensions
    }
    return (
        enrich(star.lines, *map(build_violation_lookup, dimensions))
        .withColumns(flags)
        .dropna(how="all", subset=list(flags))
    )


def reconcile_sales(
    raw_sales: DataFrame, silver_sales: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compare row counts and sales amounts per order month across the layers."""
    is_orphan = F.col("customer_key").isNull() | F.col("product_key").isNull()
    layers = {
        "bronze": raw_sales.select(
            int_to_date(F.col("sls_order_dt")), "sls_sales", F.lit(False)
        ),
        "silver": silver_sales.select("sls_order_dt", "sls_sales", F.lit(False)),
        "gold": facts.select("order_date", "sales_amount", is_orphan),
    }
    layer, amount = F.col("layer"), F.col("amount")
    return (
        union_with_label(
            {
                name: df.toDF("day", "amount", "is_orphan")
                for name, df in layers.items()
            },
            "layer",
        )
        .groupBy(F.trunc("day", "month").alias("order_month"))
        .agg(
            *(
                F.count_if(layer == name).alias(f"{name}_rows")
                for name in ("bronze", "gold")
            ),
            *(
                total(F.when(layer == name, amount)).alias(f"{name}_amount")
                for name in layers
            ),
            total(F.when(F.col("is_orphan"), amount)).alias("orphan_amount"),
        )
    )


def layer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile monthly sales across the layers to show the effect of repairs, fan-out and orphans."""
    facts = open_star(spark, source).sales()
    return reconcile_sales(
        open_raw(spark, source)[SALES], open_silver(spark, source)[SALES], facts
    )
