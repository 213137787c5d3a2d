"""The star schema: a customer dimension, a product dimension and the sales fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.codes import coalesce_labels
from starmill.functions.logic import asc_nulls_last_columns
from starmill.operators.joins import Lookup, enrich, build_duplicate_key_lookup
from starmill.operators.ordering import number_rows
from starmill.operators.skew import ROWS_PER_TASK, bounded_partitions, is_small
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starmill.session import run_in_parallel
from starmill.sources.tables import Tables

# Sort orders for surrogate key assignment. They break all ties between distinct rows, so keys are deterministic.
CUSTOMER_KEY_ORDER = ("customer_id", "country", "gender", "birthdate")
PRODUCT_KEY_ORDER = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)


def join_customer_sources(silver: Tables) -> DataFrame:
    """Join CRM customers to ERP demographics and locations. Duplicate ERP keys cause fan-out."""
    demographics = silver[DEMOGRAPHICS].select(
        F.col("cid").alias("cst_key"), "bdate", "gen"
    )
    locations = silver[LOCATIONS].select(F.col("cid").alias("cst_key"), "cntry")
    return enrich(
        silver[CUSTOMERS],
        Lookup(demographics, "cst_key", fans_out=True),
        Lookup(locations, "cst_key", fans_out=True),
    )


def join_customer_source_counts(silver: Tables, *erp_columns: str) -> DataFrame:
    """Like ``join_customer_sources``, but join only ``erp_columns`` and collapse duplicates into a ``row_count``.

    Each ERP table is aggregated before the join and the counts are multiplied, which avoids the full fan-out.
    """

    def build_count_lookup(table: str) -> Lookup:
        group_columns = [name for name in erp_columns if name in silver[table].columns]
        counts = (
            silver[table]
            .groupBy(F.col("cid").alias("cst_key"), *group_columns)
            .agg(F.count("*").alias(table))
        )
        return Lookup(counts, "cst_key", fans_out="cntry" in group_columns)

    joined = enrich(
        silver[CUSTOMERS],
        build_count_lookup(DEMOGRAPHICS),
        build_count_lookup(LOCATIONS),
    ).fillna(1, [DEMOGRAPHICS, LOCATIONS])
    return joined.withColumn("row_count", F.col(DEMOGRAPHICS) * F.col(LOCATIONS)).drop(
        DEMOGRAPHICS, LOCATIONS
    )


def resolved_gender() -> Column:
    """Return the gender from the CRM (the system of record), falling back to the ERP."""
    return coalesce_labels(F.col("cst_gndr"), F.col("gen"))


def build_customer_attributes(silver: Tables) -> DataFrame:
    """Build the customer dimension rows, without surrogate keys."""
    return join_customer_sources(silver).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolved_gender().alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def current_products(products: DataFrame) -> DataFrame:
    """Return the cleansed product versions that have no end date."""
    return products.filter(F.col("prd_end_dt").isNull())


def build_product_attributes(silver: Tables) -> DataFrame:
    """Build the product dimension rows, without surrogate keys, by joining current versions to their categories."""
    categories = silver[CATEGORIES].select(
        F.col("id").alias("cat_id"), "cat", "subcat", "maintenance"
    )
    return enrich(
        current_products(silver[PRODUCTS]), Lookup(categories, "cat_id", fans_out=True)
    ).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def select_fact_columns(sales: DataFrame) -> DataFrame:
    """Rename cleansed sales columns to match the fact table, keeping the natural keys."""
    return sales.withColumnsRenamed(
        {
            "sls_ord_num": "order_number",
            "sls_order_dt": "order_date",
            "sls_ship_dt": "ship_date",
            "sls_due_dt": "due_date",
            "sls_sales": "sales_amount",
            "sls_quantity": "quantity",
            "sls_price": "price",
        }
    )


def customer_dimension(silver: Tables) -> DataFrame:
    """Build the customer dimension with surrogate keys 1 to N."""
    return number_rows(
        build_customer_attributes(silver),
        asc_nulls_last_columns(*CUSTOMER_KEY_ORDER),
        "customer_key",
    )


def product_dimension(silver: Tables) -> DataFrame:
    """Build the product dimension with surrogate keys 1 to N."""
    return number_rows(
        build_product_attributes(silver),
        asc_nulls_last_columns(*PRODUCT_KEY_ORDER),
        "product_key",
    )


def build_dimensions(silver: Tables) -> list[DataFrame]:
    """Build the customer and product dimensions in parallel."""
    spark = silver[CATEGORIES].sparkSession
    return run_in_parallel(
        spark, lambda build: build(silver), [customer_dimension, product_dimension]
    )


@dataclass(frozen=True)
class Star:
    """Both dimensions and the sales lines. Each ``*_link`` is a (sales column, dimension column) join key pair."""

    customers: DataFrame
    products: DataFrame
    lines: DataFrame
    customer_link: tuple[str, str]
    product_link: tuple[str, str]

    @classmethod
    def from_gold(cls, gold: Tables) -> Star:
        """Create a star from the published gold tables, joined on surrogate keys."""
        join_keys = ("customer_key", "customer_key"), ("product_key", "product_key")
        return cls(
            gold[DIM_CUSTOMERS], gold[DIM_PRODUCTS], gold[FACT_SALES], *join_keys
        )

    @classmethod
    def from_dimensions(
        cls, customers: DataFrame, products: DataFrame, sales: DataFrame
    ) -> Star:
        """Create a star that joins cleansed sales lines to the current product and customer on natural keys."""
        join_keys = ("sls_cust_id", "customer_id"), ("sls_prd_key", "product_number")
        return cls(customers, products, select_fact_columns(sales), *join_keys)

    @classmethod
    def from_silver(cls, silver: Tables) -> Star:
        """Create a star from the silver tables, building both dimensions."""
        return cls.from_dimensions(*build_dimensions(silver), silver[SALES])

    def sales(
        self,
        *attributes: str,
        without: Sequence[str] = (),
        rows_per_task: int = 0,
        broadcast_factor: int = 1,
    ) -> DataFrame:
        """Return the fact columns followed by the given dimension ``attributes``, which are null for unmatched lines.

        Each dimension is joined at most once, for both its key and its attributes, and is pruned to the
        requested columns.

        ``without`` lists fact columns to exclude. A dimension that then contributes no columns still fans out
        the lines that match its duplicate keys, but the other lines are not shuffled for that join.

        ``rows_per_task`` is for callers that hold a partition in memory, to sort it or count distinct values.
        Spark sizes partitions by compressed bytes, so a large fact is then repartitioned by customer before joins
        widen it. It is shuffled again only if the products exceed ``broadcast_factor`` times the broadcast threshold.
        """
        output_columns = [
            name
            for name in (*GOLD[FACT_SALES].names, *attributes)
            if name not in without
        ]
        joins = (self.customers, *self.customer_link), (
            self.products,
            *self.product_link,
        )
        partitions = self._partitions(rows_per_task) if rows_per_task else 0
        lookups = []
        for dimension, fact_key, dim_key in joins:
            dim_columns = [
                name
                for name in dimension.columns
                if name in output_columns and name not in self.lines.columns
            ]
            if dim_columns:
                lookup_df = dimension.select(
                    F.col(dim_key).alias(fact_key), *dim_columns
                )
                should_broadcast = (
                    partitions
                    and dimension is self.products
                    and is_small(lookup_df, broadcast_factor)
                )
                join_options = (
                    {"broadcast": True}
                    if should_broadcast
                    else {"partitions": partitions}
                )
                lookups.append(
                    Lookup(
                        lookup_df,
                        fact_key,
                        fans_out=dim_key != fact_key,
                        **join_options,
                    )
                )
            elif dim_key != fact_key:
                # Join this first so that its key is not carried through the other dimension's shuffle.
                lookups.insert(
                    0, build_duplicate_key_lookup(fact_key, dimension.select(dim_key))
                )
        fact = enrich(self.lines, *lookups).select(*output_columns)
        if partitions and not any(lookup.partitions for lookup in lookups):
            partition_keys = [
                name
                for name in ("order_number", "customer_key", "product_key")
                if name in output_columns
            ]
            return fact.repartition(partitions, *partition_keys)
        return fact

    def keyed_by_product_link(self) -> Star:
        """Return a star that uses the product join key as ``product_key``, for aggregating before the product join.

        Products that share a join key match the same lines, which ``sales`` then returns only once.
        """
        lines = self.lines.withColumn("product_key", F.col(self.product_link[0]))
        products = self.products.withColumn("product_key", F.col(self.product_link[1]))
        return replace(
            self,
            lines=lines,
            products=products,
            product_link=("product_key", "product_key"),
        )

    @cached_property
    def line_count(self) -> int:
        """The number of sales lines before any join fan-out."""
        return self.lines.count()

    def tables(self) -> Tables:
        """Return both dimensions and the fact table, keyed by gold table name."""
        return {
            DIM_CUSTOMERS: self.customers,
            DIM_PRODUCTS: self.products,
            FACT_SALES: self.sales(),
        }

    def _partitions(self, rows_per_task: int) -> int:
        """Return a partition count for the largest of the three tables, or 0 if the fact is too small to repartition."""
        line_count = self.line_count
        if line_count <= ROWS_PER_TASK:
            return 0
        return bounded_partitions(
            self.lines,
            max(line_count, self.customers.count(), self.products.count()),
            rows_per_task,
        )
