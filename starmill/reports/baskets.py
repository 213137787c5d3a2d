"""Market basket analysis. Each order is one basket, regardless of size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.baskets import find_frequent_pairs, frequent_sets
from starmill.operators.joins import Lookup, enrich
from starmill.plans.inputs import open_silver
from starmill.plans.star import current_products
from starmill.schemas import PRODUCTS, SALES


def count_product_pairs(sales: DataFrame, min_orders: int) -> DataFrame:
    """Return product number pairs with joint and individual order counts. Products need not be in the catalogue."""
    pairs = find_frequent_pairs(
        sales.select("sls_ord_num", "sls_prd_key").toDF("basket", "item"), min_orders
    )
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("baskets").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        "lift",
    )


def products_bought_together(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Find the product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    return count_product_pairs(open_silver(spark, source)[SALES], min_orders)


def mine_category_sets(
    sales: DataFrame, products: DataFrame, min_support: float, min_orders: int
) -> DataFrame:
    """Mine frequent itemsets of the current products' category ids. Orders with no matching product are excluded."""
    categories = (
        current_products(products)
        .select("prd_key", "cat_id")
        .toDF("sls_prd_key", "item")
        .distinct()
    )
    lines = enrich(sales, Lookup(categories, "sls_prd_key", fans_out=True), how="inner")
    itemsets = frequent_sets(
        lines.select(F.col("sls_ord_num").alias("basket"), "item"),
        min_support,
        min_orders,
    )
    return itemsets.select(
        F.array_join("items", ",").alias("category_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        "support",
    )


def frequent_category_sets(
    spark: SparkSession, source: str, min_support: float = 0.005, min_orders: int = 5
) -> DataFrame:
    """Find all category itemsets that meet both the ``min_support`` and ``min_orders`` thresholds."""
    silver = open_silver(spark, source)
    return mine_category_sets(silver[SALES], silver[PRODUCTS], min_support, min_orders)
