"""Product performance reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import is_plausible
from starmill.functions.logic import first_match, total
from starmill.operators.joins import Lookup, enrich, join_as_of
from starmill.operators.ordering import number_rows
from starmill.operators.skew import bounded_partitions, find_hot_keys
from starmill.operators.versions import top_per_key
from starmill.plans.inputs import open_silver, open_star
from starmill.plans.star import Star
from starmill.reports import measures
from starmill.schemas import BIGINT, PRODUCTS, SALES
from starmill.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def summarize_products(star: Star) -> DataFrame:
    """Return one row per current product. Margin uses the current cost and only lines with both amount and quantity."""
    _, join_key = star.product_link
    totals = _sales_by_product(star.keyed_by_product_link()).withColumnRenamed(
        "product_key", join_key
    )
    zero_fill_cols = ("order_count", "customer_count", "total_quantity", "total_sales")
    return enrich(star.products, Lookup(totals, join_key)).select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        *(F.zeroifnull(name).alias(name) for name in zero_fill_cols),
        F.zeroifnull(
            F.col("costed_sales") - F.col("costed_quantity") * F.col("cost")
        ).alias("total_margin"),
        F.when(
            totals.total_quantity > 0, totals.total_sales / totals.total_quantity
        ).alias("avg_unit_price"),
        "last_order_date",
    )


def product_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the orders, buyers, sales and margin of every current product, including those with no sales."""
    return summarize_products(open_star(spark, source))


def best_sellers(star: Star, limit: int) -> DataFrame:
    """Return the top ``limit`` products by sales per country and category, breaking ties by lowest product key."""
    by_country = (
        _filter_non_null_product(star.sales("country"))
        .groupBy("country", "product_key")
        .agg(measures.total_sales())
    )
    ranked = top_per_key(
        by_country.join(star.products, "product_key"),
        ["country", "category"],
        [F.desc("total_sales"), F.col("product_key")],
        limit,
        "sales_rank",
    )
    return ranked.select(
        "country",
        "category",
        "sales_rank",
        "product_key",
        "product_number",
        "product_name",
        "total_sales",
    )


def top_products_per_category(
    spark: SparkSession, source: str, limit: int = 10
) -> DataFrame:
    """Rank the best-selling products of each category in each country."""
    return best_sellers(open_star(spark, source), limit)


def compare_years(star: Star) -> DataFrame:
    """Return one row per product and year with sales. ``trend`` is null if the previous year had no sales."""
    yearly_sales = (
        _filter_non_null_product(star.sales())
        .filter(F.col("order_date").isNotNull())
        .groupBy("product_key", measures.order_year())
        .agg(measures.total_sales())
    )
    product_window = Window.partitionBy("product_key").orderBy("order_year")
    all_years_window = product_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sales = F.col("total_sales")
    prior_sales = F.col("previous_year_sales")
    return yearly_sales.withColumns(
        {
            "avg_yearly_sales": F.avg(sales).over(all_years_window),
            "previous_year_sales": F.sum(sales).over(
                product_window.rangeBetween(-1, -1)
            ),
        }
    ).withColumn(
        "trend",
        F.when(sales > prior_sales, "up")
        .when(sales < prior_sales, "down")
        .when(sales == prior_sales, "flat"),
    )


def product_yearly_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare each product's yearly sales with its own average and with the previous calendar year."""
    return compare_years(open_star(spark, source))


def build_yearly_sales_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year sales change into new product, lost product, volume and price effects.

    Each product-year is exploded into two rows, one for its own year and one as the next year's baseline, so a
    single aggregation pairs consecutive years even when either one is missing.
    """
    is_valid = (
        F.col("sales_amount").isNotNull()
        & (F.col("quantity") > 0)
        & is_plausible(F.col("order_date"))
    )
    yearly_sales = materialize(
        _filter_non_null_product(sales)
        .filter(is_valid)
        .groupBy("category", "product_key", measures.order_year())
        .agg(measures.total_sales(), measures.total_quantity())
    )
    min_year, max_year = yearly_sales.agg(
        F.min("order_year"), F.max("order_year")
    ).first()
    totals = F.struct("total_sales", "total_quantity")
    year = F.col("order_year")
    year_pairs = (
        yearly_sales.withColumn("lag", F.explode(F.lit([0, 1])))
        .withColumn("order_year", year + F.col("lag"))
        .filter((year > F.lit(min_year)) & (year <= F.lit(max_year)))
        .groupBy(year, "category", "product_key")
        .agg(
            *(
                F.max(F.when(F.col("lag") == lag, totals)).alias(name)
                for lag, name in enumerate(["now", "before"])
            )
        )
    )
    current_sales = F.col("now.total_sales")
    prior_sales = F.col("before.total_sales")
    current_units = F.col("now.total_quantity")
    prior_units = F.col("before.total_quantity")
    current_price = current_sales / current_units
    prior_price = prior_sales / prior_units
    return year_pairs.groupBy(year, "category").agg(
        total(current_sales).alias("total_sales"),
        total(prior_sales).alias("previous_sales"),
        total(F.when(prior_sales.isNull(), current_sales)).alias("new_sales"),
        total(F.when(current_sales.isNull(), prior_sales)).alias("lost_sales"),
        total((current_units - prior_units) * prior_price).alias("volume_effect"),
        total((current_price - prior_price) * current_units).alias("price_effect"),
    )


def price_volume_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each category's year-over-year sales change to price, volume, new products and lost products."""
    return build_yearly_sales_bridge(open_star(spark, source).sales("category"))


def classify_products(star: Star) -> DataFrame:
    """Rank all products by sales and add each product's cumulative sales share and ABC class."""
    amounts = _filter_non_null_product(star.sales()).select(
        "product_key", "sales_amount"
    )
    totals = (
        amounts.unionByName(
            star.products.select("product_key"), allowMissingColumns=True
        )
        .groupBy("product_key")
        .agg(measures.total_sales())
    )
    ranked = number_rows(
        totals,
        [F.desc("total_sales"), F.col("product_key")],
        "sales_rank",
        {"so_far": "total_sales"},
    )
    ranked = ranked.withColumn("in_all", ranked.agg(total("total_sales")).scalar())

    # Cast to decimal to keep the comparison exact and avoid overflow when multiplying sales by 100.
    preceding_sales = (F.col("so_far") - F.col("total_sales")).cast("decimal(20)")
    grand_total = F.col("in_all").cast("decimal(20)")
    abc_class = first_match(
        (preceding_sales * 100 < grand_total * percent, F.lit(name))
        for name, percent in ABC_PERCENTAGES.items()
    )
    return ranked.select(
        "product_key",
        "total_sales",
        "sales_rank",
        F.try_divide("so_far", "in_all").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of sales."""
    return classify_products(open_star(spark, source))


def join_product_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """As-of join each cleansed sales line to the latest product version starting on or before its order date."""
    sales_with_cost = join_as_of(
        sales.select(
            "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
        ),
        products.select("prd_key", "prd_id", "prd_start_dt", "prd_cost").toDF(
            "sls_prd_key", "prd_id", "prd_start_dt", "unit_cost"
        ),
        key="sls_prd_key",
        day="sls_order_dt",
        start="prd_start_dt",
        ties=[F.desc_nulls_last("prd_id"), F.desc("unit_cost")],
    )
    return sales_with_cost.withColumn(
        "margin",
        F.col("sls_sales") - F.col("unit_cost").cast(BIGINT) * F.col("sls_quantity"),
    )


def sales_at_historic_cost(spark: SparkSession, source: str) -> DataFrame:
    """Report each sales line's margin using the cost effective on its order date rather than the current cost."""
    silver = open_silver(spark, source)
    return join_product_versions(silver[SALES], silver[PRODUCTS])


def _sales_by_product(star: Star) -> DataFrame:
    """Aggregate sales by ``product_key``, shuffling each product's lines once into a single partition.

    Hot products are too large for one task, so they use Spark's distributed distinct counts for orders and buyers.
    """
    # Drop these early: Spark cannot prune them when whole rows are hashed to salt a hot customer key.
    unused_cols = ["ship_date", "due_date", "price"]
    star = replace(star, lines=star.lines.drop(*unused_cols))
    sales = _filter_non_null_product(
        measures.partition_sales_for_distinct(star, without=unused_cols)
    )
    num_partitions = bounded_partitions(sales, star.line_count)
    hot_keys = find_hot_keys(star.lines, "product_key", num_partitions)
    is_hot = hot_keys.contains(F.col("product_key"))
    non_hot_totals = _product_totals(
        sales.filter(~is_hot).repartition(num_partitions, "product_key"),
        in_one_task=True,
    )
    return (
        non_hot_totals.unionByName(_product_totals(sales.filter(is_hot)))
        if hot_keys
        else non_hot_totals
    )


def _product_totals(sales: DataFrame, in_one_task: bool = False) -> DataFrame:
    amount = F.col("sales_amount")
    quantity = F.col("quantity")
    return sales.groupBy("product_key").agg(
        measures.order_count(in_one_task),
        measures.customer_count(in_one_task),
        measures.total_quantity(),
        measures.total_sales(),
        total(F.when(quantity.isNotNull(), amount)).alias("costed_sales"),
        total(F.when(amount.isNotNull(), quantity)).alias("costed_quantity"),
        F.max("order_date").alias("last_order_date"),
    )


def _filter_non_null_product(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("product_key").isNotNull())
