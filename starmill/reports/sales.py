"""Sales trend and breakdown reports. Fact rows with no matching customer or product are included."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import age_in_years, is_plausible, month_number
from starmill.operators.cubes import cube_with_distinct
from starmill.operators.frames import with_column_no_pushdown
from starmill.plans.inputs import open_star
from starmill.plans.star import Star
from starmill.reports import measures
from starmill.schemas import INT


def key_metrics(star: Star) -> DataFrame:
    """Compute line, order, customer and product counts, totals, average price and the order date range."""
    return measures.partition_sales_for_distinct(star).agg(
        measures.line_count(),
        measures.order_count(),
        measures.customer_count(),
        measures.product_count(),
        measures.total_sales(),
        measures.total_quantity(),
        F.avg("price").alias("avg_price"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def sales_key_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Report the key sales metrics as a single row."""
    return key_metrics(open_star(spark, source))


def trend_by_month(star: Star) -> DataFrame:
    """Aggregate sales by month, excluding rows with a null order date.

    The moving average and year-over-year growth use calendar months: a month without sales counts as 0 in the
    average, and makes growth null for the same month of the next year.
    """
    monthly_df = (
        measures.partition_sales_for_distinct(star)
        .filter(F.col("order_date").isNotNull())
        .groupBy(measures.order_month())
        .agg(measures.order_count(), measures.customer_count(), measures.total_sales())
    )
    # An unpartitioned window is safe here: it has one row per month, regardless of the fact table's size.
    month_window = Window.orderBy(month_number(F.col("order_month")))

    def sum_sales_between(start: int, end: int) -> Column:
        return F.sum("total_sales").over(month_window.rangeBetween(start, end))

    prior_year_sales = sum_sales_between(-12, -12)
    return monthly_df.withColumns(
        {
            "running_sales": sum_sales_between(Window.unboundedPreceding, 0),
            "moving_avg_sales": sum_sales_between(-2, 0) / 3,
            "yearly_growth": F.try_divide(
                F.col("total_sales") - prior_year_sales, prior_year_sales
            ),
        }
    )


def monthly_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly sales with a running total, a three-month moving average and year-over-year growth."""
    return trend_by_month(open_star(spark, source))


def cube_by_market(star: Star) -> DataFrame:
    """Aggregate lines, distinct orders and sales over all eight grouping sets of year, country and category.

    ``rollup_level`` is a bitmask that distinguishes subtotals from null values: 4 if the year is rolled up,
    2 for the country and 1 for the category.
    """
    dimensions = ["order_year", "country", "category"]
    sales_df = measures.partition_sales_for_distinct(
        star, "country", "category"
    ).select("*", measures.order_year())
    # The rows of each rollup level sum to the grand total.
    grand_total = F.sum("total").over(Window.partitionBy("level"))
    return cube_with_distinct(
        sales_df, dimensions, "order_number", "sales_amount"
    ).select(
        F.col("level").cast(INT).alias("rollup_level"),
        *dimensions,
        F.col("rows").alias("line_count"),
        F.col("keys").alias("order_count"),
        F.col("total").alias("total_sales"),
        F.try_divide("total", grand_total).alias("sales_share"),
    )


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Report sales by year, country and category, with all subtotals and each row's share of the grand total."""
    return cube_by_market(open_star(spark, source))


def lead_times(star: Star) -> DataFrame:
    """Compute mean, median and p90 days to ship, and the late shipment count, by order year and country.

    The percentiles are exact. They come from a histogram of days whose size is bounded by the plausible date range.
    """
    group_cols = ["order_year", "country"]
    order_date = F.col("order_date")
    ship_date = F.col("ship_date")
    line_count = F.col("lines")
    days_to_ship = F.when(
        is_plausible(order_date) & is_plausible(ship_date),
        F.datediff(ship_date, order_date),
    )
    histogram_df = (
        with_column_no_pushdown(star.sales("country"), "days", days_to_ship)
        .filter(F.col("days") >= 0)
        .groupBy(measures.order_year(), "country", "days")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(ship_date > F.col("due_date")).alias("late"),
        )
        .withColumn(
            "so_far",
            F.sum(line_count).over(Window.partitionBy(*group_cols).orderBy("days")),
        )
        .withColumn("in_all", F.sum(line_count).over(Window.partitionBy(*group_cols)))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("in_all") * percent, F.col("days"))
        )

    return histogram_df.groupBy(*group_cols).agg(
        F.sum(line_count).alias("line_count"),
        (F.sum(line_count * F.col("days")) / F.sum(line_count)).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.sum("late").alias("shipped_after_due"),
    )


def shipping_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Report the days from order to shipment by year and country, for order lines with plausible dates."""
    return lead_times(open_star(spark, source))


def breakdown_by_buyer(star: Star) -> DataFrame:
    """Aggregate customers, orders and sales by demographic group. Customers count in every age band they ordered in."""
    age = age_in_years(F.col("birthdate"), F.col("order_date"))
    return (
        measures.partition_sales_for_distinct(
            star, "gender", "marital_status", "birthdate", without=["product_key"]
        )
        .groupBy("gender", "marital_status", (age - age % 10).alias("age_decade"))
        .agg(measures.customer_count(), measures.order_count(), measures.total_sales())
    )


def sales_by_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Report sales by customer gender, marital status and ten-year age band as of the order date."""
    return breakdown_by_buyer(open_star(spark, source))
