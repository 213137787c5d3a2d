"""Approximate reports for metrics that are too expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.logic import total
from starmill.operators.sketches import distinct_sketch, trailing_distinct
from starmill.plans.inputs import open_silver
from starmill.reports import measures
from starmill.schemas import SALES
from starmill.sources.scratch import materialize

TRAILING_DAYS = (30, 365)
ORDER_VALUE_PERCENTILES = (50, 90, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def active_customers(sales: DataFrame) -> DataFrame:
    """Estimate active customers in one scan by building daily HLL sketches and merging them for trailing windows."""
    daily_sketches = materialize(
        sales.filter(
            F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull()
        )
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            measures.line_count(), distinct_sketch(F.col("sls_cust_id")).alias("buyers")
        )
    )
    window_estimates = trailing_distinct(
        daily_sketches, "order_date", "buyers", TRAILING_DAYS
    )
    trailing_counts = window_estimates.groupBy("order_date").agg(
        *(
            F.max(F.when(F.col("span") == days, F.col("estimate"))).alias(
                f"customers_{days}d"
            )
            for days in TRAILING_DAYS
        )
    )
    daily_counts = daily_sketches.select(
        "order_date",
        "line_count",
        F.hll_sketch_estimate("buyers").alias("customers_day"),
    )
    return daily_counts.join(trailing_counts, "order_date")


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing 30-day and 365-day windows ending on that day."""
    return active_customers(open_silver(spark, source)[SALES])


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate order value percentiles by the month of each order's earliest line. Undated orders get a null month."""
    orders = (
        sales.filter(F.col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(
            F.trunc(F.min("sls_order_dt"), "month").alias("order_month"),
            total("sls_sales").alias("value"),
        )
    )
    quantiles = F.percentile_approx(
        "value",
        [percent / 100 for percent in ORDER_VALUE_PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    return orders.groupBy("order_month").agg(
        F.count("*").alias("order_count"),
        *(
            quantiles[index].alias(f"p{percent}_value")
            for index, percent in enumerate(ORDER_VALUE_PERCENTILES)
        ),
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of order value for each month."""
    return order_value_quantiles(open_silver(spark, source)[SALES])
