"""Customer behaviour reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import is_plausible, month_number
from starmill.operators.ordering import with_quantile_scores
from starmill.periods import REPORTING_DATE
from starmill.plans.inputs import open_star
from starmill.plans.star import Star
from starmill.reports import measures
from starmill.sources.scratch import materialize

RFM_LEVELS = 5


def summarize_customers(star: Star, as_of: date) -> DataFrame:
    """Return one row per customer with order and product counts, spend, and first and last order dates.

    Totals cover all of a customer's lines, but the order dates and recency ignore dates after ``as_of``.
    """
    past_order_date = F.when(F.col("order_date") <= as_of, F.col("order_date"))
    customer_totals = (
        _filter_non_null_customer(measures.partition_sales_for_distinct(star))
        .groupBy("customer_key")
        .agg(
            measures.order_count(),
            measures.product_count(),
            measures.total_sales(),
            measures.total_quantity(),
            F.min(past_order_date).alias("first_order_date"),
            F.max(past_order_date).alias("last_order_date"),
        )
    )
    return star.customers.join(customer_totals, "customer_key", "left").select(
        "customer_key",
        "customer_id",
        "country",
        *(
            F.zeroifnull(name).alias(name)
            for name in (
                "order_count",
                "product_count",
                "total_sales",
                "total_quantity",
            )
        ),
        F.try_divide(customer_totals.total_sales, customer_totals.order_count).alias(
            "avg_order_value"
        ),
        "first_order_date",
        "last_order_date",
        F.datediff(F.lit(as_of), "last_order_date").alias("recency_days"),
    )


def customer_report(
    spark: SparkSession, source: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report the buying behaviour of every customer, including those who never ordered."""
    return summarize_customers(open_star(spark, source, as_of), as_of)


def compute_rfm_metrics(lines: DataFrame, customer_col: str, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``total_sales`` per customer from sales through ``as_of``."""
    recency = F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days")
    sales_to_date = lines.filter(
        F.col(customer_col).isNotNull() & (F.col("order_date") <= as_of)
    )
    return sales_to_date.groupBy(customer_col).agg(
        recency, measures.order_count(), measures.total_sales()
    )


def score_customers(star: Star, as_of: date) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) metrics, with a quintile score for each.

    Tied values get the same score, so quintiles can differ in size.
    """
    rfm_metrics = materialize(
        compute_rfm_metrics(
            measures.partition_sales_for_distinct(star), "customer_key", as_of
        )
    )
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("total_sales"),
    }
    return with_quantile_scores(rfm_metrics, score_inputs, RFM_LEVELS)


def customer_rfm_scores(
    spark: SparkSession, source: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value, relative to all other buyers."""
    return score_customers(open_star(spark, source, as_of), as_of)


def compute_cohort_retention(star: Star) -> DataFrame:
    """Compute cohort size, active customers and sales by first order month and month offset.

    Implausible dates are excluded. Lines are first aggregated by customer and month, so each partition of both
    windows holds at most one row per month in the plausible date range.
    """
    monthly_activity = (
        _filter_non_null_customer(star.sales())
        .filter(is_plausible(F.col("order_date")))
        .groupBy("customer_key", measures.order_month())
        .agg(measures.total_sales())
        .withColumn(
            "cohort_month",
            F.min("order_month").over(Window.partitionBy("customer_key")),
        )
    )
    months_since = month_number(F.col("order_month")) - month_number(
        F.col("cohort_month")
    )
    cohort_activity = monthly_activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_customers"),
        F.sum("total_sales").alias("total_sales"),
    )
    # Every customer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report how many customers in each monthly acquisition cohort order in each subsequent month."""
    return compute_cohort_retention(open_star(spark, source))


def _filter_non_null_customer(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("customer_key").isNotNull())
