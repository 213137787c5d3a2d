"""Fact table measures, defined once and shared across reports.

Order, customer and product counts are exact distinct counts that ignore nulls. Totals default to 0 instead of null.
Set ``in_one_task`` when each group is bounded in size and already in one partition, to count it without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.logic import total
from starmill.operators.skew import ROWS_PER_TASK
from starmill.plans.star import Star
from starmill.schemas import BIGINT


def partition_sales_for_distinct(
    star: Star, *attributes: str, without: Sequence[str] = ()
) -> DataFrame:
    """Return the fact table in bounded partitions, since a distinct count keeps state for nearly every row in a task."""
    return star.sales(*attributes, without=without, rows_per_task=ROWS_PER_TASK)


def line_count() -> Column:
    return F.count("*").alias("line_count")


def order_count(in_one_task: bool = False) -> Column:
    return _distinct_count("order_number", in_one_task).alias("order_count")


def customer_count(in_one_task: bool = False) -> Column:
    return _distinct_count("customer_key", in_one_task).alias("customer_count")


def product_count() -> Column:
    return F.count_distinct("product_key").alias("product_count")


def total_sales() -> Column:
    return total("sales_amount").alias("total_sales")


def total_quantity() -> Column:
    return total("quantity").alias("total_quantity")


def order_month() -> Column:
    return F.trunc("order_date", "month").alias("order_month")


def order_year() -> Column:
    return F.year("order_date").alias("order_year")


def _distinct_count(column_name: str, in_one_task: bool) -> Column:
    """Count distinct values. Unlike ``collect_set``, two ``count_distinct`` aggregates shuffle even co-located rows."""
    return (
        F.size(F.collect_set(column_name)).cast(BIGINT)
        if in_one_task
        else F.count_distinct(column_name)
    )
