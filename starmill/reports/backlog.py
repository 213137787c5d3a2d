"""Daily backlog of unshipped orders."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import is_plausible
from starmill.functions.logic import total
from starmill.operators.frames import with_column_no_pushdown
from starmill.operators.skew import HotKeys, find_hot_keys
from starmill.periods import REPORTING_DATE
from starmill.plans.inputs import open_star

MEASURES = ("open_lines", "open_orders", "open_sales")


def backlog_by_day(
    sales: DataFrame, as_of: date, hot_orders: HotKeys | None = None
) -> DataFrame:
    """Compute open lines, orders and sales, and the oldest line's age, per category and day through ``as_of``.

    Instead of being exploded into one row per day, each line increments running totals on its order date and
    decrements them on its ship date. Lines are shuffled once, by order. Lines of ``hot_orders`` (detected from
    ``sales`` by default) are pre-aggregated by their dates, so the date range bounds a hot order's window size.
    """
    hot_orders = (
        find_hot_keys(sales, "order_number") if hot_orders is None else hot_orders
    )
    start = F.col("order_date")
    end = F.col("closed")
    day = F.col("day")
    has_valid_dates = is_plausible(start) & is_plausible(F.col("ship_date"))
    interval_cols = "category", "order_number", start, end
    intervals = (
        with_column_no_pushdown(
            sales,
            "closed",
            F.when(has_valid_dates, F.least("ship_date", F.lit(as_of + timedelta(1)))),
        )
        .filter(start < end)
        .select(
            *interval_cols,
            F.lit(1).cast("long").alias("lines"),
            F.zeroifnull("sales_amount").cast("long").alias("sales")
        )
    )
    if hot_orders:
        is_hot = hot_orders.contains(F.col("order_number"))
        hot_intervals = (
            intervals.filter(is_hot)
            .groupBy(*interval_cols)
            .agg(F.count("*").alias("lines"), total("sales").alias("sales"))
        )
        intervals = intervals.filter(~is_hot).unionByName(hot_intervals)
    # To count each order once per day, clip each interval to the days not covered by the order's earlier intervals.
    preceding_window = (
        Window.partitionBy("category", "order_number")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "uncovered", F.least(end, F.greatest(start, F.max(end).over(preceding_window)))
    )
    zero = F.lit(0).cast("long")
    order_increment = F.col("order_number").isNotNull().cast("long")
    line_deltas = _steps(start, end, F.col("lines"), zero, F.col("sales"))
    deltas = F.concat(
        line_deltas, _steps(F.col("uncovered"), end, zero, order_increment, zero)
    )

    category_window = Window.partitionBy("category").orderBy(day)
    later_days_window = category_window.orderBy(day.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = (
        intervals.select("category", start, end, F.inline(deltas))
        .groupBy("category", day)
        .agg(
            *(F.sum(name).alias(name) for name in MEASURES),
            F.min(F.when(day == end, start)).alias("oldest")
        )
        .withColumns(
            {name: F.sum(name).over(category_window) for name in MEASURES}
            | {"next_day": F.lead(day).over(category_window)}
        )
        # As long as any line is open, the oldest open line is the earliest ordered among those that ship later.
        .withColumn("oldest", F.min("oldest").over(later_days_window))
        .filter(F.col("open_lines") > 0)
        .withColumn(
            "snapshot_date", F.explode(F.sequence(day, F.date_sub("next_day", 1)))
        )
    )
    age_days = F.datediff("snapshot_date", "oldest")
    return totals.select(
        "snapshot_date", "category", *MEASURES, age_days.alias("oldest_days")
    )


def daily_order_backlog(
    spark: SparkSession, source: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report each day's unshipped lines per category, with their order count, value and age."""
    star = open_star(spark, source)
    # Detect hot orders on the unjoined sales lines to avoid running a join just for skew detection.
    return backlog_by_day(
        star.sales("category", without=["customer_key"]),
        as_of,
        find_hot_keys(star.lines, "order_number"),
    )


def _steps(start: Column, end: Column, *amounts: Column) -> Column:
    """Return the two ``MEASURES`` deltas that apply ``amounts`` from ``start`` (inclusive) to ``end`` (exclusive)."""

    def build_delta(day: Column, sign: int) -> Column:
        return F.struct(
            day.alias("day"),
            *((sign * amount).alias(name) for amount, name in zip(amounts, MEASURES))
        )

    return F.array(build_delta(start, 1), build_delta(end, -1))
