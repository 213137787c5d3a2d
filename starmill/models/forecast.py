"""Monthly sales per category, forecast as next year's total times the month's seasonal share."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import is_plausible, month_number
from starmill.functions.logic import total
from starmill.periods import BACKTEST_CUTOFF
from starmill.plans.inputs import open_star
from starmill.reports import measures
from starmill.sources.scratch import materialize

# The forecast uses every month with a plausible date. Weights decay by this factor per year of age.
YEARLY_DISCOUNT = 0.7


def forecast_sales(sales: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Return forecast and actual sales for ``months`` months from ``cutoff``, per category with earlier sales.

    ``sales`` must have ``category``, ``order_date`` and ``sales_amount``. Only pre-cutoff months are used to forecast.
    """
    if cutoff.day != 1 or not 1 <= months <= 12:
        raise ValueError(
            "A forecast starts on the first day of a month, and covers 1 to 12 months."
        )
    monthly_sales = materialize(
        sales.filter(F.col("category").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("category", measures.order_month())
        .agg(measures.total_sales())
        .withColumn(
            "step", month_number(F.col("order_month")) - month_number(F.lit(cutoff))
        )
    )
    step = F.col("step")
    series = (
        monthly_sales.groupBy("category")
        .agg(
            F.min(step).alias("first_step"),
            F.zeroifnull(
                F.max(F.when((step < 0) & is_plausible(F.col("order_month")), -step))
            ).alias("months_known"),
            total(F.when(step.between(-12, -1), F.col("total_sales"))).alias(
                "last_year"
            ),
            F.map_from_entries(F.collect_list(F.struct(step, "total_sales"))).alias(
                "sales_by_step"
            ),
        )
        .filter(F.col("first_step") < 0)
    )
    # Seasonality cannot be estimated from less than a full year of sales, so fall back to the monthly mean.
    monthly_mean = F.try_divide("last_year", F.least("months_known", F.lit(12)))
    forecast = F.greatest(F.coalesce("seasonal_forecast", monthly_mean), F.lit(0.0))
    return (
        series.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .join(_compute_seasonal_forecasts(series), ["category", "step"], "left")
        .select(
            "category",
            F.add_months(F.lit(cutoff), step).alias("forecast_month"),
            F.zeroifnull(F.try_element_at("sales_by_step", step)).alias("actual_sales"),
            F.round(forecast, 2).alias("forecast_sales"),
        )
    )


def category_sales_forecast(
    spark: SparkSession, source: str, cutoff: date = BACKTEST_CUTOFF, months: int = 6
) -> DataFrame:
    """Return each category's forecast and actual monthly sales, starting at ``cutoff``."""
    return forecast_sales(open_star(spark, source).sales("category"), cutoff, months)


def _build_monthly_history(series: DataFrame) -> DataFrame:
    """Build a zero-filled monthly history from each category's first plausible sale, in years aligned to the cutoff.

    A year's ``weight`` decreases with age and with months without sales, which limits the effect of outlier dates.
    """
    month = F.col("month")
    year_window = Window.partitionBy("category", "year")
    active_month_ratio = F.count_if(F.col("sales") != 0).over(year_window) / 12
    return (
        series.withColumn(
            "month", F.explode(F.sequence(-F.col("months_known"), F.lit(-1)))
        )
        .withColumns({"year": F.floor(month / 12), "step": F.pmod(month, F.lit(12))})
        .withColumn("sales", F.zeroifnull(F.try_element_at("sales_by_step", month)))
        .withColumn("known_sales", F.sum("sales").over(year_window))
        .withColumn("is_whole", F.count("*").over(year_window) == 12)
        .withColumn(
            "weight", active_month_ratio**2 * F.pow(YEARLY_DISCOUNT, -F.col("year"))
        )
        .filter(F.col("known_sales") > 0)
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("weight")) / F.sum("weight")


def _compute_seasonal_forecasts(series: DataFrame) -> DataFrame:
    """Extrapolate a linear trend in yearly totals and allocate next year's total by monthly seasonal share.

    A category's shares are shrunk toward the global shares by the ratio of their year-to-year noise to their
    squared deviation from them. A partial first year is annualized using the global shares of its months.
    """
    history = _build_monthly_history(
        series.filter((F.col("last_year") > 0) & (F.col("months_known") >= 12))
    )
    totals = dict(history.filter("is_whole").groupBy("step").sum("sales").collect())
    global_share = F.get(
        F.lit(
            [totals.get(step, 0) / (sum(totals.values()) or 1) for step in range(12)]
        ),
        "step",
    )

    coverage = F.sum(global_share).over(Window.partitionBy("category", "year"))
    history = history.withColumn(
        "year_sales", F.try_divide("known_sales", coverage)
    ).filter(F.col("year_sales") > 0)
    year = F.col("year")
    sales = F.col("year_sales")
    weight = F.col("weight")
    share = F.col("sales") / sales
    mean = _weighted_mean
    slope = F.try_divide(
        mean(year * sales) - mean(year) * mean(sales), mean(year**2) - mean(year) ** 2
    )
    noise = F.try_divide(
        mean(share**2) - mean(share) ** 2, F.sum(weight) / mean(weight) - 1
    )
    growth = F.when(F.min(year) < F.max(year), slope).otherwise(0)
    trends = history.groupBy("category").agg(
        (mean(sales) - growth * mean(year)).alias("next_year")
    )
    seasonality = (
        history.groupBy("category", "step")
        .agg(mean(share).alias("own"), F.when(F.count("*") > 1, noise).alias("noise"))
        .join(trends, "category")
    )

    window = Window.partitionBy("category")
    deviation = F.col("own") - global_share
    noise_ratio = F.try_divide(
        F.sum("noise").over(window), F.sum(deviation * deviation).over(window)
    )
    category_weight = F.greatest(1 - F.coalesce(noise_ratio, F.lit(0.5)), F.lit(0.0))
    forecast = F.col("next_year") * (global_share + category_weight * deviation)
    return seasonality.select("category", "step", forecast.alias("seasonal_forecast"))
