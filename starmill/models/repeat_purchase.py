"""Prediction of each customer's probability of a repeat purchase within six months."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.periods import BACKTEST_CUTOFF
from starmill.plans.inputs import open_silver
from starmill.schemas import DOUBLE, SALES
from starmill.sources.scratch import materialize

HORIZON_MONTHS = 6
LOOKBACK_DAYS = (182, 365, 730)

# Round off floating-point noise from training so that scores do not depend on partitioning.
SCORE_DIGITS = 6


def build_purchase_histories(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build customer features and labels as of ``cutoff`` and, for training, one horizon earlier.

    The training label window ends at ``cutoff``, so later sales cannot leak into the model.
    """
    order_day = F.col("order_day")
    snapshot_date = F.col("seen_at")
    age_days = F.datediff(snapshot_date, order_day)
    past_order_age = F.when(age_days > 0, age_days)
    features = [
        F.min(past_order_age),
        F.max(past_order_age),
        F.count(past_order_age),
        *(F.count_if(past_order_age <= days) for days in LOOKBACK_DAYS),
    ]
    is_training = snapshot_date < cutoff
    horizon_end = F.when(is_training, cutoff).otherwise(
        F.add_months(snapshot_date, HORIZON_MONTHS)
    )
    return (
        sales.select(
            F.col("sls_cust_id").alias("customer_id"),
            F.col("sls_order_dt").alias("order_day"),
        )
        .dropna()
        .distinct()
        .withColumn(
            "seen_at",
            F.explode(
                F.array(F.add_months(F.lit(cutoff), -HORIZON_MONTHS), F.lit(cutoff))
            ),
        )
        .groupBy("customer_id", is_training.alias("is_training"))
        .agg(
            F.max(F.when(age_days > 0, order_day)).alias("last_order_date"),
            F.bool_or((age_days <= 0) & (order_day < horizon_end)).alias(
                "bought_again"
            ),
            F.array(*map(F.log1p, features)).alias("features"),
        )
        .filter(F.col("last_order_date").isNotNull())
    )


def score_repeat_purchases(sales: DataFrame, cutoff: date) -> DataFrame:
    """Train a logistic regression on the six months before ``cutoff`` and score the following six months."""
    histories = materialize(build_purchase_histories(sales, cutoff))
    score = _fit_score_expression(histories.filter("is_training"))
    if score is None:
        # If no model can be fitted, start at a probability of 0.5 and halve it for each year of inactivity.
        score = F.pow(0.5, 1 + F.datediff(F.lit(cutoff), "last_order_date") / 365)
    return histories.filter(~F.col("is_training")).select(
        "customer_id",
        "last_order_date",
        "bought_again",
        F.round(score, SCORE_DIGITS).alias("score"),
    )


def repeat_purchase_scores(
    spark: SparkSession, source: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return each past buyer's probability of ordering in the six months from ``cutoff``, with the actual outcome."""
    return score_repeat_purchases(open_silver(spark, source)[SALES], cutoff)


def _fit_score_expression(train_df: DataFrame) -> Column | None:
    """Fit the model and return it as an expression over ``features``, or None if either class is missing.

    The model's own ``transform`` fails in Spark 4.1 once a load has observed metrics in the session.
    """
    examples = train_df.select(
        array_to_vector(F.col("features")), F.col("bought_again").cast(DOUBLE)
    )
    if train_df.select("bought_again").distinct().count() < 2:
        return None
    model = LogisticRegression(regParam=0.001, maxIter=30).fit(
        examples.toDF("features", "label")
    )
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
