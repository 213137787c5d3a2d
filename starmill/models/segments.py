"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.periods import REPORTING_DATE
from starmill.plans.inputs import open_silver
from starmill.plans.star import select_fact_columns
from starmill.reports.customers import compute_rfm_metrics
from starmill.schemas import INT, SALES
from starmill.session import run_in_parallel
from starmill.sources.scratch import materialize

MEASURES = ("recency_days", "order_count", "total_sales")
NUM_RESTARTS = 6


def segment_customers(customers: DataFrame, segments: int = 4) -> DataFrame:
    """Cluster customers on ``MEASURES`` and add a ``segment`` column, numbered from 1 by ascending mean sales."""
    customers = materialize(customers)
    points = customers.withColumn("point", _standardise_features(customers))
    train_df = _build_weighted_points(points)
    segments = min(segments, train_df.count())
    if segments < 2:
        return customers.withColumn("segment", F.lit(1))

    clustered = _fit_best_model(train_df, segments).transform(
        points.withColumn("features", array_to_vector(F.col("point")))
    )
    mean_sales = (
        clustered.groupBy("prediction")
        .agg(F.avg("total_sales").alias("mean"))
        .collect()
    )
    cluster_order = [
        row.prediction
        for row in sorted(mean_sales, key=lambda row: (row.mean, row.prediction))
    ]
    return clustered.select(
        *customers.columns,
        F.array_position(F.lit(cluster_order), F.col("prediction"))
        .cast(INT)
        .alias("segment")
    )


def customer_segments(
    spark: SparkSession, source: str, as_of: date = REPORTING_DATE, segments: int = 4
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value."""
    sales = select_fact_columns(open_silver(spark, source)[SALES]).withColumnRenamed(
        "sls_cust_id", "customer_id"
    )
    return segment_customers(compute_rfm_metrics(sales, "customer_id", as_of), segments)


def _standardise_features(customers: DataFrame) -> Column:
    """Log-transform the measures to reduce skewness, then scale them to zero mean and unit variance."""
    log_cols = [F.log1p(name) for name in MEASURES]
    stats = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    return F.array(
        *(
            (col - mean) / stddev if stddev else F.lit(0.0)
            for col, (mean, stddev) in zip(log_cols, stats)
        )
    )


def _build_weighted_points(points: DataFrame) -> DataFrame:
    """Deduplicate points, weight them by customer count, and sort within partitions for a reproducible fit."""
    weighted = (
        points.groupBy("point")
        .agg(F.count("*").alias("weight"))
        .sortWithinPartitions("point")
    )
    return materialize(
        weighted.select(array_to_vector(F.col("point")).alias("features"), "weight")
    )


def _fit_best_model(train_df: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the fewest empty clusters, then the lowest cost."""

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=segments,
            weightCol="weight",
            initSteps=segments + 1,
            maxIter=50,
            tol=0.01,
            seed=seed,
        )
        return k_means.fit(train_df)

    models = run_in_parallel(train_df.sparkSession, fit, range(NUM_RESTARTS))
    return max(
        models,
        key=lambda model: (
            sum(map(bool, model.summary.clusterSizes)),
            -model.summary.trainingCost,
        ),
    )
