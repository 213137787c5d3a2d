"""Test sketch-based jobs against exact counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmill.operators.sketches import distinct_estimates, frequent_values
from starmill.quality.profiles import approx_dominant_sales_keys, approx_key_cardinality
from starmill.reports.estimates import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from tests.helpers import connect


@pytest.fixture(params=["medium_source", "awkward_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_key_cardinality_estimates_are_within_tolerance(spark, source):
    estimates = approx_key_cardinality(spark, source).collect()
    conn = connect(source)
    assert len(estimates) == 10
    for table_name, column, non_null_count, estimate in estimates:
        ((exact_non_null, exact_distinct),) = conn.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table_name}"
        ).fetchall()
        assert non_null_count == exact_non_null
        assert estimate == pytest.approx(exact_distinct, rel=0.05, abs=2)


def test_dominant_key_estimates_are_within_tolerance(spark, source):
    estimates = approx_dominant_sales_keys(spark, source).collect()
    for column in ("sls_cust_id", "sls_prd_key"):
        keys = (
            connect(source)
            .sql(f"SELECT {column}::VARCHAR FROM crm_sales_details")
            .fetchall()
        )
        counts = Counter(key for (key,) in keys)
        total = counts.total()
        reported = [row for row in estimates if row.column_name == column]
        assert {key for key, n in counts.items() if n >= total * 0.01} - {None} <= {
            row.key_value for row in reported
        }
        for row in reported:
            assert row.key_value is not None and counts[row.key_value] >= total * 0.005
            assert row.row_estimate == pytest.approx(
                counts[row.key_value], abs=total * 0.005
            )
            assert row.total_rows == total


def test_sketches_stay_accurate_at_high_cardinality(spark):
    value = F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id")).alias("value")
    df = spark.range(0, 3_000_000, numPartitions=100).select(value)
    (heavy_hitter,) = frequent_values(df, ["value"], 0.005).collect()
    assert (heavy_hitter.value, heavy_hitter.row_estimate) == (
        -1,
        pytest.approx(30_000, abs=4_500),
    )
    assert distinct_estimates(df, ["value"]).first().distinct_estimate == pytest.approx(
        2_970_001, rel=0.03
    )


def test_frequent_values_honors_low_threshold_and_rejects_unsupported_threshold(spark):
    # Values 0 to 1,999 each account for 0.02% of the rows; every other value occurs once.
    value = (
        F.when(F.col("id") % 5 < 2, F.floor(F.col("id") / 5) % 2000)
        .otherwise(-F.col("id"))
        .alias("value")
    )
    df = spark.range(0, 200_000, numPartitions=7).select(value)
    assert {
        row.value for row in frequent_values(df, ["value"], 0.0002).collect()
    } == set(range(2000))
    with pytest.raises(ValueError, match="shares from"):
        frequent_values(df, ["value"], 1e-6)
