"""Test reports that compute distinct counts over a large fact table."""

from collections import Counter

from starmill.operators.skew import bounded_partitions
from starmill.reports.products import summarize_products
from starmill.reports.sales import key_metrics
from tests.helpers import final_plan, rows, shuffled_rows, star_in_one_partition


def is_repartitioned_before_expand(report_df):
    return "REPARTITION_BY_NUM" in final_plan(report_df).rpartition("Expand")[2]


def test_product_summary_repartitions_large_input_split(spark):
    report_df = summarize_products(star_in_one_partition(spark, 510_000))
    report_df = report_df.select(
        "order_count", "customer_count", "total_sales", "total_margin"
    )
    assert rows(report_df) == Counter({(5_100, 99, 15_300, 5_100): 100})
    assert is_repartitioned_before_expand(report_df)


def test_product_summary_shuffles_large_fact_table_once(spark):
    assert (
        shuffled_rows(summarize_products(star_in_one_partition(spark, 510_000)))
        < 520_000
    )


def test_key_metrics_repartitions_large_input_split(spark):
    report_df = key_metrics(star_in_one_partition(spark, 510_000)).select(
        "order_count", "customer_count", "product_count"
    )
    assert rows(report_df) == Counter([(510_000, 99, 100)])
    assert is_repartitioned_before_expand(report_df)


def test_partition_count_scales_with_row_count(spark):
    assert [
        bounded_partitions(spark.range(1), row_count)
        for row_count in (10**9, 6 * 10**9)
    ] == [2_000, 12_000]
