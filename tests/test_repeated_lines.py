"""Tests for duplicate sales line detection with bounded task sizes."""

from collections import Counter

from starmill.quality.raw_checks import find_duplicate_lines
from starmill.schemas import BRONZE, SALES
from tests.helpers import final_plan, rows, table


def repeats(spark, sales_lines):
    records = [
        (order, product, None, 0, 0, 0, 1, quantity, 1)
        for order, product, quantity in sales_lines
    ]
    return find_duplicate_lines({SALES: table(spark, records, BRONZE[SALES])})


def test_lines_are_shuffled_once_without_map_side_aggregation(spark):
    duplicates_df = repeats(
        spark, [("A", "x", 2), ("A", "x", 2), ("A", "y", 1), ("a", "x", 1)]
    )
    assert rows(duplicates_df) == Counter([("A", "x", 2, 1, 4)])
    _, *pre_shuffle_plans = final_plan(duplicates_df).split("Exchange hashpartitioning")
    assert len(pre_shuffle_plans) == 1
    assert "Aggregate" not in pre_shuffle_plans[0]


def test_duplicates_are_counted_for_skewed_and_regular_orders(either_spark):
    skewed_lines = [("ALL", "x", n % 50) for n in range(200)] + [("ALL", "y", 1)]
    other_lines = [("B", "x", None), ("C", None, 1), (None, "x", 1)] * 2 + [
        ("D", "x", -3),
        ("D", "x", None),
    ]
    assert rows(repeats(either_spark, skewed_lines + other_lines)) == Counter(
        [("ALL", "x", 200, 50, 4_900), ("B", "x", 2, 1, 0), ("D", "x", 2, 2, -3)]
    )
