"""Tests that compare the distributed ordering operators with plain Python sorting."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from starmill.functions.logic import asc_nulls_last_columns
from starmill.operators.ordering import (
    lead_by_key,
    number_rows,
    row_number_by_key,
    with_quantile_scores,
)
from tests.helpers import rows, table


@pytest.fixture(scope="module")
def records():
    """Return ``(key, value)`` rows with many duplicates, skewed towards one hot key and null keys."""
    rng = random.Random(1)
    keys = ["hot"] * 40 + [None] * 20 + [f"k{n}" for n in range(60)]
    return [
        (rng.choice(keys), rng.choice([None, *range(-20, 20)])) for _ in range(3_000)
    ]


def nulls_last(record):
    return [(value is None, value) for value in record]


def group_by_key(records):
    return [
        list(group)
        for _, group in groupby(
            sorted(records, key=nulls_last), key=lambda record: record[0]
        )
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_and_running_totals_follow_sort_order(
    either_spark, records, partitions
):
    df = table(either_spark, records, "key string, value int").repartition(partitions)
    sorted_records = sorted(records, key=nulls_last)
    running_totals = accumulate(value or 0 for _, value in sorted_records)
    assert rows(
        number_rows(
            df, asc_nulls_last_columns("key", "value"), "n", {"so_far": "value"}
        )
    ) == Counter(
        (n, *record, total)
        for n, (record, total) in enumerate(
            zip(sorted_records, running_totals), start=1
        )
    )


def test_downstream_filter_preserves_row_numbers(either_spark):
    numbered_df = number_rows(either_spark.range(100), [F.desc("id")], "n")
    assert rows(numbered_df.filter("id = 10")) == Counter([(90, 10)])


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark_at_scale):
    duplicates_df = spark_at_scale.range(0, 8_000, numPartitions=16).select(
        F.lit("same").alias("value")
    )
    numbered_df = number_rows(duplicates_df, asc_nulls_last_columns("value"), "n")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 8_001))
    assert len(numbered_df.inputFiles()) >= 4


def test_row_number_by_key_handles_skewed_and_regular_keys(either_spark, records):
    df = table(either_spark, records, "key string, value int")
    assert rows(
        row_number_by_key(df, "key", asc_nulls_last_columns("value"), "rank")
    ) == Counter(
        (*record, rank)
        for group in group_by_key(records)
        for rank, record in enumerate(group, start=1)
    )


def test_lead_by_key_handles_skewed_and_regular_keys(either_spark, records):
    df = table(either_spark, records, "key string, value int")
    assert rows(
        lead_by_key(df, ["key"], asc_nulls_last_columns("value"), "value", "next")
    ) == Counter(
        (*record, next_record[1])
        for group in group_by_key(records)
        for record, next_record in pairwise([*group, (None, None)])
    )


@pytest.mark.parametrize(
    "values",
    [[5], [3, 3, 3], [n * n % 37 for n in range(500)], [0] * 90 + list(range(10))],
)
def test_quantile_scores_use_count_of_strictly_lower_values(spark_at_scale, values):
    df = table(spark_at_scale, [(value,) for value in values], "value int")
    scored_df = with_quantile_scores(
        df, {"up": F.col("value"), "down": -F.col("value")}, 5
    )
    assert rows(scored_df) == Counter(
        (
            v,
            1 + 5 * sum(w < v for w in values) // len(values),
            1 + 5 * sum(w > v for w in values) // len(values),
        )
        for v in values
    )
