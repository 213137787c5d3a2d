"""Test salted joins against standard Spark joins."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starmill.operators import joins
from starmill.operators.joins import (
    Lookup,
    absent_keys,
    enrich,
    join_as_of,
    matched_keys,
    build_duplicate_key_lookup,
    unmatched_keys,
)
from starmill.operators.skew import find_hot_keys, is_small
from starmill.session import clone_session
from tests.helpers import final_plan, rows, table


def create_keyed_df(spark, value_column, keys):
    return table(
        spark,
        [(key, n) for n, key in enumerate(keys)],
        f"key string, {value_column} int",
    ).repartition(5)


def create_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    return spark.range(0, 48_000, numPartitions=24).withColumn("key", key)


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_with_skew_on_both_sides_matches_standard_join(either_spark, how):
    regular_keys = [str(n) for n in range(40)]
    left_df = create_keyed_df(
        either_spark,
        "a",
        ["both", "left", "unmatched", None] * 30 + ["right", *regular_keys],
    )
    right_df = create_keyed_df(
        either_spark,
        "b",
        ["both", "right", "unused", None] * 30 + ["left", *regular_keys[20:] * 2],
    )
    assert rows(
        enrich(left_df, Lookup(right_df, "key", fans_out=True), how=how)
    ) == rows(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_with_explicit_partition_count_matches_standard_join_without_sorting(
    either_spark, how
):
    left_df = create_keyed_df(
        either_spark, "a", ["both", "left", "unmatched", None] * 30 + ["right", "once"]
    )
    right_df = create_keyed_df(
        either_spark, "b", ["both", "right", "unused", None] * 130 + ["left", "once"]
    )
    joined_df = enrich(
        left_df, Lookup(right_df, "key", fans_out=True, partitions=5), how=how
    )
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))
    assert joined_df.rdd.getNumPartitions() == 5
    assert "Sort" not in final_plan(joined_df)


@pytest.mark.parametrize(
    "parents",
    [[], ["once", None, None], ["once", "twice", "twice", None, *["many"] * 130]],
)
def test_duplicate_key_lookup_matches_left_join_fanout(either_spark, parents):
    child_df = create_keyed_df(
        either_spark, "a", ["once", "twice", "many", "unmatched", None] * 3
    )
    parent_df = create_keyed_df(either_spark, "b", parents).select("key")
    assert rows(enrich(child_df, build_duplicate_key_lookup("key", parent_df))) == rows(
        child_df.join(parent_df, "key", "left")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_sparse_lookup_is_exact_with_bucket_collisions(
    spark_at_scale, monkeypatch, how
):
    monkeypatch.setattr(joins, "KEY_BUCKETS", 4)
    left_df = create_keyed_df(spark_at_scale, "a", [None, *map(str, range(40))])
    right_df = create_keyed_df(spark_at_scale, "b", ["1", "1", "2", None])
    joined_df = enrich(
        left_df, Lookup(right_df, "key", fans_out=True, is_sparse=True), how=how
    )
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))


def test_hot_lookup_key_in_single_partition_adds_no_unmatched_rows(spark_at_scale):
    left_df = create_keyed_df(spark_at_scale, "a", ["hot", "other"])
    right_df = create_keyed_df(spark_at_scale, "b", ["hot"] * 50).coalesce(1)
    assert rows(enrich(left_df, Lookup(right_df, "key", fans_out=True))) == rows(
        left_df.join(right_df, "key", "left")
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_distributed_across_partitions(spark_at_scale, hot_key):
    fact_df = create_skewed_df(spark_at_scale, hot_key)
    dimension_df = spark_at_scale.range(48_000).toDF("key")
    assert get_max_partition_fraction(fact_df.join(dimension_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(enrich(fact_df, Lookup(dimension_df, "key"))) < 1 / 4
    )


def test_fanout_key_is_distributed_across_partitions(spark_at_scale):
    left_df = spark_at_scale.range(48_000).toDF("key")
    joined_df = enrich(
        left_df,
        Lookup(create_skewed_df(spark_at_scale, 0), "key", fans_out=True),
        how="inner",
    )
    assert get_max_partition_fraction(joined_df) < 1 / 4


def test_hot_key_in_single_partition_is_salted_independently_of_row_order(
    spark_at_scale,
):
    key = F.when(F.col("id") < 16_000, 0).otherwise(F.col("id"))
    fact_df = spark_at_scale.range(0, 48_000, numPartitions=3).withColumn("key", key)
    lookup = Lookup(spark_at_scale.range(48_000).toDF("key"), "key")
    original_df, reordered_df = (
        enrich(df, lookup)
        for df in (fact_df, fact_df.sortWithinPartitions(F.desc("id")))
    )
    assert get_max_partition_fraction(original_df) < 1 / 4
    assert rows(original_df.select("id", F.spark_partition_id())) == rows(
        reordered_df.select("id", F.spark_partition_id())
    )


def test_fanout_from_small_lookups_with_duplicate_rows_is_distributed(either_spark):
    lookups = [
        Lookup(
            table(either_spark, [(7, 0)] * 300, f"key long, {name} int"), "key", True
        )
        for name in "ab"
    ]
    joined_df = enrich(
        either_spark.range(0, 100, numPartitions=1).toDF("key"), *lookups
    )
    assert joined_df.count() == 300 * 300 + 99
    assert get_max_partition_fraction(joined_df) < 1 / 4


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark_at_scale):
    session = clone_session(spark_at_scale, {"spark.sql.shuffle.partitions": "4000"})
    low_skew_df = session.range(100_000).select(
        F.when(F.col("id") % 2000 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    assert list(find_hot_keys(low_skew_df, "key").pieces) == [0]


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [("-1", False), ("7999b", False), ("8k", True), ("1MB", True)],
)
def test_is_small_uses_broadcast_threshold(spark, threshold, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert is_small(session.range(1_000)) == expected


def test_only_frequent_keys_of_large_tables_are_hot(spark, spark_at_scale):
    assert list(find_hot_keys(create_skewed_df(spark_at_scale, 0), "key").pieces) == [0]
    assert not find_hot_keys(create_skewed_df(spark, 0), "key")


@pytest.mark.parametrize(
    ("parents", "matched", "unmatched", "absent"),
    [
        ([1, 1], [1], [3, 3], [3, 3, None]),
        ([1, None], [1], [], [3, 3, None]),
        ([], [], [1, 3, 3, None], [1, 3, 3, None]),
    ],
)
def test_semi_and_anti_joins_follow_sql_null_semantics(
    either_spark, parents, matched, unmatched, absent
):
    child_df = table(either_spark, [(1,), (3,), (3,), (None,)], "key int")
    parent_df = table(either_spark, [(key,) for key in parents], "id int")
    for join_fn, expected in (
        (matched_keys, matched),
        (unmatched_keys, unmatched),
        (absent_keys, absent),
    ):
        assert rows(join_fn(child_df, "key", parent_df)) == Counter(
            (key,) for key in expected
        )


def test_not_in_does_not_broadcast_large_parent_table(spark_at_scale):
    unmatched_df = unmatched_keys(
        create_skewed_df(spark_at_scale, 0), "key", spark_at_scale.range(10, 48_000)
    )
    assert "Broadcast" not in final_plan(unmatched_df)


def test_as_of_join_selects_latest_effective_version(either_spark):
    rng = random.Random(2)
    keys = ["hot"] * 5 + ["a", "b", "c", None]
    dates = [
        None,
        date(1900, 1, 1),
        *(date(1969, 1, 1) + timedelta(16 * n) for n in range(60)),
    ]
    versions = [(rng.choice(keys), rng.choice(dates), n) for n in range(90)]
    events = [
        (key, day and day + timedelta(offset))
        for key in {*keys, "new"}
        for day in dates
        for offset in (-1, 0, 1)
    ]

    def get_effective_version(key, event_date):
        candidates = (
            v[1:]
            for v in versions
            if key and event_date and v[0] == key and v[1] and v[1] <= event_date
        )
        return max(candidates, default=(None, None))

    joined_df = join_as_of(
        table(either_spark, events, "key string, day date"),
        table(either_spark, versions, "key string, start date, id int"),
        key="key",
        day="day",
        start="start",
        ties=[F.desc("id")],
    )
    assert rows(joined_df) == Counter(
        (*event, *get_effective_version(*event)) for event in events
    )
