"""Test connected components, frequent pairs and frequent itemsets against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from starmill.operators.baskets import find_frequent_pairs, frequent_sets
from starmill.operators.components import connected_components
from tests.helpers import rows, table


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def generate_basket_lines(seed, basket_sizes, items):
    rng = random.Random(seed)
    lines = [
        (f"b{n}", f"i{rng.randrange(items)}")
        for n, size in enumerate(basket_sizes)
        for _ in range(size)
    ]
    return [*lines, (None, "i1"), ("b0", None), ("only null", None)]


def group_into_baskets(lines):
    baskets = defaultdict(set)
    for basket, item in lines:
        if basket and item:
            baskets[basket].add(item)
    return [sorted(items) for items in baskets.values()]


def test_connected_components_match_reference_for_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(-50, 50), 100)),
        *((500, n) for n in range(400, 480)),
        *(
            (rng.randrange(1_000, 1_100), rng.randrange(1_000, 1_100))
            for _ in range(50)
        ),
        (7_000, 7_000),
    ]
    assert rows(
        connected_components(table(spark, edges, "a bigint, b bigint"))
    ) == reference_connected_components(edges)


@pytest.mark.parametrize(
    ("min_baskets", "block_items"), [(3, 500), (3, 4), (1, 4), (2, 10)]
)
def test_frequent_pairs_are_exact_regardless_of_block_size(
    spark_at_scale, min_baskets, block_items
):
    lines = generate_basket_lines(
        4, [1, 2, 3, 5] * 20 + [20, 20, 30, 60, 200], items=40
    )
    baskets = group_into_baskets(lines)
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    pairs_df = find_frequent_pairs(
        table(spark_at_scale, lines, "basket string, item string"),
        min_baskets,
        block_items,
    )
    assert rows(pairs_df) == Counter(
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )


def test_frequent_pairs_avoid_quadratic_expansion_of_large_basket(spark):
    items_df = spark.range(100_000).toDF("item")
    pair_basket_ids = [
        F.concat_ws("-", F.lit(prefix), F.floor(F.col("item") / 2)) for prefix in "ab"
    ]
    basket_items_df = items_df.select(
        F.explode(F.array(F.lit("huge"), *pair_basket_ids)).alias("basket"), "item"
    )
    assert rows(
        find_frequent_pairs(basket_items_df, 3).groupBy("baskets").count()
    ) == Counter([(3, 50_000)])


@pytest.mark.parametrize(
    ("min_support", "min_baskets", "needed"),
    [(0.07, 2, 7), (0.01, 9, 9), (0.5, 500, 500)],
)
def test_frequent_itemsets_are_exact_at_support_threshold(
    spark, min_support, min_baskets, needed
):
    lines = generate_basket_lines(5, [1, 3, 5, 8] * 25, items=8)
    counts = Counter(
        subset
        for basket in group_into_baskets(lines)
        for size in range(1, 9)
        for subset in combinations(basket, size)
    )
    itemsets = frequent_sets(
        table(spark, lines, "basket string, item string"), min_support, min_baskets
    ).collect()
    assert {
        tuple(sorted(row["items"])): (row.baskets, row.support) for row in itemsets
    } == {subset: (n, n / 100) for subset, n in counts.items() if n >= needed}
