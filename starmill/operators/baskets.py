"""Exact market-basket counts. Input rows are ``(basket, item)``; duplicates and nulls are ignored."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.logic import total
from starmill.operators.frames import union_all
from starmill.operators.joins import Lookup, enrich
from starmill.operators.skew import shuffle_partitions
from starmill.operators.versions import top_per_key
from starmill.session import run_in_parallel
from starmill.sources.scratch import materialize, releases_scratch

# Larger baskets are split into blocks of about this size to distribute pair generation across tasks.
BLOCK_ITEMS = 500


@releases_scratch
def frequent_sets(
    memberships: DataFrame, min_support: float, min_baskets: int
) -> DataFrame:
    """Find all itemsets that meet both the ``min_support`` fraction and the ``min_baskets`` count.

    Returns the sorted ``items``, ``baskets`` and ``support``. Identical baskets are merged, and each pass extends
    only frequent itemsets. Unlike FP-growth, no task holds all baskets containing a common item.
    Intended for low-cardinality items, such as categories, which keeps basket size bounded.
    """
    basket_items = (
        memberships.dropna()
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("rest"))
    )
    baskets = materialize(
        basket_items.groupBy("rest").agg(F.count("*").alias("baskets"))
    )
    basket_count = baskets.agg(total("baskets")).first()[0]
    min_count = max(math.ceil(Fraction(str(min_support)) * basket_count), min_baskets)

    itemsets = []
    prefixes = baskets.withColumn("items", F.slice("rest", 1, 0))
    while not itemsets or not prefixes.isEmpty():
        candidates = prefixes.select(
            "*", F.posexplode("rest").alias("place", "item")
        ).select(
            F.concat("items", F.array("item")).alias("items"),
            _slice_after("rest", "place").alias("rest"),
            "baskets",
        )
        counts = candidates.groupBy("items").agg(F.sum("baskets").alias("baskets"))
        itemsets.append(materialize(counts.filter(F.col("baskets") >= min_count)))
        prefixes = materialize(
            candidates.filter(F.size("rest") > 0).join(
                itemsets[-1], "items", "left_semi"
            )
        )
    return union_all(itemsets).withColumn(
        "support", F.try_divide("baskets", F.lit(basket_count))
    )


def find_frequent_pairs(
    memberships: DataFrame, min_baskets: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Find the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    Also returns ``baskets``, ``baskets_a``, ``baskets_b`` and ``lift``. Infrequent items are pruned
    first, and an oversized basket is never expanded into all of its pairs.
    """
    basket_items = materialize(memberships.dropna().distinct())
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    sizes, items = run_in_parallel(
        basket_items.sparkSession, materialize, [sizes, items]
    )
    basket_count, max_size = sizes.agg(F.count("*"), F.max("size")).first()

    eligible = enrich(
        basket_items, Lookup(items.select("item"), "item"), how="left_semi"
    )
    if (max_size or 0) <= block_items:
        counts = _count(_pair_within_blocks(_collect_item_lists(eligible, "basket")))
    else:
        large_baskets = Lookup(sizes.filter(F.col("size") > block_items), "basket")
        counts = _count_pairs_with_prefix_filter(
            materialize(enrich(eligible, large_baskets)), min_baskets, block_items
        )

    pairs = enrich(
        materialize(counts.filter(F.col("baskets") >= min_baskets)),
        *(
            Lookup(items.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}")
            for side in "ab"
        ),
    )
    marginal_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.withColumn(
        "lift", F.col("baskets") * float(basket_count) / marginal_product
    )


def _count_pairs_with_prefix_filter(
    basket_items: DataFrame, min_baskets: int, block_items: int
) -> DataFrame:
    """Count pairs using prefix filtering. In ``basket_items``, ``size`` is non-null only for large baskets.

    Each item's ``min_baskets - 1`` largest baskets (its suffix) are excluded from candidate generation. A frequent
    pair still co-occurs in its smallest shared basket, so only candidate pairs are checked against the suffixes.
    """
    large_basket_items = basket_items.filter(F.col("size").isNotNull())
    suffixes = top_per_key(
        large_basket_items,
        ["item"],
        [F.desc("size"), F.col("basket")],
        min_baskets - 1,
        "rank",
    )
    suffixes = materialize(suffixes.select("basket", "item"))

    num_blocks = F.coalesce(F.ceil(F.col("size") / block_items), F.lit(1))
    prefixes = basket_items.join(suffixes, ["basket", "item"], "left_anti").withColumns(
        {"blocks": num_blocks, "block": F.pmod(F.xxhash64("item"), num_blocks)}
    )
    item_lists = _collect_item_lists(prefixes, "basket", "blocks", "block")
    candidates = materialize(
        _count(
            _pair_within_blocks(item_lists).unionByName(_pair_across_blocks(item_lists))
        )
    )

    baskets_by_item = suffixes.groupBy("item").agg(F.collect_list("basket"))
    enriched = enrich(
        candidates,
        *(
            Lookup(baskets_by_item.toDF(f"item_{s}", f"held_{s}"), f"item_{s}")
            for s in "ab"
        ),
    )
    suffix_baskets = F.coalesce(F.array_union("held_a", "held_b"), "held_a", "held_b")
    other_item = F.when(
        F.array_contains("held_a", F.col("basket")), F.col("item_b")
    ).otherwise(F.col("item_a"))
    probes = enriched.withColumn("basket", F.explode(suffix_baskets)).withColumn(
        "item", other_item
    )
    matches = probes.join(large_basket_items, ["basket", "item"], "left_semi").select(
        "item_a", "item_b", F.lit(1)
    )
    return (
        candidates.union(matches)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _collect_item_lists(basket_items: DataFrame, *group_cols: str) -> DataFrame:
    return basket_items.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _pair_within_blocks(item_lists: DataFrame) -> DataFrame:
    exploded = item_lists.select(
        "items", F.posexplode("items").alias("place", "item_a")
    )
    return exploded.select(
        "item_a", F.explode(_slice_after("items", "place")).alias("item_b")
    )


def _pair_across_blocks(item_lists: DataFrame) -> DataFrame:
    """Pair items across a basket's blocks. Each block pair has its own join key, to spread work across tasks."""
    block = F.col("block")
    other_block = F.col("partner")
    join_keys = ["basket", "low", "high"]
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = item_lists.filter(F.col("blocks") > 1).withColumn("partner", block_ids)
    left = (
        replicated.filter(block < other_block)
        .select("basket", block, other_block, "items")
        .toDF(*join_keys, "ones")
    )
    right = (
        replicated.filter(block > other_block)
        .select("basket", other_block, block, "items")
        .toDF(*join_keys, "others")
    )
    # The lists are small but explode into many pairs, so Spark must not broadcast or coalesce them.
    joined = (
        left.repartition(shuffle_partitions(item_lists), *join_keys)
        .hint("shuffle_merge")
        .join(right, join_keys)
    )
    pairs = joined.withColumn("one", F.explode("ones")).select(
        "one", F.explode("others").alias("other")
    )
    return pairs.select(
        F.least(*pairs).alias("item_a"), F.greatest(*pairs).alias("item_b")
    )


def _slice_after(array_col: str, index_col: str) -> Column:
    return F.slice(array_col, F.col(index_col) + 2, F.size(array_col))


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))
