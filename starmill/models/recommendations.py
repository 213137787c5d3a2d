"""Top-k recommendations of current products that a customer has not purchased yet.

A purchase is modelled in two steps: the customer picks a category, based on their own history and a
global prior, and then a product by its popularity in that category. The score is the joint probability.

An exact top-k does not require scoring every product. Scores are monotonic in popularity within each
category, and also across all categories the customer has not purchased from. It is therefore enough to
scan the popularity ranking of each purchased category, and the global ranking, to a depth of k plus
the number of products the customer has already purchased in that ranking.

Candidates far outnumber purchases, so they are generated, scored and reduced to the top k in the task
that holds the customer's purchases. Only the candidates of skewed (catch-all) accounts are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.logic import asc_nulls_last_columns, total
from starmill.operators.joins import Lookup, enrich
from starmill.operators.ordering import number_rows
from starmill.operators.skew import bounded_partitions, shuffle_partitions
from starmill.operators.versions import first_per_key, top_per_key
from starmill.plans.inputs import open_silver
from starmill.plans.star import current_products
from starmill.schemas import CUSTOMERS, DOUBLE, PRODUCTS, SALES
from starmill.session import run_in_parallel
from starmill.sources.scratch import materialize

# Accounts with more products than this are skewed. Their candidates are split across tasks in chunks of this size.
RUN_LENGTH = 10_000

CANDIDATES_PER_TASK = 1_000_000


def recommend(
    customers: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    limit: int,
    prior_weight: float | None = None,
    prior_bounds: tuple[float, float] = (0.5, 1_000.0),
) -> DataFrame:
    """Return the top ``limit`` unpurchased products for each cleansed customer. New customers get the best sellers.

    ``prior_weight`` is the global prior's pseudocount, in purchases. By default it is estimated and clamped to
    ``prior_bounds``: the raw estimate is 0 if no customer switches category, and infinite if none has a preference.
    """
    sales_lines = sales.select("sls_cust_id", "sls_prd_key").toDF(
        "customer_id", "product_number"
    )
    purchases = materialize(sales_lines.dropna().distinct())
    catalogue = _rank_catalogue(products, purchases)
    product_lookup = Lookup(
        catalogue.select("product_number", "cat_id", "rank"), "product_number"
    )
    purchased = materialize(
        enrich(purchases, product_lookup, how="inner").drop("product_number")
    )

    preferences, histories, categories = _summarise_purchases(
        customers, purchased, catalogue
    )
    total_weight, concentration = _compute_popularity_stats(categories)
    prior_weight = prior_weight or _estimate_prior_weight(
        preferences, concentration, *prior_bounds
    )

    ranges, index = _generate_candidates(
        preferences,
        histories,
        categories,
        catalogue,
        prior_weight / total_weight,
        limit,
    )
    regular_top_k, skewed_top_k = (
        _select_top_unpurchased(entries, group_index, limit).join(
            histories, "customer_id"
        )
        for entries, group_index in _split_skewed_customers(
            ranges, index, purchased, preferences
        )
    )
    top_k = materialize(regular_top_k.unionByName(skewed_top_k))
    product_names = catalogue.select("rank", "product_number", "product_name")
    recommended_products = materialize(
        product_names.join(top_k.select("rank").distinct(), "rank", "left_semi")
    )
    return enrich(top_k, Lookup(recommended_products, "rank")).select(
        "customer_id",
        "recommendation_rank",
        "product_number",
        "product_name",
        (F.col("merit") / (F.col("owned") + prior_weight)).alias("score"),
    )


def product_recommendations(
    spark: SparkSession, source: str, limit: int = 10
) -> DataFrame:
    """Rank the current products each customer has not purchased by purchase probability, keeping the top ``limit``."""
    silver = open_silver(spark, source)
    return recommend(silver[CUSTOMERS], silver[PRODUCTS], silver[SALES], limit)


def _rank_catalogue(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Number current products by global popularity (``rank``) and by category, then popularity (``place``)."""
    latest_first = [
        F.desc_nulls_last("prd_start_dt"),
        *asc_nulls_last_columns("cat_id", "prd_nm"),
    ]
    deduped = first_per_key(
        current_products(products), ["prd_key"], latest_first
    ).select(
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        "cat_id",
    )
    buyer_counts = purchases.groupBy("product_number").agg(F.count("*").alias("buyers"))
    # Add-one smoothing gives unsold products a nonzero probability.
    weighted = deduped.join(buyer_counts, "product_number", "left").withColumn(
        "weight", F.zeroifnull("buyers") + 1
    )
    ranked = number_rows(weighted, [F.desc("weight"), F.col("product_number")], "rank")
    return number_rows(ranked, asc_nulls_last_columns("cat_id", "rank"), "place")


def _summarise_purchases(
    customers: DataFrame, purchased: DataFrame, catalogue: DataFrame
) -> list[DataFrame]:
    """Return product counts per (customer, category) and per customer, and category weights and ``place`` ranges."""
    product_count = F.count("*").alias("owned")
    preferences = purchased.groupBy("customer_id", "cat_id").agg(product_count)
    ids = customers.select(F.col("cst_id").alias("customer_id"))
    histories = ids.join(
        purchased.groupBy("customer_id").agg(product_count), "customer_id", "left"
    ).fillna(0, ["owned"])
    categories = catalogue.groupBy("cat_id").agg(
        F.sum("weight").alias("category_weight"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    return run_in_parallel(
        purchased.sparkSession, materialize, [preferences, histories, categories]
    )


def _compute_popularity_stats(categories: DataFrame) -> tuple[float, float]:
    """Return the catalogue's total weight and the probability that two random purchases share a category."""
    weight = F.col("category_weight").cast(DOUBLE)
    total_weight, sum_of_squares = categories.agg(
        F.sum(weight), F.sum(weight * weight)
    ).first()
    return (
        (total_weight, sum_of_squares / total_weight**2) if total_weight else (1.0, 1.0)
    )


def _estimate_prior_weight(
    preferences: DataFrame, concentration: float, min_weight: float, max_weight: float
) -> float:
    """Estimate the Dirichlet prior weight by the method of moments. Above-chance category loyalty lowers it."""
    count = F.col("owned").cast(DOUBLE)
    repeat_rate = F.try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    loyalty = (
        preferences.groupBy("customer_id")
        .agg(repeat_rate.alias("share"))
        .agg(F.round(F.avg("share"), 9))
        .first()[0]
    )
    if loyalty is None or loyalty <= concentration:
        return max_weight
    return min(max((1 - loyalty) / (loyalty - concentration), min_weight), max_weight)


def _generate_candidates(
    preferences: DataFrame,
    histories: DataFrame,
    categories: DataFrame,
    catalogue: DataFrame,
    prior: float,
    limit: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's candidate ranges (``first`` to ``last``) and the product index they refer to.

    The index has two positions per product: its ``place``, and its global ``rank`` offset by the catalogue size.
    """
    offset = catalogue.count()
    index = catalogue.select(
        F.explode(F.array("place", F.col("rank") + offset)).alias("position"),
        "rank",
        "weight",
    )
    category_ranges = enrich(
        preferences, Lookup(categories, "cat_id"), how="inner"
    ).select(
        "customer_id",
        (prior + F.col("owned") / F.col("category_weight")).alias("affinity"),
        "first",
        F.least("last", F.col("first") + F.col("owned") + limit - 1).alias("last"),
    )
    global_ranges = histories.withColumns(
        {
            "affinity": F.lit(prior),
            "first": F.lit(offset + 1),
            "last": offset + F.col("owned") + limit,
        }
    )
    return category_ranges.unionByName(global_ranges.drop("owned")), index


def _split_skewed_customers(
    ranges: DataFrame, index: DataFrame, purchased: DataFrame, preferences: DataFrame
) -> list[tuple[DataFrame, DataFrame]]:
    """Split candidate ranges and ``bought`` ranks into regular and skewed customers, each with its product index.

    Regular customers only need the top of each ranking, which can be broadcast even when the full index is too large.
    """
    counts = preferences.groupBy("customer_id").agg(F.sum("owned").alias("owned"))
    skewed_ids = Lookup(
        materialize(counts.filter(F.col("owned") > RUN_LENGTH).select("customer_id")),
        "customer_id",
    )
    purchased_ranks = purchased.select("customer_id", F.col("rank").alias("bought"))

    def union_purchases(group_ranges: DataFrame, how: str) -> DataFrame:
        return group_ranges.unionByName(
            enrich(purchased_ranks, skewed_ids, how=how), allowMissingColumns=True
        )

    regular = enrich(ranges, skewed_ids, how="left_anti")
    length = F.col("last") - F.col("first") + 1
    bounds = materialize(
        regular.groupBy("first").agg(
            F.max("last").alias("last"), F.sum(length).alias("candidates")
        )
    )
    positions = bounds.select(F.explode(F.sequence("first", "last")).alias("position"))
    pruned_index = materialize(
        index.join(materialize(positions), "position", "left_semi")
    )
    num_partitions = bounded_partitions(
        ranges, bounds.agg(total("candidates")).first()[0], CANDIDATES_PER_TASK
    )

    chunks = (
        enrich(ranges, skewed_ids, how="left_semi")
        .withColumn("first", F.explode(F.sequence("first", "last", F.lit(RUN_LENGTH))))
        .withColumn("last", F.least("last", F.col("first") + RUN_LENGTH - 1))
    )
    return [
        (
            union_purchases(regular, "left_anti").repartition(
                num_partitions, "customer_id"
            ),
            pruned_index,
        ),
        (
            union_purchases(chunks, "left_semi").repartition(
                shuffle_partitions(chunks), "customer_id", "first", "bought"
            ),
            index,
        ),
    ]


def _select_top_unpurchased(
    entries: DataFrame, index: DataFrame, limit: int
) -> DataFrame:
    """Return each customer's top unpurchased candidates, with an unnormalized score in ``merit``.

    A single aggregation deduplicates a product's two index entries and identifies products already purchased.
    """
    candidates = entries.withColumn(
        "position", F.explode_outer(F.sequence("first", "last"))
    )
    unpurchased = (
        enrich(candidates, Lookup(index, "position"))
        .groupBy("customer_id", F.coalesce("rank", "bought").alias("rank"))
        .agg(
            F.max(F.col("affinity") * F.col("weight")).alias("merit"),
            F.count("bought").alias("times_owned"),
        )
        .filter(F.col("rank").isNotNull() & (F.col("times_owned") == 0))
    )
    return top_per_key(
        unpurchased,
        ["customer_id"],
        [F.desc("merit"), F.col("rank")],
        limit,
        "recommendation_rank",
    )
