"""Cube aggregation over every subset of the given dimensions, with an exact distinct count."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.logic import total
from starmill.sources.scratch import materialize, releases_scratch


@releases_scratch
def cube_with_distinct(
    df: DataFrame, axes: Sequence[str], key: str, value: str
) -> DataFrame:
    """Compute ``rows``, distinct ``keys`` and the ``total`` of ``value`` per cell and ``level`` (Spark's grouping id).

    A distinct count in a plain cube shuffles every row once per grouping set. Instead, each key is reduced to
    its ``footprint``, the set of finest-grain cells it appears in, and only distinct footprints are rolled
    up. The ``axes`` columns should have low cardinality to keep the footprint size bounded.
    """
    facts = materialize(df.select(*axes, key, value))
    footprints = (
        facts.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(F.struct(*axes))).alias("cells"))
        .groupBy("cells")
        # Identify each footprint by its hash to avoid copying a large array to every exploded row.
        .agg(
            F.sha2(F.to_json("cells"), 256).alias("footprint"),
            F.count("*").alias("keys"),
        )
        .select("footprint", "keys", F.inline("cells"))
    )
    base_aggregates = facts.groupBy(*axes).agg(
        F.count("*").alias("rows"), F.sum(value).alias("total")
    )
    grouping_sets = [
        [*subset, "footprint"]
        for size in range(len(axes) + 1)
        for subset in combinations(axes, size)
    ]
    return (
        footprints.unionByName(base_aggregates, allowMissingColumns=True)
        .groupingSets(grouping_sets, "footprint", *axes)
        .agg(
            F.grouping_id().alias("level"),
            F.max("keys").alias("keys"),
            *(F.sum(name).alias(name) for name in ("rows", "total")),
        )
        .groupBy("level", *axes)
        .agg(*(total(name).alias(name) for name in ("rows", "keys", "total")))
    )
