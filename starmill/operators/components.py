"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the graph diameter, and the edge count never increases.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import Lookup, enrich
from starmill.sources.scratch import materialize, releases_scratch


def link_by_shared_token(df: DataFrame, node_col: str, token_col: str) -> DataFrame:
    """Build an edge from each node to the smallest node with the same token, avoiding all-pairs expansion."""
    min_nodes = df.groupBy(token_col).agg(F.min(node_col).alias("_smallest"))
    return enrich(df, Lookup(min_nodes, token_col), how="inner").select(
        node_col, "_smallest"
    )


@releases_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the two-column ``edges`` to its ``root``, the smallest node in its component."""
    pairs = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    links = materialize(
        pairs.select(
            F.greatest(*pairs).alias("node"), F.least(*pairs).alias("root")
        ).distinct()
    )
    steps = cycle([_small_star, _large_star])
    while not _has_converged(links):
        links = materialize(next(steps)(links).distinct())
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its current root, if there is one."""
    parents = links.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    return enrich(links, Lookup(parents, "root")).select(
        "node", F.coalesce("onward", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root and attach its other roots to that root."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        enrich(links, Lookup(min_roots, "node"))
        .select(source_node, "smallest")
        .toDF("node", "root")
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    endpoints = links.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "id", "points"
        )
    )
    degrees = endpoints.groupBy("id").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter(F.col("points") & (F.col("links") > 1)).isEmpty()
