"""Pairwise comparison of nodes within arbitrarily large groups, split into tiles that each fit in one task.

Each group is hash-partitioned into blocks, and a pair of blocks is a *tile*. A node's ``side`` is 0 in a
diagonal tile (a block paired with itself), and -1 or 1 otherwise. Input rows have a ``node``, a group key
and ``blocks``, the number of blocks in that group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.rows import look_up, materialize_and_clean_shuffle
from starmill.operators.components import connected_components
from starmill.sources.scratch import materialize

# In a ring of up to this many blocks, every pair of blocks is adjacent.
RING_BLOCKS = 3


def build_all_tiles(nodes: DataFrame, group_col: str) -> DataFrame:
    """Build tiles that cover each node pair in a group exactly once. Tile count is quadratic in block count."""
    return _assign_tiles(
        nodes,
        group_col,
        _hash_to_block("blocks"),
        F.sequence(F.lit(0), F.col("blocks") - 1),
    )


def connect_groups(
    nodes: DataFrame,
    group_col: str,
    max_blocks: int,
    find_edges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return materialized edges with the same connectivity as running ``find_edges`` on ``build_all_tiles``.

    The first pass compares each block only with itself and its neighbours in a ring. This takes linear time
    and merges a group of near-duplicates into one *core* component. The second pass compares only the nodes
    outside the core with all other nodes. The first two columns are the edge endpoints.
    """
    block = _hash_to_block("blocks")
    adjacent_blocks = F.array_distinct(
        F.array(*(F.pmod(block + offset, "blocks") for offset in (-1, 0, 1)))
    )
    edges = materialize_and_clean_shuffle(
        find_edges(_assign_tiles(nodes, group_col, block, adjacent_blocks))
    )
    if max_blocks <= RING_BLOCKS:
        return edges

    components = connected_components(edges.select(edges.columns[:2])).toDF(
        "node", "component"
    )
    large_groups = look_up(
        nodes.filter(F.col("blocks") > RING_BLOCKS), components, "node", "left"
    )
    large_groups = materialize_and_clean_shuffle(
        large_groups.withColumn("component", F.coalesce("component", "node"))
    )
    non_core_fraction = 1 - F.max("count") / F.sum("count")
    core_components = materialize(
        large_groups.groupBy(group_col, "blocks", "component")
        .count()
        .groupBy(group_col, "blocks")
        .agg(
            F.max_by("component", "count").alias("core"),
            F.ceil(F.col("blocks") * non_core_fraction).alias("loose_blocks"),
        )
        .filter(F.col("loose_blocks") > 0)
        .drop("blocks")
    )
    in_core = F.col("component") == F.col("core")
    num_non_core_blocks = F.col("loose_blocks")
    block = F.when(in_core, num_non_core_blocks + block).otherwise(
        _hash_to_block("loose_blocks")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        num_non_core_blocks + F.when(in_core, 0).otherwise(F.col("blocks")) - 1,
    )
    remaining_tiles = _assign_tiles(
        large_groups.join(core_components, group_col), group_col, block, paired_blocks
    ).drop("component", "core", "loose_blocks")
    return materialize_and_clean_shuffle(edges.union(find_edges(remaining_tiles)))


def _hash_to_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks_col)


def _assign_tiles(
    nodes: DataFrame, group_col: str, block: Column, paired_blocks: Column
) -> DataFrame:
    other_block = F.col("other_block")
    return (
        nodes.withColumn("other_block", F.explode(paired_blocks))
        .withColumn(
            "tile",
            F.xxhash64(
                group_col, F.least(block, other_block), F.greatest(block, other_block)
            ),
        )
        .withColumn("side", F.signum(block - other_block).cast("int"))
        .drop(group_col, "blocks", "other_block")
    )
