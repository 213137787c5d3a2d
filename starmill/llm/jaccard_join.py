"""Jaccard similarity self-join on word shingles, with Bayesian pruning and exact verification.

1. Documents with identical shingle sets collapse into one *node*, so duplicates add no comparisons.
2. Nodes whose sketches share an LSH band are candidate pairs. Pairs that pass Bayesian pruning are grouped
   into *candidate components*. Only sketches are shuffled up to this point, and most nodes are singletons.
3. The remaining nodes' shingles are shuffled by component, and the unpruned pairs are verified exactly.

Pairs exist only inside tasks, which return one row per node. Large buckets and components are split into
``tiles``. Clustering a huge group of near-duplicates takes linear work; only counting its links does not.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.logic import total
from starmill.llm.arrays import merge_components, run_starts
from starmill.llm.minhash import (
    NUM_HASHES,
    SKETCH_TYPE,
    BayesianFilter,
    choose_band_width,
    compute_exact_jaccard,
    build_shingle_sets,
    sketch_of,
)
from starmill.llm.rows import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    look_up,
    deduplicate_by_group,
    materialize_and_clean_shuffle,
)
from starmill.llm.tasks import Columns, map_buckets, map_slices, repartition_if_small
from starmill.llm.tiles import build_all_tiles, connect_groups
from starmill.llm.words import to_bytes_and_offsets
from starmill.operators.components import connected_components
from starmill.sources.scratch import materialize, releases_scratch

# Approximate upper bounds on the number of nodes and shingles per block.
BLOCK_NODES = 1024
BLOCK_SHINGLES = 1 << 19

SKETCHES_PER_BUCKET = 1 << 15


def jaccard_join(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row. See ``link_documents``.

    ``n_links`` counts the other rows that are similar to this one. A class is a connected component of
    the similarity graph, identified by its smallest ``doc_id``. A row without links is a singleton class.
    """
    linked = look_up(
        select_keyed_texts(docs).select("row"),
        link_documents(docs, **options),
        "row",
        "left",
    )
    return linked.select(
        "row.doc_id",
        F.coalesce("keeper", "row")["doc_id"].alias("class_id"),
        F.nvl("class_size", F.lit(1)).alias("class_size"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per ``jaccard_join`` class, the one with the smallest ``doc_id``, with all its columns."""
    return deduplicate_by_group(
        docs, link_documents(docs, count_links=False, **options)
    )


@releases_scratch
def link_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-5,
    count_links: bool = True,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each distinct linked ``row`` with ``repeats``, ``n_links``, ``class_size`` and ``keeper`` (canonical row).

    Two rows are linked if their sets of lowercased ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. There are no false positives. The false negative rate is a few
    times ``tolerance`` at the threshold, and far lower for more similar pairs. If ``count_links`` is false,
    pairs already known to share a class may be skipped, and ``n_links`` is a lower bound.

    A text with fewer words forms one shingle. Null or wordless texts are never linked, even to each other.
    Duplicate rows are linked to each other, and a null id identifies a class only if it has no non-null id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    pruning = BayesianFilter(threshold, tolerance)
    texts = select_keyed_texts(docs)
    sketches = materialize(_compute_sketches(texts, shingle_words))
    nodes = materialize_and_clean_shuffle(
        sketches.groupBy("digest", "size", "sketch")
        .agg(F.min("row").alias("row"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidate_edges = _find_candidate_edges(
        nodes, choose_band_width(threshold, tolerance), pruning, block_nodes
    )
    members = materialize_and_clean_shuffle(
        nodes.drop("digest", "sketch").join(
            _with_roots(connected_components(candidate_edges)), "node"
        )
    )
    verify_fn = partial(_verify_tiles, threshold, pruning)
    links = _verify_links(
        texts, members, shingle_words, verify_fn, count_links, block_nodes
    )

    components = _with_roots(connected_components(links.select("node", "linked_to")))
    degrees = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    n_links = F.col("copies") - 1 + F.zeroifnull("links")
    linked_nodes = materialize(
        nodes.join(degrees, "node", "left")
        .select(
            "digest", F.coalesce("root", "node").alias("root"), n_links.alias("n_links")
        )
        .filter(F.col("n_links") > 0)
    )
    linked_rows = materialize(
        sketches.join(linked_nodes, "digest")
        .groupBy("row", "root", "n_links")
        .agg(F.count("*").alias("repeats"))
    )
    canonical_row = F.min_by("row", F.struct(F.col("row.doc_id").isNull(), "row"))
    class_stats = materialize(
        linked_rows.groupBy("root").agg(
            canonical_row.alias("keeper"), F.sum("repeats").alias("class_size")
        )
    )
    return linked_rows.join(class_stats, "root").drop("root")


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = build_shingle_sets(batch["text"], shingle_words)
        yield batch["row"], list(map(xxhash.xxh3_128_digest, sets)), list(
            map(len, sets)
        ), list(map(sketch_of, sets))

    schema = f"row {ROW_KEY_TYPE}, digest binary, size long, sketch binary"
    return map_slices(repartition_if_small(texts), sketch_batch, schema).filter(
        F.col("size") > 0
    )


def _find_candidate_edges(
    nodes: DataFrame, band_width: int, pruning: BayesianFilter, block_nodes: int
) -> DataFrame:
    """Return edges with the same connected components as the LSH candidate pairs that pass pruning."""
    band_bytes = band_width * SKETCH_TYPE.itemsize
    band_starts = F.explode(
        F.lit([band * band_bytes + 1 for band in range(NUM_HASHES // band_width)])
    )
    bucket = F.xxhash64("start", F.substring("sketch", F.col("start"), band_bytes))
    bands = nodes.withColumn("start", band_starts).select(
        "node", bucket.alias("bucket")
    )
    buckets = materialize_and_clean_shuffle(
        bands.groupBy("bucket")
        .agg(F.count("*").alias("nodes"))
        .filter(F.col("nodes") > 1)
        .withColumn("blocks", F.ceil(F.col("nodes") / block_nodes))
    )
    load, max_blocks = _estimate_tile_load(buckets, "nodes")

    def link_tiles(tiles: DataFrame) -> DataFrame:
        link_fn = partial(_link_candidate_pairs, pruning)
        return map_buckets(
            tiles, "tile", load / SKETCHES_PER_BUCKET, link_fn, "node long, other long"
        )

    node_buckets = look_up(bands, buckets, "bucket").groupBy("node")
    node_buckets = node_buckets.agg(
        F.collect_list(F.struct("bucket", "blocks")).alias("buckets")
    )
    members = node_buckets.join(nodes, "node").select(
        "node", "sketch", F.inline("buckets")
    )
    return connect_groups(members, "bucket", max_blocks, link_tiles)


def _link_candidate_pairs(pruning: BayesianFilter, lane: pa.Table) -> Columns:
    """Link candidates by comparing nodes within each tile at increasing offsets, vectorized across tiles.

    Already connected pairs are skipped, so a tile of near-duplicates finishes after a few offsets.
    """
    sketches = _to_sketch_matrix(lane)
    tile_starts = run_starts(lane["tile"].to_numpy())
    tile_sizes = np.diff(tile_starts, append=len(lane))
    tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
    labels = np.arange(len(lane))
    active = np.arange(len(lane))
    for offset in count(1):
        active = active[active + offset < tile_ends[active]]
        if not len(active):
            break
        unconnected = active[labels[active] != labels[active + offset]]
        merge_components(
            labels, *pruning.survivors(sketches, unconnected, unconnected + offset)
        )
        if offset.bit_count() == 1:
            has_multiple_components = np.repeat(
                np.maximum.reduceat(labels, tile_starts) > tile_starts, tile_sizes
            )
            active = active[has_multiple_components[active]]
    return _build_star_edges(lane["node"].to_numpy(), labels)


def _verify_links(
    texts: DataFrame,
    members: DataFrame,
    shingle_words: int,
    verify_fn: Callable[[pa.Table], Columns],
    count_links: bool,
    block_nodes: int,
) -> DataFrame:
    """Return a row per tile and linked ``node``, with its ``links`` count (including duplicates) and ``linked_to`` node."""
    num_blocks = F.ceil(
        F.greatest(F.count("*") / block_nodes, F.sum("size") / BLOCK_SHINGLES)
    )
    component_stats = materialize(
        members.groupBy("root").agg(
            F.least(num_blocks, F.count("*")).alias("blocks"),
            F.sum("size").alias("load"),
        )
    )
    load, max_blocks = _estimate_tile_load(component_stats, "load")
    assignments = materialize(
        members.join(component_stats, "root").select(
            "row", "node", "root", "blocks", "copies"
        )
    )
    passthrough_cols = ["node", "root", "blocks", "copies"]

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = build_shingle_sets(batch["text"], shingle_words)
        yield *(batch[name] for name in passthrough_cols), list(map(sketch_of, sets)), [
            hashes.tobytes() for hashes in sets
        ]

    def link_tiles(tiles: DataFrame) -> DataFrame:
        return map_buckets(
            tiles,
            "tile",
            load / BLOCK_SHINGLES,
            verify_fn,
            "node long, linked_to long, links long",
        )

    candidate_texts = (
        look_up(texts, assignments, "row").select(*passthrough_cols, "text").distinct()
    )
    schema = (
        "node long, root long, blocks long, copies long, sketch binary, shingles binary"
    )
    shingled = map_slices(candidate_texts, shingle_batch, schema)
    if count_links:
        return materialize_and_clean_shuffle(
            link_tiles(build_all_tiles(shingled, "root"))
        )
    return connect_groups(shingled, "root", max_blocks, link_tiles)


def _verify_tiles(threshold: float, pruning: BayesianFilter, lane: pa.Table) -> Columns:
    sketches = _to_sketch_matrix(lane)
    sides = lane["side"].to_numpy()
    copies = lane["copies"].to_numpy()
    data, offsets = to_bytes_and_offsets(lane["shingles"])
    sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
    labels = np.arange(len(lane))
    link_counts = np.zeros(len(lane), np.int64)
    for tile in np.split(np.arange(len(lane)), run_starts(lane["tile"].to_numpy())[1:]):
        rank = sides[tile] if sides[tile[0]] else tile
        left, right = pruning.survivors(
            sketches, *tile[np.array(np.nonzero(rank[:, None] < rank))]
        )
        if len(left):
            is_link = compute_exact_jaccard(sets, left, right) >= threshold
            left, right = left[is_link], right[is_link]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            merge_components(labels, left, right)
    return (
        *_build_star_edges(lane["node"].to_numpy(), labels),
        link_counts[link_counts > 0],
    )


def _estimate_tile_load(groups: DataFrame, size_col: str) -> tuple[int, int]:
    """Return the total of ``size_col`` over all possible tiles, and the maximum block count of any group."""
    return groups.agg(
        total(F.col(size_col) * F.col("blocks")), F.zeroifnull(F.max("blocks"))
    ).first()


def _build_star_edges(
    nodes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each node to the smallest node in its component, excluding singletons."""
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    is_connected = np.bincount(labels, minlength=len(labels))[labels] > 1
    return nodes[is_connected], min_nodes[labels[is_connected]]


def _to_sketch_matrix(lane: pa.Table) -> np.ndarray:
    return (
        to_bytes_and_offsets(lane["sketch"])[0]
        .view(SKETCH_TYPE)
        .reshape(-1, NUM_HASHES)
    )


def _with_roots(components: DataFrame) -> DataFrame:
    return materialize(components.union(components.select("root", "root").distinct()))
