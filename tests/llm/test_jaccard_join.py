import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from starmill.llm import minhash
from starmill.llm.jaccard_join import drop_near_duplicates, jaccard_join
from starmill.llm.tiles import connect_groups
from starmill.operators.components import connected_components
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, apply_random_edits, random_text


def brute_force_jaccard_join(records):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for node, (_, text) in enumerate(records):
        words = (text or "").lower().encode().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(node)
    degrees = Counter()
    clusters = [{node} for node in range(len(records))]
    for left, right in {
        pair
        for nodes in set(map(tuple, inverted_index.values()))
        for pair in combinations(nodes, 2)
    }:
        if 5 * len(shingle_sets[left] & shingle_sets[right]) >= 4 * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            degrees.update([left, right])
            for node in (merged := clusters[left] | clusters[right]):
                clusters[node] = merged
    cluster_ids = [
        min({records[node][0] for node in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (doc_id, cluster_ids[n], len(clusters[n]), degrees[n])
        for n, (doc_id, _) in enumerate(records)
    )


def build_corpus():
    rng = random.Random(8)
    original = random_text(rng, 150)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    while len(chain) < 8:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(90)
    ] + chain
    texts += [f"{passage} {random_text(rng, rng.randint(5, 60))}" for _ in range(60)]
    texts += [
        long_text := random_text(rng, 30_000),
        apply_random_edits(rng, long_text, 300),
        "Two  words",
        "two\nWORDS",
        "two words more",
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    return [*enumerate(texts), (None, "two words"), *EDGE_CASE_ROWS]


def test_degrees_and_clusters_match_brute_force_when_groups_span_blocks(spark_at_scale):
    assert rows(
        jaccard_join(documents(spark_at_scale, build_corpus()), block_nodes=16)
    ) == brute_force_jaccard_join(build_corpus())


def test_clusters_match_brute_force_when_edges_are_not_counted(spark):
    records = [
        record
        for record in build_corpus()
        if record[0] is not None and 0 <= record[0] < 1000
    ]
    deduplicated = drop_near_duplicates(documents(spark, records), block_nodes=4)
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        {row[1] for row in brute_force_jaccard_join(records)}
    )


def test_dense_group_is_connected_with_linear_work(spark):
    tile_row_counts = []

    def link_all_but_node_0(tiles):
        tile_row_counts.append(tiles.count())
        linked = tiles.filter("node > 0")
        return linked.join(
            linked.groupBy("tile").min("node").toDF("tile", "other"), "tile"
        ).select("node", "other")

    members = spark.range(2000).selectExpr("id AS node", "7 AS bucket", "50L AS blocks")
    components = connected_components(
        connect_groups(members, "bucket", 50, link_all_but_node_0)
    )
    assert rows(components) == Counter((node, 1) for node in range(2, 2000))
    assert tile_row_counts == [3 * 2000, 1999 + 51]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    records = [
        (2, "a b c d e f g h"),
        (1, "a b c d e f g h i"),
        (3, "other"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, records)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id", "text")) == Counter(set(records[1:]))


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**20 * (1 - similarity) ** 12
    assert minhash.posterior_tail_probability(0.8, 32)[20] == pytest.approx(
        density[similarity >= 0.8].sum() / density.sum()
    )


@pytest.mark.parametrize(("common", "survivors"), [(160, 2000), (80, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(common, survivors):
    unions = np.random.default_rng(9).integers(2**64, size=(2000, 200), dtype=np.uint64)
    size = (200 + common) // 2
    sketches = [
        minhash.sketch_of(subset)
        for union in unions
        for subset in (union[:size], union[-size:])
    ]
    matrix = np.frombuffer(b"".join(sketches), minhash.SKETCH_TYPE).reshape(4000, -1)
    match_rates = (matrix[::2] == matrix[1::2]).mean(axis=1)
    similarity = common / 200
    assert match_rates.mean() == pytest.approx(similarity, abs=0.005)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / minhash.NUM_HASHES, rel=0.15
    )
    left_indices = np.arange(0, 4000, 2)
    assert (
        len(
            minhash.BayesianFilter(0.8, 1e-5).survivors(
                matrix, left_indices, left_indices + 1
            )[0]
        )
        == survivors
    )
