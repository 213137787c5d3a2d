import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmill.llm.mixing import run_flight_phase, mix_sources, plan_mix
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

SCHEMA = "doc_id long, text string, source string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(6)
    sizes = rng.choice([0.0, 3, 3, 40, 900], 30)
    probabilities = rng.random(30)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng, leave=2) for _ in range(1000)]
    )
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert (samples % 1 != 0).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.06)


def test_sources_meet_word_and_document_targets(spark_at_scale):
    rng = random.Random(7)
    sources = ["hot"] * 6 + ["Z", "é", None]
    records = [
        (n, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for n in range(900)
    ]
    records += [(*record, "hot") for record in EDGE_CASE_ROWS]
    options = {"weights": (1, 3, 1), "budget": 0.8, "block_rows": 100}
    plan = plan_mix(documents(spark_at_scale, records, SCHEMA), **options)

    by_source = defaultdict(list)
    for row in plan.collect():
        by_source[row.source].append(row)
    assert Counter(
        row.row.doc_id for group in by_source.values() for row in group
    ) == Counter(r[0] for r in records)
    for group in by_source.values():
        rate = group[0].target / group[0].source_size
        assert {row.copies for row in group} <= {int(rate), int(rate) + 1}
        assert sum(row.copies * row.size for row in group) == pytest.approx(
            group[0].target, rel=0.002
        )
        assert sum(row.copies for row in group) == pytest.approx(
            rate * len(group), abs=2
        )
    assert rows(plan) == rows(
        plan_mix(
            documents(spark_at_scale, records[::-1], SCHEMA).coalesce(1), **options
        )
    )


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    # The 1,500-word budget is first split 500/167/333/500. "a" and null are capped immediately, "b" in the next round.
    sizes = {"a": 10, "b": 200, "c": 790, None: 0}
    records = [
        (n, "w w\n" * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(documents(spark, records, SCHEMA), (3, 1, 2), budget=1.5)
    assert rows(plan.select("source", "source_size", "target", "copies")) == Counter(
        [
            ("a", 10, 20.0, 2),
            ("b", 200, 400.0, 2),
            ("c", 790, 1080.0, 1),
            (None, 0, 0.0, 0),
        ]
    )


def test_mix_sources_upsamples_full_rows(spark):
    docs = documents(
        spark,
        [(1, "w w", "a"), (1, "w w", "a"), (2, "w", None), (3, "w " * 5, "unwanted")],
        SCHEMA,
    )
    mix = mix_sources(docs, {"a": 4, None: 1})
    assert mix.columns == [*docs.columns, "_copy"]
    assert rows(mix.select("doc_id", "_copy")) == Counter(
        [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2)]
    )
