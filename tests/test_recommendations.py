"""Tests for shuffle volume and skew handling when scoring recommendation candidates."""

import random

from starmill.models import recommendations
from starmill.sources.scratch import materialize
from tests.helpers import rows, table

PURCHASES = [
    (customer, f"P{n}")
    for customer in range(200)
    for n in random.Random(customer).sample(range(150), 10)
]


def get_recommendations(spark, purchases):
    products = [
        (f"P{n}", f"Product {n}", f"C{n % 6}" if n % 6 else None, None, None)
        for n in range(150)
    ]
    return recommendations.recommend(
        table(spark, [(n,) for n in range(1, 210)], "cst_id int"),
        table(
            spark,
            products,
            "prd_key string, prd_nm string, cat_id string, prd_start_dt date, prd_end_dt date",
        ),
        table(spark, purchases, "sls_cust_id int, sls_prd_key string"),
        limit=10,
    )


def get_shuffle_row_counts(node):
    """Yield the number of rows written by each shuffle in an executed physical plan."""
    if node.nodeName() == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from get_shuffle_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        yield from get_shuffle_row_counts(node.plan())
    for n in range(node.children().size()):
        yield from get_shuffle_row_counts(node.children().apply(n))


def test_candidates_for_non_skewed_customers_are_not_shuffled(spark, monkeypatch):
    shuffle_row_counts = []

    def materialize_with_metrics(df):
        df.collect()
        shuffle_row_counts.extend(
            get_shuffle_row_counts(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df)

    monkeypatch.setattr(recommendations, "materialize", materialize_with_metrics)
    assert get_recommendations(spark, PURCHASES).count() == 2_090
    assert max(shuffle_row_counts) < 2 * len(PURCHASES)


def test_splitting_skewed_customers_does_not_change_recommendations(
    either_spark, monkeypatch
):
    purchases = PURCHASES + [
        (customer, f"P{n}")
        for customer, count in ((0, 90), (1, 145), (2, 60))
        for n in range(count)
    ]
    unsplit_rows = rows(get_recommendations(either_spark, purchases))
    monkeypatch.setattr(recommendations, "RUN_LENGTH", 12)
    assert rows(get_recommendations(either_spark, purchases)) == unsplit_rows
