import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm.gru import ForwardPass, init_parameters
from starmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.helpers import rows, table
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_ROWS,
    documents,
    random_toxic_text,
    random_text,
    random_words,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    records = [
        (n, random_toxic_text(rng, 80) if n % 4 == 0 else random_text(rng, 80))
        for n in range(160)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(160)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (9001, 0),
        (9002, 1),
    ]
    return train_toxicity(
        documents(spark, records + EDGE_CASE_ROWS), table(spark, labels, LABEL_SCHEMA)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    parameters = {
        name: value.astype(float) for name, value in init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    weights = rng.normal(size=4)
    input_mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    attention_mask = np.arange(5)[:, None] < [3, 3, 1, 2]
    gradients, d_inputs = ForwardPass(
        parameters, inputs, input_mask, attention_mask
    ).backward(weights)
    for values, gradient in [
        (inputs, d_inputs),
        *((parameters[name], gradients[name]) for name in parameters),
    ]:
        for index in np.ndindex(values.shape):
            baseline = (
                ForwardPass(parameters, inputs, input_mask, attention_mask).logits
                @ weights
            )
            values[index] += 1e-7
            slope = (
                ForwardPass(parameters, inputs, input_mask, attention_mask).logits
                @ weights
                - baseline
            ) / 1e-7
            assert slope == pytest.approx(gradient[index], abs=1e-4)


def test_detects_insult_at_any_position(model):
    clean_words = random_words(random.Random(17), 90)
    texts = [
        " ".join([*clean_words[:position], INSULTS[0], *clean_words[position:]])
        for position in range(91)
    ]
    assert (
        model.score(pa.array(texts)).min()
        > 0.5
        > model.score(pa.array([" ".join(clean_words)]))[0]
    )


def test_detects_insults_at_end_of_long_text_and_with_unseen_spellings(model):
    long_text = random_text(random.Random(18), 100_000)
    scores = model.score(
        pa.array(
            [
                long_text,
                long_text.replace(" ", ""),
                f"{long_text} {INSULTS[1]}",
                f"ba {INSULTS[2].upper()}S!",
            ]
        )
    )
    assert (scores >= 0.5).tolist() == [False, False, True, True]


def test_edge_case_rows_are_scored_and_kept(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (9005, f"ba {INSULTS[0]}")])
    scores = score_toxicity(docs, model).collect()
    assert Counter(row.doc_id for row in scores if row.score == 0) == Counter(
        [9001, 9002, 9003, None]
    )
    assert len(scores) == len(EDGE_CASE_ROWS) + 1
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert rows(filtered.select("doc_id", "text")) == Counter(EDGE_CASE_ROWS)


def test_model_predicts_non_toxic_when_max_bytes_excludes_all_toxic_examples(spark):
    docs = documents(spark, [(1, "ba"), (2, f"{INSULTS[0]} " * 50)])
    model = train_toxicity(
        docs, table(spark, [(1, 0), (2, 1)], LABEL_SCHEMA), max_bytes=100
    )
    assert model.score(pa.array(INSULTS)).max() < 0.5
