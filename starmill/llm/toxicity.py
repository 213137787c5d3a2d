"""Train a toxicity classifier on labelled documents and use it to score a corpus."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.rows import select_keyed_texts, text_or_empty
from starmill.llm.tasks import Columns, map_groups, map_slices, repartition_if_small
from starmill.llm.toxicity_model import ToxicityModel
from starmill.sources.scratch import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.5


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 4000,
    max_bytes: int = 10 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic`` as 0 or 1), using only the document text.

    Training runs in a single task on a hash-based sample of deduplicated, untruncated texts. The sample is
    limited to ``max_texts`` texts and ``max_bytes`` in total, with a quarter of each limit reserved for toxic
    texts. Null labels and labels with no matching document are ignored, and a text with conflicting labels
    is treated as toxic. With no toxic examples, the model classifies every text as non-toxic.
    """
    texts = select_keyed_texts(docs).select("row.*", "text")
    with scratch_scope(docs.sparkSession):
        valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
        labelled_versions = materialize(
            texts.select("doc_id", "version", F.octet_length("text").alias("bytes"))
            .join(
                materialize(
                    valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                ),
                "doc_id",
            )
            .groupBy("version", "bytes")
            .agg(F.max("toxic").alias("toxic"))
        )
        toxic_versions = _sample_text_versions(
            labelled_versions.filter("toxic"), max_texts // 4, max_bytes // 4
        )
        non_toxic_versions = _sample_text_versions(
            labelled_versions.filter("NOT toxic"),
            max_texts * 3 // 4,
            max_bytes * 3 // 4,
        )

    def fit_model(sample: pa.Table) -> Columns:
        sample = sample.sort_by("version")
        is_toxic = np.isin(sample["version"].to_numpy(), toxic_versions)
        return ([pickle.dumps(ToxicityModel.fit(sample["text"], is_toxic, seed))],)

    is_sampled = F.expr(
        f"version IN ({', '.join(map(str, non_toxic_versions + toxic_versions)) or 'NULL'})"
    )
    sample = texts.filter(is_sampled).select("version", "text").distinct()
    model_rows = map_groups(sample, [], fit_model, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else ToxicityModel.fit(pa.array([], pa.string()), np.zeros(0, bool))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the full text's toxicity ``score`` (0 to 1) for each row of ``docs``.

    Null texts and texts without words score 0. Rows are scored independently, regardless of their ids,
    and large inputs are not shuffled.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["doc_id"], broadcast_model.value.score(batch["text"])

    return map_slices(
        repartition_if_small(docs.select("doc_id", text_or_empty().alias("text"))),
        score_batch,
        "doc_id long, score double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def filter_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch.filter(
            broadcast_model.value.score(batch["text"]) < threshold
        ).columns

    # Use temporary column names: Spark passes columns to Python by name, which fails for names containing a dot.
    renamed_docs = docs.toDF(
        *(
            "text" if name.lower() == "text" else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    return map_slices(
        repartition_if_small(renamed_docs),
        filter_batch,
        renamed_docs.schema.toNullable().toDDL(),
    ).toDF(*docs.columns)


def _sample_text_versions(
    labelled_versions: DataFrame, max_texts: int, max_bytes: int
) -> list[int]:
    """Return the first ``max_texts`` versions in hash order, omitting any that exceed the remaining byte budget."""
    sampled_versions = []
    for row in labelled_versions.orderBy("version").limit(max_texts).collect():
        if row.bytes <= max_bytes:
            sampled_versions.append(row.version)
            max_bytes -= row.bytes
    return sampled_versions
