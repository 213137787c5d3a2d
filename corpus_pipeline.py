"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, then mix sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Stages preserve all input columns, and empty input
produces empty output. See each operator for how it handles nulls, ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmill import build_session
from starmill.llm.decontamination import drop_contaminated
from starmill.llm.exact_dedup import drop_exact_duplicates
from starmill.llm.jaccard_join import drop_near_duplicates
from starmill.llm.mixing import mix_sources
from starmill.llm.queries import MIX_OPTIONS, read_corpus_table, read_training_labels
from starmill.llm.toxicity import drop_toxic, train_toxicity
from starmill.sources.scratch import materialize, releases_scratch


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic rows. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text, that with the largest id. A null text equals an empty one."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of similar texts, that with the smallest id. Texts without words all stay."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target. A document appears at most twice, indexed by ``copy``."""
    return mix_sources(docs, **MIX_OPTIONS)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    return _apply_stages(read_corpus_table(spark, sf_dir, "documents"), sf_dir)


@releases_scratch
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    for stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
