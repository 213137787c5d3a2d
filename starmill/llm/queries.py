"""Jobs that each run one operator with production settings on a full table in the ``source`` folder.

Each job returns one row per input row, with text replaced by digests so that runs can be compared.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import warc
from starmill.llm.decontamination import find_contamination
from starmill.llm.exact_dedup import mark_duplicates
from starmill.llm.html_extraction import extract_main_text
from starmill.llm.jaccard_join import jaccard_join
from starmill.llm.line_dedup import drop_common_lines
from starmill.llm.mixing import plan_mix
from starmill.llm.rows import text_or_empty
from starmill.llm.substring_dedup import remove_duplicate_substrings
from starmill.llm.token_counts import count_tokens
from starmill.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from starmill.sources.folders import Folder
from starmill.sources.scratch import materialize, releases_scratch, scratch_folder

MIX_OPTIONS = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read ``<source>/<table_name>.parquet``: one of ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet((Folder(spark, source) / f"{table_name}.parquet").pattern)


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of ids held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, source, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity model on the training labels and score every document."""
    docs = read_corpus_table(spark, source, "documents")
    scores = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, source))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word count in the training mix, across all copies, and its source's target."""
    plan = plan_mix(read_corpus_table(spark, source, "documents"), **MIX_OPTIONS)
    sampled_word_count = F.col("copies") * F.col("size")
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count.alias("taken"),
        "source",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items match."""
    report = find_contamination(
        read_corpus_table(spark, source, "documents"),
        read_corpus_table(spark, source, "benchmark"),
    )
    return report.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def common_line_removal(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and summarize the result per document."""
    cleaned = drop_common_lines(read_corpus_table(spark, source, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(
        read_corpus_table(spark, source, "documents"), str(tokenizer_path)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write pages to WARC archives and return the records read back. Archives persist only if ``target`` is set."""
    records = _archive_and_list_records(
        read_corpus_table(spark, source, "pages"), target
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = (
        records.filter(F.col("record_type") == "response")
        .select("holder", *payload_columns)
        .distinct()
    )
    resolved = records.drop(*payload_columns).join(
        materialize(responses), "holder", "left"
    )
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return mark_duplicates(
        read_corpus_table(spark, source, "documents"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count at a word 5-gram Jaccard threshold of 0.8."""
    return jaccard_join(read_corpus_table(spark, source, "documents"))


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, and summarize the result per document."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, source, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, source, "pages"))


@releases_scratch
def _archive_and_list_records(pages: DataFrame, target: str | None) -> DataFrame:
    """Archive pages and read back one row per record. ``holder`` is the id of the record storing its payload."""
    archive_dir = target or (scratch_folder(pages.sparkSession) / "archives").path
    warc.write_archives(pages, archive_dir)
    headers = F.col("headers")
    return warc.read_archives(pages.sparkSession, archive_dir).select(
        headers[warc.PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        "record_type",
        headers[warc.REFERS_TO_PAGE_ID_HEADER.lower()].cast("long").alias("refers_to"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "holder"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
