"""End-to-end tests for the jobs and the corpus pipeline."""

import hashlib
import html
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from starmill.llm import queries, sql_definitions
from tests.helpers import arrow_table, rows
from tests.llm import test_decontamination, test_jaccard_join, test_substring_dedup
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    random_toxic_text,
    random_text,
)

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
SQL_BY_JOB = {
    queries.exact_copies: sql_definitions.EXACT_DEDUP,
    queries.common_line_removal: sql_definitions.COMMON_LINE_REMOVAL,
    queries.archived_pages: sql_definitions.ARCHIVED_PAGES,
    queries.benchmark_overlap: sql_definitions.BENCHMARK_OVERLAP,
}
JOBS_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.source_mix,
    queries.near_copies,
    queries.token_counts,
    queries.repeated_passage_removal,
    queries.page_articles,
    corpus_pipeline.run,
]


def write_corpus(folder: Path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), StructType.fromDDL(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_records(source: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{source}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def odd_source(spark, tmp_path_factory):
    duplicates = [
        (doc_id, "a line that is common to all of these, " * 3)
        for doc_id in (None, 1, 1, 2, 3, 4, 4)
    ]
    documents = [(*record, None) for record in EDGE_CASE_ROWS + duplicates]
    pages = [(page_id, None, text) for page_id, text in EDGE_CASE_ROWS + duplicates]
    items = [
        (1, "One ID"),
        (10, duplicates[0][1]),
        (2, "of these: a line"),
        (None, "the largest"),
        (3, None),
        (4, "?"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=documents,
        pages=pages,
        benchmark=items,
    )


@pytest.mark.parametrize("folder", ["medium_source", "odd_source"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, folder):
    source = request.getfixturevalue(folder)
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
    result = job(spark, source)
    expected = connection.sql(SQL_BY_JOB[job])
    types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert rows(result) == Counter(expected.fetchall())


@pytest.mark.parametrize("job", [*SQL_BY_JOB, *JOBS_WITHOUT_SQL])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_toxicity_recall_and_false_positives_on_held_out_labels(spark, medium_source):
    labels = dict(read_records(medium_source, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, medium_source).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_held_out_labels_are_excluded_from_training(spark, medium_source):
    training_labels = queries.read_training_labels(spark, medium_source).collect()
    assert training_labels and all(
        zlib.crc32(str(row.doc_id).encode()) % 5 for row in training_labels
    )


def test_source_mix_meets_its_targets(spark, medium_source):
    mix = queries.source_mix(spark, medium_source).collect()
    sampled_words = defaultdict(int)
    for row in mix:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in mix)
    )
    assert list(sampled_words.values()) == pytest.approx(
        [target for _, target in sampled_words], rel=0.005
    )


def test_near_duplicates_match_brute_force(spark, medium_source):
    expected = test_jaccard_join.brute_force_jaccard_join(
        read_records(medium_source, "documents", "doc_id", "text")
    )
    assert rows(queries.near_copies(spark, medium_source)) == expected


def test_benchmark_overlap_matches_brute_force(spark, small_source):
    expected = test_decontamination.brute_force(
        read_records(small_source, "documents", "doc_id", "text"),
        read_records(small_source, "benchmark", "item_id", "text"),
    )
    assert any(hits for _, _, hits, _ in expected)
    assert rows(queries.benchmark_overlap(spark, small_source)) == Counter(
        (doc_id, n, hits, len(items), sha256(",".join(items).encode()), hits > 0)
        for doc_id, n, hits, items in expected
    )


def test_repeated_passage_removal_matches_brute_force(spark, medium_source):
    expected = test_substring_dedup.brute_force_substring_dedup(
        read_records(medium_source, "documents", "doc_id", "text")
    )
    assert rows(queries.repeated_passage_removal(spark, medium_source)) == Counter(
        (doc_id, size, size - len(cleaned), len(spans), sha256(cleaned))
        for doc_id, size, spans, cleaned in expected
    )


def test_token_counts_match_reference_tokenizer(spark, medium_source):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    texts = read_records(medium_source, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert rows(queries.token_counts(spark, medium_source)) == Counter(
        (*row, row[2] > 2048) for row in counts
    )


def test_page_articles_match_article_element_text(spark, medium_source):
    expected = Counter()
    for page_id, url, page in read_records(
        medium_source, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert rows(queries.page_articles(spark, medium_source)) == expected


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(19)
    question = random_text(rng, 15)
    clean = [random_text(rng, 100) for _ in range(120)]
    texts = dict(enumerate(clean)) | {
        n: random_toxic_text(rng, 100) for n in range(200, 250)
    }
    texts |= {
        -1: clean[0],
        301: apply_random_edits(rng, clean[1], 1),
        302: f"{random_text(rng, 50)} {question}",
    }
    source = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "web") for doc_id, text in [*texts.items(), (5, clean[5])]
        ],
        labels=[(n, 0) for n in range(100)] + [(n, 1) for n in range(200, 240)],
        benchmark=[(1, question)],
    )
    mix = corpus_pipeline.run(spark, source).collect()
    assert {(row.doc_id, row.text) for row in mix} == set(enumerate(clean))
    assert Counter(row["copy"] for row in mix) == {1: 120, 2: 60}
