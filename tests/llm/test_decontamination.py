import random
import re
from collections import Counter, defaultdict

import pytest

from starmill.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_contamination,
)
from starmill.llm.positional_index import PositionalIndex
from tests.helpers import rows, table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(records, items, window=10, slop=0):
    phrases_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for offset in range(max(len(words) - window + 1, bool(words))):
            phrases_by_first_word[words[offset]].add(
                (item_id, tuple(words[offset : offset + window]))
            )
    expected = Counter()
    for doc_id, text in records:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for start, first_word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(first_word, ()):
                end = start
                try:
                    for word in phrase:
                        end = words.index(word, end, start + len(phrase) + slop) + 1
                except ValueError:
                    continue
                matched_positions.update(range(start, end))
                matched_ids.add(item_id)
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(map(str, matched_ids - {None}))),
        ] += 1
    return expected


def summary(report_df):
    return Counter(
        (row.row.doc_id, row.n_words, row.n_hit, tuple(row["items"]))
        for row in report_df.collect()
    )


def test_finds_exact_phrases_and_handles_edge_cases(spark_at_scale):
    rng = random.Random(10)
    question = random_text(rng, 25)
    words = question.split()
    items = [
        (10, question),
        (10, question),
        (9, " ".join(words[5:20])),
        (1, "ONE, id"),
        (2, "..."),
        (3, None),
    ]
    items += [(None, "there twice"), (4, "àé")]
    records = [
        (1, f"{random_text(rng, 40_000)} {question} {question}"),
        (2, "_-".join(words[3:13])),
        (3, " ".join(words[:9])),
        (4, " ".join(words[9:18])),
        (5, " ".join([*words[:12], "other", *words[13:]])),
        *EDGE_CASE_ROWS,
    ]
    report_df = find_contamination(
        documents(spark_at_scale, records), table(spark_at_scale, items, ITEM_SCHEMA)
    )
    assert summary(report_df) == brute_force(records, items)


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory):
    """Build a corpus and multi-segment index over a four-word vocabulary, so all terms are hot and matches overlap."""
    rng = random.Random(11)
    records = [
        (n, " ".join(rng.choices("aabcd", k=rng.randint(0, 40)))) for n in range(120)
    ]
    items = [(n, " ".join(rng.choices("abcd", k=rng.randint(3, 8)))) for n in range(12)]
    index_path = str(tmp_path_factory.mktemp("dense") / "index")
    PositionalIndex.build(documents(spark, records), index_path, segment_bytes=500)
    return records, items, PositionalIndex.open(spark, index_path)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_equal_brute_force(spark, dense, slop):
    records, items, index = dense
    report_df = build_contamination_report(
        index, table(spark, items, ITEM_SCHEMA), window=5, slop=slop
    )
    assert summary(report_df) == brute_force(records, items, 5, slop)


def test_matches_are_independent_of_benchmark_block_size(spark, dense):
    _, items, index = dense
    benchmark_df = table(spark, items, ITEM_SCHEMA)
    assert rows(index.search(benchmark_df, 5, block_bytes=70)) == rows(
        index.search(benchmark_df, 5)
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df,
        table(spark, [(1, "its first text"), (2, "without an id")], ITEM_SCHEMA),
    )
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df.select("doc_id", "text")) == Counter(EDGE_CASE_ROWS) - Counter(
        [EDGE_CASE_ROWS[4], EDGE_CASE_ROWS[7]]
    )


def test_empty_benchmark_has_no_matches(spark, dense):
    records, _, index = dense
    assert summary(
        build_contamination_report(index, table(spark, [], ITEM_SCHEMA))
    ) == brute_force(records, [])
