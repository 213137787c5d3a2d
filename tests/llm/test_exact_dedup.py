import random
from collections import Counter, defaultdict

import pytest

from starmill.llm.exact_dedup import (
    BASES,
    PRIME,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_duplicates,
)
from starmill.llm.rows import select_keyed_texts
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text


def brute_force(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[text or ""].append((doc_id, text))
    expected = Counter()
    for group in groups.values():
        group.sort(key=lambda record: (record[0] is not None, record[0]), reverse=True)
        expected.update(
            (doc_id, group[0][0], len(group), n == 0, text)
            for n, (doc_id, text) in enumerate(group)
        )
    return expected


def test_marks_duplicates_with_long_texts_skew_and_edge_cases(spark_at_scale):
    long_text = random_text(random.Random(1), 60_000)
    records = [
        (1, long_text),
        (2, long_text),
        (3, long_text[:-1] + "!"),
        (4, "Same"),
        (5, "same"),
        (6, "same "),
        *EDGE_CASE_ROWS,
    ]
    records += [(doc_id, "a third of all rows") for doc_id in range(100, 400)]
    assert rows(
        mark_duplicates(documents(spark_at_scale, records), "text")
    ) == brute_force(records)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    # With a base of 1 the fingerprint is the sum of the bytes, so all anagrams collide.
    records = list(
        enumerate(
            ["abcdef", "abcdfe", "bacdef", "abcdef", "bacdfe", "bacdef", "fedcba"]
        )
    )
    assert rows(
        mark_duplicates(documents(spark, records), "text", chunk_bytes=2, bases=[1])
    ) == brute_force(records)


@pytest.mark.parametrize("chunk_bytes", [7, 4096])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    text = random_text(random.Random(2), 200)
    expected = [
        sum(byte * pow(base, i, PRIME) for i, byte in enumerate(text.encode())) % PRIME
        for base in BASES
    ]
    (actual,) = compute_fingerprints(
        select_keyed_texts(documents(spark, [(1, text)] * 2)), chunk_bytes
    ).collect()
    assert (actual.repeats, *actual.fingerprint) == (2, len(text.encode()), *expected)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, [(1, "x"), (2, "x"), *EDGE_CASE_ROWS])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = Counter(
        (row[0], row[4])
        for row in brute_force([(1, "x"), (2, "x"), *EDGE_CASE_ROWS])
        if row[3]
    )
    assert rows(deduplicated.select("doc_id", "text")) == expected
