import os
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.substring_dedup import remove_duplicate_substrings, repeat_groups
from starmill.llm.suffix_array import SENTINEL_BYTE, left_diverse_intervals
from tests.llm.corpora import EDGE_CASE_ROWS, documents, apply_random_edits, random_text


def brute_force_substring_dedup(records, window=100):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(records), key=lambda record: (record[0] is not None, record[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(b for b, removed in zip(data, removal_mask) if not removed),
        )
    return Counter(results[record] for record in records)


def summary(result):
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in result.collect()
    )


def test_matches_brute_force_on_shared_passages_near_duplicates_and_edge_cases(
    spark_at_scale,
):
    rng = random.Random(12)
    passage = random_text(rng, 60)
    original = random_text(rng, 120)
    long_text = random_text(rng, 20_000)
    window = "".join(rng.choices("klmnopq", k=100))
    texts = [
        f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}" for _ in range(40)
    ]
    texts += [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(40)]
    texts += [
        long_text + long_text[5_000:90_000],
        "a" * 700,
        "ab" * 300,
        f"1{window}2",
        window,
        window[:99],
        window[:50],
        window[50:],
    ]
    records = [*enumerate(texts), (None, passage), (3, texts[3]), *EDGE_CASE_ROWS]
    assert summary(
        remove_duplicate_substrings(documents(spark_at_scale, records))
    ) == brute_force_substring_dedup(records)


@pytest.mark.parametrize("lane_fragments", [10_000, 6])
def test_dense_overlaps_match_brute_force_with_and_without_anchor_skew(
    spark, lane_fragments
):
    rng = random.Random(13)
    records = [
        (n, "".join(rng.choices("a\x00", k=rng.randint(0, 120)))) for n in range(150)
    ]
    assert summary(
        remove_duplicate_substrings(documents(spark, records), 17, lane_fragments)
    ) == brute_force_substring_dedup(records, 17)


def test_repeat_groups_are_maximal_and_include_all_occurrences(spark):
    rng = random.Random(14)
    passage = random_text(rng, 90)
    suffix = random_text(rng, 5)
    texts = {
        n: f"{random_text(rng, 20)}{n}{passage}{suffix * (n < 2)}{n}{random_text(rng, 20)}"
        for n in range(6)
    }
    texts |= {
        6: "alone " * 3,
        7: (duplicate_text := random_text(rng, 300)),
        8: duplicate_text,
    }
    contents = {n: text.encode() for n, text in texts.items()}
    groups = defaultdict(set)
    for row in repeat_groups(documents(spark, list(texts.items()))).collect():
        groups[row.group, contents[row.doc_id][row.start : row.start + row.length]].add(
            (row.doc_id, row.start)
        )
    for (_, repeat), occurrences in groups.items():
        assert len(repeat) >= 100
        assert occurrences == {
            (n, content.find(repeat))
            for n, content in contents.items()
            if repeat in content
        }
    counts = {
        repeat: len(matches)
        for (_, repeat), matches in groups.items()
        if not repeat.endswith(suffix.encode())
    }
    assert (
        counts == {passage.encode(): 6, duplicate_text.encode(): 2} and len(groups) == 3
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("abc", min_size=1, max_size=25).map(str.encode))
def test_left_diverse_intervals_match_maximal_repeats(text):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    preceding = [text[start - 1] if start else SENTINEL_BYTE for start in suffix_array]
    actual = {
        (size, frozenset(suffix_array[a:b]))
        for size, a, b in left_diverse_intervals(lcp, preceding)
    }

    positions = defaultdict(set)
    padded = b"^" + text + b"$"
    for start in range(len(text)):
        for end in range(start + 1, len(text) + 1):
            positions[text[start:end]].add(start)
    assert actual == {
        (len(substring), frozenset(starts))
        for substring, starts in positions.items()
        if len({padded[i] for i in starts}) > 1
        and len({padded[i + len(substring) + 1] for i in starts}) > 1
    }
