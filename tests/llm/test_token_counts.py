import json
import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm.token_counts import CountCache, TokenCounter, count_tokens
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\u0301",
    "'s",
    "'",
    "İ",
    "Σ",
    "aa",
    "1",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def both_tokenizers(name: str) -> tuple[TokenCounter, Tokenizer]:
    definition = get_tokenizer_path(name).read_text(encoding="utf-8")
    return TokenCounter(definition), Tokenizer.from_str(definition)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_counts_match_reference_tokenizer(name, texts):
    counter, tokenizer = both_tokenizers(name)
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert counter.count_all(pa.array(texts, pa.string())).tolist() == expected


def test_counts_tokens_in_edge_case_rows_and_very_long_texts(spark):
    rng = random.Random(3)
    records = [
        (1, random_text(rng, 30_000)),
        (2, "ab" * 50_000),
        (3, random_text(rng, 9_000).replace(" ", "")),
        *EDGE_CASE_ROWS,
    ]
    _, tokenizer = both_tokenizers("word_bpe_49k.json")
    expected = Counter(
        (i, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for i, text in records
    )
    assert (
        rows(count_tokens(documents(spark, records), str(get_tokenizer_path())))
        == expected
    )


def test_cache_respects_entry_and_character_limits():
    counts = CountCache(len, entries=10, characters=100)
    for text in [*map(str, range(50)), *(f"{number:040}" for number in range(50))]:
        assert counts[text] == len(text)
        assert text in counts and len(counts) <= 10 and sum(map(len, counts)) <= 100


def test_unsupported_tokenizer_config_raises(spark, tmp_path):
    definition = json.loads(get_tokenizer_path().read_text(encoding="utf-8"))
    definition["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte_fallback"):
        count_tokens(documents(spark, []), str(tmp_path / "other.json"))
