import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.html_extraction import extract_main_text
from starmill.llm.words import WHITE_SPACE, split_words


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text("ab é\n\x00")))
def test_split_words_matches_regex_on_sliced_array(texts):
    words = split_words(pa.array(["before", *texts], pa.string())[1:], WHITE_SPACE)
    decoded = words.vocabulary.take(words.codes).to_pylist()
    actual = [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert actual == [re.findall(rb"\S+", (text or "").encode()) for text in texts]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The input is deliberately invalid UTF-8.
    pages = spark.sql(
        "SELECT 1L AS page_id, 'u' AS url, CAST(X'61C362' AS STRING) AS html"
    )
    assert extract_main_text(pages).first().text == "a\N{REPLACEMENT CHARACTER}b"
