"""Small test corpora. All words are synthetic, including the "insults"."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa ñé üß".split()
INSULTS = ["zorkling", "blarghead", "snivelwart"]

# Names that the operators use for their internal columns.
COLLIDING_COLUMN_NAMES = [
    "row",
    "_row",
    "key",
    "keeper",
    "hash",
    "size",
    "score",
    "copies",
    "copy",
    "node",
    "lane",
    "start",
    "a.b",
]

# Null, empty and blank texts, null ids, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (None, None),
    (None, "a text without an id, and long enough to count as a line"),
    (9004, "a row that is there twice\x00 with 😀 and ÀÉ"),
    (9004, "a row that is there twice\x00 with 😀 and ÀÉ"),
    (9005, "one id, its first text"),
    (9005, "one id, and its other text"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_words(rng, 1)[0]
    return " ".join(words)


def random_toxic_text(rng: random.Random, num_words: int) -> str:
    words = random_words(rng, num_words)
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def documents(
    spark: SparkSession,
    records: Sequence[tuple],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame of the records, with extra columns to test for name collisions."""
    df = table(spark, records, schema).repartition(3)
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )
