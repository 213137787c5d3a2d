"""Detect and remove training documents that contain benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.positional_index import PositionalIndex
from starmill.llm.rows import drop_rows_by_key
from starmill.sources.scratch import releases_scratch, scratch_folder

WINDOW_WORDS = 10


@releases_scratch
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs`` and return the result of ``build_contamination_report``."""
    index = PositionalIndex.build(
        docs, (scratch_folder(docs.sparkSession) / "index").path
    )
    return build_contamination_report(index, benchmark, window, slop)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that match any ``window``-word n-gram of a benchmark item, preserving all columns."""
    return drop_rows_by_key(
        docs,
        find_contamination(docs, benchmark, window, slop).filter(F.col("n_hit") > 0),
    )


def build_contamination_report(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report the overlap with ``benchmark`` (``item_id``, ``text``) for each indexed row, including duplicates.

    The output columns are ``row`` (see ``row_key``), ``n_words``, ``n_hit`` (words covered by any match),
    ``items`` (distinct matched item ids as sorted strings) and ``matches`` (see ``PositionalIndex.search``).
    Null texts in either input have no words. Items with a null id count toward ``n_hit`` but not ``items``.
    """
    match = F.struct("first_word", "end_word", "item_id")
    doc_matches = index.search(benchmark, window, slop).groupBy("segment", "ordinal")
    doc_matches = doc_matches.agg(F.array_sort(F.collect_set(match)).alias("matches"))
    matches = F.coalesce("matches", F.array())
    return (
        index.documents()
        .join(doc_matches, ["segment", "ordinal"], "left")
        .select(
            "row",
            "n_words",
            _count_covered_words(matches).alias("n_hit"),
            F.array_sort(F.array_distinct(F.array_compact(matches["item_id"]))).alias(
                "items"
            ),
            matches.alias("matches"),
        )
    )


def _count_covered_words(sorted_matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["end_word"])
        word_count = (
            acc["words"] + max_end - F.greatest(acc["reach"], match["first_word"])
        )
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    initial_value = F.expr("struct(0L AS words, 0L AS reach)")
    return F.aggregate(sorted_matches, initial_value, merge_match)["words"]
