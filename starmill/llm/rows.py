"""Document keys, and helpers for joining per-document results back to the source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.session import session_settings
from starmill.sources.scratch import materialize

ROW_KEY_TYPE = "struct<doc_id: long, version: long>"

EARLY_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """Build the document key: ``doc_id`` plus a ``version`` hash that distinguishes texts sharing an id.

    Keys sort by id first. A null id sorts lowest and matches in joins like any other value.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("version"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``row`` (see ``row_key``) and ``text``, to avoid name collisions with intermediate columns."""
    return docs.select(row_key().alias("row"), text_or_empty().alias("text"))


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a corpus-sized intermediate result to shared storage and delete its shuffle files immediately."""
    with session_settings(df.sparkSession, EARLY_SHUFFLE_CLEANUP):
        return materialize(df, compression="zstd")


def look_up(
    df: DataFrame,
    stored: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table using a shuffle hash join, to avoid sorting the wide rows of ``df``.

    ``stored`` is a narrow, materialized table with at most one row per key. It grows with the corpus, so
    it is never broadcast, and the plan is the same at any scale. Because it is a plain scan, adaptive
    query execution can split skewed partitions of ``df``.
    """
    return df.join(stored.hint("shuffle_hash"), on, how)


def drop_rows_by_key(docs: DataFrame, rejected_keys: DataFrame) -> DataFrame:
    """Drop documents whose key is in the ``row`` column of ``rejected_keys``, preserving all columns."""
    key_column = unique_column_name(docs, "row")
    keys = materialize(rejected_keys.select(F.col("row").alias(key_column)).distinct())
    return look_up(docs, keys, row_key() == F.col(key_column), "left_anti")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one canonical row per duplicate group and all ungrouped documents, preserving all columns.

    ``groups`` is a materialized table of distinct ``row`` keys, each with its group's canonical key
    (``keeper``) and its own occurrence count (``repeats``).
    """
    is_canonical = F.col("row") == F.col("keeper")
    is_repeated = F.col("repeats") > 1
    retained_docs = drop_rows_by_key(docs, groups.filter(~is_canonical | is_repeated))
    key_column = unique_column_name(docs, "row")
    repeated_canonical_keys = groups.filter(is_canonical & is_repeated).select(
        F.col("row").alias(key_column)
    )
    if repeated_canonical_keys.isEmpty():
        return retained_docs
    return retained_docs.union(
        look_up(docs, repeated_canonical_keys, row_key() == F.col(key_column))
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
