"""Operators for tables with multiple versions of each business key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.logic import all_of
from starmill.operators.ordering import lead_by_key


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` and dropping rows with a null key."""
    non_null_df = df.filter(all_of(F.col(key).isNotNull() for key in keys))
    return top_per_key(non_null_df, keys, order_by, 1, "_rank").drop("_rank")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Keep and number the first ``limit`` rows per key, ordered by ``order_by``. Null keys form a group.

    Spark also applies a limit on ``row_number`` before the shuffle, so even a hot key shuffles only
    ``limit`` rows from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= limit)


def with_validity_end(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    start_col: str,
    output_col: str,
) -> DataFrame:
    """Add each version's inclusive end date: the day before the next version starts, or null if open-ended."""
    return lead_by_key(df, keys, order_by, start_col, output_col).withColumn(
        output_col, F.date_sub(output_col, 1)
    )
