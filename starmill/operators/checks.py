"""Data-quality checks. Each returns the invalid rows or values, so an empty result means the check passed."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.amounts import is_valid_sale
from starmill.functions.dates import is_implausible_int_date, is_out_of_sequence
from starmill.functions.logic import any_of
from starmill.functions.text import is_untrimmed

PATTERN_MATCHERS = {"prefix": F.startswith, "suffix": F.endswith, "infix": F.contains}


def count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the ``row_count`` for each ``key_value``, including null."""
    return df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys that appear in more than one row, for example after a join fan-out."""
    return count_rows_by_key(df, key).filter(F.col("row_count") > 1)


def find_invalid_primary_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys that violate a primary key constraint by being duplicated or null."""
    return count_rows_by_key(df, key).filter(
        (F.col("row_count") > 1) | F.col("key_value").isNull()
    )


def find_matching_keys(
    df: DataFrame, key: str, match_type: str, text: str
) -> DataFrame:
    """Return keys that have the literal, case-sensitive ``text`` as their prefix, suffix or infix."""
    return count_rows_by_key(
        df.filter(PATTERN_MATCHERS[match_type](F.col(key), F.lit(text))), key
    )


def find_invalid_values(
    df: DataFrame,
    columns: Sequence[str],
    is_invalid: Callable[[Column], Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per invalid value in ``columns``, with the ``keep`` columns, ``column_name`` and ``raw_value``."""
    invalid = df.filter(any_of(is_invalid(F.col(column)) for column in columns))
    return invalid.unpivot(
        list(keep), list(columns), "column_name", "raw_value"
    ).filter(is_invalid(F.col("raw_value")))


def untrimmed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return values with leading or trailing spaces, along with their ``trimmed_value``."""
    return find_invalid_values(df, columns, is_untrimmed).withColumn(
        "trimmed_value", F.trim("raw_value")
    )


def find_invalid_int_dates(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return yyyymmdd integers outside the plausible year range. Zero, the usual placeholder, is reported as null."""
    invalid = find_invalid_values(df, columns, is_implausible_int_date, keep)
    return invalid.withColumn("raw_value", F.nullifzero("raw_value"))


def find_null_or_negative(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null or negative."""
    return df.filter(F.col(column).isNull() | (F.col(column) < 0))


def find_out_of_sequence(df: DataFrame, first_col: str, *later_cols: str) -> DataFrame:
    """Return rows where ``first_col`` is after any of ``later_cols``, such as a start date after its end date."""
    return df.filter(is_out_of_sequence(F.col(first_col), *map(F.col, later_cols)))


def find_future_dates(df: DataFrame, column: str, as_of: date) -> DataFrame:
    """Return rows dated after ``as_of``."""
    return df.filter(F.col(column) > as_of)


def find_inconsistent_sales(
    df: DataFrame, amount_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Return rows where amount, quantity or price is not positive, or amount is not quantity times price."""
    return df.filter(
        ~is_valid_sale(F.col(amount_col), F.col(quantity_col), F.col(price_col))
    )
