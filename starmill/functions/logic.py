"""Helpers for building conditions and sort orders from lists of columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued OR: true if any is true, otherwise null if any is null."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued AND: false if any is false, otherwise null if any is null."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_match(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Build a CASE WHEN from ``(condition, value)`` pairs that returns the first match, or null."""
    first_case, *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, F.when(*first_case)
    )


def asc_nulls_last_columns(*column_names: str) -> list[Column]:
    """Return the warehouse sort order: ascending with nulls last. Spark defaults to nulls first."""
    return [F.col(name).asc_nulls_last() for name in column_names]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
