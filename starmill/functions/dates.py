"""Date expressions that never raise on invalid values, regardless of the session's ANSI mode."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.logic import any_of
from starmill.periods import MIN_PLAUSIBLE_DATE, MAX_PLAUSIBLE_DATE
from starmill.schemas import DATE, INT, TIMESTAMP

# The CSV files use two date formats, dd/MM/yyyy and yyyy-MM-dd. Year 0 is not a valid calendar year.
DAY_FIRST_DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a day-first or ISO date, ignoring surrounding spaces. Return null for other formats or invalid dates."""
    iso_text = F.regexp_replace(F.trim(text), DAY_FIRST_DATE, "$3-$2-$1")
    return F.regexp_extract(iso_text, ISO_DATE, 0).try_cast(DATE)


def has_eight_digits(number: Column) -> Column:
    """Check whether an integer has the length of a yyyymmdd date."""
    return number.between(10_000_000, 99_999_999)


def int_to_date(number: Column) -> Column:
    """Convert a yyyymmdd integer of any year to a date, returning null if it is invalid."""
    year = (number / 10_000).cast(INT)
    month = (number / 100).cast(INT) % 100
    day = number % 100
    has_valid_month = has_eight_digits(number) & (number % 10_000).between(100, 1299)
    # Adding days to the first of the month never raises. An invalid day rolls over into another month.
    candidate_date = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    return F.when(
        has_valid_month, F.when(F.dayofmonth(candidate_date) == day, candidate_date)
    )


def is_implausible_int_date(
    number: Column,
    earliest: date = MIN_PLAUSIBLE_DATE,
    latest: date = MAX_PLAUSIBLE_DATE,
) -> Column:
    """Check whether a yyyymmdd integer is out of range, which includes zero, negative and wrong-length values."""
    return ~number.between(int(f"{earliest:%Y%m%d}"), int(f"{latest:%Y%m%d}"))


def is_out_of_sequence(first_date: Column, *later_dates: Column) -> Column:
    """Check whether ``first_date`` is after any of the dates that should follow it."""
    return any_of(first_date > later_date for later_date in later_dates)


def is_plausible(date_col: Column) -> Column:
    """Check whether a date is within the plausible range for orders."""
    return date_col.between(MIN_PLAUSIBLE_DATE, MAX_PLAUSIBLE_DATE)


def nullify_future_date(date_col: Column, as_of: date) -> Column:
    """Replace dates after ``as_of`` with null."""
    return F.when(date_col <= as_of, date_col)


def month_number(date_col: Column) -> Column:
    """Return an absolute month index, for computing the number of months between two dates."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def age_in_years(birthdate: Column, as_of: Column) -> Column:
    """Return the age on ``as_of``, or null before birth. A 29 February birthday is 1 March in non-leap years."""
    before_birthday = _month_and_day(as_of) < _month_and_day(birthdate)
    return F.when(
        as_of >= birthdate,
        F.year(as_of) - F.year(birthdate) - before_birthday.cast(INT),
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is independent of the time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast(TIMESTAMP)


def _month_and_day(date_col: Column) -> Column:
    return F.month(date_col) * 100 + F.dayofmonth(date_col)
