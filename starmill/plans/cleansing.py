"""Cleansing rules that transform each raw table into its silver table.

Every function passes unknown columns through unchanged. ``per`` lists the columns that partition a
table into batches, each of which is cleansed independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions import codes
from starmill.functions.amounts import parse_cost, repair_amount, repair_price
from starmill.functions.dates import has_eight_digits, int_to_date, nullify_future_date
from starmill.functions.logic import asc_nulls_last_columns, first_match
from starmill.functions.reuse import built_once
from starmill.functions.text import (
    extract_category_id,
    product_number,
    remove_separator,
    strip_prefix,
)
from starmill.operators.frames import with_column_no_pushdown
from starmill.operators.versions import with_validity_end, first_per_key
from starmill.schemas import (
    CATEGORIES,
    CLEANSED,
    CUSTOMERS,
    DEMOGRAPHICS,
    INT,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starmill.sources.tables import LazyTables, Tables

# How the customer keys in the two ERP tables differ from the CRM customer number.
DEMOGRAPHICS_KEY_PREFIX = "NAS"
LOCATION_KEY_SEPARATOR = "-"

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")

CLEANSING_ERROR_PREFIX = "Cannot cleanse"

# Maps each coded column to its standardization function and value mapping.
CODED_COLUMNS = {
    "cst_marital_status": (codes.decode_codes, codes.MARITAL_STATUSES),
    "cst_gndr": (codes.decode_codes, codes.CRM_GENDERS),
    "prd_line": (codes.decode_codes, codes.PRODUCT_LINES),
    "gen": (codes.decode_codes, codes.ERP_GENDERS),
    "cntry": (codes.standardize_values, codes.COUNTRIES),
}


@dataclass(frozen=True)
class Conversion:
    """A column conversion that fails on rows where ``expected`` is true but ``attempt`` is null."""

    column: str
    attempt: Column
    expected: Column
    reason: str

    @property
    def blocked(self) -> Column:
        return self.expected & self.attempt.isNull()

    @property
    def fault(self) -> Column:
        return F.struct(
            F.lit(self.reason).alias("reason"), F.lit(self.column).alias("column_name")
        )

    def or_fail(self) -> Column:
        """Return the converted value, raising an error on failure instead of silently producing null."""
        message = F.format_string(
            f"{CLEANSING_ERROR_PREFIX} {self.column} '%s': {self.reason}.", self.column
        )
        return F.coalesce(self.attempt, F.when(self.expected, F.raise_error(message)))


@built_once
def conversions(table: str) -> list[Conversion]:
    """Return the table's conversions that can fail on invalid raw values."""
    if table == PRODUCTS:
        cost = F.col("prd_cost")
        return [
            Conversion("prd_cost", parse_cost(cost), cost.isNotNull(), "not_integer")
        ]
    if table == SALES:
        dates = {name: F.col(name) for name in SALES_DATES}
        measures = [F.col(name) for name in SALES_MEASURES]
        repairs = {
            "sls_sales": repair_amount(*measures),
            "sls_price": repair_price(*measures),
        }
        return [
            *(
                Conversion(
                    name, int_to_date(col), has_eight_digits(col), "impossible_date"
                )
                for name, col in dates.items()
            ),
            *(
                Conversion(name, col.try_cast(INT), col.isNotNull(), "overflow")
                for name, col in repairs.items()
            ),
        ]
    return []


@dataclass(frozen=True)
class ValidationResult:
    """Valid raw rows (``sound``), the same rows after conversion (``converted``) and invalid rows (``blocked``)."""

    sound: DataFrame
    converted: DataFrame
    blocked: DataFrame


def validate_conversions(raw: DataFrame, table: str) -> ValidationResult:
    """Validate product or sales conversions. Invalid rows get their first error's ``reason`` and ``column_name``."""
    steps = conversions(table)
    converted_columns = {
        step.column: F.col(f"_converted_{step.column}") for step in steps
    }
    first_error = first_match(
        (step.expected & converted_columns[step.column].isNull(), step.fault)
        for step in steps
    )
    attempted_df = raw.withColumns(
        {f"_converted_{step.column}": step.attempt for step in steps}
    )
    checked_df = with_column_no_pushdown(attempted_df, "_fault", first_error)
    valid_df = checked_df.filter(F.col("_fault").isNull())
    return ValidationResult(
        sound=valid_df.select(*raw.columns),
        converted=valid_df.withColumns(converted_columns).select(*raw.columns),
        blocked=checked_df.filter(F.col("_fault").isNotNull()).select(
            *raw.columns, "_fault.*"
        ),
    )


@built_once
def standard_value(name: str, read_from: str | None = None) -> Column:
    """Return the standardized label for coded column ``name``, reading raw values from ``read_from`` if given."""
    standardize, mapping = CODED_COLUMNS[name]
    return standardize(F.col(read_from or name), mapping)


@built_once
def customer_recency() -> list[Column]:
    """Return the sort order for customer versions: null dates, then newest first. Raw values break ties."""
    tiebreakers = asc_nulls_last_columns(
        "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"
    )
    return [F.col("cst_create_date").desc_nulls_first(), *tiebreakers]


@built_once
def product_succession() -> list[Column]:
    """Return the sort order for product versions: by raw end date, open-ended last. Raw values break ties."""
    return asc_nulls_last_columns(
        "prd_end_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_start_dt"
    )


def latest_customers(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest raw record for each customer id."""
    return first_per_key(raw, ["cst_id", *per], customer_recency())


def standardize_customers(latest_df: DataFrame) -> DataFrame:
    """Trim the names and decode marital status and gender."""
    trimmed = {name: F.trim(name) for name in ("cst_firstname", "cst_lastname")}
    return latest_df.withColumns(
        trimmed
        | {name: standard_value(name) for name in ("cst_marital_status", "cst_gndr")}
    )


def cleanse_customers(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate customers by id and standardize their values."""
    return standardize_customers(latest_customers(raw, per))


def with_valid_to(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Derive ``valid_to`` for raw product versions, since most source end dates precede their start dates."""
    return with_validity_end(
        raw, ["prd_key", *per], product_succession(), "prd_start_dt", "valid_to"
    )


def standardize_products(versions_df: DataFrame) -> DataFrame:
    """Split the product key, parse the cost, decode the product line and use ``valid_to`` as the end date."""
    rules = {
        "cat_id": extract_category_id(F.col("prd_key")),
        "prd_key": product_number(F.col("prd_key")),
        "prd_cost": F.coalesce(_conversion_columns(PRODUCTS)["prd_cost"], F.lit(0)),
        "prd_line": standard_value("prd_line"),
        "prd_end_dt": F.col("valid_to"),
    }
    schema_columns = CLEANSED[PRODUCTS].names
    extra_columns = [
        name
        for name in versions_df.columns
        if name not in (*schema_columns, "valid_to")
    ]
    return versions_df.withColumns(rules).select(*schema_columns, *extra_columns)


def cleanse_products(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Standardize every product version and end-date it the day before the next version starts."""
    return standardize_products(with_valid_to(raw, per))


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """Parse the dates and repair the amount and price of every sales line. Both repairs read raw values."""
    return raw.withColumns(_conversion_columns(SALES))


def cleanse_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Align the customer number with the CRM, nullify birthdates after ``as_of`` and decode gender."""
    return raw.withColumns(
        {
            "cid": strip_prefix(F.col("cid"), DEMOGRAPHICS_KEY_PREFIX),
            "bdate": nullify_future_date(F.col("bdate"), as_of),
            "gen": standard_value("gen"),
        }
    )


def cleanse_locations(raw: DataFrame) -> DataFrame:
    """Align the customer number with the CRM and standardize the country."""
    return raw.withColumns(
        {
            "cid": remove_separator(F.col("cid"), LOCATION_KEY_SEPARATOR),
            "cntry": standard_value("cntry"),
        }
    )


def cleanse(raw: Tables, as_of: date, per: Sequence[str] = ()) -> Tables:
    """Cleanse each table in ``raw``, without adding the load timestamp."""
    rules = {
        CUSTOMERS: lambda df: cleanse_customers(df, per),
        PRODUCTS: lambda df: cleanse_products(df, per),
        SALES: cleanse_sales,
        DEMOGRAPHICS: lambda df: cleanse_demographics(df, as_of),
        LOCATIONS: cleanse_locations,
        CATEGORIES: lambda df: df,
    }
    return LazyTables(raw, lambda table: rules[table](raw[table]))


@built_once
def _conversion_columns(table: str) -> dict[str, Column]:
    return {step.column: step.or_fail() for step in conversions(table)}
