"""Data quality suites that run all checks for a layer as one job.

Each suite writes one violations table per check and a ``summary`` table to the ``<layer>_quality`` warehouse
layer. Failed checks are reported but do not fail the job. Suites never modify the data they check.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.codes import CRM_GENDERS, UNKNOWN
from starmill.functions.text import is_untrimmed
from starmill.operators import checks
from starmill.operators.frames import create_small_df
from starmill.operators.profiling import schema_differences
from starmill.periods import REPORTING_DATE, REPORTING_TIME
from starmill.plans.cleansing import (
    DEMOGRAPHICS_KEY_PREFIX,
    SALES_DATES,
    SALES_MEASURES,
)
from starmill.plans.gold import publish_star
from starmill.plans.inputs import open_raw, open_silver
from starmill.plans.silver import replace_silver
from starmill.plans.star import Star
from starmill.quality import raw_checks
from starmill.quality.integration import find_foreign_key_violations
from starmill.schemas import (
    BIGINT,
    BOOLEAN,
    CUSTOMERS,
    DEMOGRAPHICS,
    FACT_SALES,
    PRODUCTS,
    SALES,
    TEXT,
    columns,
)
from starmill.session import run_in_parallel
from starmill.sources.layers import Layer, Snapshot
from starmill.sources.scratch import materialize, scratch_scope
from starmill.sources.tables import Tables
from starmill.sources.warehouse import Warehouse

SUMMARY = "summary"
SUMMARY_SCHEMA = columns(check_name=TEXT, violations=BIGINT, passed=BOOLEAN)

CHECKED_SILVER_TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS)


class SchemaDriftError(Exception):
    """Raised when a stored table does not match its declared schema, which would make row-level checks misleading."""


def run_checks(
    layer: Layer,
    check_fns: Mapping[str, Callable[[], DataFrame]],
    count_overrides: Mapping[str, Callable[[], int]] | None = None,
) -> DataFrame:
    """Run the checks in parallel, write their violations, and return the stored summary.

    A check's violation count is the number of rows written, unless it has an entry in ``count_overrides``.
    """
    spark = layer.spark
    with scratch_scope(spark), layer.load() as load:

        def run_check(name: str) -> tuple[str, int, bool]:
            rows_written = load.replace(name, check_fns[name]())
            violation_count = (
                count_overrides[name]()
                if count_overrides and name in count_overrides
                else rows_written
            )
            return name, violation_count, violation_count == 0

        load.replace(
            SUMMARY,
            create_small_df(
                spark, run_in_parallel(spark, run_check, check_fns), SUMMARY_SCHEMA
            ),
        )
    return layer.current()[SUMMARY]


def validate_stored_schemas(snapshot: Snapshot, tables: Sequence[str]) -> None:
    """Raise ``SchemaDriftError`` unless the tables' Parquet files have the declared column names and types."""

    def describe_drift(table: str) -> list[str]:
        differences = schema_differences(
            snapshot.as_stored(table).schema, snapshot.layer.schemas[table]
        )
        return [f"{table}: {difference}" for difference in differences]

    drift = [
        error
        for errors in run_in_parallel(snapshot.layer.spark, describe_drift, tables)
        for error in errors
    ]
    if drift:
        raise SchemaDriftError("; ".join(drift))


def check_bronze(
    warehouse: Warehouse, raw: Tables | None = None, as_of: date | None = None
) -> DataFrame:
    """Check ``raw`` (the bronze layer by default) for the data quality issues that cleansing must handle."""
    raw = warehouse.bronze.current() if raw is None else raw
    check_fns = {
        "duplicate_or_null_keys": lambda: raw_checks.find_bad_keys(raw),
        "untrimmed_values": lambda: raw_checks.find_untrimmed_values(raw),
        "null_or_negative_costs": lambda: raw_checks.find_bad_costs(raw),
        "inverted_validity_ranges": lambda: raw_checks.find_inverted_ranges(raw),
        "invalid_sales_dates": lambda: raw_checks.find_invalid_dates(raw),
        "out_of_sequence_orders": lambda: raw_checks.find_out_of_order_dates(raw),
        "inconsistent_amounts": lambda: raw_checks.find_inconsistent_amounts(raw),
        "future_birthdates": lambda: raw_checks.find_future_birthdates(
            raw, as_of or date.today()
        ),
        "products_without_category": lambda: raw_checks.find_unknown_categories(raw),
        "sales_without_product": lambda: raw_checks.find_unknown_products(raw),
        "sales_without_customer": lambda: raw_checks.find_unknown_customers(raw),
    }
    return run_checks(warehouse.layer("bronze_quality"), check_fns)


def check_silver(
    warehouse: Warehouse, as_of: date | None = None, findings: Warehouse | None = None
) -> DataFrame:
    """Validate the stored silver schemas, then check keys, whitespace, dates and amounts.

    Violations are written to the ``findings`` warehouse, which defaults to ``warehouse``.
    """
    silver = warehouse.silver.current()
    validate_stored_schemas(silver, list(silver))
    customers, products, sales, demographics = (
        silver[table] for table in CHECKED_SILVER_TABLES
    )
    has_untrimmed_name = is_untrimmed(F.col("cst_firstname")) | is_untrimmed(
        F.col("cst_lastname")
    )
    check_fns = {
        "customer_id_keys": lambda: checks.find_invalid_primary_keys(
            customers, "cst_id"
        ),
        "product_id_keys": lambda: checks.find_invalid_primary_keys(products, "prd_id"),
        "untrimmed_names": lambda: customers.filter(has_untrimmed_name),
        "prefixed_customer_keys": lambda: customers.filter(
            F.col("cst_key").contains(DEMOGRAPHICS_KEY_PREFIX)
        ),
        "inverted_validity": lambda: checks.find_out_of_sequence(
            products, "prd_start_dt", "prd_end_dt"
        ),
        "order_after_ship_or_due": lambda: checks.find_out_of_sequence(
            sales, *SALES_DATES
        ),
        "inconsistent_lines": lambda: checks.find_inconsistent_sales(
            sales, *SALES_MEASURES
        ),
        "future_birthdates": lambda: checks.find_future_dates(
            demographics, "bdate", as_of or date.today()
        ),
    }
    return run_checks((findings or warehouse).layer("silver_quality"), check_fns)


def check_gold(
    warehouse: Warehouse,
    sales: DataFrame | None = None,
    findings: Warehouse | None = None,
) -> DataFrame:
    """Check the published star schema against its source ``sales`` (by default the silver sales table, if loaded)."""
    silver = warehouse.silver.current()
    if sales is None and SALES in silver.loaded:
        sales = silver[SALES]
    star = Star.from_gold(warehouse.gold.current())
    customers = star.customers
    products = star.products
    has_invalid_gender = F.col("gender").isNull() | ~F.col("gender").isin(
        *CRM_GENDERS, UNKNOWN
    )
    # Comparing row counts (from Parquet metadata) also detects dropped rows, which filtering the fact table cannot.
    count_overrides = (
        {}
        if sales is None
        else {"extra_fact_rows": lambda: star.lines.count() - sales.count()}
    )
    layer = (findings or warehouse).layer("gold_quality")
    with scratch_scope(warehouse.spark):
        fk_violations = materialize(find_foreign_key_violations(star))
        check_fns = {
            "customer_key_repeats": lambda: checks.find_duplicate_keys(
                customers, "customer_key"
            ),
            "customer_id_repeats": lambda: checks.find_duplicate_keys(
                customers, "customer_id"
            ),
            "product_key_repeats": lambda: checks.find_duplicate_keys(
                products, "product_key"
            ),
            "product_id_repeats": lambda: checks.find_duplicate_keys(
                products, "product_id"
            ),
            "unknown_genders": lambda: customers.filter(has_invalid_gender),
            "facts_without_customer": lambda: fk_violations.filter(
                "customer_key_fault = 'absent'"
            ),
            "facts_without_product": lambda: fk_violations.filter(
                "product_key_fault = 'absent'"
            ),
            "extra_fact_rows": lambda: fk_violations.filter(
                "'surplus' IN (customer_key_fault, product_key_fault)"
            ),
        }
        return run_checks(layer, check_fns, count_overrides)


def bronze_quality_suite(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run the eleven checks on the raw tables and return a pass/fail summary."""
    return check_bronze(Warehouse(spark, target), open_raw(spark, source), as_of)


def silver_quality_suite(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run the eight silver checks and return a pass/fail summary. Only check results are written to ``target``.

    If the source has no silver layer, it is first loaded into a temporary warehouse.
    """
    warehouse = Warehouse(spark, source)
    if not warehouse.silver.current().loaded:
        warehouse = Warehouse(spark)
        replace_silver(warehouse, open_raw(spark, source), as_of, REPORTING_TIME)
    return check_silver(warehouse, as_of, findings=Warehouse(spark, target))


def gold_quality_suite(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the eight gold checks and return a pass/fail summary. Only check results are written to ``target``.

    If the source has no star schema, one is first published to a temporary warehouse.
    """
    warehouse, sales = Warehouse(spark, source), None
    if FACT_SALES not in warehouse.gold.current().loaded:
        warehouse = Warehouse(spark)
        silver = open_silver(spark, source)
        sales = silver[SALES]
        publish_star(warehouse, silver)
    return check_gold(warehouse, sales, findings=Warehouse(spark, target))
