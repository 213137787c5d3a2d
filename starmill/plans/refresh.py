"""End-to-end warehouse refresh: CSV files to bronze, to silver, to the quality-checked star schema."""

import logging
from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.logic import total
from starmill.operators.frames import create_small_df, union_with_label
from starmill.periods import REPORTING_DATE
from starmill.plans.bronze import replace_bronze
from starmill.plans.gold import ensure_published, denormalize_sales
from starmill.plans.inputs import open_raw
from starmill.plans.silver import replace_silver
from starmill.plans.star import Star
from starmill.quality.suites import check_gold
from starmill.schemas import (
    BIGINT,
    DATE,
    FACT_SALES,
    GOLD,
    SALES,
    SILVER,
    TEXT,
    columns,
)
from starmill.session import run_in_parallel
from starmill.sources.archive import read_archive, unpack_extracts
from starmill.sources.layers import LoadRefused
from starmill.sources.scratch import scratch_scope
from starmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AMOUNT_COLUMNS = {SALES: "sls_sales", FACT_SALES: "sales_amount"}
VISIBLE_STATE_SCHEMA = columns(
    extract_date=DATE,
    relation_name=TEXT,
    shown_extract=DATE,
    row_count=BIGINT,
    total_sales=BIGINT,
)


def refresh_warehouse(
    spark: SparkSession,
    source_folder: str,
    target: str,
    as_of: date | None = None,
    load_time: datetime | None = None,
    catalog_prefix: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Overwrite all three layers at ``target`` from one extract, and return the gold quality check counts.

    Each layer is replaced atomically, and every attempt is recorded in the audit log. If a layer
    rejects the data, ``LoadRefused`` is raised and that layer and those downstream are left unchanged.
    The tables are registered in the Spark catalog; see ``Warehouse.register`` for ``catalog_prefix``.
    ``multi_line`` allows line breaks inside quoted fields.
    """
    warehouse = Warehouse(spark, target)
    warehouse.register(catalog_prefix)
    replace_bronze(warehouse, source_folder, multi_line, source_folder=source_folder)
    return rebuild_from_bronze(warehouse, as_of, load_time)


def rebuild_from_bronze(
    warehouse: Warehouse, as_of: date | None = None, load_time: datetime | None = None
) -> DataFrame:
    """Reload silver, publish the star schema from it, and return the gold quality check counts."""
    replace_silver(warehouse, as_of=as_of, load_time=load_time)
    ensure_published(warehouse)
    return check_gold(warehouse)


def publish_gold(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Publish the star schema from stored silver, then query each relation's row and key counts via the catalog.

    Silver is loaded first (by default as of now), unless ``source`` is the target and its silver layer is complete.
    """
    warehouse = Warehouse(spark, target)
    source_is_target = Warehouse(spark, source).root.path == warehouse.root.path
    if not source_is_target or len(warehouse.silver.current().loaded) < len(SILVER):
        replace_silver(warehouse, open_raw(spark, source), as_of, load_time)
    ensure_published(warehouse)
    prefix = warehouse.sql_prefix()
    return union_with_label(
        {
            name: _count_rows_and_keys(spark.table(f"{prefix}gold.{name}"))
            for name in GOLD
        },
        "relation_name",
    )


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Refresh the warehouse from each archived extract in date order, and return the final denormalized sales.

    A rejected extract does not block later ones.
    """
    warehouse = Warehouse(spark, target)
    warehouse.register()
    with scratch_scope(spark):
        for _, is_loaded in _replay_extracts(warehouse, source, as_of):
            if is_loaded:
                check_gold(warehouse)
    return denormalize_sales(Star.from_gold(warehouse.gold.current()))


def layer_names_across_loads(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load each archived extract, reporting every catalog table's extract date, row count and total sales after each.

    Tables are registered once, before the first load. They reflect each load and stay queryable after a rejected one.
    """
    warehouse = Warehouse(spark, target)
    prefix = warehouse.register()
    with scratch_scope(spark):
        rows = [
            (extract_date, *state)
            for extract_date, _ in _replay_extracts(warehouse, source, as_of)
            for state in _query_visible_state(warehouse, prefix)
        ]
    return create_small_df(spark, rows, VISIBLE_STATE_SCHEMA)


def _replay_extracts(
    warehouse: Warehouse, source: str, as_of: date
) -> Iterator[tuple[date, bool]]:
    """Try to load each extract in order, yielding its date and whether it was published to gold."""
    for extract_date, extract in unpack_extracts(
        read_archive(warehouse.spark, source)
    ).items():
        try:
            replace_bronze(warehouse, extract, extract_date=extract_date)
            replace_silver(warehouse, as_of=as_of)
        except LoadRefused as error:
            log.warning("The extract of %s was refused: %s", extract_date, error)
            yield extract_date, False
        else:
            ensure_published(warehouse)
            yield extract_date, True


def _query_visible_state(
    warehouse: Warehouse, prefix: str
) -> list[tuple[str, str | None, int, int]]:
    """Return each layer-qualified table name with its extract date, and its row count and total sales from SQL."""
    spark, extract_dates = warehouse.spark, {}
    for layer in (warehouse.bronze, warehouse.silver, warehouse.gold):
        extract_date = layer.current().notes.get("extract_date")
        extract_dates |= {
            f"{layer.name}.{table}": extract_date for table in layer.schemas
        }

    def query_amounts(name: str) -> DataFrame:
        return spark.sql(
            f"SELECT {AMOUNT_COLUMNS.get(name.partition('.')[2], 0)} AS amount FROM {prefix}{name}"
        )

    amounts_df = union_with_label(
        dict(zip(extract_dates, run_in_parallel(spark, query_amounts, extract_dates))),
        "name",
    )
    totals = {
        name: metrics
        for name, *metrics in amounts_df.groupBy("name")
        .agg(F.count("*"), total("amount"))
        .collect()
    }
    return [
        (name, extract_date, *totals.get(name, (0, 0)))
        for name, extract_date in extract_dates.items()
    ]


def _count_rows_and_keys(df: DataFrame) -> DataFrame:
    key_counts = (
        (
            F.count_distinct(key) if key in df.columns else F.lit(None).cast(BIGINT)
        ).alias(f"{key}s")
        for key in ("customer_key", "product_key")
    )
    return df.agg(F.count("*").alias("row_count"), *key_counts)
