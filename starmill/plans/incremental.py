"""Incrementally load cleansed sales from full extracts, writing only the changes.

Sales lines have no primary key, so identical lines with the same load timestamp are stored as one
record, with their count in ``copies``. A load supersedes only the records whose count changes.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.dates import timestamp_ntz_literal
from starmill.operators.frames import union_all
from starmill.operators.skew import shuffle_partitions
from starmill.plans.cleansing import cleanse_sales, validate_conversions
from starmill.schemas import (
    BIGINT,
    CLEANSED,
    DATE,
    LOAD_TIMESTAMP_COLUMN,
    PRODUCTS,
    SALES,
    SILVER,
    TEXT,
    columns,
    concat_schemas,
)
from starmill.session import run_in_parallel
from starmill.sources.archive import loadable_extracts, read_archive, typed_rows
from starmill.sources.layers import Layer, Snapshot
from starmill.sources.scratch import materialize, scratch_scope
from starmill.sources.warehouse import Warehouse

LAYER = "silver_incremental"
CHANGES = "sales_changes"
TABLE_SCHEMAS = {
    SALES: concat_schemas(SILVER[SALES], columns(copies=BIGINT)),
    CHANGES: concat_schemas(
        columns(extract_date=DATE, change=TEXT), SILVER[SALES], columns(copies=BIGINT)
    ),
}

# Copies of a line are exploded in chunks of this size, so that a heavily duplicated line is spread across tasks.
RUN_LENGTH = 100_000


def diff_sales(
    stored: DataFrame, lines: DataFrame, load_timestamp: Column
) -> DataFrame:
    """Return the records whose ``copies`` must change for ``stored`` to match ``lines``, with their ``difference``.

    A line's incoming copies are allocated to its existing load timestamps, oldest first, and any remainder to ``load_timestamp``.
    """
    column_names = CLEANSED[SALES].names
    stored_count = F.col("held")
    incoming_df = lines.select(
        *column_names,
        load_timestamp.alias(LOAD_TIMESTAMP_COLUMN),
        F.lit(0).alias("held"),
        F.lit(1).alias("delivered"),
    )
    counts_df = (
        incoming_df.union(
            stored.filter("copies > 0").select(
                *column_names, LOAD_TIMESTAMP_COLUMN, "copies", F.lit(0)
            )
        )
        .groupBy(*column_names, LOAD_TIMESTAMP_COLUMN)
        .agg(F.sum(stored_count).alias("held"), F.sum("delivered").alias("delivered"))
    )
    # Each window partition has at most one row per load.
    line_window = Window.partitionBy(*column_names)
    remaining_count = F.greatest(
        F.sum("delivered").over(line_window)
        - F.sum(stored_count).over(line_window.orderBy(LOAD_TIMESTAMP_COLUMN))
        + stored_count,
        F.lit(0),
    )
    new_count = F.when(F.col("delivered") > 0, remaining_count).otherwise(
        F.least(stored_count, remaining_count)
    )
    changed_df = counts_df.withColumn("copies", new_count).filter(
        F.col("copies") != stored_count
    )
    return changed_df.select(
        *column_names,
        LOAD_TIMESTAMP_COLUMN,
        "copies",
        (F.col("copies") - stored_count).alias("difference"),
    )


def apply_sales_changes(layer: Layer, lines: DataFrame, day: date) -> None:
    """Sync the stored sales with the cleansed ``lines`` extracted on ``day``, and log the changes in the same load.

    Does nothing if that extract or a later one is already loaded.
    """
    if layer.current().notes.get("extract_date", "") >= day.isoformat():
        return
    with scratch_scope(layer.spark), layer.load(extract_date=day) as load:
        changed_df = materialize(
            diff_sales(
                load.base[SALES],
                lines,
                timestamp_ntz_literal(datetime.combine(day, time.min)),
            )
        )
        change_type = F.when(F.col("difference") > 0, "inserted").otherwise("deleted")
        changelog_df = changed_df.withColumns(
            {
                "extract_date": F.lit(day),
                "change": change_type,
                "copies": F.abs("difference"),
            }
        )
        writes = [(SALES, changed_df, SILVER[SALES].names), (CHANGES, changelog_df)]
        run_in_parallel(
            layer.spark, lambda write_args: load.extend(*write_args), writes
        )


def stored_sales(snapshot: Snapshot) -> DataFrame:
    """Explode the stored sales to one row per copy, matching the silver schema."""
    sales_df = snapshot[SALES]
    copies = F.col("copies")
    remaining_counts = F.sequence(copies, F.lit(1), F.lit(-RUN_LENGTH))
    chunks_df = sales_df.filter(copies > RUN_LENGTH).withColumn(
        "run", F.explode(remaining_counts)
    )
    chunks_df = chunks_df.repartition(shuffle_partitions(chunks_df), "run").withColumn(
        "copies", F.least("run", F.lit(RUN_LENGTH))
    )
    all_chunks_df = sales_df.filter(copies.between(1, RUN_LENGTH)).unionByName(
        chunks_df.drop("run")
    )
    return all_chunks_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), copies))
    ).drop("copies")


def cleansable_extracts(archive_df: DataFrame) -> list[date]:
    """Return the dates of the extracts that pass both bronze and silver validation, oldest first."""
    validations = (
        validate_conversions(typed_rows(archive_df, table), table)
        for table in (PRODUCTS, SALES)
    )
    invalid_df = union_all(
        validation.blocked.select("extract_date") for validation in validations
    )
    rejected_dates = {row.extract_date for row in invalid_df.distinct().collect()}
    return [
        extract_date
        for extract_date in loadable_extracts(archive_df)
        if extract_date not in rejected_dates
    ]


def incremental_sales_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply each valid extract's sales as inserts and deletes. Each line keeps its original load timestamp."""
    archive_df = read_archive(spark, source)
    layer = Warehouse(spark, target).layer(LAYER, TABLE_SCHEMAS)
    for extract_date in cleansable_extracts(archive_df):
        apply_sales_changes(
            layer,
            cleanse_sales(
                typed_rows(
                    archive_df.filter(F.col("extract_date") == extract_date), SALES
                )
            ),
            extract_date,
        )
    return stored_sales(layer.current())
