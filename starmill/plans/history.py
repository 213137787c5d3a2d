"""Loads that preserve what a full refresh discards: customer history, stable keys and changes between extracts."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.dates import timestamp_ntz_literal
from starmill.functions.logic import asc_nulls_last_columns, total
from starmill.operators.frames import (
    conform_to_schema,
    create_small_df,
    union_with_label,
)
from starmill.operators.ordering import number_rows
from starmill.plans.cleansing import cleanse_customers
from starmill.schemas import (
    BIGINT,
    BOOLEAN,
    BRONZE,
    CLEANSED,
    CUSTOMERS,
    DATE,
    LOAD_TIMESTAMP_COLUMN,
    SILVER,
    TEXT,
    columns,
    concat_schemas,
)
from starmill.sources.archive import loadable_extracts, read_archive, typed_rows
from starmill.sources.layers import Layer
from starmill.sources.warehouse import Warehouse

LOADS_LAYER = "silver_loads"
REGISTRY_LAYER = "customer_register"

CUSTOMER_REGISTRY_SCHEMA = concat_schemas(
    columns(customer_key=BIGINT),
    CLEANSED[CUSTOMERS],
    columns(first_seen=DATE, last_seen=DATE, changed_on=DATE, is_present=BOOLEAN),
)


def insert_rows(layer: Layer, table: str, df: DataFrame, load_time: datetime) -> None:
    """Append rows to a declared table, filling in the load timestamp. Idempotent for a given ``load_time``."""
    conformed_df = conform_to_schema(
        df,
        layer.schemas[table],
        defaults={LOAD_TIMESTAMP_COLUMN: timestamp_ntz_literal(load_time)},
    )
    with layer.load(load_time=load_time) as load:
        load.append(table, conformed_df, part=load_time.isoformat())


def merge_customers(
    registry_df: DataFrame, customers_df: DataFrame, extract_date: date
) -> DataFrame:
    """Return the registry merged with the cleansed customers of one extract.

    Existing ids keep their surrogate keys and are updated, new ids get the next keys, and missing ids are retained.
    Both sides have one row per id, so the joins cannot be skewed.
    """
    customer_struct = F.struct(*CLEANSED[CUSTOMERS].names)
    extract_date_col = F.lit(extract_date)
    incoming_df = customers_df.select("cst_id", customer_struct.alias("new"))
    is_present = F.col("new").isNotNull()
    existing_df = registry_df.join(incoming_df, "cst_id", "left").select(
        "customer_key",
        F.coalesce("new", customer_struct).alias("customer"),
        "first_seen",
        F.when(is_present, extract_date_col)
        .otherwise(F.col("last_seen"))
        .alias("last_seen"),
        F.when(F.col("new") != customer_struct, extract_date_col)
        .otherwise(F.col("changed_on"))
        .alias("changed_on"),
        is_present.alias("is_present"),
    )

    max_key = registry_df.agg(F.coalesce(F.max("customer_key"), F.lit(0))).scalar()
    new_df = number_rows(
        incoming_df.join(registry_df, "cst_id", "left_anti"),
        asc_nulls_last_columns("cst_id"),
        "place",
    ).select(
        (max_key + F.col("place")).alias("customer_key"),
        F.col("new").alias("customer"),
        *(
            extract_date_col.alias(name)
            for name in ("first_seen", "last_seen", "changed_on")
        ),
        F.lit(True).alias("is_present"),
    )
    return conform_to_schema(
        existing_df.unionByName(new_df).select("*", "customer.*"),
        CUSTOMER_REGISTRY_SCHEMA,
    )


def upsert_customers(layer: Layer, customers_df: DataFrame, extract_date: date) -> None:
    """Upsert one extract into the stored registry, unless it or a later extract is already loaded."""
    if layer.current().notes.get("extract_date", "") >= extract_date.isoformat():
        return
    with layer.load(extract_date=extract_date) as load:
        load.replace(
            CUSTOMERS, merge_customers(load.base[CUSTOMERS], customers_df, extract_date)
        )


def compare_extracts(archive_df: DataFrame, extract_dates: Sequence[date]) -> DataFrame:
    """Count the rows each extract kept, added and removed since the previous one, comparing all typed columns."""
    extracts_df = archive_df.filter(F.col("extract_date").isin(list(extract_dates)))
    counts_df = union_with_label(
        {table: _counts_by_row(extracts_df, table, extract_dates) for table in BRONZE},
        "table_name",
    )
    spine_df = create_small_df(
        archive_df.sparkSession,
        [
            (current, table, previous)
            for previous, current in zip([None, *extract_dates], extract_dates)
            for table in BRONZE
        ],
        columns(extract_date=DATE, table_name=TEXT, previous_date=DATE),
    )
    unchanged_count = total(F.least("now", "before"))
    return (
        spine_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy("extract_date", "table_name")
        .agg(
            F.max("previous_date").alias("previous_date"),
            unchanged_count.alias("kept"),
            (total("now") - unchanged_count).alias("added"),
            (total("before") - unchanged_count).alias("removed"),
        )
    )


def append_customer_loads(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append each valid extract's cleansed customers to one table, using the extract date as the load timestamp."""
    archive_df = read_archive(spark, source)
    layer = Warehouse(spark, target).layer(LOADS_LAYER, {CUSTOMERS: SILVER[CUSTOMERS]})
    layer.create()
    for extract_date in loadable_extracts(archive_df):
        insert_rows(
            layer,
            CUSTOMERS,
            _cleansed_extract_customers(archive_df, extract_date),
            datetime.combine(extract_date, time.min),
        )
    return layer.current()[CUSTOMERS]


def customer_dimension_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each valid extract into a customer registry with stable surrogate keys."""
    archive_df = read_archive(spark, source)
    layer = Warehouse(spark, target).layer(
        REGISTRY_LAYER, {CUSTOMERS: CUSTOMER_REGISTRY_SCHEMA}
    )
    layer.create()
    for extract_date in loadable_extracts(archive_df):
        upsert_customers(
            layer, _cleansed_extract_customers(archive_df, extract_date), extract_date
        )
    return layer.current()[CUSTOMERS]


def extract_changes(spark: SparkSession, source: str) -> DataFrame:
    """Report change counts for each valid extract. An updated row counts as one added and one removed."""
    archive_df = read_archive(spark, source)
    return compare_extracts(archive_df, loadable_extracts(archive_df))


def _cleansed_extract_customers(archive_df: DataFrame, extract_date: date) -> DataFrame:
    raw_df = typed_rows(
        archive_df.filter(F.col("extract_date") == extract_date), CUSTOMERS
    )
    return cleanse_customers(raw_df.select(*BRONZE[CUSTOMERS].names))


def _counts_by_row(
    archive_df: DataFrame, table: str, extract_dates: Sequence[date]
) -> DataFrame:
    """Count the occurrences of each distinct row in each extract (``now``) and in the previous one (``before``)."""
    dates = F.array(*map(F.lit, extract_dates)).cast("array<date>")
    next_date = F.get(dates, F.array_position(dates, F.col("extract_date")))
    # Each row is used in two comparisons: one for its own extract and one for the next.
    exploded_df = typed_rows(archive_df, table).withColumn(
        "comparison", F.explode(F.array("extract_date", next_date))
    )
    is_current = F.col("comparison") == F.col("extract_date")
    return (
        exploded_df.filter(F.col("comparison").isNotNull())
        .groupBy("comparison", *BRONZE[table].names)
        .agg(
            F.count_if(is_current).alias("now"), F.count_if(~is_current).alias("before")
        )
        .select(F.col("comparison").alias("extract_date"), "now", "before")
    )
