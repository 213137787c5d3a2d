"""A lenient load that quarantines bad records, so that one invalid value does not fail a large batch."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.logic import total
from starmill.operators.frames import union_with_label, union_all
from starmill.periods import REPORTING_DATE, REPORTING_TIME
from starmill.plans.cleansing import cleanse, conversions, validate_conversions
from starmill.plans.silver import with_load_time
from starmill.schemas import (
    BRONZE,
    DATE,
    PRODUCTS,
    SALES,
    SILVER,
    columns,
    concat_schemas,
)
from starmill.session import run_in_parallel
from starmill.sources.archive import known_source_lines, parse_source, read_archive
from starmill.sources.csv_lines import filter_accepted, is_data_line, filter_rejected
from starmill.sources.layers import Snapshot
from starmill.sources.scratch import materialize, scratch_scope
from starmill.sources.warehouse import Warehouse

EXTRACTS_LAYER = "silver_by_extract"
QUARANTINE = "quarantine"

SILVER_BY_EXTRACT = {
    table: concat_schemas(schema, columns(extract_date=DATE))
    for table, schema in SILVER.items()
}

# The column of each table whose total is reported for reconciliation.
CONTROL_TOTALS = {SALES: "sls_sales", PRODUCTS: "prd_cost"}


def load_leniently(
    warehouse: Warehouse, archive_df: DataFrame, as_of: date, load_time: datetime
) -> Snapshot:
    """Write the cleansed tables and quarantined records of every extract, partitioned by extract date.

    In the quarantine table, ``stopped_at`` is ``bronze`` for records that failed parsing and ``silver``
    for records that failed cleansing. All extracts are processed together in the same Spark jobs.
    """
    # Both the tables and the quarantine read the parsed rows, and materializing is cheaper than reparsing.
    staged_dfs = run_in_parallel(
        warehouse.spark,
        lambda table: materialize(parse_source(archive_df, table)),
        BRONZE,
    )
    valid_tables = {}
    malformed_dfs = []
    invalid_dfs = []
    for (table, schema), parsed_df in zip(BRONZE.items(), staged_dfs):
        malformed_dfs.append(filter_rejected(parsed_df, schema))
        valid_df = filter_accepted(parsed_df)
        if conversions(table):
            validation = validate_conversions(valid_df, table)
            invalid_dfs.append(validation.blocked.drop(*schema.names))
            valid_df = validation.sound
        valid_tables[table] = valid_df.select(*schema.names, "extract_date")
    cleansed = cleanse(valid_tables, as_of, per=["extract_date"])
    quarantine_df = union_with_label(
        {"bronze": union_all(malformed_dfs), "silver": union_all(invalid_dfs)},
        "stopped_at",
    )

    layer = warehouse.layer(EXTRACTS_LAYER, SILVER_BY_EXTRACT)
    with layer.load(as_of=as_of, load_time=load_time) as load:

        def write_table(table: str) -> None:
            df = (
                quarantine_df
                if table == QUARANTINE
                else with_load_time(cleansed[table], load_time)
            )
            load.replace(table, df, partition_by=["extract_date"])

        run_in_parallel(warehouse.spark, write_table, [QUARANTINE, *cleansed])
    return layer.current()


def load_with_quarantine(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
    load_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Cleanse every archived extract, quarantining bad records, and return a per-table reconciliation report."""
    archive_df = read_archive(spark, source)
    warehouse = Warehouse(spark, target)
    with scratch_scope(spark):
        snapshot = load_leniently(warehouse, archive_df, as_of, load_time)

    source_lines_df = known_source_lines(archive_df).select(
        "extract_date", "source_table", is_data_line().alias("is_data")
    )
    quarantine_df = snapshot[QUARANTINE].select(
        "extract_date", "source_table", "stopped_at"
    )
    cleansed_df = union_with_label(
        {table: _control_amounts(snapshot[table], table) for table in SILVER},
        "source_table",
    )
    return (
        source_lines_df.unionByName(quarantine_df, allowMissingColumns=True)
        .unionByName(cleansed_df, allowMissingColumns=True)
        .groupBy("extract_date", F.col("source_table").alias("table_name"))
        .agg(
            F.count_if("is_data").alias("data_lines"),
            F.count_if(F.col("stopped_at") == "bronze").alias("rejected_lines"),
            F.count_if(F.col("stopped_at") == "silver").alias("blocked_lines"),
            F.count("amount").alias("silver_rows"),
            total("amount").alias("silver_total"),
        )
    )


def _control_amounts(df: DataFrame, table: str) -> DataFrame:
    amount = (
        F.zeroifnull(CONTROL_TOTALS[table]) if table in CONTROL_TOTALS else F.lit(0)
    )
    return df.select("extract_date", amount.alias("amount"))
