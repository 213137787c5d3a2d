"""Pre-load validation that finds the source CSV lines and values that would fail a load."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starmill.functions.csv_fields import split_fields, try_cast_field, unquote
from starmill.functions.logic import first_match
from starmill.operators.frames import union_all
from starmill.plans.cleansing import Conversion, conversions
from starmill.schemas import BRONZE, LINE_ORIGIN, TEXT, declared_type
from starmill.sources.archive import (
    known_source_lines,
    read_archive,
    rejected_lines,
    typed_rows,
)
from starmill.sources.csv_lines import is_data_line
from starmill.sources.warehouse import Warehouse

DELIVERY_LAYER = "delivery_quality"
REJECTED_TABLE = "rejected_lines"


def find_blocking_values(archive: DataFrame) -> DataFrame:
    """Return each value that would load into bronze but fail cleansing, with the reason."""
    error_dfs = (
        typed_rows(archive, table)
        .select(
            *LINE_ORIGIN.names,
            F.explode(F.array(*map(_conversion_error, steps))).alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
        for table in BRONZE
        if (steps := conversions(table))
    )
    return union_all(error_dfs).select(*LINE_ORIGIN.names, "finding.*")


def measure_columns(archive: DataFrame) -> DataFrame:
    """Compute checked, null and failed-cast counts and max length per extract, source and column in one scan."""
    types = {
        declared_type(field): field.dataType
        for schema in BRONZE.values()
        for field in schema
    }
    lines = known_source_lines(archive).withColumns(
        {
            "fields": split_fields(F.col("line_text")),
            "types": _map_source_columns(declared_type),
        }
    )
    # Exclude malformed lines from the metrics, since their fields cannot be mapped to columns.
    is_well_formed = is_data_line() & (F.array_size("fields") == F.array_size("types"))
    cells = lines.select(
        "*",
        is_well_formed.alias("examined"),
        F.posexplode("types").alias("place", "declared_type"),
    )
    cells = cells.withColumn(
        "text", F.when(F.col("examined"), unquote(F.get("fields", "place")))
    )

    text = F.col("text")
    cast_failed = first_match(
        (F.col("declared_type") == name, try_cast_field(text, dtype).isNull())
        for name, dtype in types.items()
    )
    metrics = {
        "checked": F.count_if("examined"),
        "null_count": F.count_if(F.col("examined") & text.isNull()),
        "misfit_count": F.count_if(text.isNotNull() & cast_failed),
        "max_length": F.max(F.length(text)),
    }
    return (
        cells.groupBy("extract_date", "source_table", "place")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "extract_date",
            "source_table",
            F.get(_map_source_columns(lambda field: field.name), "place").alias(
                "column_name"
            ),
            (F.col("place") + 1).alias("column_position"),
            F.get(_map_source_columns(declared_type), "place").alias("declared_type"),
            *metrics,
        )
    )


def csv_rejected_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store every archived line that would fail a bronze load, with the rejection reason and column."""
    layer = Warehouse(spark, target).layer(DELIVERY_LAYER)
    with layer.load() as load:
        load.replace(REJECTED_TABLE, rejected_lines(read_archive(spark, source)))
    return layer.current()[REJECTED_TABLE]


def silver_blocking_values(spark: SparkSession, source: str) -> DataFrame:
    """List the archived values that conform to the bronze schema but would fail a silver load."""
    return find_blocking_values(read_archive(spark, source))


def column_contract_report(spark: SparkSession, source: str) -> DataFrame:
    """Validate every source column of every archived extract against its declared type."""
    return measure_columns(read_archive(spark, source))


def _map_source_columns(func: Callable[[StructField], str]) -> Column:
    """Build an array by applying ``func`` to each schema field of the line's source table."""
    return first_match(
        (F.col("source_table") == table, F.lit([func(field) for field in schema]))
        for table, schema in BRONZE.items()
    )


def _conversion_error(step: Conversion) -> Column:
    return F.when(
        step.blocked,
        F.struct(
            F.lit(step.column).alias("column_name"),
            F.lit(step.reason).alias("reason"),
            F.col(step.column).cast(TEXT).alias("raw_value"),
        ),
    )
