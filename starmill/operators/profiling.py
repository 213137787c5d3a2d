"""Column-level data profiling. Each operator scans its table once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starmill.functions.logic import total
from starmill.functions.text import is_blank, mask_key
from starmill.operators.frames import create_small_df
from starmill.schemas import MAX_TEXT_LENGTH, TEXT, columns, declared_type


def value_domain(
    df: DataFrame, names: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the ``row_count`` of each distinct ``raw_value``, including null, per ``column_name``.

    The optional ``weight`` column holds the number of rows that each input row represents.
    """
    weighted = df.select(
        *names, (F.col(weight) if weight else F.lit(1)).alias("_weight")
    )
    values = weighted.unpivot("_weight", list(names), "column_name", "raw_value")
    return values.groupBy("column_name", "raw_value").agg(
        F.sum("_weight").alias("row_count")
    )


def key_formats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` and smallest ``example_value`` of each ``key_format`` per ``column_name``."""
    return (
        value_domain(df, names)
        .groupBy("column_name", mask_key(F.col("raw_value")).alias("key_format"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("raw_value").alias("example_value"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null, blank and exact distinct counts per ``column_name``, plus its min and max as strings."""
    # Unpivot into one column per data type, so all columns share one shuffle and still compare by native type.
    slot_types = {
        f"_slot_{n}": dtype
        for n, dtype in enumerate(dict.fromkeys(field.dataType for field in df.schema))
    }
    typed_nulls = {slot: F.lit(None).cast(dtype) for slot, dtype in slot_types.items()}
    stack_args = [
        expr
        for field in df.schema
        for expr in (
            F.lit(field.name),
            *(
                F.col(field.name) if dtype == field.dataType else typed_nulls[slot]
                for slot, dtype in slot_types.items()
            ),
        )
    ]
    values = df.select(
        F.stack(F.lit(len(df.schema)), *stack_args).alias("column_name", *slot_types)
    )
    value_counts = values.groupBy("column_name", *slot_types).agg(
        F.count("*").alias("rows")
    )

    all_columns = create_small_df(
        df.sparkSession, [(name,) for name in df.columns], columns(column_name=TEXT)
    )
    text = F.coalesce(*(F.col(slot).cast(TEXT) for slot in slot_types))
    row_count = F.col("rows")
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(row_count).alias("row_count"),
            total(F.when(text.isNull(), row_count)).alias("null_count"),
            total(F.when(is_blank(text), row_count)).alias("blank_count"),
            F.count(text).alias("distinct_count"),
            F.coalesce(*(F.min(slot).cast(TEXT) for slot in slot_types)).alias(
                "min_value"
            ),
            F.coalesce(*(F.max(slot).cast(TEXT) for slot in slot_types)).alias(
                "max_value"
            ),
        )
    )


def schema_differences(actual: StructType, declared: StructType) -> list[str]:
    """Return a message for each difference between the actual and declared schemas."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    declared_types = {field.name: field.dataType.simpleString() for field in declared}
    differences = [
        *(
            f"{name} is {actual_types[name]}, not {dtype}"
            for name, dtype in declared_types.items()
            if actual_types.get(name, dtype) != dtype
        ),
        *(f"{name} is missing" for name in declared_types if name not in actual_types),
        *(
            f"{name} is not declared"
            for name in actual_types
            if name not in declared_types
        ),
    ]
    return differences or (
        ["the columns are out of order"]
        if list(actual_types) != list(declared_types)
        else []
    )


def schema_report(df: DataFrame, declared: StructType) -> DataFrame:
    """Report each column's position, stored and declared types, and counts of null and nonconforming values.

    Undeclared columns have no ``declared_type``. Columns missing from the table come last, have
    no ``stored_type`` and count as all null.
    """
    stored_types = dict(df.dtypes)
    declared_fields = {field.name: field for field in declared}
    positions = {
        name: position
        for position, name in enumerate(stored_types | declared_fields, start=1)
    }

    def describe_column(name: str) -> Column:
        value = _quoted_column(name) if name in stored_types else F.lit(None)
        field = declared_fields.get(name)
        is_invalid = (
            value.isNotNull() & ~_conforms_to_type(value, field.dataType)
            if field
            else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(positions[name]).alias("column_position"),
            F.lit(stored_types.get(name)).cast(TEXT).alias("stored_type"),
            F.lit(field and declared_type(field)).cast(TEXT).alias("declared_type"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(is_invalid).alias("misfit_count"),
        )

    return df.agg(
        F.array(*map(describe_column, stored_types | declared_fields)).alias("report")
    ).select(F.inline("report"))


def list_columns(df: DataFrame) -> DataFrame:
    """Return ``column_position``, ``data_type``, ``row_count`` and ``null_count`` per ``column_name``."""
    non_null_counts = F.array(*(F.count(_quoted_column(name)) for name in df.columns))
    counts = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    return counts.select(
        "row_count", F.posexplode("filled").alias("place", "filled")
    ).select(
        F.lit(df.columns)[F.col("place")].alias("column_name"),
        (F.col("place") + 1).alias("column_position"),
        F.lit([dtype for _, dtype in df.dtypes])[F.col("place")].alias("data_type"),
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _conforms_to_type(value: Column, data_type: DataType) -> Column:
    text = value.cast(TEXT)
    return (
        F.length(text) <= MAX_TEXT_LENGTH
        if data_type == TEXT
        else text.try_cast(data_type).isNotNull()
    )
