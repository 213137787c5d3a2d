"""Parse CSV lines against a declared schema, matching fields to columns by position.

Input rows must have ``line_no`` and ``line_text`` columns. Other columns are passed through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.functions.csv_fields import (
    QUOTE,
    get_rejection_reason,
    split_fields,
    try_cast_field,
    unquote,
)
from starmill.functions.logic import first_match
from starmill.functions.reuse import built_once
from starmill.operators.frames import with_column_no_pushdown
from starmill.operators.ordering import row_number_by_key
from starmill.schemas import TEXT
from starmill.sources.scratch import materialize

HEADER_LINE = 1
ERROR_FORMAT = "%s, line %d: %s"

# A multiline record above this size (e.g. one spanning two stray quotes) is too long for any table.
MAX_RECORD_BYTES = 16 << 20

# Bucket size for the range join: a line is compared only with records that overlap its bucket.
LINES_PER_BUCKET = 64


def is_data_line() -> Column:
    """Return a predicate that is true for non-header lines."""
    return F.col("line_no") != HEADER_LINE


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record with quoted line breaks into one row, keeping its first line number.

    Within a file, lines with an odd number of quotes alternately open and close a multiline record. An
    unterminated record is left unchanged. A record over ``MAX_RECORD_BYTES`` is not collected and gets a null
    ``line_text``. Either is later rejected with a single error.
    """
    odd_quotes_df = lines.filter(
        F.regexp_count("line_text", F.lit(QUOTE)) % 2 == 1
    ).select("file_name", "line_no")
    boundaries_df = row_number_by_key(
        materialize(odd_quotes_df), "file_name", [F.col("line_no")], "place"
    )
    spans_df = materialize(
        boundaries_df.groupBy(
            F.col("file_name").alias("file"), F.ceil(F.col("place") / 2)
        )
        .agg(F.min("line_no").alias("record"), F.max("line_no").alias("last"))
        .select(
            "file",
            "record",
            "last",
            F.explode(F.sequence(_line_bucket("record"), _line_bucket("last"))).alias(
                "page"
            ),
        )
    )
    in_bucket = (F.col("file_name") == F.col("file")) & (
        _line_bucket("line_no") == F.col("page")
    )
    in_span = in_bucket & F.col("line_no").between(F.col("record"), F.col("last"))
    multiline_df = lines.join(spans_df, in_span)
    record_keys = ["file_name", "record"]
    sizes_df = multiline_df.groupBy(*record_keys).agg(
        F.sum(F.octet_length("line_text") + 1).alias("bytes")
    )
    oversized_df = materialize(sizes_df.filter(F.col("bytes") > MAX_RECORD_BYTES))

    line_to_collect = F.when(F.col("bytes").isNull(), F.struct("line_no", "line_text"))
    record_text = F.array_join(
        F.sort_array(F.collect_list(line_to_collect))["line_text"], "\n"
    )
    passthrough_cols = [
        name for name in lines.columns if name not in ("line_no", "line_text")
    ]
    merged_df = (
        multiline_df.join(oversized_df, record_keys, "left")
        .groupBy(*passthrough_cols, F.col("record").alias("line_no"))
        .agg(F.nullif(record_text, F.lit("")).alias("line_text"))
    )
    return lines.join(spans_df, in_span, "left_anti").unionByName(merged_df)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse data lines into typed columns. Invalid lines get a ``reason`` and, for field errors, a ``column_name``.

    The first applicable reason is reported: ``open_quote``, ``field_count``, then the error for the leftmost
    invalid field (``too_long``, ``bad_integer`` or ``bad_date``).
    """
    split_df = (
        lines.filter(is_data_line())
        .withColumn("_fields", _fields())
        .withColumns(_text_columns(schema))
    )
    typed_df = with_column_no_pushdown(
        split_df, "_field_count", F.array_size("_fields")
    ).withColumns(_typed_columns(schema))
    validated_df = with_column_no_pushdown(typed_df, "_fault", _first_error(schema))
    return validated_df.select(
        *lines.columns, *schema.names, "_fault.reason", "_fault.column_name"
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", "column_name")


def filter_rejected(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).drop(*schema.names)


@built_once
def describe_cause() -> Column:
    """Format a line's rejection reason and the offending column, if any."""
    return F.concat_ws(" in ", "reason", "column_name")


def format_parse_error() -> Column:
    """Build an error message with the file name, line number and rejection reason."""
    return F.format_string(ERROR_FORMAT, "file_name", "line_no", describe_cause())


def _line_bucket(line_no: str) -> Column:
    return F.floor(F.col(line_no) / LINES_PER_BUCKET)


@built_once
def _fields() -> Column:
    return split_fields(F.col("line_text"))


@built_once
def _text_columns(schema: StructType) -> dict[str, Column]:
    return {
        f"_text_{name}": unquote(F.get("_fields", index))
        for index, name in enumerate(schema.names)
    }


@built_once
def _typed_columns(schema: StructType) -> dict[str, Column]:
    return {
        field.name: try_cast_field(F.col(f"_text_{field.name}"), field.dataType)
        for field in schema
    }


@built_once
def _first_error(schema: StructType) -> Column:
    field_count = F.col("_field_count")
    error_cases = [
        (F.col("line_text").isNull(), _fault("too_long")),
        (field_count.isNull(), _fault("open_quote")),
        (field_count != len(schema), _fault("field_count")),
    ]
    for field in schema:
        cast_failed = (
            F.col(f"_text_{field.name}").isNotNull() & F.col(field.name).isNull()
        )
        error_cases.append(
            (cast_failed, _fault(get_rejection_reason(field.dataType), field.name))
        )
    return first_match(error_cases)


def _fault(reason: str, column_name: str | None = None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"),
        F.lit(column_name).cast(TEXT).alias("column_name"),
    )
