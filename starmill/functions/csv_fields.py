"""Split CSV lines into fields and cast them to their declared types.

Spark's CSV reader skips empty lines, repairs unclosed quotes and does not report which field is invalid.
A load must reject such lines and report the reason, so they are parsed with string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starmill.functions.dates import parse_date
from starmill.functions.text import parse_integer
from starmill.schemas import BIGINT, DATE, INT, MAX_TEXT_LENGTH, TEXT

QUOTE = '"'

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
BALANCED_QUOTES = r'\A(?:[^"]++|"[^"]*+")*+\z'
FIELD_AND_COMMA = r'((?:[^",]++|"[^"]*+")*+),'
QUOTED_SECTION = r'"((?:[^"]++|"")*+)"'

# Match only values guaranteed to be valid: integers too short to overflow, and days that exist in every month.
SURE_DAY = "(?:0[1-9]|1[0-9]|2[0-8])"
SURE_MONTH = "(?:0[1-9]|1[0-2])"
SURE_YEAR = "[1-9][0-9]{3}"
FAST_PATH_PATTERNS = {
    TEXT: f'"[^"]{{0,{MAX_TEXT_LENGTH}}}+"|[^",]{{1,{MAX_TEXT_LENGTH}}}+',
    INT: "-?[0-9]{1,9}+",
    BIGINT: "-?[0-9]{1,18}+",
    DATE: f"{SURE_DAY}/{SURE_MONTH}/{SURE_YEAR}|{SURE_YEAR}-{SURE_MONTH}-{SURE_DAY}",
}


def passes_fast_validation(line: Column, schema: StructType) -> Column:
    """Check a line against a fast-path regex that accepts most valid lines and no invalid ones."""
    return line.rlike(
        r"\A"
        + ",".join(f"(?:{FAST_PATH_PATTERNS[field.dataType]})?+" for field in schema)
        + r"\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving quotes. Return null if a quote is unclosed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_AND_COMMA), 1
    )
    return F.when(~line.contains(QUOTE), F.split(line, ",")).when(
        line.rlike(BALANCED_QUOTES), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Remove CSV quoting and escaping from a field. An empty field becomes null unless it is quoted."""
    unquoted = F.replace(
        F.regexp_replace(field, QUOTED_SECTION, "$1"), F.lit(QUOTE * 2), F.lit(QUOTE)
    )
    return F.when(field.contains(QUOTE), unquoted).when(field != "", field)


def try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast text to the declared type, returning null if it is invalid for that type."""
    if data_type == TEXT:
        return F.when(F.length(text) <= MAX_TEXT_LENGTH, text)
    if data_type == DATE:
        return parse_date(text)
    return parse_integer(text, data_type)


def get_rejection_reason(data_type: DataType) -> str:
    """Return the rejection reason for a field that fails to cast to ``data_type``."""
    return {TEXT: "too_long", DATE: "bad_date"}.get(data_type, "bad_integer")
