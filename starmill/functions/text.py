"""String and key expressions. Trimming removes surrounding spaces only, preserving tabs and non-breaking spaces."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SPACE = " "
ASCII_WHITE_SPACE = r"\s"

# A raw product key is a category code, a hyphen and the product number, e.g. CM-TE-TE-V1000020-M.
CATEGORY_CODE_LENGTH = 5


def is_untrimmed(text: Column) -> Column:
    """Check whether the text has leading or trailing spaces."""
    return text != F.trim(text)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def remove_separator(text: Column, separator: str) -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(text, F.lit(separator), F.lit(""))


def extract_category_id(product_key: Column) -> Column:
    """Extract the category id from a raw product key, in the ERP's underscore-separated format."""
    return F.replace(
        F.substring(product_key, 1, CATEGORY_CODE_LENGTH), F.lit("-"), F.lit("_")
    )


def product_number(product_key: Column) -> Column:
    """Extract the product number (the sales join key) from a raw product key; empty if the key is too short."""
    return F.substr(product_key, F.lit(CATEGORY_CODE_LENGTH + 2))


def mask_key(text: Column) -> Column:
    """Mask ASCII uppercase letters as ``A``, lowercase letters as ``a`` and digits as ``9``."""
    characters = string.ascii_uppercase + string.ascii_lowercase + string.digits
    return F.translate(text, characters, "A" * 26 + "a" * 26 + "9" * 10)


def parse_integer(text: Column, data_type: DataType, padding: str = SPACE) -> Column:
    """Parse an optionally signed ASCII integer, returning null for malformed or out-of-range values.

    ``padding`` is the regex character class allowed around the number. Spark's cast alone would
    also accept control characters.
    """
    return F.when(
        text.rlike(rf"\A[{padding}]*[+-]?[0-9]+[{padding}]*\z"),
        text.try_cast(data_type),
    )
