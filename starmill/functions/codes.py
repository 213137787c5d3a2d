"""Map source system codes to standard labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.logic import first_match

CodeMapping = Mapping[str, Sequence[str]]

UNKNOWN = "n/a"

# Each standard label maps to its source system codes, in uppercase.
MARITAL_STATUSES = {"Married": ["M"], "Single": ["S"]}
CRM_GENDERS = {"Male": ["M"], "Female": ["F"]}
ERP_GENDERS = {"Male": ["M", "MALE"], "Female": ["F", "FEMALE"]}
PRODUCT_LINES = {
    "Mountain": ["M"],
    "Touring": ["T"],
    "Roads": ["R"],
    "Other Sales": ["S"],
}
COUNTRIES = {
    "United States": ["US", "USA", "UNITED STATES", "UNITED STATES OF AMERICA"],
    "Germany": ["DE"],
}


def decode_codes(code: Column, spellings: CodeMapping) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces. Unmapped and null codes become ``UNKNOWN``."""
    return _map_code_to_label(code, spellings).otherwise(UNKNOWN)


def standardize_values(value: Column, spellings: CodeMapping) -> Column:
    """Map values like ``decode_codes``, but trim and pass through unmapped values that are not blank."""
    return (
        _map_code_to_label(value, spellings)
        .when(F.trim(value) != "", F.trim(value))
        .otherwise(UNKNOWN)
    )


def coalesce_labels(primary: Column, fallback: Column) -> Column:
    """Return the primary system's label, or the fallback if the primary is null or ``UNKNOWN``."""
    return F.coalesce(F.nullif(primary, F.lit(UNKNOWN)), fallback, F.lit(UNKNOWN))


def _map_code_to_label(code: Column, spellings: CodeMapping) -> Column:
    normalized_code = F.upper(F.trim(code))
    return first_match(
        (normalized_code.isin(*codes), F.lit(label))
        for label, codes in spellings.items()
    )
