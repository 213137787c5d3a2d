"""Tests for cubes, column profiles and schema reports on small tables."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill.operators.cubes import cube_with_distinct
from starmill.operators.frames import conform_to_schema
from starmill.operators.profiling import (
    profile_columns,
    schema_differences,
    schema_report,
)
from starmill.schemas import BIGINT, DATE, INT, TEXT, columns
from tests.helpers import rows, table


def test_cube_matches_builtin_cube_when_key_spans_thousands_of_cells(spark):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, -1).when(id_col % 50 != 1, F.floor(id_col / 4))
    df = spark.range(30_000).select(
        F.nullifzero(id_col % 71).alias("a"),
        (id_col % 67).alias("b"),
        key.alias("key"),
        id_col,
    )
    builtin_df = df.cube("a", "b").agg(
        F.grouping_id().alias("level"),
        F.count("*"),
        F.count_distinct("key"),
        F.sum(id_col),
    )
    expected_df = builtin_df.select("level", *builtin_df.drop("level").columns)
    assert rows(cube_with_distinct(df, ["a", "b"], "key", "id")) == rows(expected_df)


def test_profile_compares_values_using_column_type(spark):
    records = [
        (9, "9", None),
        (10, "10", None),
        (-1, " ", date(2020, 1, 2)),
        (9, None, None),
    ]
    assert set(
        rows(
            profile_columns(table(spark, records, "number int, text string, day date"))
        )
    ) == {
        ("number", 4, 0, 0, 3, "-1", "10"),
        ("text", 4, 1, 1, 3, " ", "9"),
        ("day", 4, 3, 0, 1, "2020-01-02", "2020-01-02"),
    }


def test_schema_report_counts_values_incompatible_with_declared_type(spark):
    records = [("12", "a" * 50), ("12.5", "a" * 51), (None, None), ("3000000000", "")]
    df = table(spark, records, "cost string, name string")
    assert set(rows(schema_report(df, columns(cost=INT, name=TEXT, since=DATE)))) == {
        ("cost", 1, "string", "int", 1, 2),
        ("name", 2, "string", "varchar(50)", 1, 1),
        ("since", 3, None, "date", 4, 0),
    }


@pytest.mark.parametrize(
    ("actual", "expected"),
    [
        (columns(a=INT, b=TEXT), []),
        (columns(b=TEXT, a=INT), ["the columns are out of order"]),
        (
            columns(a=BIGINT, c=TEXT),
            ["a is bigint, not int", "b is missing", "c is not declared"],
        ),
    ],
)
def test_schema_differences(actual, expected):
    assert schema_differences(actual, columns(a=INT, b=TEXT)) == expected


def test_conform_to_schema_reorders_upcasts_and_fills_columns(spark):
    df = table(spark, [("surplus", "given", 1)], "extra string, name string, id int")
    defaults = {"name": F.lit("unused"), "kind": F.lit("default")}
    conformed_df = conform_to_schema(
        df, columns(id=BIGINT, name=TEXT, kind=TEXT, since=DATE), defaults
    )
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("kind", "string"),
        ("since", "date"),
    ]
    assert rows(conformed_df) == Counter([(1, "given", "default", None)])
