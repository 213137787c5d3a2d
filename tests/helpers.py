"""Helpers for building test tables and comparing results."""

from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.jobs import JOBS
from starmill.operators.frames import conform_to_schema
from starmill.plans.silver import load_silver_at_reporting_date
from starmill.plans.star import Star
from starmill.schemas import (
    ARCHIVE,
    ARCHIVE_SCHEMA,
    BRONZE,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD,
)
from starmill.sql_definitions import sql_definition

SOURCE_TABLES = {**BRONZE, ARCHIVE: ARCHIVE_SCHEMA}
DETERMINISTIC_JOBS = JOBS | {"load_silver": load_silver_at_reporting_date}


def arrow_table(records: Sequence[tuple], schema: StructType) -> pa.Table:
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(
    spark: SparkSession, records: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(records, schema), schema)


def rows(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def add_file(folder: Path, name: str, records: Sequence[tuple]) -> None:
    """Atomically add a Parquet file to a source table, so a stream never reads a partial file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(records, SOURCE_TABLES[name]), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / file_name)


def write_tables(
    folder: Path, tables: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    """Write all source tables to ``folder``. Tables missing from ``tables`` are written empty."""
    for name in SOURCE_TABLES:
        for part in range(files):
            add_file(folder, name, tables.get(name, [])[part::files])
    return str(folder)


def star_in_one_partition(spark: SparkSession, num_lines: int) -> Star:
    """Build a star schema of single-line orders of amount 3, assigned round-robin to 99 customers and 100 products."""
    row_id = F.col("id")

    def build_table(name: str, num_rows: int, **columns) -> DataFrame:
        return conform_to_schema(
            spark.range(num_rows, numPartitions=1).withColumns(columns), GOLD[name]
        )

    fact_cols = {
        "order_number": row_id.cast("string"),
        "sales_amount": F.lit(3),
        "quantity": F.lit(1),
    }
    return Star.from_gold(
        {
            DIM_CUSTOMERS: build_table(
                DIM_CUSTOMERS, 99, customer_key=row_id, country=F.lit("Peru")
            ),
            DIM_PRODUCTS: build_table(
                DIM_PRODUCTS, 100, product_key=row_id, cost=F.lit(2)
            ),
            FACT_SALES: build_table(
                FACT_SALES,
                num_lines,
                customer_key=row_id % 99,
                product_key=row_id % 100,
                **fact_cols,
            ),
        }
    )


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SOURCE_TABLES:
        path = Path(source) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_sql_definition(name: str, source: str) -> duckdb.DuckDBPyRelation:
    """Run the SQL definition ``name`` against the source tables in DuckDB."""
    return connect(source).sql(sql_definition(name))


def assert_matches_sql(df: DataFrame, name: str, source: str) -> None:
    """Assert that columns, types and rows match the SQL definition, comparing floats to ten significant digits."""
    expected = run_sql_definition(name, source)
    types = [
        dtype.lower().replace("varchar", "string").replace("integer", "int")
        for dtype in map(str, expected.types)
    ]
    assert [
        (column, dtype.removesuffix("_ntz")) for column, dtype in df.dtypes
    ] == list(zip(expected.columns, types))
    assert _normalize_records(df.collect()) == _normalize_records(expected.fetchall())


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_records + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def _normalize_records(records: Sequence[tuple]) -> Counter:
    return Counter(
        tuple(f"{v + 0:.10g}" if isinstance(v, float) else v for v in record)
        for record in records
    )
