"""Utilities for collections of named tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.operators.frames import union_with_label
from starmill.sources.folders import Folder

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """A mapping that opens each table on first access, so a job depends only on the tables it reads."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read the Parquet file or folder ``<folder>/<name>.parquet`` with an explicit schema."""
    return spark.read.schema(schema).parquet(
        (Folder(spark, folder) / f"{name}.parquet").pattern
    )


def row_counts(**layers: Tables) -> DataFrame:
    """Return row counts, with one row per ``table_name`` and one column per keyword argument."""
    counts = {
        label: union_with_label(
            {table: df.groupBy().count() for table, df in tables.items()}, "table_name"
        )
        for label, tables in layers.items()
    }
    return (
        union_with_label(counts, "label")
        .groupBy("table_name")
        .pivot("label", list(layers))
        .sum("count")
    )
