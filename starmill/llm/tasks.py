"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starmill
from starmill.llm.arrays import slice_by_weight
from starmill.operators.skew import estimated_bytes, shuffle_partitions
from starmill.sources.scratch import application_folder

# Intermediate arrays use tens of times more memory than the input text.
SLICE_BYTES = 2 << 20

# Below this size per core, a table may have too few Parquet row groups to use the whole cluster.
BYTES_PER_CORE = 8 << 20

# Buckets are hash-partitioned, so several are needed per partition to avoid skew.
BUCKETS_PER_PARTITION = 4

Columns = Sequence[pa.Array | np.ndarray | list]

_shipped = weakref.WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's record batches through ``func``.

    ``func`` yields any number of results, each a sequence of columns in ``schema`` order.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but call ``func`` on row slices with about ``slice_bytes`` in column ``by``."""
    return map_partitions(
        df,
        lambda batches: chain.from_iterable(
            map(func, slice_batches(batches, by, slice_bytes))
        ),
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with at most ``slice_bytes`` in column ``by``. An oversized row gets its own slice."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(row_sizes, slice_bytes):
            yield batch[row_slice]


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for limiting group size."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(group):
        return pa.Table.from_batches(
            [_to_record_batch(func(group.combine_chunks()), arrow_schema)]
        )

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def map_buckets(
    df: DataFrame,
    key: str,
    min_buckets: float,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Hash small groups into at least ``min_buckets`` buckets and apply ``func`` to each bucket, sorted by ``key``."""
    bucket = F.pmod(
        F.xxhash64(key),
        F.lit(
            max(math.ceil(min_buckets), BUCKETS_PER_PARTITION * shuffle_partitions(df))
        ),
    )
    return map_groups(
        df.withColumn("lane", bucket),
        ["lane"],
        lambda table: func(table.sort_by(key)),
        schema,
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive work. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * BYTES_PER_CORE
        else df
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application so that executors can import it without installing it."""
    if spark.sparkContext in _shipped:
        return
    package_dir = Path(starmill.__file__).parent
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = application_folder(spark).qualified()
        zip_name = f"{folder.path.rpartition('/')[2]}.zip"
        folder.create_file(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / zip_name).path)
    _shipped.add(spark.sparkContext)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for column, field in zip(columns, arrow_schema, strict=True):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        arrays.append(
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
