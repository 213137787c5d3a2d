"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.folders import Folder, NewFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def application_folder(spark: SparkSession) -> Folder:
    """Return a new, empty folder that is shared by all executors and deleted when the application exits."""
    folder = NewFolder(Folder(spark, _shared_path(spark)), "starmill")
    folder.remove_at_exit()
    return folder


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a new, empty folder shared by all executors, deleted when the active scope or the application exits."""
    scope = _scope.get()
    return NewFolder(scope, "table") if scope else application_folder(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    folder = NewFolder(Folder(spark, _shared_path(spark)), "starmill")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so that it is computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics and enables column
    pruning, neither of which an RDD checkpoint does.
    """
    return _materialize(df, scratch_folder(df.sparkSession), compression)


def releases_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_folder = scratch_folder(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return _materialize(operator(df, *args, **kwargs), result_folder)

    return wrapper


def _materialize(
    df: DataFrame, folder: Folder, compression: str | None = None
) -> DataFrame:
    table_folder = folder / "rows"
    df.write.parquet(table_folder.path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(table_folder.pattern)


def _shared_path(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()
