"""Write a stream to a warehouse layer with exactly-once semantics.

Each micro-batch is an atomic load that records its batch id. Spark replays the last batch after a
crash, and the recorded id shows whether it was already committed. The tables are the only state, so
there is no watermark and no state store that grows with the number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmill.plans.cleansing import ValidationResult, validate_conversions
from starmill.schemas import ARCHIVE, ARCHIVE_SCHEMA, BRONZE
from starmill.session import run_in_parallel
from starmill.sources.folders import Folder
from starmill.sources.layers import Load, Snapshot
from starmill.sources.scratch import materialize, scratch_scope
from starmill.sources.warehouse import Warehouse

QUARANTINE = "quarantine"
SOURCE_SCHEMAS = {**BRONZE, ARCHIVE: ARCHIVE_SCHEMA}

# Maximum number of incoming key values to push down to the Parquet reader as a filter.
MAX_PUSHDOWN_VALUES = 1_000


@dataclass(frozen=True)
class Batch:
    """The rows of a micro-batch and the load that writes them."""

    rows: DataFrame
    number: int
    load: Load

    def append(self, table: str, df: DataFrame) -> None:
        self.load.extend(table, df)

    def merge(
        self,
        table: str,
        updates_df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert by ``keys``, applying ``combine`` to the union of ``updates_df`` and the matching existing rows.

        Only the affected keys are written. Stored files are sorted by key, so when the batch has few distinct
        values of the leading key, predicate pushdown also skips most of the existing data.
        """
        if self.load.base.parts(table):
            key = F.struct(*keys)
            keys_df = materialize(
                updates_df.select(
                    key.alias("_key"), F.col(keys[0]).alias("_first")
                ).distinct()
            )
            existing_df = self.load.base[table]
            pushdown_values = [
                row[0]
                for row in keys_df.select("_first")
                .distinct()
                .take(MAX_PUSHDOWN_VALUES + 1)
            ]
            if len(pushdown_values) <= MAX_PUSHDOWN_VALUES:
                existing_df = existing_df.filter(
                    F.col(keys[0]).isin(pushdown_values) | F.col(keys[0]).isNull()
                )
            matched_df = existing_df.join(keys_df, key == F.col("_key"), "left_semi")
            updates_df = updates_df.unionByName(
                materialize(matched_df.select(*updates_df.columns))
            )
        self.load.extend(table, combine(updates_df), keys)


@dataclass(frozen=True)
class Stream:
    """A streaming load from the source table ``follows`` into the tables of a warehouse ``layer``.

    ``prepare`` is called once before the first batch, with a load and the source path.
    """

    layer: str
    follows: str
    tables: Mapping[str, StructType]
    write: Callable[[Batch], None]
    prepare: Callable[[Load, str], None] | None = None

    def start(
        self,
        warehouse: Warehouse,
        source: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume streaming from ``<source>/<table>.parquet``, a single file or a landing folder.

        If ``every`` is set to a trigger interval such as ``"1 minute"``, the query keeps running; otherwise it
        stops after processing all available data.
        """
        layer = warehouse.layer(self.layer, self.tables)
        if self.prepare and layer.current().version == 0:
            with layer.load() as load:
                self.prepare(load, source)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_committed_id = int(layer.current().notes.get("batch_id", -1))
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"The checkpoint of {self.layer} is older than its tables."
                )
            if batch_id > last_committed_id:
                with scratch_scope(layer.spark), layer.load(batch_id=batch_id) as load:
                    self.write(Batch(batch_df, batch_id, load))

        return (
            _read_source_stream(warehouse.spark, source, self.follows, files_per_batch)
            .writeStream.foreachBatch(process_batch)
            # Store offsets inside the layer to keep them in sync with its committed batch ids.
            .option("checkpointLocation", (layer.folder / "checkpoint").path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(
        self, spark: SparkSession, source: str, target: str | None = None, **options
    ) -> Snapshot:
        """Load new data since the last run and return the layer's snapshot. ``options`` are passed to ``start``."""
        warehouse = Warehouse(spark, target)
        self.start(warehouse, source, **options).awaitTermination()
        return warehouse.layer(self.layer, self.tables).current()


def with_quarantine(
    table: str, write: Callable[[Batch, ValidationResult], None]
) -> Callable[[Batch], None]:
    """Return a writer that quarantines raw ``table`` rows that cannot be cleansed while ``write`` stores the rest."""

    def write_batch(batch: Batch) -> None:
        validated = validate_conversions(batch.rows, table)
        tasks = [
            lambda: write(batch, validated),
            lambda: batch.append(QUARANTINE, validated.blocked),
        ]
        run_in_parallel(batch.rows.sparkSession, lambda task: task(), tasks)

    return write_batch


def _read_source_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None
) -> DataFrame:
    folder = Folder(spark, source)
    if not (folder / f"{table}.parquet").exists():
        raise FileNotFoundError(f"There is no {table}.parquet to follow in {source}.")
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{folder.pattern}/{table}[.]parquet")
