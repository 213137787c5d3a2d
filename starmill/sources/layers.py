"""Atomic loads across multiple Parquet tables.

Overwriting a table in place loses data if the job fails, and cannot update several tables atomically.
Instead, each load writes to its own folder and then adds a small manifest under ``commits`` that lists
the folders of every table. Readers use the latest manifest, so they never see a partial
load. Committed data is never modified or deleted. A layer supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.operators.frames import conform_to_schema, create_empty_df
from starmill.sources.audit import FAILED, LOADED, REFUSED, AuditLog, AuditStep, utc_now
from starmill.sources.folders import Folder, NewFolder
from starmill.sources.tables import LazyTables

COMMITS = "commits"
LOAD_PREFIX = "load"

# An incrementally loaded table is not compacted until it has this many parts.
PARTS_BEFORE_COMPACTION = 8

# Append-only tables do not benefit from compaction into parts larger than this.
MAX_PART_ROWS = 10**9


class LoadRefused(Exception):
    """Raised when the input data is rejected. The layer is left unchanged."""


class Layer:
    """A set of tables that are updated atomically. Tables in ``schemas`` read as empty until they are loaded."""

    def __init__(
        self,
        name: str,
        folder: Folder,
        schemas: Mapping[str, StructType],
        audit: AuditLog,
        after_load: Callable[[Layer], None],
    ):
        self.spark = folder.spark
        self.name = name
        self.folder = folder
        self.schemas = schemas
        self.audit = audit
        self.after_load = after_load
        self._last_seen = 0

    def current(self) -> Snapshot:
        """Read the latest committed snapshot from storage.

        Versions are contiguous, so commits are listed only once and later calls probe forward from the last version seen.
        """
        commits_folder = self.folder / COMMITS
        version = self._last_seen
        if version and commits_folder.has(_commit_name(version)):
            while commits_folder.has(_commit_name(version + 1)):
                version += 1
            latest_commit = _commit_name(version)
        else:
            latest_commit = commits_folder.last_name("*.json")
        snapshot = (
            Snapshot(self, **json.loads(commits_folder.read_text(latest_commit)))
            if latest_commit
            else Snapshot(self, 0, {}, {})
        )
        self._last_seen = snapshot.version
        return snapshot

    def create(self) -> None:
        """Initialize the layer with empty tables for the declared schemas, unless it already exists."""
        if self.current().version == 0:
            tables = {
                table: _table_entry(schema, {})
                for table, schema in self.schemas.items()
            }
            Snapshot(self, 1, {}, tables).commit()

    def load(self, **notes: object) -> Load:
        """Begin a load, for use as a context manager. ``notes`` are stored with it as string metadata."""
        return Load(self, {name: str(value) for name, value in notes.items()})

    def unused_folders(self) -> list[str]:
        """List the folders of superseded, aborted or in-progress loads, for a retention job to evaluate."""
        snapshot = self.current()
        referenced = {
            folder.split("/")[0]
            for table in snapshot
            for folder in snapshot.parts(table).values()
        }
        return [
            (self.folder / name).path
            for name in self.folder.names(f"{LOAD_PREFIX}-*")
            if name not in referenced
        ]


class Snapshot(LazyTables):
    """A layer's tables at a specific version, isolated from later loads."""

    def __init__(
        self, layer: Layer, version: int, notes: dict[str, str], stored: dict[str, dict]
    ):
        super().__init__({**layer.schemas, **stored}, self.read)
        self.layer = layer
        self.version = version
        self.notes = notes
        self.stored = stored

    @property
    def loaded(self) -> list[str]:
        """The names of the tables that have been loaded."""
        return [table for table in self if self.parts(table)]

    def commit(self) -> None:
        """Commit this snapshot as the layer's current state. Raises ``FileExistsError`` if its version exists."""
        manifest = json.dumps(
            {"version": self.version, "notes": self.notes, "stored": self.stored}
        )
        (self.layer.folder / COMMITS).create_text(_commit_name(self.version), manifest)

    def parts(self, table: str) -> dict[str, str]:
        """Map a table's part names to their folders, relative to the layer."""
        return self.stored[table]["parts"] if table in self.stored else {}

    def folders(
        self, table: str, parts: Iterable[object] | None = None
    ) -> list[Folder]:
        """Return a table's data folders, optionally limited to ``parts``. Unknown parts are ignored."""
        part_paths = self.parts(table)
        part_names = part_paths if parts is None else map(str, parts)
        return [
            self.layer.folder / part_paths[name]
            for name in part_names
            if name in part_paths
        ]

    def read(self, table: str, parts: Iterable[object] | None = None) -> DataFrame:
        """Read a table or selected parts. Keyed tables are merged on read, taking each key from its latest part."""
        spark = self.layer.spark
        table_entry = self.stored.get(table)
        schema = (
            StructType.fromJson(table_entry["schema"])
            if table_entry
            else self.layer.schemas[table]
        )
        paths = [folder.pattern for folder in self.folders(table, parts)]
        if not paths:
            return create_empty_df(spark, schema)
        if keys := table_entry.get("keys"):
            return reduce(
                lambda acc, df: _upsert_rows(acc, df, keys),
                map(spark.read.schema(schema).parquet, paths),
            )
        return spark.read.schema(schema).parquet(*paths)

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with the physical schema of its Parquet files, ignoring the recorded schema."""
        paths = [folder.pattern for folder in self.folders(table)]
        return self.layer.spark.read.parquet(*paths) if paths else self[table]


class Load:
    """A transaction on a layer that commits when the ``with`` block exits without an error.

    Different tables may be written from different threads. Each table is written once.
    """

    def __init__(self, layer: Layer, notes: dict[str, str]):
        self.spark = layer.spark
        self.base = layer.current()
        self._layer = layer
        self._notes = notes
        self._started = utc_now()
        self._folder = NewFolder(
            layer.folder, f"{LOAD_PREFIX}-{self._started:%Y%m%dT%H%M%S}"
        )
        self._stored = dict(self.base.stored)
        self._steps: list[AuditStep] = []

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count. ``sort_by`` sorts rows within each file."""
        rows = self._declared(table, rows)
        row_count = self._write(table, rows, partition_by, sort_by, compression)
        self._stored[table] = _table_entry(
            rows.schema, {"all": f"{self._folder.name}/{table}"}
        )
        return row_count

    def append(self, table: str, rows: DataFrame, part: object) -> None:
        """Append ``rows`` as the named part. Skipped if the part already exists, so retries are idempotent."""
        existing_parts = self.base.parts(table)
        if str(part) in existing_parts:
            return
        rows = self._declared(table, rows)
        new_parts = (
            {str(part): f"{self._folder.name}/{table}"}
            if self._write(table, rows, ())
            else {}
        )
        self._stored[table] = _table_entry(rows.schema, existing_parts | new_parts)

    def extend(self, table: str, rows: DataFrame, keys: Sequence[str] = ()) -> None:
        """Append ``rows`` to an incrementally loaded table, or upsert them if ``keys`` are given.

        Only ``rows`` are written, except that the latest parts are compacted into the new one once they have
        outgrown the preceding part. The part count and write amplification therefore grow logarithmically.
        """
        parts, sizes = self.base.parts(table), self.base.stored.get(table, {}).get(
            "sizes", {}
        )
        to_compact = _parts_to_compact(
            {part: size for part, size in sizes.items() if keys or size < MAX_PART_ROWS}
        )
        rows = self._declared(table, rows)
        if to_compact:
            rows = _upsert_rows(self.base.read(table, to_compact), rows, keys)
        # Sort by key so that later lookups can skip most of each file.
        row_count = self._write(
            table, rows.sortWithinPartitions(*keys) if keys else rows, ()
        )
        if row_count:
            part_name = f"version-{self.base.version + 1}"
            parts, sizes = parts | {
                part_name: f"{self._folder.name}/{table}"
            }, sizes | {part_name: row_count}
        parts, sizes = (
            {part: mapping[part] for part in mapping if part not in to_compact}
            for mapping in (parts, sizes)
        )
        self._stored[table] = _table_entry(rows.schema, parts) | {
            "keys": list(keys),
            "sizes": sizes,
        }

    def __enter__(self) -> Load:
        return self

    def __exit__(self, kind, error, traceback) -> None:
        # KeyboardInterrupt and SystemExit are not Exceptions. As after a crash, they leave an orphaned folder.
        if error is None:
            self._commit()
        elif isinstance(error, Exception):
            self._abandon(error)

    def _commit(self) -> None:
        try:
            Snapshot(
                self._layer, self.base.version + 1, self._notes, self._stored
            ).commit()
        except FileExistsError as conflict:
            error = RuntimeError(
                f"Another load changed the {self._layer.name} layer while this one ran."
            )
            self._abandon(error)
            raise error from conflict
        self._record(LOADED, None)
        self._layer.after_load(self._layer)

    def _abandon(self, error: Exception) -> None:
        self._record(REFUSED if isinstance(error, LoadRefused) else FAILED, str(error))
        self._folder.remove()

    def _record(self, status: str, error: str | None) -> None:
        summary_step = AuditStep(
            None, sum(step.rows for step in self._steps), self._started, utc_now()
        )
        steps = [*self._steps, summary_step]
        self._layer.audit.record(
            self._folder.name, self._layer.name, status, error, self._notes, steps
        )

    def _declared(self, table: str, rows: DataFrame) -> DataFrame:
        return (
            conform_to_schema(rows, self._layer.schemas[table])
            if table in self._layer.schemas
            else rows
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> int:
        start_time, observation = utc_now(), Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        output_df = (
            observed_df.sortWithinPartitions(*partition_by, *sort_by)
            if sort_by
            else observed_df
        )
        output_df.write.partitionBy(*partition_by).parquet(
            (self._folder / table).path, compression=compression
        )
        row_count = observation.get["rows"]
        self._steps.append(AuditStep(table, row_count, start_time, utc_now()))
        return row_count


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"


def _table_entry(schema: StructType, parts: dict[str, str]) -> dict:
    return {"schema": schema.jsonValue(), "parts": parts}


def _upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if keys:
        update_keys_df = updates_df.select(F.struct(*keys).alias("_key"))
        existing_df = existing_df.join(
            update_keys_df, F.struct(*keys) == F.col("_key"), "left_anti"
        )
    return existing_df.unionByName(updates_df)


def _parts_to_compact(sizes: dict[str, int]) -> list[str]:
    """Select parts for compaction: the first with no more rows than all later parts combined, plus those later parts."""
    remaining_rows = sum(sizes.values())
    for index, row_count in enumerate(sizes.values()):
        remaining_rows -= row_count
        if row_count <= remaining_rows and len(sizes) >= PARTS_BEFORE_COMPACTION:
            return list(sizes)[index:]
    return []
