"""Audit log of row counts, timings and errors for every load attempt."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from starmill.operators.frames import create_empty_df
from starmill.schemas import BIGINT, TEXT, TIMESTAMP, columns
from starmill.sources.folders import Folder

LOADED = "loaded"
REFUSED = "refused"
FAILED = "failed"

AUDIT_SCHEMA = columns(
    load_id=TEXT,
    layer=TEXT,
    status=TEXT,
    error=TEXT,
    notes=MapType(TEXT, TEXT),
    table_name=TEXT,
    rows=BIGINT,
    started=TIMESTAMP,
    ended=TIMESTAMP,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class AuditStep:
    """Metrics for one table write, or for the whole load if ``table_name`` is None."""

    table_name: str | None
    rows: int
    started: datetime
    ended: datetime


class AuditLog:
    """An audit log stored as a folder with one small JSON file per load."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def record(
        self,
        load_id: str,
        layer: str,
        status: str,
        error: str | None,
        notes: Mapping[str, str],
        steps: Sequence[AuditStep],
    ) -> None:
        load_metadata = {
            "load_id": load_id,
            "layer": layer,
            "status": status,
            "error": error,
            "notes": notes,
        }
        json_lines = (
            json.dumps({**load_metadata, **vars(step)}, default=datetime.isoformat)
            for step in steps
        )
        self._folder.create_text(f"{load_id}.json", "\n".join(json_lines))

    def read(self) -> DataFrame:
        """Return one row per table write, plus a summary row per load with a null ``table_name``.

        ``status`` applies to the whole load: rows written by a refused or failed load were never visible to readers.
        """
        spark = self._folder.spark
        if self._folder.exists():
            steps_df = spark.read.schema(AUDIT_SCHEMA).json(self._folder.pattern)
        else:
            steps_df = create_empty_df(spark, AUDIT_SCHEMA)
        return steps_df.withColumn(
            "seconds", F.timestamp_diff("MICROSECOND", "started", "ended") / 1e6
        )
