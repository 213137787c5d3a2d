"""Table size estimation and hot key detection. These affect performance only, never results."""

import math
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.logic import first_match
from starmill.operators.sketches import (
    MERGE_BUCKETS,
    MIN_SUPPORTED_SHARE,
    frequent_values,
)

# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
SALT_BUCKET_PARTITION_RATIO = 0.5

# Salt buckets are hashed to partitions, so their count is multiplied by this factor to distribute evenly.
GRANULARITY_FACTOR = 4

# A key with this many lookup rows causes enough join fan-out to justify a dedicated shuffle.
FANOUT_ROW_THRESHOLD = 128
ROWS_PER_FANOUT_BUCKET = 4

# Maximum number of keys to salt, highest fan-out first. Hash partitioning alone distributes the rest.
MAX_FANOUT_KEYS = 1_000

# Target rows per task for operators that keep their rows in a hash table.
ROWS_PER_TASK = 500_000

SIZE_UNITS = ("", "k", "m", "g", "t", "p")


@dataclass(frozen=True)
class HotKeys:
    """Frequent key values, including null, each with its number of salt buckets.

    ``are_clustered`` means some key's rows span fewer input partitions than the salt buckets it needs.
    """

    pieces: Mapping[Any, int] = field(default_factory=dict)
    are_clustered: bool = False

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains(self, key: Column) -> Column:
        """Return whether a row's key is hot. The result is never null."""
        return _null_safe_isin(key, self.pieces)

    def pieces_of(self, key: Column) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if it is not hot."""
        keys_by_count = {}
        for value, count in self.pieces.items():
            keys_by_count.setdefault(count, []).append(value)
        return first_match(
            (_null_safe_isin(key, keys), F.lit(count))
            for count, keys in keys_by_count.items()
        ).otherwise(1)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_partitions(
    df: DataFrame, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a partition count that gives each task at most ``rows_per_task`` rows and uses every core."""
    return max(
        math.ceil(row_count / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def is_small(df: DataFrame, factor: int = 1) -> bool:
    """Whether Spark sizes ``df`` within ``factor`` times ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimated_bytes(df) <= factor * int(number) * 1024 ** SIZE_UNITS.index(unit)


def broadcast_if_small(stored_df: DataFrame, max_bytes: int) -> DataFrame:
    """Add a broadcast hint to a stored table if its files total no more than ``max_bytes``."""
    return (
        F.broadcast(stored_df) if estimated_bytes(stored_df) <= max_bytes else stored_df
    )


def find_hot_keys(df: DataFrame, key: str, partitions: int = 0) -> HotKeys:
    """Find the hot keys of one column; see ``hot_keys_by_column``."""
    return hot_keys_by_column(df, [key], partitions)[key]


def hot_keys_by_column(
    df: DataFrame, keys: Sequence[str], partitions: int = 0
) -> dict[str, HotKeys]:
    """Find each column's values that would fill much of a shuffle partition, in one scan. Small tables have none.

    Pass ``partitions`` if the shuffle will use more partitions than the session default.
    """
    bucket_share = SALT_BUCKET_PARTITION_RATIO / max(partitions, shuffle_partitions(df))
    frequent_items = (
        frequent_values(df, keys, max(bucket_share, MIN_SUPPORTED_SHARE)).collect()
        if keys and not is_small(df)
        else []
    )

    def build_hot_keys(key: str) -> HotKeys:
        bucket_counts, are_clustered = {}, False
        for row in (row for row in frequent_items if row.column_name == key):
            min_buckets = row.row_estimate / row.total_rows / bucket_share
            bucket_counts[row[key]] = _next_power_of_two(
                GRANULARITY_FACTOR * min_buckets
            )
            are_clustered |= row.rows_together > 1.5 * row.row_estimate / min(
                GRANULARITY_FACTOR * min_buckets, MERGE_BUCKETS
            )
        return HotKeys(bucket_counts, are_clustered)

    return {key: build_hot_keys(key) for key in keys}


def fanning_keys(lookup: DataFrame, key: str) -> HotKeys:
    """Find keys with enough fan-out that a join's output, rather than its input, can overload a task.

    Counts are exact, because a key on only a millionth of the rows in each of two lookups can still
    dominate the join output.
    """
    counts = (
        lookup.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") >= FANOUT_ROW_THRESHOLD)
    )
    max_buckets = GRANULARITY_FACTOR**2 * shuffle_partitions(lookup)
    top_keys = counts.orderBy(F.desc("_rows")).limit(MAX_FANOUT_KEYS).collect()
    return HotKeys(
        {
            value: _next_power_of_two(
                min(row_count / ROWS_PER_FANOUT_BUCKET, max_buckets)
            )
            for value, row_count in top_keys
        }
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is the file size for a stored table. Runs no job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _null_safe_isin(key: Column, values: Collection) -> Column:
    matches_non_null = key.isNotNull() & key.isin(
        [value for value in values if value is not None]
    )
    return (matches_non_null | key.isNull()) if None in values else matches_non_null


def _next_power_of_two(minimum: float) -> int:
    """Round up to a power of two. With few distinct bucket counts, each row needs only a few set lookups."""
    return 2 ** math.ceil(math.log2(minimum))
