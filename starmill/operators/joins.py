"""Skew-resistant joins for data where one key, or null, accounts for a large share of the rows.

If Spark estimates a side to be within its broadcast threshold, a plain join is used and Spark broadcasts it.
Otherwise both sides are shuffled, with hot keys salted. Adaptive query execution alone is not enough:
it does not split a join with an aggregated side or the right side of a left join, and it detects skew
from input sizes. Keys with high fan-out are therefore salted regardless of the lookup's size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.logic import all_of
from starmill.operators.skew import (
    HotKeys,
    fanning_keys,
    hot_keys_by_column,
    is_small,
    shuffle_partitions,
)
from starmill.operators.versions import first_per_key
from starmill.schemas import BIGINT, INT
from starmill.session import run_in_parallel
from starmill.sources.scratch import materialize

# Bin size in days for as-of joins. A row is compared only with the versions valid during its period.
PERIOD_DAYS = 128

# Number of hash buckets for sparse lookup keys. Bounds the broadcast size regardless of the lookup's size.
KEY_BUCKETS = 2**20


@dataclass(frozen=True)
class Lookup:
    """A lookup table and the options for joining it on the shared column ``key``.

    ``fans_out`` means a key may have any number of lookup rows, so this side can be skewed too.
    If the number of rows per key is bounded, ``condition`` can add a join predicate.

    ``partitions`` forces a shuffle hash join with that many partitions, regardless of input size. Each
    lookup partition must fit in a task's memory. With ``broadcast``, the entire lookup must fit.

    ``is_sparse`` means few rows of the other table have a match. A left join then shuffles only rows
    whose key shares a hash bucket with a lookup key. The key must have the same type on both sides.
    """

    rows: DataFrame
    key: str
    fans_out: bool = False
    condition: Column | None = None
    partitions: int = 0
    broadcast: bool = False
    is_sparse: bool = False

    def __post_init__(self):
        if self.fans_out and self.condition is not None:
            raise ValueError("A lookup that fans out cannot have a further condition.")


def enrich(master: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join each lookup to ``master`` in order. Multiple matches duplicate a row; null keys never match."""
    is_large = [
        lookup.partitions > 0 or not (lookup.broadcast or is_small(lookup.rows))
        for lookup in lookups
    ]
    max_partitions = max((lookup.partitions for lookup in lookups), default=0)
    # Salt the master up front to avoid running a join just to find the hot keys of the next one.
    shuffled_keys = list(
        dict.fromkeys(lookup.key for lookup in compress(lookups, is_large))
    )
    scans = [
        (
            partial(fanning_keys, _non_null_key_rows(lookup), lookup.key)
            if lookup.fans_out
            else HotKeys
        )
        for lookup in lookups
    ]
    scans.append(partial(hot_keys_by_column, master, shuffled_keys, max_partitions))
    *fanout_keys, master_hot = run_in_parallel(
        master.sparkSession, lambda scan: scan(), scans
    )
    salts = {
        f"_piece_of_{key}": _deterministic_salt(master, hot_keys, F.col(key))
        for key, hot_keys in master_hot.items()
        if hot_keys
    }

    result = master.withColumns(salts)
    for lookup, needs_shuffle, right_hot in zip(lookups, is_large, fanout_keys):
        join_fn = (
            _join_sparse
            if needs_shuffle and lookup.is_sparse and how == "left"
            else _salted_join
        )
        result = join_fn(
            result,
            lookup,
            how,
            master_hot[lookup.key] if needs_shuffle else HotKeys(),
            right_hot,
        )
    return result.drop(*salts)


def matched_keys(child: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column ``parent_keys``, using a semi join like SQL ``IN``."""
    return enrich(child, Lookup(parent_keys.toDF(key).distinct(), key), how="left_semi")


def absent_keys(child: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is null or not in the single-column ``parent_keys``, like SQL ``NOT EXISTS``.

    For a large parent table, only distinct keys are compared. Usually few are missing, in which case
    the child rows themselves are not shuffled.
    """
    parents = parent_keys.toDF(key).distinct()
    if is_small(parents):
        return enrich(child, Lookup(parents, key), how="left_anti")
    missing_keys = materialize(
        child.select(key).distinct().join(parents, key, "left_anti")
    )
    flagged = enrich(
        child, Lookup(missing_keys.withColumn("_is_absent", F.lit(True)), key)
    )
    return flagged.filter(F.col("_is_absent") | F.col(key).isNull()).drop("_is_absent")


def unmatched_keys(child: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``parent_keys``, with the null semantics of SQL ``NOT IN``.

    Any null parent key makes the result empty, and null child keys are returned only if there are no parents.
    Spark's native ``NOT IN`` would broadcast the parents regardless of their size.
    """
    parent_count, non_null_count = (
        parent_keys.toDF(key).agg(F.count("*"), F.count(key)).first()
    )
    if parent_count == 0:
        return child
    if non_null_count < parent_count:
        return child.filter(F.lit(False))
    return absent_keys(child.filter(F.col(key).isNotNull()), key, parent_keys)


def build_duplicate_key_lookup(key: str, parent_keys: DataFrame) -> Lookup:
    """Build a lookup with every occurrence of the duplicate keys in the single-column ``parent_keys``.

    A left join that adds no columns gives the same result with this lookup as with all the parents,
    because a row with one match and a row with none both appear exactly once.
    """
    parents = parent_keys.toDF(key)
    duplicate_keys = (
        parents.groupBy(key)
        .agg(F.count(key).alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select(key)
    )
    return Lookup(
        materialize(matched_keys(parents, key, duplicate_keys)),
        key,
        fans_out=True,
        is_sparse=True,
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    start: str,
    ties: Sequence[Column],
) -> DataFrame:
    """Join each event to the version of its key with the latest ``start`` on or before its ``day``.

    Versions with the same start are deduplicated to the first in ``ties`` order, leaving at most one per
    key and calendar day. Latest versions are looked up by key alone. Historical versions are exploded into
    each period they overlap, which avoids a Cartesian product for keys with many events and many versions.
    """
    value_cols = [name for name in versions.columns if name != key]
    timeline = first_per_key(versions, [key, start], ties).select(
        key,
        F.struct(*value_cols).alias("_version"),
        F.lead(start).over(Window.partitionBy(key).orderBy(start)).alias("_until"),
    )
    valid_from = F.col("_version")[start]
    valid_until = F.col("_until")
    event_date = F.col(day)

    latest = timeline.filter(valid_until.isNull()).select(
        key, F.col("_version").alias("_newest")
    )
    periods = F.sequence(_period(valid_from), _period(F.date_sub(valid_until, 1)))
    # Materialize first, because Spark's size estimate ignores the rows added by an explode.
    historical = materialize(
        timeline.filter(valid_until.isNotNull()).withColumn(
            "_period", F.explode(periods)
        )
    )

    joined = enrich(
        events,
        Lookup(latest, key, condition=event_date >= F.col("_newest")[start]),
        Lookup(
            historical,
            key,
            condition=(_period(event_date) == F.col("_period"))
            & (event_date >= valid_from)
            & (event_date < valid_until),
        ),
    )
    version = F.coalesce("_newest", "_version")
    return joined.select(
        *events.columns, *(version[name].alias(name) for name in value_cols)
    )


def _period(day: Column) -> Column:
    return F.floor(F.unix_date(day) / PERIOD_DAYS)


def _non_null_key_rows(lookup: Lookup) -> DataFrame:
    return lookup.rows.filter(F.col(lookup.key).isNotNull())


def _salted_join(
    left: DataFrame, lookup: Lookup, how: str, left_hot: HotKeys, right_hot: HotKeys
) -> DataFrame:
    """Join one lookup, giving each hot-key row one salt and replicating the other side across all salts."""
    key = F.col(lookup.key)
    right = _non_null_key_rows(lookup)
    join_keys = {lookup.key: lookup.key}
    if right_hot:
        right = _with_round_robin_salt(right, right_hot, key, "_right_piece")
        left = left.withColumn("_for_right_piece", _explode_salts(right_hot, key))
        join_keys["_for_right_piece"] = "_right_piece"
    if left_hot:
        right = right.withColumn("_for_left_piece", _explode_salts(left_hot, key))
        join_keys[f"_piece_of_{lookup.key}"] = "_for_left_piece"
    if lookup.partitions:
        left = left.repartition(lookup.partitions, *join_keys)
        right = right.repartition(lookup.partitions, *join_keys.values()).hint(
            "shuffle_hash"
        )
    elif right_hot:
        # Salt buckets are small before the join. An explicit partition count stops Spark from coalescing them.
        left = left.repartition(shuffle_partitions(left), *join_keys)

    if lookup.broadcast:
        right = F.broadcast(right)
    # Rename last: a join directly on two shuffles would raise a lower partition count to the session default.
    right = right.withColumnRenamed(lookup.key, "_right_key")
    join_keys[lookup.key] = "_right_key"
    keys_match = all_of(
        F.col(left_col) == F.col(right_col) for left_col, right_col in join_keys.items()
    )
    joined = left.join(
        right,
        keys_match if lookup.condition is None else keys_match & lookup.condition,
        how,
    )
    if right_hot:
        # A key that is hot on the right always has matches, so drop replicas that hit an empty salt bucket.
        joined = joined.filter(
            F.col("_right_key").isNotNull() | ~right_hot.contains(key)
        )
    return joined.drop(
        "_right_key", "_for_left_piece", "_right_piece", "_for_right_piece"
    )


def _join_sparse(
    left: DataFrame, lookup: Lookup, how: str, left_hot: HotKeys, right_hot: HotKeys
) -> DataFrame:
    """Join only the rows that may have a match, then union the remaining rows back in."""
    bucket = F.pmod(F.xxhash64(lookup.key), KEY_BUCKETS)
    buckets = F.broadcast(
        _non_null_key_rows(lookup).select(bucket.alias("_bucket")).distinct()
    )
    candidates, unmatched = (
        left.join(buckets, bucket == F.col("_bucket"), join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return _salted_join(candidates, lookup, how, left_hot, right_hot).unionByName(
        unmatched, allowMissingColumns=True
    )


def _deterministic_salt(df: DataFrame, hot_keys: HotKeys, key: Column) -> Column:
    """Build a salt that, unlike a random one, is stable when a task is retried with its rows in a different order.

    Row contents are hashed only when needed, since doing so prevents column pruning.
    """
    hashable_cols = [df[name] for name, dtype in df.dtypes if "map<" not in dtype]
    row_hash = F.hash(*hashable_cols).cast(BIGINT) if hot_keys.are_clustered else 0
    return F.pmod(F.spark_partition_id() + row_hash, hot_keys.pieces_of(key)).cast(INT)


def _with_round_robin_salt(
    rows: DataFrame, hot_keys: HotKeys, key: Column, name: str
) -> DataFrame:
    """Salt hot-key rows round-robin, which also spreads identical rows. Materializing keeps the salts stable."""
    salt = (
        F.monotonically_increasing_id() + F.spark_partition_id()
    ) % hot_keys.pieces_of(key)
    salted = materialize(
        rows.filter(hot_keys.contains(key)).withColumn(name, salt.cast(INT))
    )
    return (
        rows.filter(~hot_keys.contains(key))
        .withColumn(name, F.lit(0))
        .unionByName(salted)
    )


def _explode_salts(hot_keys: HotKeys, key: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), hot_keys.pieces_of(key) - 1))
