"""Exact text deduplication using composable polynomial fingerprints, verified by comparing chunks.

The fingerprint of bytes ``b`` is the sum of ``b[i] * base**i`` modulo a prime, for several bases. A text's
fingerprint is therefore the sum of its chunk fingerprints, each multiplied by ``base**offset``, so the
chunks of a large text can be hashed by different tasks in any order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.rows import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    look_up,
    deduplicate_by_group,
    row_key,
    materialize_and_clean_shuffle,
)
from starmill.llm.tasks import Columns, map_slices
from starmill.llm.words import to_bytes_and_offsets
from starmill.sources.scratch import materialize, releases_scratch

PRIME = 2**31 - 1

# Primitive roots of PRIME.
BASES = (742938285, 950706376, 1226874159)

CHUNK_BYTES = 1 << 16

# Up to this size, a chunk's sum fits in 64 bits before the modulo is applied.
MAX_CHUNK_BYTES = 1 << 24


def mark_duplicates(
    docs: DataFrame,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
    bases: Sequence[int] = BASES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and any ``extra_cols`` for each row of ``docs``.

    Among byte-identical texts, the largest ``doc_id`` is kept. Null text is treated as empty, and null
    ids sort lowest. Rows with the same id and text all count toward ``group_size``, but at most one
    is marked ``kept``. Different texts are never merged, even if their fingerprints collide.
    """
    groups = _find_duplicate_groups(select_keyed_texts(docs), chunk_bytes, bases)
    joined = look_up(
        docs.select(row_key().alias("row"), F.struct(*extra_cols).alias("carried")),
        groups,
        "row",
        "left",
    )
    canonical_key = F.coalesce("keeper", "row")
    is_tied = F.coalesce(F.col("repeats") > 1, F.lit(False)) & (
        F.col("row") == canonical_key
    )
    flagged = joined.filter(~is_tied).withColumn("kept", F.col("row") == canonical_key)
    if not groups.filter(is_tied).isEmpty():
        flagged = flagged.unionByName(
            _flag_one_per_row_key(joined.filter(is_tied), "kept")
        )
    group_size = F.nvl("size", F.lit(1)).alias("group_size")
    return flagged.select(
        "row.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        group_size,
        "kept",
        "carried.*",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, bases: Sequence[int] = BASES
) -> DataFrame:
    """Keep exactly one row per distinct text, following the rules of ``mark_duplicates``. Preserves all columns."""
    return deduplicate_by_group(
        docs, _find_duplicate_groups(select_keyed_texts(docs), chunk_bytes, bases)
    )


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, bases: Sequence[int] = BASES
) -> DataFrame:
    """Return ``repeats`` and ``fingerprint`` for each distinct ``row`` in the output of ``select_keyed_texts``.

    The fingerprint contains the byte length and one hash per base, and is independent of ``chunk_bytes``.
    Chunks are shuffled only for texts that span multiple chunks.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {MAX_CHUNK_BYTES}.")
    is_multi_chunk = F.octet_length("text") > chunk_bytes
    rebalanced_chunks = _chunks(texts.filter(is_multi_chunk), chunk_bytes).hint(
        "rebalance"
    )
    chunks = _chunks(texts.filter(~is_multi_chunk), chunk_bytes).unionByName(
        rebalanced_chunks
    )
    hash_cols = [f"hash_{i}" for i in range(len(bases))]

    def hash_chunks(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, bounds = to_bytes_and_offsets(batch["chunk"])
        powers = _get_base_powers(bases, int(np.diff(bounds).max()))
        hashes = np.array(
            [
                powers[:, : end - start] @ data[start:end]
                for start, end in zip(bounds, bounds[1:])
            ]
        )
        offsets, inverse_indices = np.unique(
            batch["offset"].to_numpy(), return_inverse=True
        )
        shifts = np.array(
            [
                [pow(base, offset, PRIME) for base in bases]
                for offset in offsets.tolist()
            ]
        )
        yield batch["row"], batch["offset"], np.diff(bounds), *(
            hashes % PRIME * shifts[inverse_indices] % PRIME
        ).T

    schema = f"row {ROW_KEY_TYPE}, offset int, length long, " + ", ".join(
        f"{name} long" for name in hash_cols
    )
    chunk_hashes = map_slices(chunks, hash_chunks, schema, by="chunk")
    fingerprint = F.struct(
        F.sum("length").alias("length"),
        *((F.sum(name) % PRIME).alias(name) for name in hash_cols),
    )
    return (
        chunk_hashes.groupBy(*chunk_hashes.columns)
        .count()
        .groupBy("row")
        .agg(F.max("count").alias("repeats"), fingerprint.alias("fingerprint"))
    )


@releases_scratch
def _find_duplicate_groups(
    texts: DataFrame, chunk_bytes: int, bases: Sequence[int]
) -> DataFrame:
    """Return each ``row`` with a non-unique fingerprint, its ``repeats``, and its group's ``keeper`` and ``size``."""
    fingerprints = materialize_and_clean_shuffle(
        compute_fingerprints(texts, chunk_bytes, bases)
    )
    fingerprint_counts = fingerprints.groupBy("fingerprint").agg(
        F.sum("repeats").alias("rows")
    )
    duplicate_fingerprints = materialize(
        fingerprint_counts.filter(F.col("rows") > 1).select("fingerprint")
    )
    candidates = materialize(fingerprints.join(duplicate_fingerprints, "fingerprint"))
    members = _resolve_hash_collisions(
        candidates, _chunks(look_up(texts, candidates, "row"), chunk_bytes)
    )
    group_keys = ["fingerprint", "variants"]
    groups = members.groupBy(*group_keys).agg(
        F.max("row").alias("keeper"), F.sum("repeats").alias("size")
    )
    return members.join(materialize(groups), group_keys).select(
        "row", "repeats", "keeper", "size"
    )


def _resolve_hash_collisions(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compare the bytes of texts with the same fingerprint. They are identical if their ``variants`` also match.

    Chunks stream through an aggregation that deduplicates them per fingerprint and offset. Any number
    of exact duplicates therefore costs one chunk per task, and no text is ever reassembled.
    """
    window = Window.partitionBy("fingerprint", "offset")
    conflicting_chunks = materialize_and_clean_shuffle(
        chunks.select("fingerprint", "offset", "chunk")
        .distinct()
        .withColumns(
            {
                "variant": F.row_number().over(window.orderBy("chunk")),
                "rivals": F.count("*").over(window),
            }
        )
        .filter(F.col("rivals") > 1)
    )
    if conflicting_chunks.isEmpty():
        return candidates.withColumn("variants", F.lit(""))
    row_variants = (
        chunks.join(conflicting_chunks, ["fingerprint", "offset", "chunk"])
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set(F.struct("offset", "variant")))
            .cast("string")
            .alias("variants")
        )
    )
    return materialize(
        candidates.join(row_variants, "row", "left").fillna({"variants": ""})
    )


def _chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into one row per byte ``chunk``, with its ``offset``. Empty text produces one chunk."""
    content = F.col("text").cast("binary")
    offsets = F.sequence(
        F.lit(0), F.greatest(F.length("content") - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    chunks = F.transform(
        offsets,
        lambda pos: F.struct(
            pos.alias("offset"),
            F.substring("content", pos + 1, chunk_bytes).alias("chunk"),
        ),
    )
    other_cols = [name for name in texts.columns if name != "text"]
    return texts.select(
        *other_cols, F.explode(F.array(content)).alias("content")
    ).select(*other_cols, F.inline(chunks))


def _get_base_powers(bases: Sequence[int], min_count: int) -> np.ndarray:
    """Return at least the first ``min_count`` powers of each base, modulo ``PRIME``."""
    powers = np.ones((len(bases), 1), np.int64)
    while powers.shape[1] < min_count:
        multipliers = np.array([[pow(base, powers.shape[1], PRIME)] for base in bases])
        powers = np.hstack([powers, powers * multipliers % PRIME])
    return powers


def _flag_one_per_row_key(df: DataFrame, flag_col: str) -> DataFrame:
    """Set ``flag_col`` on one record per ``row`` key, without shuffling all of a key's duplicates to one task."""
    numbered = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    flagged = (
        numbered.groupBy("row")
        .agg(F.min("serial").alias("serial"))
        .select("serial", F.lit(True).alias(flag_col))
    )
    return (
        numbered.join(flagged, "serial", "left")
        .fillna({flag_col: False})
        .drop("serial")
    )
