"""Exact substring deduplication across a corpus, using a suffix array partitioned by content.

See ``suffix_array`` for the definitions of anchors and fragments. Hashes only determine how fragments
are partitioned; every repeat is verified by comparing bytes.

1. Count anchors. A fragment with a unique anchor contains no repeat, so its bytes are never shuffled.
2. Deduplicate identical fragments map-side, so even a passage in a third of all documents is sorted once.
3. Partition the distinct fragments by anchor, then sort and scan each bucket independently.

A ``position`` is a global byte offset across all texts in id order, and ``base`` is the offset where a text starts.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    run_starts,
    slice_by_weight,
)
from starmill.llm.rows import select_keyed_texts, look_up, materialize_and_clean_shuffle
from starmill.llm.suffix_array import (
    VALID_WINDOW_SIZES,
    Repeats,
    split_into_fragments,
    find_maximal_repeats,
)
from starmill.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_buckets,
    map_slices,
    repartition_if_small,
)
from starmill.llm.words import to_binary_array, to_bytes_and_offsets
from starmill.operators.ordering import number_rows
from starmill.sources.scratch import materialize, releases_scratch

# Average number of distinct fragments a task sorts at once; also the limit for a single anchor.
FRAGMENTS_PER_BUCKET = 1 << 15
RANGES_PER_BUCKET = 1 << 18

FRAGMENT_COLUMNS = ["anchor", "lead", "bytes"]
SPANS_TYPE = "array<struct<start: int, end: int>>"


class _CorpusFragments(NamedTuple):
    """Document offsets (``row``, ``base``), all occurrences of shared fragments, and the first occurrence of each."""

    documents: DataFrame
    occurrences: DataFrame
    distinct: DataFrame


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, lane_fragments: int = FRAGMENTS_PER_BUCKET
) -> DataFrame:
    """Remove all bytes covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a lower offset in the same text. Returns one row per row of
    ``docs``: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open byte ranges, and the
    remaining bytes in ``kept``. That column is binary because a span may end inside a UTF-8 character.

    Null text is treated as empty, and null ids sort first. Different texts sharing an id are ordered by
    hash. Rows with identical id and text count as one document and all get the same result.
    """
    texts = select_keyed_texts(docs)
    texts_with_spans = look_up(
        texts, _find_duplicate_spans(texts, min_bytes, lane_fragments), "row", "left"
    )
    texts_with_spans = texts_with_spans.select(
        "row.doc_id", "text", F.coalesce("spans", F.array()).alias("spans")
    )
    return map_slices(
        texts_with_spans,
        _cut,
        f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary",
    )


@releases_scratch
def repeat_groups(
    docs: DataFrame, min_bytes: int = 100, lane_fragments: int = FRAGMENTS_PER_BUCKET
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: ``group``, ``length``, ``doc_id`` and ``start``.

    The scan finds a long repeat as overlapping pieces, which are merged if they have the same occurrences.
    A repeat is therefore split only where it crosses a passage with additional occurrences. This keeps the
    output linear in corpus size, even with many near-duplicates. Nulls and duplicate ids are handled as in
    ``remove_duplicate_substrings``.
    """
    corpus = _find_shared_fragments(select_keyed_texts(docs), min_bytes, lane_fragments)
    schema = "anchor long, lead int, bytes binary, skipped int, length int, first long, first_base long"
    repeats = _map_fragment_buckets(
        corpus.distinct, lane_fragments, partial(_list_repeat_groups, min_bytes), schema
    )
    piece_key = ["first_base", "first", "length"]
    first = F.col("first")
    end = F.col("first") + F.col("length")
    pieces_by_fragment = materialize_and_clean_shuffle(
        repeats.groupBy(*FRAGMENT_COLUMNS).agg(
            F.collect_set(F.struct("skipped", *piece_key)).alias("places")
        )
    )
    piece_occurrences = look_up(
        corpus.occurrences.distinct(), pieces_by_fragment, FRAGMENT_COLUMNS
    ).select("base", "position", F.inline("places"))
    piece_occurrences = materialize_and_clean_shuffle(
        piece_occurrences.select(
            "base", (F.col("position") + F.col("skipped")).alias("position"), *piece_key
        )
    )

    # Pieces have the same occurrences if their offsets relative to the first occurrence match.
    fingerprints = piece_occurrences.groupBy(*piece_key).agg(
        F.bit_xor(F.xxhash64(F.col("position") - first)).alias("shape")
    )
    window_spec = Window.partitionBy("first_base", "shape").orderBy(first, "length")
    is_group_start = F.coalesce(
        first > F.max(end).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(True),
    )
    merged_repeats = materialize_and_clean_shuffle(
        fingerprints.withColumn("head", F.when(is_group_start, F.struct(*piece_key)))
        .withColumn("head", F.last("head", ignorenulls=True).over(window_spec))
        .groupBy("head")
        .agg(F.max(end).alias("end"))
    )
    repeat_occurrences = piece_occurrences.join(
        merged_repeats, F.struct(*piece_key) == F.col("head")
    ).join(corpus.documents, "base")
    return repeat_occurrences.select(
        F.concat_ws("-", first, "end", "length").alias("group"),
        (F.col("end") - first).alias("length"),
        "row.doc_id",
        (F.col("position") - F.col("base")).alias("start"),
    )


@releases_scratch
def _find_duplicate_spans(
    texts: DataFrame, window: int, lane_fragments: int
) -> DataFrame:
    """Return the ``spans`` to remove from each ``row``.

    Every window of a shared fragment is a duplicate, except those the scan identifies as novel in the
    fragment's first occurrence. Runs of shared windows therefore get weight +1, and novel ranges -1.
    """
    corpus = _find_shared_fragments(texts, window, lane_fragments)
    schema = "base long, start int, end int, sign int"
    novel_ranges = _map_fragment_buckets(
        corpus.distinct, lane_fragments, partial(_find_novel_windows, window), schema
    )
    start = (F.col("position") - F.col("base")).cast("int")
    shared_ranges = corpus.occurrences.filter(F.col("run") > 0).select(
        "base", start, start + F.col("run"), F.lit(1)
    )
    ranges = materialize_and_clean_shuffle(novel_ranges.union(shared_ranges.distinct()))
    merge_ranges = partial(_merge_window_ranges, window)
    spans = map_buckets(
        ranges,
        "base",
        ranges.count() / RANGES_PER_BUCKET,
        merge_ranges,
        f"base long, spans {SPANS_TYPE}",
    )
    return spans.join(corpus.documents, "base").select("row", "spans")


def _find_shared_fragments(
    texts: DataFrame, window: int, lane_fragments: int
) -> _CorpusFragments:
    """Extract the fragments that may contain a repeat.

    The first fragment in each run of adjacent fragments stores their total window count in ``run``.

    An anchor at the edge of a very common passage causes skew, as it has a different fragment in each
    document. If there are too many for one task, they are split into single windows, each partitioned by
    its own hash.
    """
    if window not in VALID_WINDOW_SIZES:
        raise ValueError(
            f"min_bytes must lie between {VALID_WINDOW_SIZES[0]} and {VALID_WINDOW_SIZES[-1]}."
        )
    documents = _assign_document_offsets(texts, window)
    texts_with_offsets = look_up(repartition_if_small(texts), documents, "row").select(
        "base", "text", "lone"
    )
    schema = "base long, position long, run int, anchor long, lead int, bytes binary"
    occurrences = materialize_and_clean_shuffle(
        map_slices(texts_with_offsets, partial(_extract_fragments, window), schema)
    )
    distinct_fragments = _deduplicate_fragments(occurrences)

    skewed_anchors = materialize_and_clean_shuffle(
        distinct_fragments.groupBy("anchor")
        .count()
        .filter(F.col("count") > lane_fragments)
    )
    if not skewed_anchors.isEmpty():
        window_offset = F.col("skipped")
        content = F.substring("bytes", F.col("skipped") + 1, window)
        run_length = F.when(window_offset == 0, F.col("run")).otherwise(0)
        windows = (
            occurrences.join(skewed_anchors, "anchor", "left_semi")
            .withColumn(
                "skipped", F.explode(F.sequence(F.lit(0), F.length("bytes") - window))
            )
            .select(
                "base",
                F.col("position") + window_offset,
                run_length,
                F.xxhash64(content),
                F.lit(0),
                content,
            )
        )
        occurrences = (
            occurrences.join(skewed_anchors, "anchor", "left_anti")
            .select(*occurrences.columns)
            .union(windows)
        )
        distinct_fragments = _deduplicate_fragments(occurrences)
    return _CorpusFragments(documents.drop("lone"), occurrences, distinct_fragments)


def _assign_document_offsets(texts: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``row``, its ``base`` offset, and a bitset (``lone``) of its fragments with a unique anchor.

    Anchor rows carry only ``doc_id`` rather than the full key, to stay narrow. Rows that share an id are
    therefore treated as having no unique anchors.
    """

    def list_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_indices, anchors, *_ = split_into_fragments(
            *to_bytes_and_offsets(batch["text"]), window
        )
        yield anchors, batch["doc_id"].take(doc_indices), np.arange(
            len(doc_indices)
        ) - np.searchsorted(doc_indices, doc_indices)

    # Reserve one position after each text so that empty texts also get a unique base offset.
    sizes = materialize(texts.select("row", (F.octet_length("text") + 1).alias("size")))
    duplicate_ids = sizes.groupBy("row.doc_id").count().filter(F.col("count") > 1)
    unique_anchor_bitsets = materialize_and_clean_shuffle(
        map_slices(
            repartition_if_small(texts.select("row.doc_id", "text")),
            list_anchors,
            "anchor long, doc_id long, ordinal int",
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            F.min("doc_id").alias("doc_id"),
            F.min("ordinal").alias("ordinal"),
        )
        .filter((F.col("count") == 1) & F.col("doc_id").isNotNull())
        .transform(
            look_up, materialize_and_clean_shuffle(duplicate_ids), "doc_id", "left_anti"
        )
        .groupBy("doc_id", F.shiftright("ordinal", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, ordinal % 64)")).alias("bits"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("word", "bits")).alias("lone"))
    )
    cumulative_sizes = number_rows(
        sizes.distinct(),
        [F.col("row.doc_id"), F.col("row.version")],
        "number",
        {"end": "size"},
    )
    return materialize_and_clean_shuffle(
        materialize(
            cumulative_sizes.select("row", (F.col("end") - F.col("size")).alias("base"))
        )
        .join(unique_anchor_bitsets, F.col("row.doc_id") == F.col("doc_id"), "left")
        .select("row", "base", F.coalesce("lone", F.array()).alias("lone"))
    )


def _extract_fragments(window: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = to_bytes_and_offsets(batch["text"])
    fragments = split_into_fragments(data, offsets, window)
    word_indices, bits = (
        column.to_numpy() for column in batch["lone"].flatten().flatten()
    )
    entry_indices, bit_indices = np.nonzero(bits[:, None] >> np.arange(64) & 1)
    first_fragments = np.repeat(
        np.searchsorted(fragments.owners, np.arange(len(batch))),
        batch["lone"].value_lengths(),
    )
    doc_indices, anchors, starts, ends, anchor_offsets = np.delete(
        fragments,
        first_fragments[entry_indices] + 64 * word_indices[entry_indices] + bit_indices,
        axis=1,
    )

    run_lengths = np.zeros(len(starts), np.int32)
    bases = batch["base"].to_numpy()[doc_indices]
    lengths = ends - starts
    merged_starts, merged_ends = merge_spans(starts, ends - window + 1)
    run_lengths[np.searchsorted(starts, merged_starts)] = merged_ends - merged_starts
    metadata_columns = (
        bases,
        bases + starts - offsets[doc_indices],
        run_lengths,
        anchors,
        anchor_offsets,
    )
    padded_windows = sliding_window_view(np.pad(data, (0, 2 * window)), 2 * window)
    for chunk in slice_by_weight(lengths, SLICE_BYTES):
        content = padded_windows[starts[chunk]][
            np.tri(2 * window, k=-1, dtype=bool)[lengths[chunk]]
        ]
        yield *(column[chunk] for column in metadata_columns), to_binary_array(
            content, lengths[chunk]
        )


def _deduplicate_fragments(occurrences: DataFrame) -> DataFrame:
    is_repeated = (F.min("position") < F.max("position")).alias("recurs")
    first_occurrence = (F.min(name).alias(name) for name in ("base", "position"))
    return materialize_and_clean_shuffle(
        occurrences.groupBy(*FRAGMENT_COLUMNS).agg(*first_occurrence, is_repeated)
    )


def _map_fragment_buckets(
    distinct_fragments: DataFrame,
    lane_fragments: int,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    return map_buckets(
        distinct_fragments,
        "anchor",
        distinct_fragments.count() / lane_fragments,
        func,
        schema,
    )


def _find_bucket_repeats(lane: pa.Table, window: int) -> Iterator[Repeats]:
    return find_maximal_repeats(
        *to_bytes_and_offsets(lane["bytes"]),
        lane["anchor"].to_numpy(),
        lane["lead"].to_numpy(),
        window,
    )


def _find_novel_windows(window: int, lane: pa.Table) -> Columns:
    """Return the window ranges in each fragment's first occurrence that do not occur earlier in the corpus.

    Every repeat in a fragment spans its anchor, so at most one novel range remains on each side.
    """
    bases = lane["base"].to_numpy()
    positions = lane["position"].to_numpy()
    anchor_positions = positions + lane["lead"].to_numpy()
    ends = positions + np.diff(to_bytes_and_offsets(lane["bytes"])[1]) - window + 1
    repeat_starts = ends.copy()
    repeat_ends = positions.copy()
    for left_length, lengths, groups, members in _find_bucket_repeats(lane, window):
        starts = anchor_positions[members] - left_length
        is_duplicate = starts > np.minimum.reduceat(starts, run_starts(groups))[groups]
        np.minimum.at(repeat_starts, members[is_duplicate], starts[is_duplicate])
        np.maximum.at(
            repeat_ends,
            members[is_duplicate],
            (starts + lengths[groups] - window + 1)[is_duplicate],
        )
    ranges = np.hstack(
        [
            [bases, positions, repeat_starts],
            [bases, np.maximum(repeat_starts, repeat_ends), ends],
        ]
    )
    bases, starts, ends = ranges[:, ranges[1] < ranges[2]]
    return bases, starts - bases, ends - bases, np.full(len(bases), -1)


def _list_repeat_groups(window: int, lane: pa.Table) -> Columns:
    """List a bucket's repeat groups. Repeated fragments are included twice so they group with their own duplicates."""
    lane = pa.concat_tables([lane, lane.filter(lane["recurs"])])
    anchor_offsets, bases, positions = (
        lane[name].to_numpy() for name in ("lead", "base", "position")
    )
    results = [np.zeros((5, 0), np.int64)]
    for left_length, lengths, groups, members in _find_bucket_repeats(lane, window):
        repeat_offsets = anchor_offsets[members] - left_length
        first_occurrences = np.minimum.reduceat(
            [positions[members] + repeat_offsets, bases[members]],
            run_starts(groups),
            axis=1,
        )
        results.append(
            [members, repeat_offsets, lengths[groups], *first_occurrences[:, groups]]
        )
    members, *repeat_columns = np.concatenate(results, axis=1)
    return *lane.select(FRAGMENT_COLUMNS).take(members).columns, *repeat_columns


def _merge_window_ranges(window: int, lane: pa.Table) -> Columns:
    """Merge windows with a positive net weight into byte spans.

    Each text is shifted into its own offset range, so a single sweep handles all texts.
    """
    bases, starts, ends, signs = (
        lane[name].to_numpy() for name in ("base", "start", "end", "sign")
    )
    bases, doc_indices = np.unique(bases, return_inverse=True)
    doc_offsets = np.arange(len(bases) + 1) << 32
    shift = doc_indices << 32
    endpoints, endpoint_indices = np.unique(
        np.concatenate([starts + shift, ends + shift]), return_inverse=True
    )
    covered = np.flatnonzero(
        np.cumsum(np.bincount(endpoint_indices, np.concatenate([signs, -signs]))) > 0
    )
    starts, ends = merge_spans(endpoints[covered], endpoints[covered + 1] + window - 1)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return bases, pa.ListArray.from_arrays(
        np.searchsorted(starts, doc_offsets).astype(np.int32), spans
    )


def _cut(batch: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = to_bytes_and_offsets(batch["text"])
    span_counts = batch["spans"].value_lengths().to_numpy()
    shift = np.repeat(offsets[:-1], span_counts)
    starts, ends = (
        column.to_numpy() + shift for column in batch["spans"].flatten().flatten()
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    retained_lengths = np.diff(
        offsets - lengths_to_offsets(ends - starts)[lengths_to_offsets(span_counts)]
    )
    yield batch["doc_id"], np.diff(offsets), batch["spans"], to_binary_array(
        retained_bytes, retained_lengths
    )
