"""A positional inverted index stored as a Parquet table, with phrase and proximity search.

The index is partitioned by document. A *segment* holds a few megabytes of whole documents with
consecutive word positions, and stores one posting list per term. This bounds posting list size and
avoids hot keys for frequent terms. Building needs no shuffle, and a search shuffles only the posting
lists of its query terms. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    expand_ranges,
    merge_spans,
    lengths_to_offsets,
    sorted_distinct,
    slice_by_weight,
)
from starmill.llm.rows import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    materialize_and_clean_shuffle,
    text_or_empty,
)
from starmill.llm.tasks import Columns, map_groups, map_slices, repartition_if_small
from starmill.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    sanitize_utf8,
    split_words,
)
from starmill.operators.frames import union_all
from starmill.sources.folders import Folder

SEGMENT_BYTES = 8 << 20

# Query items are batched into blocks of this many bytes, and broadcast one block at a time.
BLOCK_BYTES = 4 << 20

CANDIDATE_BATCH_SIZE = 1 << 20

# Positions are delta-encoded for better compression. Each segment has one metadata row with a null
# term, which stores the segment's document keys in ``rows`` and their word counts in ``gaps``.
INDEX_SCHEMA = f"segment long, term string, gaps array<int>, rows array<{ROW_KEY_TYPE}>"

MATCH_SCHEMA = (
    "segment long, ordinal int, item_id string, first_word long, end_word long"
)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Documents are identified by ``segment`` and their ``ordinal`` within it."""

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index all words in ``docs`` and write the index to a new ``folder``. Null text is treated as empty."""
        segment_number = 0

        def build_segment(batch: pa.RecordBatch) -> Iterator[Columns]:
            nonlocal segment_number
            segment_number, words = segment_number + 1, _tokenize(batch["text"])
            yield [segment_number], [None], [words.counts], pa.ListArray.from_arrays(
                [0, len(batch)], batch["row"]
            )
            terms, gaps = _build_postings(words)
            yield np.full(len(terms), segment_number), terms, gaps, pa.nulls(len(terms))

        postings = map_slices(
            repartition_if_small(select_keyed_texts(docs)),
            build_segment,
            INDEX_SCHEMA,
            slice_bytes=segment_bytes,
        )
        segment_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col(
            "segment"
        )
        postings.withColumn("segment", segment_id).write.parquet(
            folder, compression="zstd"
        )
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        """Load an existing index from ``folder``."""
        return cls(
            spark.read.schema(INDEX_SCHEMA).parquet(Folder(spark, folder).pattern)
        )

    def documents(self) -> DataFrame:
        """Return ``segment``, ``ordinal``, ``row`` (see ``row_key``) and ``n_words`` for each indexed row."""
        entries = F.posexplode(F.arrays_zip("rows", "gaps")).alias("ordinal", "entry")
        doc_entries = self.table.filter(F.col("term").isNull()).select(
            "segment", entries
        )
        n_words = F.col("entry.gaps").cast("long")
        return doc_entries.select(
            "segment",
            "ordinal",
            F.col("entry.rows").alias("row"),
            n_words.alias("n_words"),
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of any ``window`` consecutive words of each item (``item_id``, ``text``).

        Shorter items must match in full, and items without words never match. Words must appear in
        order, with at most ``slop`` intervening words in total. Overlapping or adjacent occurrences of an
        item are merged into one match. Results follow ``MATCH_SCHEMA``, where ``[first_word, end_word)``
        is the zero-based word range within the document.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive, and slop not negative.")
        return union_all(
            self._search_block(block, window, slop)
            for block in _batch_items(items, block_bytes)
        )

    def _search_block(
        self, items: list[tuple[str, str]], window: int, slop: int
    ) -> DataFrame:
        spark = self.table.sparkSession
        words = _tokenize(pa.array([text for _, text in items], pa.string()))
        broadcast_phrases = spark.sparkContext.broadcast(
            _Phrases([item_id for item_id, _ in items], words, window)
        )
        terms = pa.table(
            {
                "term": words.vocabulary.cast(pa.string()),
                "code": np.arange(len(words.vocabulary)),
            }
        )
        query_terms = F.broadcast(
            spark.createDataFrame(terms, "term string, code long")
        )
        postings = self.table.join(query_terms, "term", "left").filter(
            F.col("code").isNotNull() | F.col("term").isNull()
        )

        def search_segment(segment: pa.Table) -> Columns:
            matches = _Segment(segment, broadcast_phrases.value.term_count).find(
                broadcast_phrases.value, slop
            )
            return np.full(len(matches[0]), segment["segment"][0].as_py()), *matches

        return materialize_and_clean_shuffle(
            map_groups(
                postings.select("segment", "code", "gaps"),
                ["segment"],
                search_segment,
                MATCH_SCHEMA,
            )
        )


class _Phrases:
    """Word n-grams for a block of items, as rows of term codes. Short phrases are padded with ``term_count``."""

    def __init__(self, item_ids: list[str | None], words: TokenizedTexts, window: int):
        self.item_ids = pa.array(item_ids, pa.string())
        self.term_count = len(words.vocabulary)
        self.items, starts = expand_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, words.counts > 0)
        )
        self.lengths = np.minimum(words.counts, window)[self.items]
        term_offsets = np.arange(self.lengths.max(initial=1))
        codes = words.codes.take(starts[:, None] + term_offsets, mode="clip")
        self.terms = np.where(
            term_offsets < self.lengths[:, None], codes, self.term_count
        )


class _Segment:
    """One segment's posting lists for the query terms, packed into a sorted array of ``term << 32 | position``."""

    def __init__(self, postings: pa.Table, term_count: int):
        self._bounds = lengths_to_offsets(
            pc.list_flatten(
                postings.filter(postings["code"].is_null())["gaps"]
            ).to_numpy()
        )
        postings = postings.drop_null().sort_by("code")
        codes = postings["code"].to_numpy()
        lengths = pc.list_value_length(postings["gaps"]).to_numpy()
        cumulative_gaps = lengths_to_offsets(
            pc.list_flatten(postings["gaps"]).to_numpy()
        )
        entries = cumulative_gaps[1:] + np.repeat(
            (codes << 32) - cumulative_gaps[lengths_to_offsets(lengths)[:-1]], lengths
        )
        self._entries = np.append(entries, np.iinfo(np.int64).max)
        self._frequencies = np.zeros(term_count + 1, np.int32)
        self._frequencies[codes] = lengths
        self._list_starts = lengths_to_offsets(self._frequencies)
        # Give padding the highest frequency so it sorts last and is never used to generate candidates.
        self._frequencies[term_count] = np.iinfo(np.int32).max

    def find(self, phrases: _Phrases, slop: int) -> Columns:
        """Return the document ordinal, item id, and start and end word offsets of each match."""
        min_frequencies = self._frequencies[phrases.terms].min(axis=1)
        candidates = np.flatnonzero(min_frequencies)
        match_spans = [np.zeros((2, 0), np.int64)]
        for chunk in slice_by_weight(
            min_frequencies[candidates], CANDIDATE_BATCH_SIZE // (slop + 1)
        ):
            terms = phrases.terms[candidates[chunk]]
            lengths = phrases.lengths[candidates[chunk]]
            phrase_ids, starts = self._intersect(terms, lengths, slop)
            ends = self._follow(terms, lengths, phrase_ids, starts)
            ordinals = np.searchsorted(self._bounds, starts, "right") - 1
            is_match = (ends - starts <= lengths[phrase_ids] + slop) & (
                ends <= self._bounds[ordinals + 1]
            )
            # Offset spans by item and leave a gap between documents, so all spans can be merged in one pass.
            shift = (phrases.items[candidates[chunk]][phrase_ids] << 32) + ordinals
            match_spans.append(
                merge_spans((starts + shift)[is_match], (ends + shift)[is_match])
            )

        starts, ends = merge_spans(*np.hstack(match_spans))
        shifted_bounds = self._bounds + np.arange(len(self._bounds))
        ordinals = np.searchsorted(shifted_bounds, starts & 0xFFFFFFFF, "right") - 1
        first_words = (starts & 0xFFFFFFFF) - shifted_bounds[ordinals]
        return (
            ordinals,
            phrases.item_ids.take(starts >> 32),
            first_words,
            first_words + ends - starts,
        )

    def _intersect(
        self, terms: np.ndarray, lengths: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect posting lists, rarest term first, and return candidate phrase ids and start positions.

        Each term must occur at most ``slop`` words after its expected position.
        """
        frequency_order = np.argsort(self._frequencies[terms], axis=1, kind="stable")
        rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
        phrase_ids, entry_indices = expand_ranges(
            self._list_starts[rarest_terms], self._frequencies[rarest_terms]
        )
        starts = (
            (self._entries[entry_indices] & 0xFFFFFFFF)
            - frequency_order[phrase_ids, 0]
            - np.arange(slop + 1)[:, None]
        )
        phrase_ids, starts = np.divmod(
            sorted_distinct(((phrase_ids << 32) + starts)[starts >= 0]), 1 << 32
        )
        for term_offsets in frequency_order.T:
            offset = term_offsets[phrase_ids]
            displacement = (
                self._next_position(terms[phrase_ids, offset], starts + offset)
                - starts
                - offset
            )
            is_candidate = (displacement <= np.where(offset > 0, slop, 0)) | (
                offset >= lengths[phrase_ids]
            )
            phrase_ids = phrase_ids[is_candidate]
            starts = starts[is_candidate]
        return phrase_ids, starts

    def _follow(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        phrase_ids: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """For each start, return the end of the shortest span containing the phrase's terms in order."""
        ends = starts + 1
        for offset in range(1, terms.shape[1]):
            ends = np.where(
                offset < lengths[phrase_ids],
                self._next_position(terms[phrase_ids, offset], ends) + 1,
                ends,
            )
        return ends

    def _next_position(
        self, terms: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or an out-of-range sentinel if none."""
        term_keys = terms.astype(np.int64) << 32
        return np.minimum(
            self._entries[np.searchsorted(self._entries, term_keys + min_positions)]
            - term_keys,
            1 << 31,
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(sanitize_utf8(texts)), NOT_ALPHANUMERIC)


def _build_postings(words: TokenizedTexts) -> tuple[pa.Array, pa.ListArray]:
    """Return the sorted terms and their delta-encoded posting lists (first position, then gaps)."""
    order = pc.sort_indices(words.vocabulary).to_numpy()
    ranks = np.argsort(order)[words.codes]
    positions = np.sort(ranks << 32 | np.arange(len(ranks))).astype(np.int32)
    bounds = lengths_to_offsets(np.bincount(ranks))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    return words.vocabulary.take(order), pa.ListArray.from_arrays(
        bounds.astype(np.int32), gaps
    )


def _batch_items(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """Yield distinct items in blocks of at most ``block_bytes``.

    An oversized item gets its own block. Empty input yields one empty block.
    """
    distinct_items = items.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    block, current_bytes = [], 0
    for item_id, text in materialize_and_clean_shuffle(
        distinct_items
    ).toLocalIterator():
        item_bytes = len(f"{item_id} {text}".encode())
        if block and current_bytes + item_bytes > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append((item_id, text))
        current_bytes += item_bytes
    yield block
