"""Build one partition of a sparse enhanced suffix array and traverse its longest common prefix (LCP) interval tree.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the short
substring with the smallest hash, so equal windows have the same anchor at the same offset. Consecutive
windows with the same anchor form a *fragment*. Partitioning fragments by anchor therefore co-locates
all suffixes that share a window, and each anchor's fragments can be sorted independently.

The traversal follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmill.llm.arrays import expand_ranges, run_starts, mix_bits, sorted_distinct

# This byte never occurs in UTF-8. It marks positions outside a fragment and matches nothing, including itself.
SENTINEL_BYTE = 0xFF

# Anchors are selected in chunks small enough for a position to fit in the low bits of a 32-bit hash.
POSITION_BITS = 15

VALID_WINDOW_SIZES = range(8, 1025)

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Ordered fragments as parallel arrays: text index, anchor hash, start, end, and anchor offset in the fragment."""

    owners: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray


class Repeats(NamedTuple):
    """Maximal repeats that begin ``lead`` bytes before their anchor.

    Repeat ``i`` has ``lengths[i]`` bytes, and occurs in the fragments ``members[groups == i]``.
    """

    lead: int
    lengths: np.ndarray
    groups: np.ndarray
    members: np.ndarray


def anchor_length(window: int) -> int:
    """Return the anchor length in bytes: about a quarter of the window, as a multiple of 8.

    This is long enough to make chance matches rare, but short enough for many windows to share an anchor.
    """
    return 8 * max(1, window // 32)


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Fragments:
    """Split the concatenated texts in ``data`` into fragments. Each window of a text belongs to exactly one."""
    anchor_positions = _find_anchor_positions(data, window)
    last_starts = offsets[1:] - window
    bounds = sorted_distinct(
        np.concatenate([run_starts(anchor_positions), offsets, last_starts + 1]).clip(
            0, len(anchor_positions)
        )
    )
    doc_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] <= last_starts[doc_indices]
    starts = bounds[:-1][in_bounds]
    ends = bounds[1:][in_bounds] + window - 1
    anchors = np.zeros(len(starts), np.uint64)
    for byte_offset in range(0, anchor_length(window), 8):
        anchors = mix_bits(
            anchors + _sliding_uint64_view(data)[anchor_positions[starts] + byte_offset]
        )
    return Fragments(
        doc_indices[in_bounds],
        (anchors >> np.uint64(16)).astype(np.int64),
        starts,
        ends,
        anchor_positions[starts] - starts,
    )


def find_maximal_repeats(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    anchor_offsets: np.ndarray,
    window: int,
) -> Iterator[Repeats]:
    """Yield all maximal repeats of at least ``window`` bytes among the fragments.

    A repeat is maximal if it cannot be extended left or right across all its occurrences.
    Fragment ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Fragments are aligned at their anchors. A
    repeat can only start where two fragments diverge left of the anchor, so only those suffixes are sorted.
    """
    max_anchor_offset = window - anchor_length(window)
    aligned = _align_fragments(
        data, offsets, anchor_offsets, max_anchor_offset + 1, window + 1
    )
    _, anchor_ids = np.unique(anchors, return_inverse=True)

    left_context_keys = np.hstack(
        [
            anchor_ids.astype(">u4")[:, None].view(np.uint8),
            aligned[:, max_anchor_offset::-1],
        ]
    )
    order = _argsort_rows(left_context_keys)
    is_same_anchor = anchor_ids[order[1:]] == anchor_ids[order[:-1]]
    diverges_at = np.zeros((max_anchor_offset + 1, len(anchor_ids)), bool)
    diverges_at[
        _common_prefix_lengths(left_context_keys[order, 4:])[is_same_anchor],
        anchor_ids[order[1:]][is_same_anchor],
    ] = True

    right_lengths = np.diff(offsets) - anchor_offsets
    for left_length in np.flatnonzero(diverges_at.any(axis=1)):
        members = np.flatnonzero(
            diverges_at[left_length, anchor_ids]
            & (anchor_offsets >= left_length)
            & (left_length + right_lengths >= window)
        )
        suffixes = aligned[members, max_anchor_offset + 1 - left_length :]
        order = _argsort_rows(suffixes)
        lcp = _common_prefix_lengths(suffixes[order])
        preceding_bytes = aligned[members[order], max_anchor_offset - left_length]
        intervals = list(
            left_diverse_intervals(
                (lcp * (lcp >= window)).tolist(), preceding_bytes.tolist()
            )
        )
        if intervals:
            lengths, starts, ends = np.array(intervals).T
            groups, suffix_ranks = expand_ranges(starts, ends - starts)
            yield Repeats(
                int(left_length), lengths, groups, members[order[suffix_ranks]]
            )


def left_diverse_intervals(
    lcp: list[int], preceding_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding each maximal repeat's length and interval start and end.

    ``lcp[i]`` is the common prefix length of sorted suffixes ``i`` and ``i + 1``, and ``preceding_bytes[i]``
    is the byte before suffix ``i``. Each interval propagates the byte preceding all its suffixes to its parent,
    or ``SENTINEL_BYTE`` if there is no common byte, which is exactly when its prefix cannot be extended left.
    """
    stack = [[0, 0, SENTINEL_BYTE]]
    for i, (depth, left_byte) in enumerate(zip([*lcp, 0], preceding_bytes)):
        start = i
        while stack[-1][0] > depth:
            length, start, interval_left_byte = stack.pop()
            if left_byte != interval_left_byte:
                left_byte = SENTINEL_BYTE
            if left_byte == SENTINEL_BYTE:
                yield length, start, i + 1
        if stack[-1][0] < depth:
            stack.append([depth, start, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = SENTINEL_BYTE


def _find_anchor_positions(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor position: the 8-byte substring with the smallest hash, leftmost on ties."""
    n_candidates = window - anchor_length(window) + 1
    chunk_size = (1 << POSITION_BITS) - window
    anchor_positions = np.zeros(max(len(data) - window + 1, 0), np.uint32)
    local_positions = np.arange(1 << POSITION_BITS, dtype=np.uint32)
    for chunk_start in range(0, len(anchor_positions), chunk_size):
        byte_ngrams = _sliding_uint64_view(data)[
            chunk_start : min(chunk_start + chunk_size, len(anchor_positions))
            + n_candidates
            - 1
        ]
        min_hashes = (
            byte_ngrams * ODD_MULTIPLIER >> np.uint64(32 + POSITION_BITS)
        ).astype(np.uint32) << POSITION_BITS
        min_hashes |= local_positions[: len(min_hashes)]
        n_covered = 1
        while step := min(n_covered, n_candidates - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        anchor_positions[chunk_start : chunk_start + chunk_size] = (
            min_hashes & local_positions[-1]
        ) + chunk_start
    return anchor_positions


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each position as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def _align_fragments(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    left_width: int,
    right_width: int,
) -> np.ndarray:
    """Return one row per fragment, with its anchor at column ``left_width``, padded with ``SENTINEL_BYTE``."""
    rows = sliding_window_view(
        np.pad(data, (left_width, right_width)), left_width + right_width
    )[offsets[:-1] + anchor_offsets]
    columns = np.arange(-left_width, right_width)
    rows[
        (columns < -anchor_offsets[:, None])
        | (columns >= (np.diff(offsets) - anchor_offsets)[:, None])
    ] = SENTINEL_BYTE
    return rows


def _argsort_rows(rows: np.ndarray) -> np.ndarray:
    return np.argsort(
        np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0], kind="stable"
    )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of adjacent rows. Every row must end in ``SENTINEL_BYTE``."""
    return ((rows[1:] != rows[:-1]) | (rows[1:] == SENTINEL_BYTE)).argmax(axis=1)
