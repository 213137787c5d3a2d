"""Word shingling, MinHash sketches, and Bayesian pruning based on partial sketch comparisons."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    mix_bits,
    sorted_distinct,
)
from starmill.llm.words import WHITE_SPACE, sanitize_utf8, split_words

NUM_HASHES = 160
SKETCH_TYPE = np.dtype("<u2")
MULTIPLIERS = (
    mix_bits(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)[:, None]

# Number of sketch values compared in each pruning round.
HASHES_PER_ROUND = 32

# Size limits for intermediate arrays: shingles hashed per batch, pairs compared per batch, and incidence matrix cells.
SHINGLE_BATCH_SIZE = 1 << 11
PAIR_BATCH_SIZE = 1 << 15
MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased ``shingle_words``-word shingles.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.utf8_lower(sanitize_utf8(texts)), WHITE_SPACE)
    word_hashes = words.vocabulary_hashes()[words.codes]
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices, starts = expand_ranges(words.bounds[:-1], shingle_counts)
    word_counts = words.counts[text_indices]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = mix_bits(
            hashes
            + word_hashes.take(starts + offset, mode="clip") * (offset < word_counts)
        )
    return [
        sorted_distinct(part)
        for part in np.split(hashes, lengths_to_offsets(shingle_counts)[1:])[:-1]
    ]


def sketch_of(shingles: np.ndarray) -> bytes:
    """Compute a MinHash sketch with 16 bits of the minimum hash under each of ``NUM_HASHES`` permutations."""
    values = (shingles >> np.uint64(16)).astype(np.uint32) | 1
    min_hashes = np.full(NUM_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), SHINGLE_BATCH_SIZE):
        min_hashes = np.minimum(
            min_hashes,
            (MULTIPLIERS * values[start : start + SHINGLE_BATCH_SIZE]).min(axis=1),
        )
    return (min_hashes * MULTIPLIERS[0] >> 16).astype(SKETCH_TYPE).tobytes()


def choose_band_width(threshold: float, tolerance: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``tolerance``."""
    widths = [
        width
        for width in range(1, NUM_HASHES + 1)
        if (1 - threshold**width) ** (NUM_HASHES // width) <= tolerance
    ]
    if not widths:
        raise ValueError(
            f"{NUM_HASHES} hashes cannot find pairs of similarity {threshold} within {tolerance}."
        )
    return max(widths)


class BayesianFilter:
    """Prunes pairs that a partial sketch comparison shows are unlikely to reach the similarity threshold.

    See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing" (2012). Two sketches match at
    each position with probability equal to their similarity. With a uniform prior, ``m`` matches in
    ``n`` values give the posterior Beta(m + 1, n - m + 1). Its mass above the threshold grows with
    ``m``, so each round needs only one cutoff: the minimum match count at which that mass reaches ``tolerance``.
    """

    def __init__(self, threshold: float, tolerance: float):
        round_ends = range(HASHES_PER_ROUND, NUM_HASHES + 1, HASHES_PER_ROUND)
        self.fewest = {
            end: int(np.argmax(posterior_tail_probability(threshold, end) >= tolerance))
            for end in round_ends
        }

    def survivors(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of ``sketches`` row indices that pass every round. Pruned pairs skip later rounds."""
        passed = np.zeros(len(left), bool)
        for start in range(0, len(left), PAIR_BATCH_SIZE):
            pairs = np.arange(start, min(start + PAIR_BATCH_SIZE, len(left)))
            matches = 0
            for round_end, min_matches in self.fewest.items():
                hashes = sketches[:, round_end - HASHES_PER_ROUND : round_end]
                matches = matches + (hashes[left[pairs]] == hashes[right[pairs]]).sum(
                    axis=1, dtype=np.uint8
                )
                pairs = pairs[matches >= min_matches]
                matches = matches[matches >= min_matches]
                if not len(pairs):
                    break
            passed[pairs] = True
        return left[passed], right[passed]


def posterior_tail_probability(threshold: float, num_compared: int) -> np.ndarray:
    """Return the posterior P(similarity >= ``threshold``) for each match count from 0 to ``num_compared``.

    This beta tail equals the binomial CDF for ``num_compared + 1`` trials, evaluated at the match count.
    """
    binomial_pmf = np.ones(1)
    for _ in range(num_compared + 1):
        binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
    return np.cumsum(binomial_pmf)[:-1]


def compute_exact_jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the given pairs of sets using incidence matrix products."""
    set_indices, (left, right) = np.unique([left, right], return_inverse=True)
    sizes = np.array([len(sets[index]) for index in set_indices])
    shingles = np.concatenate([sets[index] for index in set_indices])
    order = np.argsort(shingles)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    shingles = shingles[order]

    # Only shingles that appear in at least two sets get a matrix column.
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = rows[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection_sizes = np.zeros(len(left))
    chunk_width = max(MAX_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(sizes), columns[cells][-1] - start + 1), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
