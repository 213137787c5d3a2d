"""Vectorized word tokenization that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from starmill.llm.arrays import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across processes."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()),
            np.uint64,
            len(self.vocabulary),
        )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into words on the given ASCII separators. A null text yields no words."""
    data, offsets = to_bytes_and_offsets(texts.fill_null(""))
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    word_mask = is_word_byte[data]

    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts

    words = to_binary_array(data[word_mask], lengths).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def to_bytes_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap contiguous bytes in a zero-copy binary array with the given value lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark allows in strings, with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [value.decode(errors="replace") for value in raw_values], texts.type
        )
    return texts
