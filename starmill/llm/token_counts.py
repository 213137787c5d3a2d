"""Count byte-pair encoding (BPE) tokens without materializing the token sequence."""

import json
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmill.llm.arrays import lengths_to_offsets
from starmill.llm.rows import text_or_empty
from starmill.llm.tasks import Columns, map_slices, repartition_if_small
from starmill.llm.words import WHITE_SPACE, sanitize_utf8, split_words

# Limits on entries and total characters, applied separately to each Python worker's word and pre-token caches.
CACHE_ENTRIES = 1 << 19
CACHE_CHARACTERS = 1 << 23

# BPE merge rules: left symbol -> right symbol -> (rank, merged symbol).
Merges = Mapping[str, Mapping[str, tuple[int, str]]]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_bytes`` and ``n_tokens`` for each row of ``docs``.

    ``tokenizer_file`` is a BPE tokenizer in the ``tokenizers`` library's JSON format, and is only
    read on the driver. No BOS or EOS token is added, and a special token that appears in the text
    counts as one token. Null text is treated as empty. Rows are counted independently, regardless
    of their ids, and large inputs are not shuffled.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer_settings(json.loads(definition))
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch["doc_id"], batch["n_bytes"], _get_token_counter(
            broadcast_definition.value
        ).count_all(sanitize_utf8(batch["text"]))

    texts = repartition_if_small(
        docs.select("doc_id", text_or_empty().alias("text"))
    ).withColumn("n_bytes", F.octet_length("text"))
    return map_slices(texts, count_batch, "doc_id long, n_bytes long, n_tokens long")


def count_bpe_tokens(symbols: list[str], merges: Merges) -> int:
    """Return the number of symbols left after applying BPE merges, lowest rank first and leftmost on ties.

    Symbols are stored in a doubly linked list and candidate merges in a heap. Stale heap entries are
    skipped when popped, so ``n`` symbols take O(n log n) time. ``symbols`` is modified in place.
    """
    num_symbols = num_tokens = len(symbols)
    heap = [
        (merge, i)
        for i in range(num_symbols - 1)
        if (merge := merges[symbols[i]].get(symbols[i + 1]))
    ]
    heapify(heap)
    # The empty string is a sentinel that never merges. It marks removed symbols and, at index -1, both ends.
    symbols.append("")
    prev_index = list(range(-1, num_symbols))
    next_index = list(range(1, num_symbols + 1))
    while heap:
        merge, left = heappop(heap)
        right = next_index[left]
        if merges[symbols[left]].get(symbols[right]) is not merge:
            continue
        num_tokens -= 1
        symbols[left] = merged_symbol = merge[1]
        symbols[right] = ""
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if merge := merges[merged_symbol].get(symbols[successor]):
            heappush(heap, (merge, left))
        if merge := merges[symbols[prev_index[left]]].get(merged_symbol):
            heappush(heap, (merge, prev_index[left]))
    return num_tokens


class CountCache(dict):
    """Cache of lazily computed counts per string, cleared when it would exceed its entry or character limit."""

    def __init__(
        self,
        count_func: Callable[[str], int],
        entries: int = CACHE_ENTRIES,
        characters: int = CACHE_CHARACTERS,
    ):
        self._count = count_func
        self._entries = entries
        self._characters = characters
        self._held = 0

    def __missing__(self, text: str) -> int:
        self._held += len(text)
        if self._held > self._characters or len(self) >= self._entries:
            self.clear()
            self._held = len(text)
        self[text] = count = self._count(text)
        return count


class TokenCounter:
    """Token counter that uses a tokenizer's normalizer and pre-tokenizer, but applies the BPE merges itself."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._merges = {symbol: {} for symbol in ["", *model["vocab"]]}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[left][right] = (rank, left + right)

        tokenizer = Tokenizer.from_str(
            json.dumps({**settings, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize: Callable[[str], str] = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = [token["content"] for token in settings["added_tokens"]]
        self._specials = (
            regex.compile(r"\L<specials>", specials=special_tokens)
            if special_tokens
            else None
        )
        self._drops_white_space = self._pieces(
            f"a{WHITE_SPACE.decode()}b"
        ) == self._pieces("a") + self._pieces("b")
        self._drops_white_space &= not regex.search(r"\s", "".join(special_tokens))
        self._count_piece = CountCache(self._merge_piece).__getitem__
        self._count_word = CountCache(self.count).__getitem__

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        segments = self._specials.split(text) if self._specials else [text]
        return (
            len(segments)
            - 1
            + sum(
                [
                    self._count_piece(pre_token)
                    for segment in segments
                    for pre_token in self._pieces(segment)
                ]
            )
        )

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count. If the tokenizer drops whitespace, each distinct word is processed once."""
        if not self._drops_white_space:
            return np.fromiter(map(self.count, texts.to_pylist()), np.int64)
        words = split_words(texts, WHITE_SPACE)
        tokens_per_word = np.fromiter(
            map(self._count_word, words.vocabulary.cast(pa.large_string()).to_pylist()),
            np.int64,
        )
        return np.diff(lengths_to_offsets(tokens_per_word[words.codes])[words.bounds])

    def _pieces(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._cut(self._normalize(text))]

    def _merge_piece(self, pre_token: str) -> int:
        symbols = list(pre_token)
        symbols[-1] += self._word_end
        return count_bpe_tokens(
            [symbol for symbol in symbols if symbol in self._merges], self._merges
        )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    if model["type"] != "BPE" or not settings.get("pre_tokenizer"):
        raise ValueError(
            "Only byte-pair tokenizers with a pre-tokenizer can be counted."
        )
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [option for option in model_options if model.get(option)]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in settings["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Tokenizer options that cannot be counted: {', '.join(unsupported)}"
        )
