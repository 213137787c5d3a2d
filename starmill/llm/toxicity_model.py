"""Feature encoding, windowing and training for the toxicity classifier.

The recurrent network takes two vectors per word: the word embedding, and the max-pooled embeddings of its
character n-grams and prefixes. These subword features handle out-of-vocabulary words.

The network computes an evidence score for each overlapping window. Evidence is summed over a *passage* of
consecutive windows, and a text's score is that of its highest-scoring passage. As a result, a long text
neither dilutes a toxic span nor accumulates a high score from ambiguous words that are far apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    run_starts,
    mix_bits,
    slice_by_weight,
)
from starmill.llm.gru import Adam, ForwardPass, Parameters, init_parameters, sigmoid
from starmill.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    sanitize_utf8,
    split_words,
    to_bytes_and_offsets,
)

# Each window attends to STRIDE_WORDS words and reads CONTEXT_WORDS more on each side as context.
STRIDE_WORDS = 24
CONTEXT_WORDS = 4
PASSAGE_WINDOWS = 8

EMBEDDING_SIZE = 8
HIDDEN_UNITS = 12

# The log-odds that a passage without any evidence is toxic.
PRIOR_LOGIT = -5

EPOCHS = 3
STEPS_PER_EPOCH = 100
PASSAGES_PER_POOL = 8
NETWORK_LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.02

# The top-scoring fraction of non-toxic texts to oversample as hard negatives.
HARD_EXAMPLE_FRACTION = 1 / 8

# Weight of the auxiliary loss that pushes a toxic passage's top window to be classified as toxic on its own.
TOP_WINDOW_LOSS_WEIGHT = 0.25

# Gaussian input noise during training keeps the network from reacting to near-zero embeddings.
INPUT_NOISE = 0.1

# Fraction of words masked as unknown during training, forcing the model to rely on their subword features.
WORD_DROPOUT = 0.5

# Minimum number of distinct training contexts for a word or n-gram to get an embedding.
MIN_CONTEXTS = 4

SCORING_BATCH_SIZE = 512
NGRAM_BATCH_BYTES = 1 << 16


@dataclass
class ToxicityModel:
    """Recurrent toxicity classifier.

    Row ``i + 1`` of ``embeddings`` corresponds to the word or n-gram ``features[i]``. Unknown features share row 0.
    """

    features: np.ndarray
    embeddings: np.ndarray
    network: Parameters

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts without words score 0."""
        encoded = _EncodedTexts(_tokenize(texts), self.features)
        passage_starts, evidence = encoded.worst_passages(
            self._window_evidence(encoded)
        )
        scores = np.zeros(len(texts))
        scores[encoded.owners[passage_starts]] = sigmoid(PRIOR_LOGIT + evidence)
        return scores

    @classmethod
    def fit(cls, texts: pa.Array, is_toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
        """Train on full texts. Labels are document-level, so each epoch uses each text's highest-scoring passage."""
        rng = np.random.default_rng(seed)
        words = _tokenize(texts)
        features, context_counts = _count_contexts(words, is_toxic)
        embeddings = np.zeros((len(features) + 1, EMBEDDING_SIZE), np.float32)
        model = cls(
            features, embeddings, init_parameters(2 * EMBEDDING_SIZE, HIDDEN_UNITS, rng)
        )
        if not words.counts[is_toxic].any():
            return model
        embeddings[1:, :2] = _estimate_feature_toxicity(context_counts)

        encoded = _EncodedTexts(words, features)
        codes, _, attention_mask = encoded.windows(slice(None))
        initial_evidence = (
            encoded.word_vectors(embeddings).max(axis=1)[codes] * attention_mask
        ).max(axis=0)
        optimizer = Adam(model.network, NETWORK_LEARNING_RATE)
        for epoch in range(EPOCHS):
            passage_starts, passage_evidence = encoded.worst_passages(
                model._window_evidence(encoded) if epoch else initial_evidence
            )
            passage_starts = passage_starts[
                np.argsort(-passage_evidence, kind="stable")
            ]
            positives, negatives = (
                passage_starts[is_toxic[encoded.owners[passage_starts]] == label]
                for label in (True, False)
            )
            pools = [
                pool
                for pool in (
                    positives,
                    negatives,
                    negatives[: int(HARD_EXAMPLE_FRACTION * len(negatives))],
                )
                if len(pool)
            ]
            for _ in range(STEPS_PER_EPOCH):
                batch = np.concatenate(
                    [rng.choice(pool, PASSAGES_PER_POOL) for pool in pools]
                )
                model._learn(
                    encoded, batch, is_toxic[encoded.owners[batch]], optimizer, rng
                )
            optimizer.rate /= 2
        return model

    def _window_evidence(self, encoded: _EncodedTexts) -> np.ndarray:
        vectors = encoded.word_vectors(self.embeddings)
        logits = np.zeros(len(encoded.owners))
        for start in range(0, len(logits), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            codes, valid_mask, attention_mask = encoded.windows(batch)
            logits[batch] = ForwardPass(
                self.network, vectors.take(codes, axis=0).mT, valid_mask, attention_mask
            ).logits
        return np.logaddexp(0, logits)

    def _learn(
        self,
        encoded: _EncodedTexts,
        passage_starts: np.ndarray,
        labels: np.ndarray,
        optimizer: Adam,
        rng: np.random.Generator,
    ) -> None:
        """Run one gradient step on the passages that begin at the window indices ``passage_starts``."""
        passage_ids, window_ids = expand_ranges(
            passage_starts, encoded.passage_ends[passage_starts] - passage_starts
        )
        codes, valid_mask, attention_mask = encoded.windows(window_ids)
        unique_codes, code_indices = np.unique(codes, return_inverse=True)
        ngram_counts = (
            encoded.ngram_bounds[unique_codes + 1] - encoded.ngram_bounds[unique_codes]
        )
        word_indices, ngram_indices = expand_ranges(
            encoded.ngram_bounds[unique_codes], ngram_counts
        )
        word_rows = encoded.word_rows[unique_codes] * (
            rng.random(len(unique_codes)) >= WORD_DROPOUT
        )
        ngram_rows = encoded.ngram_rows[ngram_indices]
        ngram_vectors = self.embeddings[ngram_rows]
        pooled_ngrams = np.maximum.reduceat(
            ngram_vectors, lengths_to_offsets(ngram_counts)[:-1]
        )
        vectors = np.hstack([self.embeddings[word_rows], pooled_ngrams])
        vectors += INPUT_NOISE * rng.standard_normal(vectors.shape, np.float32)

        forward = ForwardPass(
            self.network, vectors[code_indices].mT, valid_mask, attention_mask
        )
        gradients, d_inputs = forward.backward(
            _loss_gradient(forward.logits, passage_ids, labels)
        )
        optimizer.step(gradients)

        d_vectors = _scatter_add_rows(
            code_indices.ravel(),
            d_inputs.mT.reshape(code_indices.size, -1),
            len(unique_codes),
        )
        d_words, d_pooled_ngrams = np.hsplit(d_vectors, 2)
        is_maximum = (ngram_vectors == pooled_ngrams[word_indices]).astype(np.float32)
        d_ngrams = (
            is_maximum
            * (
                d_pooled_ngrams
                / _scatter_add_rows(word_indices, is_maximum, len(unique_codes))
            )[word_indices]
        )
        rows, row_indices = np.unique(
            np.concatenate([word_rows, ngram_rows]), return_inverse=True
        )
        self.embeddings[rows] -= EMBEDDING_LEARNING_RATE * _scatter_add_rows(
            row_indices, np.vstack([d_words, d_ngrams]), len(rows)
        )


class _EncodedTexts:
    """Texts encoded as network input: word windows and the embedding row indices of each distinct word."""

    def __init__(self, words: TokenizedTexts, features: np.ndarray):
        self._words = words
        keys, self.ngram_bounds = _compute_feature_keys(words.vocabulary)
        feature_indices = pc.index_in(
            pa.chunked_array(keys), pa.array(features)
        ).fill_null(-1)
        self.word_rows, self.ngram_rows = np.split(
            feature_indices.to_numpy() + 1, [len(words.vocabulary)]
        )

        window_counts = (words.counts + STRIDE_WORDS - 1) // STRIDE_WORDS
        self.owners, window_positions = expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        self.passage_ends = np.arange(len(window_positions)) + np.minimum(
            window_counts[self.owners] - window_positions, PASSAGE_WINDOWS
        )
        self._starts = words.bounds[self.owners] + window_positions * STRIDE_WORDS

    def windows(
        self, window_ids: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word codes, validity mask and attention mask of the given windows, each shaped (step, window).

        The validity mask marks positions inside the text. The attention mask also excludes context words.
        """
        steps = np.arange(-CONTEXT_WORDS, STRIDE_WORDS + CONTEXT_WORDS)[:, None]
        positions = self._starts[window_ids] + steps
        text_ids = self.owners[window_ids]
        bounds = self._words.bounds
        valid_mask = (positions >= bounds[text_ids]) & (
            positions < bounds[text_ids + 1]
        )
        return (
            self._words.codes.take(positions, mode="clip"),
            valid_mask,
            valid_mask & (steps >= 0) & (steps < STRIDE_WORDS),
        )

    def word_vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the network's input vector for each distinct word."""
        pooled_ngrams = np.zeros((len(self.word_rows), EMBEDDING_SIZE), np.float32)
        for batch in slice_by_weight(np.diff(self.ngram_bounds), NGRAM_BATCH_BYTES):
            bounds = self.ngram_bounds[batch.start : batch.stop + 1]
            ngram_vectors = embeddings.take(
                self.ngram_rows[bounds[0] : bounds[-1]], axis=0
            )
            pooled_ngrams[batch] = np.maximum.reduceat(
                ngram_vectors, bounds[:-1] - bounds[0]
            )
        return np.hstack([embeddings.take(self.word_rows, axis=0), pooled_ngrams])

    def worst_passages(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start window and total evidence of the highest-scoring passage in each text that has words."""
        window_ids = np.arange(len(evidence)) + np.arange(PASSAGE_WINDOWS)[:, None]
        passage_evidence = (
            evidence.take(window_ids, mode="clip") * (window_ids < self.passage_ends)
        ).sum(axis=0)
        passage_starts = np.lexsort((-passage_evidence, self.owners))[
            run_starts(self.owners)
        ]
        return passage_starts, passage_evidence[passage_starts]


def _loss_gradient(
    logits: np.ndarray, passage_ids: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the per-logit gradient of the mean passage log-loss plus the top-window loss of toxic passages."""
    evidence = np.logaddexp(0, logits)
    errors = (sigmoid(PRIOR_LOGIT + np.bincount(passage_ids, evidence)) - labels)[
        passage_ids
    ]
    top_windows = np.lexsort((-logits, passage_ids))[run_starts(passage_ids)][labels]
    errors[top_windows] += TOP_WINDOW_LOSS_WEIGHT * (
        sigmoid(PRIOR_LOGIT + evidence[top_windows]) - 1
    )
    return (errors * sigmoid(logits) / len(labels)).astype(np.float32)


def _scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack([np.bincount(indices, column, size) for column in rows.T])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(sanitize_utf8(texts)), NOT_ALPHANUMERIC)


def _compute_feature_keys(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return arrays of word keys followed by n-gram keys, and each word's offsets into the n-gram keys.

    Each byte produces two n-grams: the word prefix ending at that byte, and a five-byte window around it
    that includes word-boundary padding.
    """
    data, offsets = to_bytes_and_offsets(vocabulary)
    word_keys = [np.zeros(0, np.uint64)]
    ngram_keys = []
    for batch in slice_by_weight(np.diff(offsets), NGRAM_BATCH_BYTES):
        lengths = np.diff(offsets[batch.start : batch.stop + 1])
        word_bytes = data[offsets[batch.start] : offsets[batch.stop]]
        bounds = lengths_to_offsets(lengths)
        word_indices, positions = expand_ranges(np.zeros_like(lengths), lengths)
        cumulative_hashes = np.cumulative_sum(
            mix_bits((positions << 8 | word_bytes).astype(np.uint64)),
            include_initial=True,
        )
        prefix_hashes = cumulative_hashes[1:] - cumulative_hashes[bounds[word_indices]]
        word_keys.append(mix_bits(prefix_hashes[bounds[1:] - 1]))

        padded = np.zeros(len(word_bytes) + 4 * len(lengths) + 8, np.uint8)
        word_starts = bounds[word_indices] + 4 * word_indices
        padded[word_starts + positions + 1] = word_bytes
        ngram_starts = word_starts + np.minimum(
            positions, np.maximum(lengths - 3, 0)[word_indices]
        )
        five_grams = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[
            ngram_starts
        ] & (2**40 - 1)
        ngram_keys.append(np.column_stack([prefix_hashes, five_grams]).ravel())
    return word_keys + ngram_keys, 2 * offsets


def _count_contexts(
    words: TokenizedTexts, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features with at least ``MIN_CONTEXTS`` contexts, and their non-toxic and toxic context counts.

    A context is a word plus its two neighbours, so near-duplicates and quoted passages are counted once.
    """
    codes = words.codes.astype(np.uint64)
    labels = np.repeat(is_toxic, words.counts)
    _, first_indices = np.unique(
        mix_bits(mix_bits(np.roll(codes, 1) << 1 | labels) + codes)
        + np.roll(codes, -1),
        True,
    )
    keys, ngram_bounds = _compute_feature_keys(words.vocabulary)
    features = pa.chunked_array(keys).dictionary_encode().combine_chunks()
    context_counts = np.zeros((2, len(features.dictionary)))
    for label in (0, 1):
        contexts_per_word = np.bincount(
            words.codes[first_indices[labels[first_indices] == label]],
            minlength=len(words.vocabulary),
        )
        weights = np.concatenate(
            [contexts_per_word, np.repeat(contexts_per_word, np.diff(ngram_bounds))]
        )
        context_counts[label] = np.bincount(features.indices.to_numpy(), weights)
    is_frequent = context_counts.sum(axis=0) >= MIN_CONTEXTS
    return features.dictionary.to_numpy()[is_frequent], context_counts[:, is_frequent]


def _estimate_feature_toxicity(context_counts: np.ndarray) -> np.ndarray:
    """Estimate each feature's probabilities of being overrepresented in, and nearly exclusive to, toxic texts.

    These initialize two embedding dimensions, because a few toxic words among thousands give too weak a
    signal for gradient descent alone. Each estimate compares the likelihood of the counts under two frequency
    ratios. The prior assumes that one feature in a few thousand is toxic, and that topic or language alone
    can double any feature's frequency.
    """
    non_toxic_counts, toxic_counts = context_counts

    def log_likelihood(ratio: float) -> np.ndarray:
        odds = ratio * (toxic_counts.sum() + 1) / (non_toxic_counts.sum() + 1)
        return toxic_counts * np.log(odds) - (
            toxic_counts + non_toxic_counts
        ) * np.log1p(odds)

    p_overrepresented = sigmoid(log_likelihood(40) - log_likelihood(2) - 8)
    return np.column_stack(
        [
            p_overrepresented,
            p_overrepresented * sigmoid(log_likelihood(2000) - log_likelihood(40) - 2),
        ]
    )
