"""A small convolutional text classifier in NumPy.

The architecture follows Kim ("Convolutional neural networks for sentence classification", 2014):
filters of several widths are convolved over word embeddings, max-pooled and fed to a logistic
output unit. A word's embedding is the sum of several hash bucket embeddings: two for the word, so
that a single collision cannot conflate two words, and one per stem, shared by inflected forms.

Max pooling propagates gradients to only a few words per text. To help it find the informative ones
in long texts, one embedding dimension is initialised to each bucket's smoothed log odds ratio. The
other dimensions, which let wide filters distinguish phrases, are randomly initialised for frequent
buckets only. Doing so for rare buckets would let the network overfit to individual texts.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from xxhash import xxh3_64_intdigest

WORD_PATTERN = re.compile(r"\w+")
BUCKET_BITS = 20
STEM_LENGTHS = (3, 4, 5, 6)
EMBEDDING_DIM = 8
FILTER_WIDTHS = np.repeat([1, 2, 3], 8)
MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
WORDS_PER_PASS = 1 << 15

SHINGLE_WORDS = 5
SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PRIOR_TEXTS = 12
FREQUENT_SHARE, IDENTITY_SCALE = 0.1, 0.15
EPOCHS, MOST_STEPS = 20, 10_000
FILTER_RATE, EMBEDDING_RATE = 0.1, 0.03


def hash_words(text: str) -> np.ndarray:
    """Return, for each word, the hash buckets (embedding table rows) that sum to its embedding."""
    words = WORD_PATTERN.findall(text.lower())
    variants = [
        words,
        *(map(itemgetter(slice(length)), words) for length in STEM_LENGTHS),
    ]
    word_hashes, *stem_hashes = (
        np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64) for tokens in variants
    )
    buckets = [
        word_hashes,
        word_hashes >> BUCKET_BITS,
        *(hashes >> (2 * BUCKET_BITS) for hashes in stem_hashes),
    ]
    return (np.array(buckets) & ((1 << BUCKET_BITS) - 1)).astype(np.int32)


@dataclass
class TextCnn:
    """A text CNN and its weights. Narrower filters are zero-padded to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: Sequence[bool], positive_share: float
    ) -> "TextCnn":
        """Train on texts of both classes, then adjust the bias to the population's class prior."""
        examples = {}
        for text, label in zip(texts, labels, strict=True):
            words = hash_words(text)
            examples.setdefault((_min_hash(words), label), (words, label))
        hashed_texts, targets = zip(*examples.values())
        rng = np.random.default_rng(0)
        model = cls._initial(
            _document_frequencies(hashed_texts, targets), np.mean(targets), rng
        )
        accumulators = [
            np.full_like(weights, 1e-2) for weights in model._dense_weights()
        ]
        order = np.concatenate([rng.permutation(len(targets)) for _ in range(EPOCHS)])
        for index in order[: max(MOST_STEPS, len(targets))]:
            model._learn(hashed_texts[index], targets[index], accumulators)
        model.output_bias += _logit(positive_share) - _logit(np.mean(targets))
        return model

    def score(self, text: str) -> float:
        """Return the probability of the positive class. Long texts are convolved in chunks."""
        words = hash_words(text)
        chunk_maxima = [
            (self._windows(words, start, WORDS_PER_PASS) @ self.filters).max(0)
            for start in range(0, max(words.shape[1], 1), WORDS_PER_PASS)
        ]
        return self._probability(
            np.maximum(np.max(chunk_maxima, 0) + self.filter_bias, 0)
        )

    @classmethod
    def _initial(
        cls, counts: np.ndarray, prior: float, rng: np.random.Generator
    ) -> "TextCnn":
        embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
        is_frequent = counts.sum(0) >= max(
            PRIOR_TEXTS, FREQUENT_SHARE * counts.sum(0).max()
        )
        embeddings[is_frequent] = rng.normal(
            0, IDENTITY_SCALE, (is_frequent.sum(), EMBEDDING_DIM)
        )
        embeddings[:, 0] = _log_odds_ratios(counts, prior) / (2 + len(STEM_LENGTHS))
        filters = rng.normal(
            0, 0.1, (MAX_FILTER_WIDTH * EMBEDDING_DIM, len(FILTER_WIDTHS))
        )
        filters[::EMBEDDING_DIM] += 1 / FILTER_WIDTHS
        filters = (filters * _filter_mask()).astype(np.float32)
        output = np.full(len(FILTER_WIDTHS), 0.2)
        return cls(
            embeddings, filters, np.zeros(len(FILTER_WIDTHS)), output, np.array([-3.0])
        )

    def _dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _windows(self, words: np.ndarray, start: int, count: int) -> np.ndarray:
        """Return zero-padded sliding windows of embeddings for up to ``count`` words from ``start``."""
        chunk = words[:, start : start + count + MAX_FILTER_WIDTH - 1]
        num_windows = max(1, min(count, chunk.shape[1]))
        embedded = np.zeros(
            (num_windows + MAX_FILTER_WIDTH - 1, EMBEDDING_DIM), np.float32
        )
        embedded[: chunk.shape[1]] = self.embeddings.take(chunk, axis=0).sum(0)
        return np.hstack(
            [embedded[shift : shift + num_windows] for shift in range(MAX_FILTER_WIDTH)]
        )

    def _probability(self, hidden: np.ndarray) -> float:
        return float(
            0.5 + 0.5 * np.tanh((hidden @ self.output + self.output_bias[0]) / 2)
        )

    def _learn(
        self, words: np.ndarray, target: bool, accumulators: list[np.ndarray]
    ) -> None:
        """Run one training step on the log loss: AdaGrad for dense weights, SGD for embeddings."""
        windows = self._windows(words, 0, max(words.shape[1], 1))
        feature_maps = windows @ self.filters
        max_indices = feature_maps.argmax(0)
        hidden = np.maximum(
            feature_maps[max_indices, np.arange(len(max_indices))] + self.filter_bias, 0
        )
        error = self._probability(hidden) - target
        pool_grads = error * self.output * (hidden > 0)

        positions = max_indices + np.arange(MAX_FILTER_WIDTH)[:, None]
        in_bounds = positions < words.shape[1]
        word_grads = (
            (self.filters * pool_grads)
            .reshape(MAX_FILTER_WIDTH, EMBEDDING_DIM, -1)
            .swapaxes(1, 2)[in_bounds]
        )
        updates = (EMBEDDING_RATE * word_grads).astype(np.float32)
        for buckets in words[:, positions[in_bounds]]:
            np.subtract.at(self.embeddings, buckets, updates)

        gradients = [
            windows[max_indices].T * pool_grads * _filter_mask(),
            pool_grads,
            error * hidden,
            error,
        ]
        for weights, accumulator, gradient in zip(
            self._dense_weights(), accumulators, gradients
        ):
            accumulator += np.square(gradient)
            weights -= FILTER_RATE * gradient / np.sqrt(accumulator)


def _filter_mask() -> np.ndarray:
    return (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_DIM)[:, None]
        < FILTER_WIDTHS * EMBEDDING_DIM
    )


def _min_hash(words: np.ndarray) -> int:
    """Compute a MinHash that near-duplicates usually share, to deduplicate the training texts."""
    shingles = word_hashes = words[0].astype(np.uint64)
    for shift in range(1, min(SHINGLE_WORDS, len(word_hashes))):
        shingles = (shingles[:-1] + word_hashes[shift:]) * SHINGLE_MULTIPLIER
    return int(shingles.min()) if len(shingles) else 0


def _document_frequencies(
    hashed_texts: Sequence[np.ndarray], targets: Sequence[bool]
) -> np.ndarray:
    """Count the texts that use each hash bucket, per class."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for words, target in zip(hashed_texts, targets):
        counts[int(target), words] += 1
    return counts


def _log_odds_ratios(counts: np.ndarray, prior: float) -> np.ndarray:
    """Return each bucket's log odds ratio for the positive class, shrunk for rare buckets."""
    smoothed = (counts[1] + PRIOR_TEXTS * prior) / (counts.sum(0) + PRIOR_TEXTS)
    return np.maximum(_logit(smoothed) - _logit(prior), 0) * (counts[1] > 1)


def _logit(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability / (1 - probability))
