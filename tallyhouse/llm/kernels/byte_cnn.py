"""A CNN classifier for byte windows: embedding, multi-width convolution, max pooling and softmax.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014), applied to bytes.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

_EMBEDDING_SIZE = 8
# This byte never occurs in UTF-8.
_PADDING = 0xFF
# Sized so that the activations of one batch fit in the CPU cache.
_WINDOW_BATCH_SIZE = 16
_TRAINING_BATCH_SIZE = 48
_LEARNING_RATE = 0.02
_MIN_TRAINING_WINDOW_BYTES = 6


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row of ``WINDOW_BYTES`` bytes per start offset, padded beyond the given length."""
    padded = np.concatenate([data, np.full(WINDOW_BYTES, _PADDING, np.uint8)])
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = _PADDING
    return windows


class ByteCnn(NamedTuple):
    """Model weights. Filters are zero-padded to ``MAX_FILTER_WIDTH``, so one matrix product applies all widths."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            self._responses(_extract_ngrams(windows[batch])).max(
                axis=0, out=pooled[batch]
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Compute the gradients of the mean cross-entropy, backpropagating only through each filter's maximum."""
        ngrams = _extract_ngrams(windows)
        rows = np.arange(len(windows))
        activations = self._responses(ngrams)
        max_ngrams = ngrams[activations.argmax(axis=0), rows[:, None]]
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)

        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        max_inputs = self.embedding[max_ngrams].reshape(*grad_pooled.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [np.bincount(max_ngrams.ravel(), column, 256) for column in grad_inputs.T],
            axis=1,
        )
        grad_filters = np.einsum("wfi,wf->if", max_inputs, grad_pooled) * _filter_mask(
            len(self.filter_bias)
        )
        return ByteCnn(
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteCnn:
    """Train a model with Adam on windows sampled from the texts at ``offsets``, truncating about a third of them."""
    rng = np.random.default_rng(seed)
    model = _init_model(rng, filters_per_width * len(FILTER_WIDTHS), labels.max() + 1)
    first_moments = [np.zeros_like(param) for param in model]
    second_moments = [np.zeros_like(param) for param in model]
    text_sizes = np.diff(offsets)
    for step in range(1, steps + 1):
        text_ids = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        target_lengths = rng.integers(
            _MIN_TRAINING_WINDOW_BYTES, 3 * WINDOW_BYTES, _TRAINING_BATCH_SIZE
        )
        lengths = np.minimum(
            text_sizes[text_ids], np.minimum(target_lengths, WINDOW_BYTES)
        )
        windows = extract_windows(
            data,
            offsets[text_ids] + rng.integers(text_sizes[text_ids] - lengths + 1),
            lengths,
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            model,
            model.gradients(windows, labels[text_ids]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def _init_model(
    rng: np.random.Generator, num_filters: int, num_classes: int
) -> ByteCnn:
    params = (
        rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 0.2, (MAX_FILTER_WIDTH * _EMBEDDING_SIZE, num_filters))
        * _filter_mask(num_filters),
        np.zeros(num_filters),
        rng.normal(0, 0.1, (num_filters, num_classes)),
        np.zeros(num_classes),
    )
    return ByteCnn(*(param.astype(np.float32) for param in params))


def _filter_mask(num_filters: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, num_filters // len(FILTER_WIDTHS))
    return (
        np.arange(MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )


def _extract_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return byte n-grams indexed by (position, window), so that pooling runs over long rows."""
    return sliding_window_view(windows, MAX_FILTER_WIDTH, axis=1).transpose(1, 0, 2)
