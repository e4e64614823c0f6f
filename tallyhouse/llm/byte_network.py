"""A small byte-level convolutional network for text classification, and its training loop."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import RaggedArray, lengths_to_bounds, concat_ranges, sigmoid

# Each filter spans WIDTH bytes. A chunk has STRIDE positions and overlaps the next by WIDTH bytes.
WIDTH, STRIDE = 8, 128
CHANNELS, FILTERS, HIDDEN = 4, 32, 16
_PADDING_ID = 256


@dataclass(frozen=True)
class Chunks:
    """Overlapping chunks of texts, each weighted by the fraction of its text that it represents."""

    symbols: np.ndarray
    shares: RaggedArray

    @classmethod
    def of(cls, texts: RaggedArray) -> Chunks:
        """Split texts into chunks. A text's last chunk is end-aligned, so it may overlap more."""
        counts = np.maximum(-(-texts.lengths // STRIDE), 1)
        lengths = np.repeat(texts.lengths, counts)
        starts = concat_ranges(0, counts) * STRIDE
        chunk_weights = np.clip(lengths - starts, 1, STRIDE) / np.maximum(lengths, 1)
        starts = np.minimum(starts, np.maximum(lengths - STRIDE, 0))

        padded = np.concatenate(
            [texts.values, np.zeros(STRIDE + WIDTH, np.uint8)], dtype=np.int16
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, STRIDE + WIDTH)
        byte_ids = windows[np.repeat(texts.bounds[:-1], counts) + starts]
        short_chunks = np.flatnonzero(lengths - starts < STRIDE + WIDTH)
        padding_mask = (
            np.arange(STRIDE + WIDTH) >= (lengths - starts)[short_chunks, None]
        )
        byte_ids[short_chunks] = np.where(
            padding_mask, _PADDING_ID, byte_ids[short_chunks]
        )
        return cls(byte_ids, RaggedArray(chunk_weights, lengths_to_bounds(counts)))


@dataclass(frozen=True)
class ByteCNN:
    """A binary classifier that applies byte embedding, convolution and max pooling to each chunk.

    A hidden layer maps the pooled features to a chunk logit. A text's logit is the length-weighted
    mean over its chunks, so every byte contributes and long texts do not saturate the filters.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, log_odds: float = 0.0) -> ByteCNN:
        """Initialize a network with random filters that predicts ``log_odds`` for every text."""
        weights = (
            rng.normal(0, 0.5, (_PADDING_ID + 1, CHANNELS)),
            rng.normal(0, (WIDTH * CHANNELS) ** -0.5, (WIDTH * CHANNELS, FILTERS)),
            np.full(FILTERS, -1.0),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.array([log_odds]),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Predict the probability of class 1 for each text."""
        chunks = Chunks.of(texts)
        batches = np.split(chunks.symbols, range(128, len(chunks.symbols), 128))
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        logits = (
            self._hidden(pooled.astype(np.float64)) @ self.output + self.output_bias
        )
        return sigmoid(chunks.shares.total(chunks.shares.values * logits))

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the batch's mean log loss for each array in `weights`."""
        activations = self._responses(chunks.symbols)
        pooled = activations.max(axis=0)
        argmax = activations.argmax(axis=0)
        hidden = self._hidden(pooled)
        chunk_weights = chunks.shares
        logits = chunk_weights.total(
            chunk_weights.values * (hidden @ self.output + self.output_bias)
        )
        errors = (sigmoid(logits) - labels) / len(labels)

        grad_output = (
            np.repeat(errors, chunk_weights.lengths) * chunk_weights.values
        ).astype(hidden.dtype)
        grad_hidden = np.outer(grad_output, self.output) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates gradients only to the window with each filter's highest activation.
        byte_ids = chunks.symbols[
            np.arange(len(argmax))[:, None, None], argmax[..., None] + range(WIDTH)
        ]
        inputs = self.embedding.take(byte_ids, axis=0).reshape(*argmax.shape, -1)
        grad_inputs = (grad_pooled[..., None] * self.filters.T).reshape(-1, CHANNELS)
        return [
            np.column_stack(
                [
                    np.bincount(byte_ids.ravel(), grad, _PADDING_ID + 1)
                    for grad in grad_inputs.T
                ]
            ),
            np.einsum("cfi,cf->if", inputs, grad_pooled),
            grad_pooled.sum(axis=0),
            (pooled + self.filter_bias).T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_output @ hidden,
            grad_output.sum(keepdims=True),
        ]

    def _responses(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (position, chunk, filter)."""
        embedded = self.embedding.take(byte_ids, axis=0).reshape(len(byte_ids), -1)
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded, WIDTH * CHANNELS, axis=1
        )
        return windows[:, : STRIDE * CHANNELS : CHANNELS].swapaxes(0, 1) @ self.filters

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh((pooled + self.filter_bias) @ self.hidden + self.hidden_bias)


def fit_network(
    texts: RaggedArray,
    labels: np.ndarray,
    steps: int = 400,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteCNN:
    """Train with Adam, sampling a few chunks each from 32 positive and 16 negative texts per step.

    If either class is missing, always predict the smoothed prior of class 1 (0.5 with no labels).
    """
    rng = np.random.default_rng(seed)
    negatives = np.flatnonzero(labels == 0)
    positives = np.flatnonzero(labels == 1)
    if not (len(negatives) and len(positives)):
        return ByteCNN.untrained(
            rng, np.log((len(positives) + 1) / (len(negatives) + 1))
        )

    network = ByteCNN.untrained(rng)
    chunks = Chunks.of(texts)
    first_moments, second_moments = (
        [np.zeros_like(w) for w in network.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_indices = np.concatenate(
            [rng.choice(positives, 32), rng.choice(negatives, 16)]
        )
        gradients = network.gradients(
            _sample_chunks(chunks, text_indices, rng), labels[text_indices]
        )
        step_size = (
            learning_rate
            * min(1, 2 - 2 * step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network.weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    # Quantize so that the convolution is exact in float32 and therefore independent of batching.
    for weights in network.embedding, network.filters:
        weights[:] = np.round(weights * 256) / 256
    return network


def _sample_chunks(
    chunks: Chunks, text_indices: np.ndarray, rng: np.random.Generator
) -> Chunks:
    """Sample random chunks. Short texts are rare, so every sixth text gives one truncated chunk."""
    available = chunks.shares.lengths[text_indices]
    counts = np.minimum(available, 4)
    counts[::6] = 1
    offsets = rng.integers(np.repeat(available, counts))
    byte_ids = chunks.symbols[
        np.repeat(chunks.shares.bounds[text_indices], counts) + offsets
    ]
    chunk_weights = RaggedArray(
        np.repeat(1 / counts, counts), lengths_to_bounds(counts)
    )
    for chunk in chunk_weights.bounds[:-1:6]:
        byte_ids[chunk, int(2 * (STRIDE / 2) ** rng.random()) :] = _PADDING_ID
    return Chunks(byte_ids, chunk_weights)
