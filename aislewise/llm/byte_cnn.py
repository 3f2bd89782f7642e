"""A small byte-level CNN text classifier, with forward and backward passes implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a convolution, max pooling
and a hidden layer. The hidden activations are then mean- and max-pooled across chunks to predict one probability.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from aislewise.llm.buffers import sizes_to_offsets, concat_ranges

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
FILTER_WIDTH = 5
EMBEDDING_DIM = 8
N_FILTERS = 64
N_HIDDEN = 32

# Padding token for texts shorter than one chunk.
_PADDING = 256
_CHUNKS_PER_BATCH = 16

_TEXTS_PER_STEP = 16
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def chunk_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks. Return a matrix with one row per chunk, and each text's chunk count (at least 1).

    Adjacent chunks overlap by more than the filter width, and the last chunk is aligned to the end of the text.
    """
    sizes = np.diff(offsets)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_start = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = -(-last_start // stride) + 1
    text_idx = np.repeat(np.arange(len(sizes)), counts)
    starts = offsets[text_idx] + np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride, last_start[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= sizes[text_idx, None]] = _PADDING
    return chunks, counts


@dataclass
class ByteCnn:
    """The model weights. The parameter count is fixed at about 7,000."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0, dtype: type = np.float32) -> Self:
        """Initialise a model with random feature weights and a zero output layer, so every text scores 0.5."""
        rng = np.random.default_rng(seed)
        window_dim = FILTER_WIDTH * EMBEDDING_DIM
        weights = (
            rng.normal(0, 0.5, (_PADDING + 1, EMBEDDING_DIM)),
            rng.normal(0, window_dim**-0.5, (window_dim, N_FILTERS)),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS + 1, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(2 * N_HIDDEN),
            np.zeros(1),
        )
        return cls(*(values.astype(dtype) for values in weights))

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return the concatenated byte embeddings of the convolution window at each chunk and position."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        return sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_DIM
        ]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (chunk, position, filter)."""
        windows = self._windows(chunks)
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            len(chunks), -1, N_FILTERS
        )

    def _combine(
        self, pooled: np.ndarray, chunks: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the layers after max pooling. Return the hidden inputs and activations, text vectors and scores."""
        padding_ratio = (chunks == _PADDING).mean(
            axis=1, keepdims=True, dtype=pooled.dtype
        )
        features = np.hstack([pooled - 1, 4 * np.sqrt(padding_ratio)])
        activations = np.tanh(features @ self.hidden + self.hidden_bias)
        starts = sizes_to_offsets(counts)[:-1]
        means = np.add.reduceat(activations, starts, dtype=np.float64) / counts[:, None]
        text_vecs = np.hstack([means, np.maximum.reduceat(activations, starts)])
        return (
            features,
            activations,
            text_vecs,
            0.5 + 0.5 * np.tanh((text_vecs @ self.output + self.output_bias) / 2),
        )

    def score(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        pooled = np.concatenate(
            [self._responses(batch).max(axis=1) for batch in _batch_chunks(chunks)]
        )
        return self._combine(pooled, chunks, counts)[-1]

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradients of the mean cross-entropy loss. Max pooling backpropagates only to the argmax."""
        max_positions, pooled = [], []
        for conv_output in map(self._responses, _batch_chunks(chunks)):
            max_positions.append(conv_output.argmax(axis=1))
            pooled.append(
                np.take_along_axis(conv_output, max_positions[-1][:, None], axis=1)[
                    :, 0
                ]
            )
        features, activations, text_vecs, scores = self._combine(
            np.concatenate(pooled), chunks, counts
        )

        grad_logit = (scores - labels) / len(labels)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        is_max = activations == text_vecs[text_idx, N_HIDDEN:]
        max_pool_weights = (
            is_max / np.add.reduceat(is_max, sizes_to_offsets(counts)[:-1])[text_idx]
        )
        jacobian = (
            self.output[:N_HIDDEN] / counts[text_idx, None]
            + self.output[N_HIDDEN:] * max_pool_weights
        )
        grad_hidden = (
            grad_logit[text_idx, None] * jacobian * (1 - activations**2)
        ).astype(features.dtype)
        grad_pooled = grad_hidden @ self.hidden[:N_FILTERS].T

        # Accumulate the gradient by byte value and filter tap, using each filter's argmax window.
        windows = sliding_window_view(chunks, FILTER_WIDTH, axis=1)
        max_windows = windows[
            np.arange(len(chunks))[:, None], np.concatenate(max_positions)
        ]
        n_taps = N_FILTERS * FILTER_WIDTH
        bins = max_windows.reshape(len(chunks), n_taps).astype(
            np.int64
        ) * n_taps + np.arange(n_taps)
        grad_by_byte = np.bincount(
            bins.ravel(),
            np.repeat(grad_pooled, FILTER_WIDTH),
            len(self.embedding) * n_taps,
        )
        grad_by_byte = grad_by_byte.reshape(-1, n_taps).astype(features.dtype)
        tap_weights = self.filters.T.reshape(n_taps, EMBEDDING_DIM)
        return type(self)(
            embedding=grad_by_byte @ tap_weights,
            filters=(grad_by_byte.T @ self.embedding).reshape(N_FILTERS, -1).T,
            hidden=features.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logit @ text_vecs,
            output_bias=grad_logit.sum(keepdims=True),
        )


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    """Split chunks into batches small enough for their convolution output to fit in the CPU cache."""
    return [
        chunks[start : start + _CHUNKS_PER_BATCH]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]


def fit(
    chunks: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    seed: int = 0,
) -> ByteCnn:
    """Train on whole texts with AdamW. Mini-batches are class-balanced so that a rare label is learnt too."""
    model = ByteCnn.untrained(seed)
    rng = np.random.default_rng(seed)
    offsets = sizes_to_offsets(counts)
    class_indices = [
        idx
        for idx in (np.flatnonzero(labels < 0.5), np.flatnonzero(labels >= 0.5))
        if len(idx)
    ]
    moments = {
        name: (np.zeros_like(weights), np.zeros_like(weights))
        for name, weights in vars(model).items()
    }
    for step in range(1, n_steps + 1) if class_indices else ():
        batch = np.concatenate(
            [
                rng.choice(idx, _TEXTS_PER_STEP // len(class_indices))
                for idx in class_indices
            ]
        )
        gradients = model.gradients(
            chunks[concat_ranges(offsets[batch], counts[batch])],
            counts[batch],
            labels[batch],
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / n_steps))
        for name, (first_moment, second_moment) in moments.items():
            weights, gradient = getattr(model, name), getattr(gradients, name)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return model
