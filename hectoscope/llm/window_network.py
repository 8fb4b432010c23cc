"""A small neural network that predicts a token from its bidirectional context window."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Padding token placed before and after every document.
BOUNDARY_TOKEN_ID = 0

_BATCH_SIZE = 2048
_DENSE_RATE, _SPARSE_RATE = 0.5, 0.1
_MAX_LOGIT = 60


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``reach`` context tokens per side, embedding ``dims``, ``hidden`` units.

    The output is a hierarchical softmax: a token id is predicted as ``digits`` digits in base
    ``base``, each conditioned on the preceding ones. This gives a normalised distribution over
    ``base ** digits`` tokens from few outputs.
    """

    reach: int = 2
    dims: int = 8
    hidden: int = 16
    base: int = 8
    digits: int = 5

    @property
    def n_tokens(self) -> int:
        """The vocabulary size."""
        return self.base**self.digits

    @property
    def parts(self) -> list[tuple[int, int]]:
        """The shapes of the embedding table, the two dense layers and the per-prefix biases."""
        n_prefixes = (self.n_tokens - 1) // (self.base - 1)
        n_inputs = 2 * self.reach * self.dims
        n_outputs = self.digits * self.base
        dense_shapes = [(n_inputs, self.hidden), (self.hidden, n_outputs)]
        return [(self.n_tokens, self.dims), *dense_shapes, (n_prefixes, self.base)]

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's prefix index and digit at every level of the softmax tree."""
        level_widths = self.base ** np.arange(self.digits)
        prefixes = np.arange(self.n_tokens)[:, None] // level_widths[::-1]
        return (
            np.cumsum(level_widths) - level_widths + prefixes // self.base,
            prefixes % self.base,
        )


def initialize_parameters(
    shape: NetworkShape, unigram_probs: np.ndarray, seed: int
) -> np.ndarray:
    """Return initial parameters that ignore context and predict the corpus unigram distribution."""
    rng = np.random.default_rng(seed)
    embedding_shape, hidden_shape, output_shape, _ = shape.parts
    branch_probs = _branch_probabilities(shape, unigram_probs)
    tensors = [
        rng.normal(0, 0.3, embedding_shape),
        rng.normal(0, 1 / math.sqrt(hidden_shape[0]), hidden_shape),
        np.zeros(output_shape),
        np.log(branch_probs / branch_probs.sum(axis=1, keepdims=True)),
    ]
    return np.concatenate([tensor.ravel() for tensor in tensors]).astype(np.float32)


class WindowNetwork:
    """Masked language model that scores and trains on given ``positions`` in a token stream."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.shape = shape
        self.parameters = parameters.copy()
        end_offsets = np.cumsum(
            [math.prod(tensor_shape) for tensor_shape in shape.parts]
        )
        tensors = map(
            np.reshape, np.split(self.parameters, end_offsets[:-1]), shape.parts
        )
        self._embeddings, self._hidden, self._output, self._biases = tensors
        self._prefixes, self._digits = shape.paths()
        self._around = np.delete(np.arange(-shape.reach, shape.reach + 1), shape.reach)

    def log_probabilities(
        self, token_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each position, given its unmasked context."""
        log_probs = np.empty(len(positions), np.float32)
        for start in range(0, len(positions), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            *_, exp_logits, normalizers, target_idx = self._forward(
                token_ids, positions[batch]
            )
            digit_probs = (exp_logits.ravel()[target_idx] / normalizers).reshape(
                -1, self.shape.digits
            )
            log_probs[batch] = np.log(math.prod(digit_probs.T.astype(np.float64)))
        return log_probs

    def learn(
        self, token_ids: np.ndarray, positions: np.ndarray, unigram_probs: np.ndarray
    ) -> None:
        """Run one epoch of mini-batch gradient descent, masking every position once."""
        # Frequent tokens accumulate many updates per batch, so scale down their learning rates.
        frequencies = (
            unigram_probs * len(self._around),
            _branch_probabilities(self.shape, unigram_probs).sum(axis=1),
        )
        token_lr, prefix_lr = (
            (_SPARSE_RATE / (1 + _SPARSE_RATE * _BATCH_SIZE * freq)).astype(np.float32)
            for freq in frequencies
        )
        n_batches = math.ceil(len(positions) / _BATCH_SIZE)
        for batch_idx in range(n_batches):
            batch = positions[batch_idx::n_batches]
            context, inputs, hidden, prefixes, errors, normalizers, target_idx = (
                self._forward(token_ids, batch)
            )
            errors *= (-1 / normalizers).repeat(self.shape.base).reshape(errors.shape)
            errors.ravel()[target_idx] += 1
            hidden_errors = (errors @ self._output.T) * (np.abs(hidden) < 1)
            _scatter_add_rows(
                self._embeddings, context, hidden_errors @ self._hidden.T, token_lr
            )
            _scatter_add_rows(self._biases, prefixes, errors, prefix_lr)
            self._output += _DENSE_RATE / _BATCH_SIZE * (hidden.T @ errors)
            self._hidden += _DENSE_RATE / _BATCH_SIZE * (inputs.T @ hidden_errors)

    def _forward(
        self, token_ids: np.ndarray, batch: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        context = token_ids.take(batch[:, None] + self._around).ravel()
        targets = token_ids.take(batch)
        inputs = self._embeddings.take(context, axis=0).reshape(len(batch), -1)
        hidden = np.clip(inputs @ self._hidden, -1, 1)
        prefixes = self._prefixes.take(targets, axis=0).ravel()
        scores = hidden @ self._output
        scores += self._biases.take(prefixes, axis=0).reshape(scores.shape)
        np.exp(np.clip(scores, -_MAX_LOGIT, _MAX_LOGIT / 3, out=scores), out=scores)
        normalizers = scores.reshape(-1, self.shape.base) @ np.ones(
            self.shape.base, np.float32
        )
        target_idx = (
            np.arange(0, scores.size, self.shape.base)
            + self._digits.take(targets, axis=0).ravel()
        )
        return context, inputs, hidden, prefixes, scores, normalizers, target_idx


def _branch_probabilities(shape: NetworkShape, unigram_probs: np.ndarray) -> np.ndarray:
    """Return the unigram probability mass of each (prefix, digit) branch of the softmax tree."""
    prefixes, digits = shape.paths()
    branch_ids = (prefixes * shape.base + digits).ravel()
    return np.bincount(branch_ids, unigram_probs.repeat(shape.digits)).reshape(
        -1, shape.base
    )


def _scatter_add_rows(
    table: np.ndarray,
    indices: np.ndarray,
    updates: np.ndarray,
    learning_rates: np.ndarray,
) -> None:
    """Add updates to rows of ``table``, scaled by per-row learning rates; indices may repeat."""
    indices = indices.astype(np.intp)
    updates = (
        updates.ravel() * learning_rates.take(indices).repeat(table.shape[1])
    ).reshape(len(indices), -1)
    if table.shape[1] % 2 == 0:
        # Scatter-add cost is per element, so use a complex view to add two floats at a time.
        table = table.view(np.complex64)
        updates = updates.view(np.complex64)
    for column, column_updates in zip(table.T, updates.T):
        np.add.at(column, indices, column_updates)
