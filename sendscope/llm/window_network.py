"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed a single hidden layer, followed by a two-level hierarchical softmax.
The vocabulary is arranged in a square grid: the network predicts the token's row, then its column
from the hidden layer gated by that row. This gives an exact distribution at the cost of two
softmaxes of size sqrt(vocabulary size). Both are initialised from corpus token frequencies, so
training only has to learn the effect of context.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np

from sendscope.llm.arrays import counts_to_offsets, run_indices

# Logits up to this magnitude keep exponentials and their sums well within float32 range.
MAX_SAFE_LOGIT = 50

# Matrix multiplications with this many rows are small enough for BLAS to skip operand packing.
BLOCK_ROWS = 128


class Layers(NamedTuple):
    embeddings: np.ndarray
    to_hidden: np.ndarray
    hidden_bias: np.ndarray
    to_row: np.ndarray
    row_gates: np.ndarray
    to_column: np.ndarray


class Gradient(NamedTuple):
    """Gradients for the embeddings of a batch's distinct `tokens` and for all subsequent layers."""

    tokens: np.ndarray
    embeddings: np.ndarray
    later_layers: np.ndarray


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. `reach` is the number of context tokens on each side of the target."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32


@dataclass(frozen=True)
class WindowNetwork:
    """A masked-token model with all trainable parameters in one flat `weights` array.

    Tasks exchange parameters by passing this array.
    """

    shape: NetworkShape
    row_prior: np.ndarray
    column_prior: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, shape: NetworkShape, seed: int
    ) -> WindowNetwork:
        """Create a network that predicts token `i` in proportion to `counts[i]` in any context."""
        side = math.isqrt(len(counts) - 1) + 1
        token_probs = np.full(side * side, 1e-12)
        token_probs[: len(counts)] = counts / counts.sum()
        row_probs = token_probs.reshape(side, side).sum(axis=1)
        column_probs = token_probs.reshape(side, side) / row_probs[:, None]
        network = cls(
            shape,
            *(np.log(p).astype(np.float32) for p in (row_probs, column_probs)),
            np.zeros(0),
        )
        n_params = sum(map(math.prod, network._sizes()))
        network = replace(network, weights=np.zeros(n_params, np.float32))
        layers = network.layers(network.weights)
        rng = np.random.default_rng(seed)
        for layer in (layers.embeddings, layers.to_hidden):
            layer[:] = rng.normal(0, 0.1, layer.shape)
        layers.row_gates[:] = rng.choice([-1, 1], layers.row_gates.shape)
        return network

    @property
    def side(self) -> int:
        return len(self.row_prior)

    @property
    def edge(self) -> int:
        """The id of the padding token added at both ends of a text."""
        return self.side**2

    @cached_property
    def _layers(self) -> Layers:
        return self.layers(self.weights)

    def layers(self, params: np.ndarray) -> Layers:
        shapes = self._sizes()
        offsets = counts_to_offsets(np.array([math.prod(shape) for shape in shapes]))
        return Layers(
            *(
                params[offsets[i] : offsets[i + 1]].reshape(shape)
                for i, shape in enumerate(shapes)
            )
        )

    def _sizes(self) -> list[tuple[int, ...]]:
        side = self.side
        embedding_dim = self.shape.embedding
        hidden_dim = self.shape.hidden
        input_dim = 2 * self.shape.reach * embedding_dim
        encoder_shapes = [
            (side * side + 1, embedding_dim),
            (input_dim, hidden_dim),
            (hidden_dim,),
        ]
        return [
            *encoder_shapes,
            (side, hidden_dim),
            (side, hidden_dim),
            (side, hidden_dim),
        ]

    def padded(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Insert `reach` padding tokens before, between and after the concatenated texts."""
        radius = self.shape.reach
        padded = np.full(len(tokens) + radius * (len(counts) + 1), self.edge, np.int32)
        padded[np.arange(len(tokens)) + radius * (run_indices(counts) + 1)] = tokens
        return padded

    def neighbours(self, padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return one row of left and right context tokens for each of the `positions`."""
        radius = self.shape.reach
        offsets = np.array([offset for offset in range(-radius, radius + 1) if offset])
        return padded.take(offsets[:, None] + positions).T

    def contexts(
        self, tokens: np.ndarray, counts: np.ndarray, selected: np.ndarray
    ) -> np.ndarray:
        """Return the context windows of the `selected` tokens in a batch of texts."""
        padded = self.padded(tokens, counts)
        return self.neighbours(padded, np.flatnonzero(padded != self.edge)[selected])

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        row, column = np.divmod(targets, self.side)
        _, hidden, _, gated = self._forward(contexts, row)
        row_log_probs = _log_softmax_at(self._row_logits(hidden), row)
        return row_log_probs + _log_softmax_at(self._column_logits(gated, row), column)

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> Gradient:
        """Compute the gradient of the mean negative log-likelihood."""
        contexts = np.ascontiguousarray(contexts, np.intp)
        layers = self._layers
        row, column = np.divmod(targets, self.side)
        inputs, hidden, gates, gated = self._forward(contexts, row)
        d_to_row, d_hidden = _softmax_gradients(
            hidden, layers.to_row, self._row_logits(hidden), row
        )
        d_to_column, d_gated = _softmax_gradients(
            gated, layers.to_column, self._column_logits(gated, row), column
        )

        d_row_gates = _sum_by_group(row, d_gated * hidden, self.side)
        d_hidden += np.multiply(d_gated, gates, out=gates)
        d_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        d_to_hidden = _block_transpose_matmul(inputs, d_hidden)
        d_hidden_bias = _row_sums(d_hidden.T)
        d_inputs = _block_matmul(d_hidden, layers.to_hidden.T).reshape(
            contexts.size, -1
        )
        tokens, inverse = _unique_with_inverse(contexts.ravel(), len(layers.embeddings))
        d_dense = np.concatenate(
            [d_to_hidden, d_hidden_bias, d_to_row, d_row_gates, d_to_column], axis=None
        )
        return Gradient(tokens, _sum_by_group(inverse, d_inputs, len(tokens)), d_dense)

    def _forward(self, contexts: np.ndarray, row: np.ndarray) -> list[np.ndarray]:
        layers = self._layers
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = _block_matmul(inputs, layers.to_hidden)
        hidden += layers.hidden_bias
        gates = layers.row_gates.take(row, axis=0)
        return [inputs, hidden, gates, np.tanh(hidden, out=hidden) * gates]

    def _row_logits(self, hidden: np.ndarray) -> np.ndarray:
        logits = _block_matmul(hidden, self._layers.to_row.T)
        return np.add(logits, self.row_prior, out=logits)

    def _column_logits(self, gated: np.ndarray, row: np.ndarray) -> np.ndarray:
        logits = _block_matmul(gated, self._layers.to_column.T)
        return np.add(logits, self.column_prior.take(row, axis=0), out=logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates the network's `weights` in place.

    Embeddings use sparse updates without momentum. Embeddings absent from a batch are unchanged,
    so the cost of a step scales with the batch's token count rather than the vocabulary size.
    """

    def __init__(self, network: WindowNetwork, rate: float) -> None:
        self.rate, self.steps = rate, 0
        self._embeddings = network.layers(network.weights).embeddings
        self._embedding_squares = np.zeros_like(self._embeddings)
        self._last_step = np.zeros(len(self._embeddings), np.int64)
        self._later = network.weights[self._embeddings.size :]
        self._mean, self._squares = np.zeros((2, len(self._later)), self._later.dtype)

    def step(self, gradient: Gradient) -> None:
        self.steps += 1
        rate = self.rate * math.sqrt(1 - 0.99**self.steps)
        self._step_embeddings(gradient.tokens, gradient.embeddings, rate)
        # The epsilon keeps moment estimates of unused weights from decaying to slow subnormals.
        scaled_grads = 0.1 * (gradient.later_layers + 1e-15)
        self._mean = 0.9 * self._mean + scaled_grads
        self._squares = 0.99 * self._squares + np.square(scaled_grads)
        self._later -= (
            rate / (1 - 0.9**self.steps) * self._mean / (np.sqrt(self._squares) + 1e-6)
        )

    def _step_embeddings(
        self, tokens: np.ndarray, grads: np.ndarray, rate: float
    ) -> None:
        elapsed_steps = (self.steps - self._last_step[tokens]).astype(grads.dtype)
        self._last_step[tokens] = self.steps
        second_moment = self._embedding_squares.take(tokens, axis=0)
        second_moment *= _repeat_across_columns(
            np.exp(math.log(0.99) * elapsed_steps), second_moment
        )
        scaled_grads = 0.1 * grads
        second_moment += np.square(scaled_grads, out=scaled_grads)
        _put_rows(self._embedding_squares, tokens, second_moment)
        denominator = np.sqrt(second_moment, out=second_moment)
        denominator += 1e-6
        update = np.divide(grads, denominator, out=denominator)
        update *= rate
        embeddings = self._embeddings.take(tokens, axis=0)
        embeddings -= update
        _put_rows(self._embeddings, tokens, embeddings)


def _log_softmax_at(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    target_logits = _stabilize_logits(logits, _flat_indices(logits, targets))
    return target_logits - np.log(_row_sums(np.exp(logits, out=logits)))


def _softmax_gradients(
    inputs: np.ndarray, weights: np.ndarray, logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of mean softmax cross-entropy with respect to `weights` and `inputs`.

    The errors are left unnormalised, and the much narrower inputs are scaled instead.
    """
    target_indices = _flat_indices(logits, targets)
    _stabilize_logits(logits, target_indices)
    errors = np.exp(logits, out=logits)
    exp_sums = _row_sums(errors)
    errors.ravel()[target_indices] -= exp_sums
    scale = _repeat_across_columns(1 / (len(targets) * exp_sums), inputs)
    d_inputs = _block_matmul(errors, weights)
    d_inputs *= scale
    return (
        _block_transpose_matmul(errors, np.multiply(inputs, scale, out=scale)),
        d_inputs,
    )


def _flat_indices(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each row's target column in the flattened `logits`."""
    return np.arange(0, logits.size, logits.shape[1]) + targets


def _stabilize_logits(logits: np.ndarray, target_indices: np.ndarray) -> np.ndarray:
    """Subtract row maxima in place if `exp` could overflow or underflow; return the target logits.

    The shift does not change the probabilities. It is skipped when safe because computing the
    maximum of each short row is slow.
    """
    target_logits = logits.take(target_indices)
    if (
        logits.max(initial=0) < MAX_SAFE_LOGIT
        and target_logits.min(initial=0) > -MAX_SAFE_LOGIT
    ):
        return target_logits
    logits -= logits.max(axis=1, keepdims=True)
    return logits.take(target_indices)


def _split_into_blocks(rows: np.ndarray) -> np.ndarray:
    return (
        rows[None]
        if len(rows) % BLOCK_ROWS
        else rows.reshape(-1, BLOCK_ROWS, rows.shape[1])
    )


def _block_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `rows @ matrix` in row blocks."""
    return (_split_into_blocks(rows) @ np.ascontiguousarray(matrix)).reshape(
        len(rows), -1
    )


def _block_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in row blocks."""
    return (_split_into_blocks(left).mT @ _split_into_blocks(right)).sum(axis=0)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, which is much faster than `sum` on short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _repeat_across_columns(row_values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Expand `row_values` to the shape of `like`; faster than broadcasting over short rows."""
    return row_values.repeat(like.shape[1]).reshape(like.shape)


def _unique_with_inverse(
    values: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.unique` and its inverse without sorting, for `values` below a small `limit`."""
    is_present = np.zeros(limit, bool)
    index_by_value = np.empty(limit, np.intp)
    is_present[values] = True
    distinct = np.flatnonzero(is_present)
    index_by_value[distinct] = np.arange(len(distinct))
    return distinct, index_by_value[values]


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum `rows` by group id."""
    sums = accumulator = np.zeros((n_groups, rows.shape[1]), rows.dtype)
    if rows.shape[1] % 2 == 0:
        # View pairs of adjacent floats as complex numbers to halve the scatter-add writes.
        complex_dtype = np.promote_types(rows.dtype, np.complex64)
        accumulator = accumulator.view(complex_dtype)
        rows = rows.view(complex_dtype)
    indices = _flat_index_grid(1 << n_groups.bit_length(), accumulator.shape[1]).take(
        groups, axis=0
    )
    np.add.at(accumulator.ravel(), indices.ravel(), rows.ravel())
    return sums


@lru_cache(maxsize=8)
def _flat_index_grid(rows: int, width: int) -> np.ndarray:
    return np.arange(rows * width).reshape(rows, width)


def _put_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign `table[indices] = rows`, copying each row as a single element."""
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(indices, rows.view(row_dtype))
