"""A gated recurrent unit (GRU) network (Cho et al. 2014) over integer symbol IDs, with a class-factored softmax.

A symbol's probability is P(class) * P(symbol | class), so each step computes a few dozen logits instead of one per
symbol. Symbol 0 marks the end of a document and, as an input, resets the hidden state. Symbol arrays are time-major:
one row per time step and one column per sequence in the batch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, lengths_to_row_indices

END = 0
# Maximum number of symbols scored per forward pass.
_SCORED_AT_ONCE = 8192


class Weights(NamedTuple):
    """Views into a flat parameter vector. Gate order is update, reset, candidate; output order is classes, symbols."""

    embedding: np.ndarray
    from_input: np.ndarray
    gate_bias: np.ndarray
    from_state: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ActivationCache(NamedTuple):
    """Per-step activations saved for the backward pass."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Gru:
    """GRU architecture. Class ``c`` contains the symbols from ``class_offsets[c]`` up to the next offset."""

    class_offsets: np.ndarray
    embedding_size: int
    state_size: int

    def initial_weights(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return random initial weights that predict the unigram distribution regardless of context."""
        params = np.zeros(sum(map(prod, self._shapes())), np.float32)
        weights = self._views(params)
        rng = np.random.default_rng(seed)
        weights.embedding[:] = rng.normal(0, 0.5, weights.embedding.shape)
        for matrix in (weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        # Spread the update gate biases so that initial memory timescales range from one step to dozens.
        weights.gate_bias[0] = np.linspace(-2, 4, self.state_size)
        class_totals = np.add.reduceat(frequencies, self.class_offsets[:-1])
        weights.output_bias[:] = np.log(
            np.concatenate([class_totals, frequencies]) / class_totals.sum()
        )
        return params

    def train(
        self,
        params: np.ndarray,
        streams: Iterable[np.ndarray],
        window: int,
        max_batch_size: int,
        rate: float,
    ) -> tuple[np.ndarray, int]:
        """Run one epoch of Adam over streams of whole documents and return the new weights and the symbol count.

        Uses truncated backpropagation through time: the hidden state carries across windows, but its gradient does not.
        """
        params, first_moment, second_moment = (
            params.copy(),
            np.zeros_like(params),
            np.zeros_like(params),
        )
        num_updates = num_symbols = 0
        for stream in streams:
            num_symbols += len(stream)
            state = None
            for inputs, targets in _iter_training_windows(
                stream, window, max_batch_size
            ):
                _, gradient, state = self.loss_and_gradient(
                    params, inputs, targets, state
                )
                num_updates += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                params -= (
                    rate
                    / (1 - 0.9**num_updates)
                    * first_moment
                    / (np.sqrt(second_moment / (1 - 0.99**num_updates)) + 1e-5)
                )
        return params, num_symbols

    def log_likelihoods(
        self, params: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each document's natural log probability, carrying the hidden state across all its windows."""
        weights = self._views(params)
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        state = np.zeros((len(lengths), self.state_size), params.dtype)
        totals = np.zeros(len(lengths))
        offset = 0
        while batch_size := np.count_nonzero(lengths > offset):
            steps = (
                offset
                + np.arange(
                    np.clip(
                        _SCORED_AT_ONCE // batch_size,
                        1,
                        lengths[batch_size // 2] - offset,
                    )
                )[:, None]
            )
            indices = starts[:batch_size] + steps
            cache = self._forward(
                weights, symbols.take(indices - 1, mode="wrap"), state[:batch_size]
            )
            log_probs, _ = self._output(
                weights, cache.after, symbols.take(indices, mode="wrap")
            )
            totals[order[:batch_size]] += log_probs.sum(
                axis=0, dtype=np.float64, where=steps < lengths[:batch_size]
            )
            state = cache.after[-1]
            offset = offset + len(steps)
        return totals

    def loss_and_gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray | None = None,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean negative log-likelihood, its gradient and the final hidden state for one window."""
        gradient = np.zeros_like(params)
        weights = self._views(params)
        grads = self._views(gradient)
        state = (
            np.zeros((inputs.shape[1], self.state_size), params.dtype)
            if state is None
            else state
        )
        cache = self._forward(weights, inputs, state)
        log_probs, d_hidden = self._output(weights, cache.after, targets, grads)
        self._backward(weights, inputs, cache, d_hidden, grads)
        return -log_probs.mean(), gradient / targets.size, cache.after[-1]

    def _shapes(self) -> list[tuple[int, ...]]:
        num_symbols = self.class_offsets[-1]
        state_size = self.state_size
        num_outputs = len(self.class_offsets) - 1 + num_symbols
        gate_shapes = [
            (3, self.embedding_size, state_size),
            (3, 1, state_size),
            (3, state_size, state_size),
        ]
        return [
            (num_symbols, self.embedding_size),
            *gate_shapes,
            (num_outputs, state_size),
            (num_outputs,),
        ]

    def _views(self, params: np.ndarray) -> Weights:
        shapes = self._shapes()
        bounds = pairwise(lengths_to_offsets([prod(shape) for shape in shapes]))
        return Weights(
            *(
                params[start:end].reshape(shape)
                for (start, end), shape in zip(bounds, shapes, strict=True)
            )
        )

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> ActivationCache:
        gates = (weights.embedding @ weights.from_input + weights.gate_bias).take(
            inputs, axis=1
        )
        prev_states, candidate_projections, next_states = np.empty_like(gates)
        for step, is_doc_start in enumerate(inputs == END):
            prev_states[step] = state
            prev_states[step, is_doc_start] = 0
            state_projection = prev_states[step] @ weights.from_state
            candidate_projections[step] = state_projection[2]
            update, reset = _sigmoid(
                np.add(gates[:2, step], state_projection[:2], out=gates[:2, step])
            )
            candidate = np.tanh(
                gates[2, step] + reset * state_projection[2], out=gates[2, step]
            )
            state = np.add(
                candidate,
                update * (prev_states[step] - candidate),
                out=next_states[step],
            )
        return ActivationCache(prev_states, gates, candidate_projections, next_states)

    def _backward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        cache: ActivationCache,
        d_hidden: np.ndarray,
        grads: Weights,
    ) -> None:
        update, reset, candidate = cache.gates
        candidate_derivative = (1 - update) * (1 - candidate * candidate)
        d_gates = np.empty_like(cache.gates)
        np.multiply((cache.before - candidate) * update, 1 - update, out=d_gates[0])
        np.multiply(candidate_derivative, reset, out=d_gates[2])
        np.multiply(d_gates[2] * cache.recalled, 1 - reset, out=d_gates[1])

        recurrent_weights_t = np.ascontiguousarray(weights.from_state.mT)
        d_state = 0
        for step in reversed(range(len(inputs))):
            d_hidden[step] += d_state
            d_gates[:, step] *= d_hidden[step]
            d_state = d_hidden[step] * update[step] + (
                d_gates[:, step] @ recurrent_weights_t
            ).sum(axis=0)
            d_state[inputs[step] == END] = 0

        d_gates_flat = d_gates.reshape(3, inputs.size, self.state_size)
        grads.from_state[:] = cache.before.reshape(inputs.size, -1).T @ d_gates_flat
        # The reset gate scales the candidate's recurrent term, but not its input term.
        np.multiply(d_hidden, candidate_derivative, out=d_gates[2])
        grads.gate_bias[:] = (
            np.ones((1, inputs.size), d_gates_flat.dtype) @ d_gates_flat
        )
        grads.from_input[:] = (
            weights.embedding.take(inputs.ravel(), axis=0).T @ d_gates_flat
        )
        for column, values in zip(
            grads.embedding.T,
            (weights.from_input @ d_gates_flat.mT).sum(axis=0),
            strict=True,
        ):
            column[:] = np.bincount(inputs.ravel(), values, len(column))

    def _output(
        self,
        weights: Weights,
        after: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return target log probabilities. If ``grads`` is given, fill it in and also return the state gradient."""
        class_sizes = np.diff(self.class_offsets)
        classes = lengths_to_row_indices(class_sizes).astype(np.uint16)[targets.ravel()]
        order = np.argsort(classes, kind="stable")
        states = after.reshape(targets.size, -1).take(order, axis=0)
        symbols = targets.ravel()[order]
        log_probs = np.zeros(len(states), states.dtype)
        d_states = np.zeros_like(states)

        def accumulate_log_softmax(
            outputs: slice, rows: slice, labels: np.ndarray
        ) -> None:
            logits = weights.output[outputs] @ states[rows].T
            logits += weights.output_bias[outputs, None]
            logits -= logits.max(axis=0)
            label_indices = labels.astype(np.intp) * len(labels) + np.arange(
                len(labels)
            )
            log_probs[rows] += logits.take(label_indices)
            sum_exp = np.exp(logits, out=logits).sum(axis=0)
            log_probs[rows] -= np.log(sum_exp)
            if grads:
                logits *= 1 / sum_exp
                logits.reshape(-1)[label_indices] -= 1
                grads.output[outputs], grads.output_bias[outputs] = logits @ states[
                    rows
                ], logits.sum(axis=1)
                d_states[rows] += logits.T @ weights.output[outputs]

        accumulate_log_softmax(slice(len(class_sizes)), slice(None), classes[order])
        bounds = lengths_to_offsets(np.bincount(classes, minlength=len(class_sizes)))
        for class_id in np.flatnonzero((class_sizes > 1) & (np.diff(bounds) > 0)):
            offset, rows = self.class_offsets[class_id], slice(
                bounds[class_id], bounds[class_id + 1]
            )
            accumulate_log_softmax(
                slice(
                    len(class_sizes) + offset,
                    len(class_sizes) + offset + class_sizes[class_id],
                ),
                rows,
                symbols[rows] - offset,
            )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        inverse_order = inverse_order.reshape(targets.shape)
        return log_probs[inverse_order], (
            d_states.take(inverse_order, axis=0) if grads else None
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _iter_training_windows(
    stream: np.ndarray, window: int, max_batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield inputs and targets covering the stream. Short streams use smaller batches to still get about 32 updates."""
    batch_size = int(np.clip(len(stream) // (32 * window), 1, max_batch_size))
    num_steps = -(-len(stream) // batch_size)
    for start in range(0, num_steps, window):
        indices = np.arange(start, min(start + window, num_steps))[
            :, None
        ] + num_steps * np.arange(batch_size)
        yield stream.take(indices - 1, mode="wrap").astype(np.intp), stream.take(
            indices, mode="wrap"
        )
