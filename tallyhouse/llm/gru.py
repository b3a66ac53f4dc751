"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a text (Cho et al., 2014).

A batch is a time-major array of tokens with one column per text: byte values, right-padded with ``PADDING``.
All texts in a batch are processed together, so each time step is a few large vectorized operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# The padding embedding is zero and the cells have no bias, so the hidden state stays zero until the first real byte.
PADDING = 256

_BLOCK_BYTES = 64


class Weights(NamedTuple):
    """Model parameters. A leading axis of 2 is the direction. Cell weights are ordered reset, update, candidate."""

    embedding: np.ndarray  # (257, inputs)
    from_input: np.ndarray  # (2, 3 * hidden_size, inputs)
    from_state: np.ndarray  # (2, 3 * hidden_size, hidden_size)
    to_class: np.ndarray  # (2, n_classes, hidden_size)


class _StepCache(NamedTuple):
    inputs: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_weights(
    n_classes: int, hidden_size: int, rng: np.random.Generator, inputs: int = 16
) -> Weights:
    def normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    embedding = normal(PADDING + 1, inputs)
    embedding[PADDING] = 0
    return Weights(
        embedding,
        normal(2, 3 * hidden_size, inputs),
        normal(2, 3 * hidden_size, hidden_size),
        normal(2, n_classes, hidden_size),
    )


def build_padded_batch(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of ``length`` tokens per start offset, padded from the corresponding stop offset."""
    indices = starts + np.arange(length)[:, None]
    return np.where(indices < stops, data.take(indices, mode="clip"), np.intp(PADDING))


def run_inference(
    weights: Weights, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Classify the bytes of the texts bounded by ``starts`` and ``stops``, which must be sorted longest first.

    Hidden state carries across blocks, so each text gets one continuous pass per direction. Yields
    ``(offset, probabilities)`` for each block, from last to first. Probabilities have shape
    (positions, classes, texts long enough to reach the block) and are zero at padded positions.
    """

    def build_block(offset: int) -> np.ndarray:
        n_active = np.count_nonzero(starts + offset < stops)
        return build_padded_batch(
            data, starts[:n_active] + offset, stops[:n_active], _BLOCK_BYTES
        )

    offsets = range(0, (stops - starts).max(initial=0), _BLOCK_BYTES)
    forward, backward = (
        _InferenceCell(weights, direction, len(starts)) for direction in range(2)
    )
    forward_logits = [forward.advance(build_block(offset)) for offset in offsets]
    for offset in reversed(offsets):
        tokens = build_block(offset)
        yield offset, _masked_softmax(
            forward_logits.pop() + backward.advance(tokens[::-1])[::-1], tokens
        )


def compute_gradients(
    weights: Weights, tokens: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time, with one label per text."""
    steps = list(_forward_pass(weights, tokens))
    states = np.stack([step.state for step in steps])
    is_byte = tokens != PADDING
    logits = weights.to_class @ states
    d_logits = _masked_softmax(logits[:, 0] + logits[::-1, 1], tokens)
    d_logits[:, labels, np.arange(len(labels))] -= is_byte
    d_logits = _stack_directions(d_logits / float(is_byte.sum()))
    d_states = weights.to_class.mT @ d_logits

    d_input_proj = []
    d_state_proj = []
    d_next_state = 0
    for step, d_state in zip(reversed(steps), d_states[::-1], strict=True):
        d_state = d_state + d_next_state
        hidden_size = d_state.shape[1]
        reset = step.gates[:, :hidden_size]
        update = step.gates[:, hidden_size:]
        d_candidate = d_state * (1 - update) * (1 - step.candidate**2)
        d_gates = np.concatenate(
            [d_candidate * step.recalled, d_state * (step.previous - step.candidate)],
            axis=1,
        )
        d_gates *= step.gates * (1 - step.gates)
        d_input_proj.append(np.concatenate([d_gates, d_candidate], axis=1))
        d_state_proj.append(np.concatenate([d_gates, d_candidate * reset], axis=1))
        d_next_state = d_state * update + weights.from_state.mT @ d_state_proj[-1]

    d_input_proj = np.stack(d_input_proj[::-1])
    d_state_proj = np.stack(d_state_proj[::-1])
    d_inputs = np.moveaxis(weights.from_input.mT @ d_input_proj, 2, 0)
    flat_tokens = _stack_directions(tokens).ravel()
    d_embedding = np.stack(
        [
            np.bincount(flat_tokens, d_feature.ravel(), PADDING + 1)
            for d_feature in d_inputs
        ],
        axis=1,
    )
    d_embedding[PADDING] = 0
    return Weights(
        d_embedding.astype(states.dtype),
        (d_input_proj @ np.stack([step.inputs for step in steps])).sum(axis=0),
        (d_state_proj @ np.stack([step.previous for step in steps]).mT).sum(axis=0),
        (d_logits @ states.mT).sum(axis=0),
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    lr: float = 0.03,
) -> None:
    """Train ``weights`` in place using Adam with gradient norm clipping and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (tokens, labels) in zip(range(1, n_steps + 1), batches):
        grads = compute_gradients(weights, tokens, labels)
        norm = max(1.0, float(np.sqrt(sum((grad**2).sum() for grad in grads))))
        step_size = (
            lr * (1 - (step - 1) / n_steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * ((grad / norm) ** 2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _forward_pass(weights: Weights, tokens: np.ndarray) -> Iterator[_StepCache]:
    """Run both directions, yielding the activations that backpropagation needs at each time step."""
    hidden_size = weights.from_state.shape[-1]
    state = np.zeros((2, hidden_size, tokens.shape[1]), weights.embedding.dtype)
    for step_tokens in _stack_directions(tokens):
        inputs = weights.embedding.take(step_tokens, axis=0)
        input_proj = weights.from_input @ inputs.mT
        state_proj = weights.from_state @ state
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size])
        )
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :]
            + gates[:, :hidden_size] * state_proj[:, 2 * hidden_size :]
        )
        prev_state = state
        state = candidate + gates[:, hidden_size:] * (state - candidate)
        yield _StepCache(
            inputs,
            prev_state,
            state_proj[:, 2 * hidden_size :],
            gates,
            candidate,
            state,
        )


class _InferenceCell:
    """The GRU cell from ``_forward_pass``, optimized for bulk inference. Computes the logits for one direction.

    Input projections are precomputed in a per-token lookup table, and all other operations run in place.
    Weights are prescaled so that each activation needs one exponential: a gate is ``1 / (1 + exp(-x))``, and
    ``tanh(x)`` is ``2 / (1 + exp(-2x)) - 1``. Overflow in ``exp`` is safe because it gives the correct limit.
    """

    def __init__(self, weights: Weights, direction: int, batch_size: int):
        hidden_size = weights.from_state.shape[-1]
        scales = np.float32([-1, -1, -2])[:, None, None]
        self._from_symbol = (
            weights.embedding
            @ weights.from_input[direction].reshape(3, hidden_size, -1).mT
            * scales
        )
        self._from_state = np.ascontiguousarray(
            weights.from_state[direction].reshape(3, hidden_size, hidden_size).mT
            * scales
        )
        self._to_class = weights.to_class[direction]
        self._states = np.zeros((batch_size, hidden_size), self._from_symbol.dtype)

    def advance(self, tokens: np.ndarray) -> np.ndarray:
        """Return logits for the next block of the first ``tokens.shape[1]`` texts, resuming from their saved states."""
        state = self._states[: tokens.shape[1]]
        input_table = self._from_symbol
        state_weights = self._from_state
        logits = np.empty((len(tokens), len(self._to_class), len(state)), state.dtype)
        buffer = np.empty((3, *state.shape), state.dtype)
        one = np.array(1, state.dtype)
        two = np.array(2, state.dtype)
        gate_denominators, (reset, update, candidate) = buffer[:2], buffer
        with np.errstate(over="ignore"):
            for step_tokens, step_logits in zip(tokens, logits, strict=True):
                input_proj = input_table.take(step_tokens, axis=1)
                np.matmul(state, state_weights, out=buffer)
                gate_denominators += input_proj[:2]
                np.exp(gate_denominators, out=gate_denominators)
                gate_denominators += one
                candidate /= reset
                candidate += input_proj[2]
                np.exp(candidate, out=candidate)
                candidate += one
                np.divide(two, candidate, out=candidate)
                candidate -= one
                state -= candidate
                state /= update
                state += candidate
                np.matmul(self._to_class, state.T, out=step_logits)
        return logits


def _masked_softmax(logits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * ((tokens != PADDING) / exp_logits.sum(axis=1))[:, None]
