"""NumPy forward and backward passes of a single-layer GRU language model, run by each task on its own documents.

The output is class-factored (Goodman 2001): tokens are grouped into equal-sized classes, and a token's probability is
that of its class times that of the token within the class. This costs two small softmaxes instead of a large one.

A *stream* is the concatenated tokens of several documents, each terminated by ``END_TOKEN``. It is split into *lanes*,
contiguous sequences that form the batch dimension.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

END_TOKEN = 0

Weights = dict[str, np.ndarray]

# Logits are clipped to this magnitude so that their exponentials stay finite and positive in single precision.
_LOGIT_LIMIT = 40
# Tokens are predicted in chunks of this size so that their logits fit in the CPU cache.
_CACHED_SYMBOLS = 1024


def initialize_weights(counts: np.ndarray, hidden: int, seed: int) -> Weights:
    """Initialize the recurrent weights randomly and the output biases from the smoothed token ``counts``."""
    rng = np.random.default_rng(seed)
    class_size = math.isqrt(len(counts) - 1) + 1
    # Padding entries in the last class get negligible probability.
    frequencies = np.full(-(-len(counts) // class_size) * class_size, 1e-30)
    frequencies[: len(counts)] = counts + 0.5
    freqs_by_class = frequencies.reshape(-1, class_size)
    weights = {
        "embedding": rng.normal(0, 0.1, (len(counts), hidden)),
        "input": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
        "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
        # Spread the update gate biases so that initial memory timescales range from one step to dozens.
        "bias": np.append(np.linspace(-2, 3, hidden), np.zeros(2 * hidden)),
        "classes": np.zeros((hidden + 1, len(freqs_by_class))),
        "members": np.zeros((len(freqs_by_class), hidden + 1, class_size)),
    }
    weights["classes"][-1] = np.log(freqs_by_class.sum(axis=1) / freqs_by_class.sum())
    weights["members"][:, -1] = np.log(
        freqs_by_class / freqs_by_class.sum(axis=1, keepdims=True)
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_document_log_probabilities(
    weights: Weights, stream: np.ndarray, lanes: int, steps: int
) -> np.ndarray:
    """Return each document's natural log probability. Lanes hold whole documents, and state carries across windows."""
    doc_starts = np.append(0, np.flatnonzero(stream == END_TOKEN)[:-1] + 1)
    lane_starts = np.unique(
        doc_starts[
            np.searchsorted(
                doc_starts, np.arange(lanes) * len(stream) // lanes, "right"
            )
            - 1
        ]
    )
    token_log_probs = np.empty(len(stream), weights["bias"].dtype)
    for window in _iter_windows(weights, stream, lane_starts, steps, training=False):
        for indices, prediction in window.predictions():
            token_log_probs[window.places[indices]] = prediction.log_probabilities()
    return np.add.reduceat(token_log_probs, doc_starts, dtype=np.float64)


def iter_window_gradients(
    weights: Weights, stream: np.ndarray, lanes: int, steps: int
) -> Iterator[Weights]:
    """Yield the gradient of each window's mean loss, using truncated backpropagation through time.

    The caller may update the weights between windows.
    """
    lane_starts = np.unique(np.arange(lanes) * len(stream) // lanes // steps * steps)
    return (
        window.gradients()
        for window in _iter_windows(weights, stream, lane_starts, steps, training=True)
    )


def _iter_windows(
    weights: Weights,
    stream: np.ndarray,
    lane_starts: np.ndarray,
    steps: int,
    training: bool,
) -> Iterator[_Window]:
    """Split the stream into a batch of lanes and run the forward pass ``steps`` tokens at a time."""
    lengths = np.diff(lane_starts, append=len(stream))
    longest_first = np.argsort(-lengths, kind="stable")
    lane_starts = lane_starts[longest_first]
    lengths = lengths[longest_first]
    state = np.zeros(
        (weights["embedding"].shape[1], len(lane_starts)), weights["bias"].dtype
    )
    for offset in range(0, lengths[0], steps):
        active_lanes = np.count_nonzero(lengths > offset)
        timesteps = np.arange(offset, min(offset + steps, lengths[0]))[:, None]
        positions = lane_starts[:active_lanes] + timesteps
        # The stream ends with END_TOKEN, so wrapping around supplies the input for the first token.
        recurrence = _Recurrence.run(
            weights,
            stream.take(positions - 1, mode="wrap"),
            state[:, :active_lanes],
            training,
        )
        state = recurrence.outputs[-1]
        yield _Window(
            weights,
            recurrence,
            stream,
            positions.ravel(),
            np.flatnonzero(timesteps < lengths[:active_lanes]),
        )


@dataclass(frozen=True)
class _Recurrence:
    """GRU activations for one window, indexed by step, unit and lane. An ``END_TOKEN`` input resets the hidden state.

    During inference, only ``outputs`` is stored for every step.
    """

    inputs: np.ndarray
    embedded: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    previous: np.ndarray
    outputs: np.ndarray

    @classmethod
    def run(
        cls, weights: Weights, inputs: np.ndarray, state: np.ndarray, training: bool
    ) -> _Recurrence:
        (hidden, lanes), saved_steps = state.shape, len(inputs) if training else 1
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so halve the update and reset gate weights once up front.
        scale = np.repeat(np.array([0.5, 0.5, 1], state.dtype), hidden)[:, None]
        input_weights = weights["input"] * scale
        recurrent_weights = weights["recurrent"] * scale
        bias = np.repeat(weights["bias"][:, None] * scale, lanes, axis=1)
        embedded = weights["embedding"].take(inputs, axis=0)
        gates = np.empty((saved_steps, 3 * hidden, lanes), state.dtype)
        gated_projections, prev_states = np.empty(
            (2, saved_steps, hidden, lanes), state.dtype
        )
        outputs = np.empty((len(inputs), hidden, lanes), state.dtype)
        state_projection = np.empty_like(bias)
        for step, state_mask in enumerate((inputs != END_TOKEN).astype(state.dtype)):
            slot = step % saved_steps
            gate = np.dot(input_weights, embedded[step].T, out=gates[slot])
            gate += bias
            prev_state = np.multiply(state, state_mask, out=prev_states[slot])
            np.dot(recurrent_weights, prev_state, out=state_projection)
            sigmoid_gates = gate[:-hidden]
            candidate = gate[-hidden:]
            sigmoid_gates += state_projection[:-hidden]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += np.multiply(
                sigmoid_gates[hidden:],
                state_projection[-hidden:],
                out=gated_projections[slot],
            )
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=outputs[step])
            state *= sigmoid_gates[:hidden]
            state += candidate
        return cls(inputs, embedded, gates, gated_projections, prev_states, outputs)

    def gradients(self, weights: Weights, grad_output: np.ndarray) -> Weights:
        steps, hidden, lanes = self.outputs.shape
        grad_gate, grad_bias, grad_state = *np.zeros(
            (2, 3 * hidden, lanes), grad_output.dtype
        ), np.zeros_like(self.outputs[0])
        grad_update, grad_reset, grad_candidate = grad_gate.reshape(3, hidden, lanes)
        grad_input = np.zeros_like(weights["input"])
        grad_recurrent = np.zeros_like(weights["recurrent"])
        grad_embedded = np.empty_like(self.embedded)
        state_mask = (self.inputs != END_TOKEN).astype(grad_state.dtype)
        for step in reversed(range(steps)):
            update, reset, candidate = self.gates[step].reshape(3, hidden, lanes)
            grad_state += grad_output[step]
            grad_prev_state = grad_state * update
            grad_tanh_output = np.subtract(grad_state, grad_prev_state, out=grad_state)
            np.multiply(grad_tanh_output, 1 - candidate * candidate, out=grad_candidate)
            np.multiply(
                grad_tanh_output, self.outputs[step] - candidate, out=grad_update
            )
            np.multiply(grad_candidate * self.recalled[step], 1 - reset, out=grad_reset)
            grad_bias += grad_gate
            grad_input += grad_gate @ self.embedded[step]
            np.dot(grad_gate.T, weights["input"], out=grad_embedded[step])
            # The previous state affects the candidate through the reset gate.
            grad_candidate *= reset
            grad_recurrent += grad_gate @ self.previous[step].T
            grad_prev_state += weights["recurrent"].T @ grad_gate
            np.multiply(grad_prev_state, state_mask[step], out=grad_state)
        flat_indices = (
            self.inputs.astype(np.intp)[..., None] * hidden + np.arange(hidden)
        ).ravel()
        grad_embedding = np.bincount(
            flat_indices, grad_embedded.ravel(), weights["embedding"].size
        )
        return {
            "embedding": grad_embedding.astype(grad_state.dtype).reshape(-1, hidden),
            "input": grad_input,
            "recurrent": grad_recurrent,
            "bias": grad_bias.sum(axis=1),
        }


@dataclass(frozen=True)
class _Window:
    """One window of the forward pass.

    ``places`` holds the stream position of every (step, lane) pair, and ``cells`` indexes those that are not padding.
    """

    weights: Weights
    recurrence: _Recurrence
    stream: np.ndarray
    places: np.ndarray
    cells: np.ndarray

    def predictions(self) -> Iterator[tuple[np.ndarray, _Prediction]]:
        """Yield chunks of ``cells`` sorted by target token, each with its prediction."""
        targets = self.stream[self.places[self.cells]]
        order = np.argsort(targets, kind="stable")
        steps, hidden, lanes = self.recurrence.outputs.shape
        features_with_bias = np.ones(
            (steps * lanes, hidden + 1), self.recurrence.outputs.dtype
        )
        features_with_bias.reshape(steps, lanes, -1)[..., :-1] = (
            self.recurrence.outputs.transpose(0, 2, 1)
        )
        for start in range(0, len(order), _CACHED_SYMBOLS):
            chunk = order[start : start + _CACHED_SYMBOLS]
            indices = self.cells[chunk]
            yield indices, _Prediction(
                self.weights, features_with_bias.take(indices, axis=0), targets[chunk]
            )

    def gradients(self) -> Weights:
        steps, hidden, lanes = self.recurrence.outputs.shape
        grads = {
            name: np.zeros_like(self.weights[name]) for name in ("classes", "members")
        }
        grad_output = np.zeros((steps * lanes, hidden), self.recurrence.outputs.dtype)
        for indices, prediction in self.predictions():
            grad_output[indices] = prediction.add_gradients(grads, len(self.cells))[
                :, :-1
            ]
        return grads | self.recurrence.gradients(
            self.weights, grad_output.reshape(steps, lanes, hidden).transpose(0, 2, 1)
        )


class _Prediction:
    """Class and within-class softmaxes. ``targets`` must be ascending, so each class needs only one matrix product."""

    def __init__(
        self, weights: Weights, features: np.ndarray, targets: np.ndarray
    ) -> None:
        class_count, _, class_size = weights["members"].shape
        classes, members = np.divmod(targets, class_size)
        bounds = pairwise(np.searchsorted(classes, np.arange(class_count + 1)).tolist())
        self.weights, self.features = weights, features
        self.class_runs = [
            (class_id, slice(start, end))
            for class_id, (start, end) in enumerate(bounds)
            if start < end
        ]
        logits = np.empty((len(targets), class_size), features.dtype)
        for class_id, rows in self.class_runs:
            np.dot(features[rows], weights["members"][class_id], out=logits[rows])
        self.of_member = _Softmax(logits, members)
        self.of_class = _Softmax(features @ weights["classes"], classes)

    def log_probabilities(self) -> np.ndarray:
        return self.of_class.log_probabilities() + self.of_member.log_probabilities()

    def add_gradients(self, grads: Weights, num_tokens: int) -> np.ndarray:
        """Accumulate this chunk's output layer gradients into ``grads`` and return the feature gradients.

        The loss is averaged over ``num_tokens`` tokens.
        """
        grad_class_logits = self.of_class.into_errors(num_tokens)
        grad_member_logits = self.of_member.into_errors(num_tokens)
        grads["classes"] += self.features.T @ grad_class_logits
        grad_features = np.empty_like(self.features)
        for class_id, rows in self.class_runs:
            grads["members"][class_id] += np.dot(
                self.features[rows].T, grad_member_logits[rows]
            )
            np.dot(
                grad_member_logits[rows],
                self.weights["members"][class_id].T,
                out=grad_features[rows],
            )
        grad_features += grad_class_logits @ self.weights["classes"].T
        return grad_features


class _Softmax:
    """Row-wise softmax with a target column for each row. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray) -> None:
        self.odds = np.exp(
            logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits
        )
        self.totals = self.odds @ np.ones(logits.shape[1], logits.dtype)
        self.right = np.arange(0, logits.size, logits.shape[1]) + targets

    def log_probabilities(self) -> np.ndarray:
        return np.log(self.odds.ravel()[self.right] / self.totals)

    def into_errors(self, num_tokens: int) -> np.ndarray:
        """Overwrite ``odds`` with the logit gradients of the cross-entropy averaged over ``num_tokens`` tokens."""
        self.odds *= (1 / (self.totals * num_tokens))[:, None]
        self.odds.ravel()[self.right] -= 1 / num_tokens
        return self.odds
