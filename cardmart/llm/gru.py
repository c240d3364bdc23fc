"""A bidirectional GRU (Cho et al., 2014) that classifies each byte of a sequence.

Arrays have shape (step, feature, sequence), so each time step of a batch takes only a few dense operations.
Sequences are right-padded, and the backward direction starts at each sequence's last real byte, so padding never
affects the hidden state of a real byte. Softsign replaces tanh and sigmoid because it is much cheaper to compute.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np

# Uppercase ASCII letters share weights with their lowercase equivalents.
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)


@dataclass(frozen=True)
class ByteTagger:
    """GRU weights. Axis 0 is the direction, except in `bias`; gates are stacked as reset, update, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden: int, classes: int, rng: np.random.Generator, dtype=np.float32
    ) -> "ByteTagger":
        def normal(*shape: int, scale: float = hidden**-0.5) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(dtype)

        inputs = normal(2, 3 * hidden, 256, scale=0.1)
        inputs[
            :, hidden : 2 * hidden
        ] += 2  # Bias update gates towards the previous state to retain context.
        return cls(
            inputs,
            normal(2, 3 * hidden, hidden),
            normal(2, classes, hidden),
            np.zeros((classes, 1), dtype),
        )

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return class probabilities for `data[step, sequence]`, shaped (step, class, sequence). Padding is zeroed."""
        direction_logits = [
            np.stack(
                [
                    self.output[direction] @ state
                    for state, *_ in self._steps(direction, symbols)
                ]
            )
            for direction, symbols in enumerate(_bidirectional_inputs(data, lengths))
        ]
        return self._combine(direction_logits, lengths)

    def gradients(
        self, data: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteTagger"]:
        """Return the mean per-byte cross-entropy loss against each sequence's label, and its gradients."""
        inputs = _bidirectional_inputs(data, lengths)
        caches = [
            list(map(np.stack, zip(*self._steps(direction, symbols))))
            for direction, symbols in enumerate(inputs)
        ]
        probs = self._combine(
            [output @ cache[0] for output, cache in zip(self.output, caches)], lengths
        )
        targets = (np.arange(len(self.bias))[:, None] == labels) & _sequence_mask(
            len(data), lengths
        )
        logit_grads = (probs - targets) / int(lengths.sum())

        grads = ByteTagger(*map(np.zeros_like, self.arrays()))
        grads.bias[:, 0] = logit_grads.sum(axis=(0, 2))
        for direction, direction_grads in enumerate(
            [logit_grads, _reverse_sequences(logit_grads, lengths)]
        ):
            grads.output[direction] = _outer_sum(direction_grads, caches[direction][0])
            state_grads = self.output[direction].T @ direction_grads
            self._propagate(
                direction, inputs[direction], caches[direction], state_grads, grads
            )
        return float(-np.log(np.maximum(probs[targets], 1e-30)).mean()), grads

    def _steps(
        self, direction: int, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the hidden state, both gates, the candidate state and its recurrent projection for each byte."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        hidden = recurrent.shape[1]
        state = np.zeros((hidden, symbols.shape[1]), recurrent.dtype)
        for step_symbols in symbols:
            input_proj = inputs.take(step_symbols, axis=1, mode="clip")
            recurrent_proj = recurrent @ state
            gates = _softsign(input_proj[:-hidden] + recurrent_proj[:-hidden])
            gates += 1
            gates *= 0.5
            candidate = _softsign(
                input_proj[-hidden:] + gates[:hidden] * recurrent_proj[-hidden:]
            )
            state = candidate + gates[hidden:] * (state - candidate)
            yield state, gates, candidate, recurrent_proj[-hidden:]

    def _combine(
        self, direction_logits: list[np.ndarray], lengths: np.ndarray
    ) -> np.ndarray:
        logits = _reverse_sequences(direction_logits[1], lengths)
        logits += direction_logits[0]
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs *= _sequence_mask(len(probs), lengths) / probs.sum(axis=1, keepdims=True)
        return probs

    def _propagate(
        self,
        direction: int,
        symbols: np.ndarray,
        cache: list[np.ndarray],
        state_grads: np.ndarray,
        grads: "ByteTagger",
    ) -> None:
        """Backpropagate one direction's `state_grads` through time, writing its input and recurrent `grads`."""
        states, gates, candidates, candidate_proj = cache
        resets, updates = np.split(gates, 2, axis=1)
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        # Derivatives of the new state with respect to each pre-activation.
        d_candidate = (1 - updates) * _softsign_derivative(candidates)
        d_update = (
            (prev_states - candidates) * _softsign_derivative(2 * updates - 1) / 2
        )
        d_reset = (
            d_candidate * candidate_proj * _softsign_derivative(2 * resets - 1) / 2
        )
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_recurrent_proj = np.concatenate(
            [d_reset, d_update, d_candidate * resets], axis=1
        )

        upstream_grad = np.zeros_like(states[0])
        for step in reversed(range(len(states))):
            total_grad = upstream_grad + state_grads[step]
            tiled_grad = np.concatenate([total_grad] * 3)
            d_input_proj[step] *= tiled_grad
            d_recurrent_proj[step] *= tiled_grad
            upstream_grad = (
                total_grad * updates[step]
                + self.recurrent[direction].T @ d_recurrent_proj[step]
            )
        grads.recurrent[direction] = _outer_sum(d_recurrent_proj, prev_states)
        grads.inputs[direction] = [
            np.bincount(symbols.ravel(), row.ravel(), 256)
            for row in d_input_proj.swapaxes(0, 1)
        ]


def train(
    tagger: ByteTagger,
    batches: Iterable[tuple[np.ndarray, ...]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with one Adam step per batch of (data, lengths, labels)."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger.arrays()] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        _, grads = tagger.gradients(*batch)
        for weights, grad, m, v in zip(
            tagger.arrays(), grads.arrays(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= (
                float(lr) * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )


def _softsign(values: np.ndarray) -> np.ndarray:
    """Compute x / (1 + |x|) in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2


def _sequence_mask(steps: int, lengths: np.ndarray) -> np.ndarray:
    return np.arange(steps)[:, None, None] < lengths


def _bidirectional_inputs(data: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    return [_LOWERCASE_TABLE[data], _LOWERCASE_TABLE[_reverse_sequences(data, lengths)]]


def _reverse_sequences(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reverse each sequence, keeping its padding at the end."""
    flipped = values[::-1].copy()
    for sequence in np.flatnonzero(lengths < len(values)):
        length = lengths[sequence]
        flipped[:length, ..., sequence] = values[:length, ..., sequence][::-1]
        flipped[length:, ..., sequence] = 0
    return flipped


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of the feature vectors over steps and sequences."""
    return (left @ right.swapaxes(1, 2)).sum(axis=0)
