"""A discrete hidden Markov model using the scaled forward-backward algorithm (Rabiner, 1989) on batched sequences."""

from dataclasses import dataclass

import numpy as np

from cardmart.llm.batches import lengths_to_offsets, sum_segments

# Pseudo-counts that keep all transition and emission probabilities non-zero.
_TRANSITION_PRIOR, _EMISSION_PRIOR = 0.1, 0.05


@dataclass(frozen=True)
class Packed:
    """Sequences packed in time-major order, longest first, so the active sequences at each step form a prefix.

    Step `t` is `symbols[bounds[t]:bounds[t + 1]]`, and `places` maps each original position to its packed position.
    """

    symbols: np.ndarray
    bounds: list[int]
    places: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> "Packed":
        lengths = np.diff(offsets)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        steps = np.arange(len(symbols)) - np.repeat(offsets[:-1], lengths)
        bounds = lengths_to_offsets(np.bincount(steps, minlength=1))
        positions = bounds[steps] + np.repeat(ranks, lengths)
        packed = np.empty(len(symbols), np.intp)
        packed[positions] = symbols
        return cls(packed, bounds.tolist(), positions)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: `start[state]`, `transitions[state, next state]` and `emissions[symbol, state]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Estimate a model (the M-step) from the result of `expected_counts`, or the sum of several results."""
        states = counts.shape[1]
        transitions = counts[: 1 + states] + _TRANSITION_PRIOR
        transitions /= transitions.sum(axis=1, keepdims=True)
        emissions = counts[1 + states :] + _EMISSION_PRIOR
        return cls(transitions[0], transitions[1:], emissions / emissions.sum(axis=0))

    @classmethod
    def initial(cls, symbol_counts: np.ndarray, states: int) -> "HiddenMarkovModel":
        """Initialise with strong self-transitions and perturbed symbol frequencies, so states specialise quickly."""
        noise = np.random.default_rng(0).lognormal(size=(len(symbol_counts), states))
        self_transitions = 10 * states * np.eye(states)
        return cls.from_counts(
            np.vstack(
                [np.ones(states), self_transitions, symbol_counts[:, None] * noise]
            )
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        packed = Packed.of(symbols, offsets)
        scales = self._forward(self.emissions[packed.symbols], packed.bounds)
        return sum_segments(np.log10(scales[packed.places, 0]), offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Baum-Welch expected counts (the E-step), with one column per state.

        The rows are the start counts, then transition counts per source state, then emission counts per symbol.
        """
        packed = Packed.of(symbols, offsets)
        bounds = packed.bounds
        likelihoods = self.emissions[packed.symbols]
        forward = likelihoods.copy()
        likelihoods /= self._forward(forward, bounds)

        backward = np.ones_like(forward)
        transitions_t = self.transitions.T.copy()
        pair_sums = np.zeros_like(transitions_t)
        for prev_start, start, end in zip(bounds[-3::-1], bounds[-2::-1], bounds[::-1]):
            message = likelihoods[start:end] * backward[start:end]
            prev = slice(prev_start, prev_start + end - start)
            message.dot(transitions_t, out=backward[prev])
            pair_sums += forward[prev].T.dot(message)

        posterior = np.multiply(forward, backward, out=backward)
        emitted = [
            np.bincount(packed.symbols, state_probs, len(self.emissions))
            for state_probs in posterior.T
        ]
        return np.vstack(
            [
                posterior[: bounds[1]].sum(axis=0),
                pair_sums * self.transitions,
                np.column_stack(emitted),
            ]
        )

    def _forward(self, weights: np.ndarray, bounds: list[int]) -> np.ndarray:
        """Overwrite emission `weights` with the state distribution after each symbol, and return the scaling factors.

        Each scaling factor is the probability of its symbol given the preceding symbols.
        """
        scales = np.empty((len(weights), 1))
        ones = np.ones((len(self.start), 1))
        predicted = np.tile(self.start, (bounds[1], 1))
        for start, end in zip(bounds, bounds[1:]):
            current = weights[start:end]
            current *= predicted[: end - start]
            current /= current.dot(ones, out=scales[start:end])
            predicted = current.dot(self.transitions)
        return scales
