"""Vectorised memoisation of an expensive function of two integers, for arrays with many repeated pairs."""

from collections.abc import Callable

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairCache:
    """A fixed-size, direct-mapped result cache. On a hash collision, the new pair evicts the old one.

    Arguments and results must fit in 32 bits. The left argument must be at least -1, and the right at least 0.
    """

    def __init__(self, function: Callable[[int, int], int], slot_bits: int = 20):
        self.function = function
        self.shift = np.uint64(64 - slot_bits)
        self.pairs = np.full(1 << slot_bits, -1, np.int64)
        self.results = np.zeros(1 << slot_bits, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) + 1) << 32 | right
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> self.shift).view(np.int64)
        results = self.results[slots]
        misses = np.flatnonzero(self.pairs[slots] != keys)
        if len(misses):
            _, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            results[misses] = np.fromiter(
                map(
                    self.function,
                    left[unique_misses].tolist(),
                    right[unique_misses].tolist(),
                ),
                np.int32,
            )[inverse]
            self.pairs[slots[unique_misses]] = keys[unique_misses]
            inserted = unique_misses[
                self.pairs[slots[unique_misses]] == keys[unique_misses]
            ]
            self.results[slots[inserted]] = results[inserted]
        return results
