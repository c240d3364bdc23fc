"""A Bloom filter over the word windows (n-grams) of all test items, which rules out most texts in a single pass."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from cardmart.llm.batches import Words, slices

# Caps the data collected and sent to tasks. This many 64-bit cells hold the windows of about 50 MB of items at a
# false positive rate of one in a million. A fuller filter has more false positives, but never false negatives.
MAX_CELLS = 1 << 22

_ITEM_BYTES_PER_CELL = 8
_PROBES = 12
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowFilter:
    """A Bloom filter of item windows. `cells` is the bit array and `lengths` holds the distinct window lengths."""

    cells: np.ndarray
    lengths: frozenset[int]
    separators: bytes

    @classmethod
    def of(
        cls, items: DataFrame, item_bytes: int, window: int, separators: bytes
    ) -> "WindowFilter":
        """Build a filter of `window`-word n-grams, sized for `item_bytes` of `text`. Shorter items are added whole."""
        cells = np.zeros(
            min(MAX_CELLS, item_bytes // _ITEM_BYTES_PER_CELL + 1), np.int64
        )
        size = 64 * len(cells)

        def emit_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts in slices(batch["text"] for batch in batches):
                for length, _, hashes in _window_hashes(
                    Words.of(texts, separators), window
                ):
                    lengths = np.full(len(hashes), length)
                    for probe in range(_PROBES):
                        yield pa.record_batch(
                            {"length": lengths, "bit": _bit_index(hashes, probe, size)}
                        )

        bits = items.select("text").mapInArrow(emit_bits, "length bigint, bit bigint")
        masks = bits.groupBy(expr("bit DIV 64 AS cell")).agg(
            expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        )
        masks = masks.toArrow()
        cells[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
        return cls(
            cells,
            frozenset(row.length for row in bits.select("length").distinct().collect()),
            separators,
        )

    def candidates(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct n-gram hashes that pass the filter. Null and empty texts have none."""
        matches = []
        for length, rows, hashes in _ngram_hashes(
            Words.of(texts, self.separators), max(self.lengths, default=0)
        ):
            if length in self.lengths:
                for probe in range(_PROBES):
                    bits = _bit_index(hashes, probe, 64 * len(self.cells))
                    is_set = (self.cells[bits // 64] >> bits % 64 & 1).astype(bool)
                    rows, hashes = rows[is_set], hashes[is_set]
                matches.append((rows, hashes))
        return _distinct_per_row(matches, len(texts))

    def may_match(self, texts: pa.Array) -> pa.BooleanArray:
        """Return False for texts that definitely contain no item window."""
        return pc.greater(pc.list_value_length(self.candidates(texts)), 0)


def window_hashes(texts: pa.Array, window: int, separators: bytes) -> pa.ListArray:
    """Return each item's distinct window hashes. A text containing a window has that hash among its `candidates`."""
    hashes_by_length = _window_hashes(Words.of(texts, separators), window)
    return _distinct_per_row(
        [(rows, hashes) for _, rows, hashes in hashes_by_length], len(texts)
    )


def _window_hashes(
    items: Words, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the `_ngram_hashes` that span `window` words or an entire shorter item."""
    window_lengths = np.minimum(np.diff(items.offsets), window)
    for length, rows, hashes in _ngram_hashes(items, window):
        is_window = window_lengths[rows] == length
        yield length, rows[is_window], hashes[is_window]


def _distinct_per_row(
    row_hashes: list[tuple[np.ndarray, np.ndarray]], count: int
) -> pa.ListArray:
    pairs = [
        np.empty((2, 0), np.int64),
        *([rows, hashes.view(np.int64)] for rows, hashes in row_hashes),
    ]
    rows, hashes = np.unique(np.concatenate(pairs, axis=1), axis=1)
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(count + 1)).astype(np.int32), hashes
    )


def _ngram_hashes(
    words: Words, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to `max_length`, yield the row index and hash of every n-gram within a single text."""
    encoded = words.values.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    hashes = word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    rows = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    for length in range(1, max_length + 1):
        last_rows = rows[length - 1 :]
        is_same_row = rows[: len(hashes)] == last_rows
        yield length, last_rows[is_same_row], hashes[is_same_row]
        hashes = hashes[:-1] * _MULTIPLIER + word_hashes[length:]


def _bit_index(hashes: np.ndarray, probe: int, size: int) -> np.ndarray:
    return ((hashes + probe * (hashes >> 32 | 1)) % size).astype(np.int64)
