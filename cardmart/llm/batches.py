"""Helpers for processing Arrow text batches on executors in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"


def batch_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on slices of about `slice_bytes`, regardless of the session batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, slices(batches, slice_bytes))

    # Mark as nondeterministic so the optimizer does not inline the UDF into a filter on its result and run it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def slices(
    batches: Iterable[pa.Array], target_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split string or list arrays at row boundaries into slices of about `target_size` bytes or elements."""
    for batch in batches:
        length_func = (
            pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        )
        for row_slice in slice_by_size(
            length_func(batch).fill_null(0).to_numpy(), target_size
        ):
            yield batch[row_slice]


def slice_by_size(lengths: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices whose `lengths`, excluding the last in each slice, sum to less than `target_size`."""
    bounds = [
        *np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
        ).tolist(),
        len(lengths),
    ]
    return list(map(slice, bounds, bounds[1:]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = (
        texts := texts.fill_null(b"") if texts.null_count else texts
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of `strings_to_buffers`."""
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, [offsets.astype(np.int32), data])],
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` along the first axis. Empty segments sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=dtype
    )
    return sums


@dataclass(frozen=True)
class Words:
    """A flattened array of the ASCII-lowercased words in a batch of texts.

    The words of text `i` are `values[offsets[i]:offsets[i + 1]]`. `starts` and `ends` hold each word's byte range in
    the concatenated texts, and `text_starts` holds each text's byte offset.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts into words on one or more of the given ASCII separators."""
        data, text_starts = strings_to_buffers(texts)
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        in_word = is_word_byte[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        values = pc.ascii_lower(
            buffers_to_strings(data[in_word], lengths_to_offsets(ends - starts))
        )
        return cls(
            values, np.searchsorted(starts, text_starts), starts, ends, text_starts
        )

    def positions_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `vocabulary`, or -1 for out-of-vocabulary words."""
        return pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy()
