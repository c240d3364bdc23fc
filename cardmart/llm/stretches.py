"""Split texts into segments at boundaries no pattern can span, so that each distinct segment is converted only once."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from cardmart.llm.batches import strings_to_buffers, buffers_to_strings


def adjacent_bytes(patterns: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be adjacent within a pattern or a UTF-8 character."""
    adjacent = np.zeros((256, 256), bool)
    adjacent[:, 0x80:0xC0] = True
    for pattern in patterns:
        data = np.frombuffer(pattern.encode(), np.uint8)
        adjacent[data[:-1], data[1:]] = True
    return adjacent


def convert_segments(
    texts: pa.Array, adjacent: np.ndarray, convert: Callable[[str], bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Split at byte pairs not in `adjacent` and return the concatenated converted segments and per-text offsets."""
    return convert_segments_batched(
        texts,
        adjacent,
        lambda distinct: pa.array(map(convert, distinct.to_pylist()), pa.binary()),
    )


def convert_segments_batched(
    texts: pa.Array, adjacent: np.ndarray, convert: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Like `convert_segments`, but call `convert` once with all distinct segments."""
    data, offsets = strings_to_buffers(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~adjacent.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = buffers_to_strings(data, boundaries).dictionary_encode()
    result, segment_offsets = strings_to_buffers(
        convert(segments.dictionary).take(segments.indices)
    )
    return result, segment_offsets[np.searchsorted(boundaries, offsets)]
