"""Apply a SentencePiece model's normalisation rules, such as NFKC, to text before segmentation.

The model file stores the rules as a byte-level double-array trie (Aoe, 1989), followed by the replacement strings.
A node's child for a given byte is at index `base ^ byte`, and exists only if the label at that index equals the byte.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardmart.llm.batches import buffers_to_strings
from cardmart.llm.stretches import adjacent_bytes, convert_segments

_BYTES = np.arange(1, 256)


class NormalisationRules:
    """Normalises text by leftmost-longest matching. `protected` strings, given longest first, are left unchanged."""

    def __init__(self, compiled_rules: bytes, protected: Sequence[str] = ()):
        trie_end = 4 + int.from_bytes(compiled_rules[:4], "little")
        units = np.frombuffer(compiled_rules[4:trie_end], "<u4").astype(np.int64)
        # Unpack each unit's bit fields. A rule's terminal node stores its replacement offset in the unit at its base.
        self.labels = units & 0x800000FF
        self.is_rule = units >> 8 & 1
        self.offsets = units & 0x7FFFFFFF
        self.bases = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self.replacements = compiled_rules[trie_end:]
        self.protected = (
            re.compile("|".join(map(re.escape, protected)).encode())
            if protected
            else None
        )

        self.adjacent = adjacent_bytes(protected)
        _, children = self._edges_from(np.array([0]))
        while children.size:
            parents, children = self._edges_from(np.unique(children))
            self.adjacent[self.labels[parents], self.labels[children]] = True

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts, preserving nulls."""
        return pc.if_else(
            texts.is_null(),
            texts,
            buffers_to_strings(*convert_segments(texts, self.adjacent, self._rewrite)),
        )

    def _edges_from(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = self.bases[nodes, None] ^ _BYTES
        rows, columns = np.nonzero(self.labels[slots] == _BYTES)
        return nodes[rows], slots[rows, columns]

    def _rewrite(self, segment: str) -> bytes:
        data, pos, parts = segment.encode(), 0, []
        while pos < len(data):
            pos, replacement = self._longest_at(data, pos)
            parts.append(replacement)
        return b"".join(parts)

    def _longest_at(self, data: bytes, start: int) -> tuple[int, bytes]:
        """Return the end offset and replacement of the longest match at `start`. An unmatched byte passes through."""
        if self.protected and (match := self.protected.match(data, start)):
            return match.end(), match.group()
        node = 0
        longest_match = (start + 1, data[start : start + 1])
        for pos in range(start, len(data)):
            node = self.bases[node] ^ data[pos]
            if self.labels[node] != data[pos]:
                break
            if self.is_rule[node]:
                offset = self.offsets[self.bases[node]]
                longest_match = (
                    pos + 1,
                    self.replacements[offset : self.replacements.index(0, offset)],
                )
        return longest_match
