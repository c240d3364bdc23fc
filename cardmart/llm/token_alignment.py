"""Token alignment between two tokenizers, for model distillation or label transfer across vocabularies.

Both tokenizers encode the text with a leading space. Within each batch, an as-of join by document matches every token
to the other tokenizer's token that covers its first byte. Two tokens overlap if and only if one covers the other's
start, so joining in both directions yields all links. A group ends wherever both sides end at the same byte.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    nullif,
    sha2,
    struct,
    try_validate_utf8,
    when,
    zeroifnull,
)

from cardmart.llm.batches import (
    batch_udf,
    strings_to_buffers,
    lengths_to_offsets,
    slice_by_size,
    slices,
    buffers_to_strings,
    to_struct_array,
    sum_segments,
)
from cardmart.llm.byte_tokenizers import (
    ByteLevelTokenizer,
    ByteTokenizer,
    PieceTokenizer,
)
from cardmart.llm.columns import with_struct_fields
from cardmart.llm.corpus import read_table
from cardmart.sources.scratch import spilled

# Columns that `align_tokens` can add. Token positions are 0-based within each text.
OUTPUTS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    # All pairs of tokens with overlapping byte ranges, in text order.
    "links": "array<struct<a: int, b: int>>",
    # Each side's cumulative token count at the end of each group.
    "group_ends": "array<struct<a: int, b: int>>",
    # The token ids of each group, serialised as `a1,a2|b1;a3|b2,b3`.
    "groups": "string",
    # Per link, `a id * size of B + b id` in the smallest type that fits every pair; for `pair_counts` and `score_links`.
    "packed_pairs": "binary",
}
COUNTS = ("n_a", "n_b", "n_groups", "n_links")

# Maximum number of pair counts, 16 bytes each, sent to every task.
MAX_COMMON_PAIRS = 1 << 20

# Slice sizes: words are deduplicated and encoded per large slice, then aligned one small slice at a time.
_ENCODED_BYTES = 12 << 20
_ALIGNED_BYTES = 256 << 10
_COUNTED_BYTES = 16 << 20

# Bytes that cannot start an ASCII or Unicode whitespace character. A single space before one starts a word.
_STARTS_WORD = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_NO_IDS = pa.array([], pa.list_(pa.int32()))


def token_alignments(spark: SparkSession, location: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score its links by corpus frequency."""
    a = ByteLevelTokenizer.load()
    b = PieceTokenizer.load()
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, a, b, outputs=(*COUNTS, "groups", "packed_pairs"))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = score_links(
        aligned.select(
            "doc_id", *COUNTS, digest.alias("groups_sha256"), "packed_pairs"
        ),
        a,
        b,
    )
    return scored.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def align_tokens(
    docs: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    text_column: str = "text",
    outputs: Sequence[str] = ("a_ids", "b_ids", "links", "group_ends"),
) -> DataFrame:
    """Add the selected `OUTPUTS` columns without a shuffle. Identical texts get identical results.

    Special tokens are never added, and their literal strings are treated as ordinary text. A text has no tokens if it
    is null, empty or invalid UTF-8, or if it does not round-trip through both tokenizers. Each text is aligned whole
    regardless of length, which takes about 100 bytes of memory per input byte.
    """

    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sides = _TaskTokenizer(a), _TaskTokenizer(b)
        for texts in slices(batches, _ENCODED_BYTES):
            for tokens in _tokenize_slices(texts, sides):
                alignment = _Alignment(*tokens)
                yield to_struct_array(
                    **{name: getattr(alignment, name) for name in outputs}
                )

    align_udf = arrow_udf(
        align_batches, ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    ).asNondeterministic()
    text = nullif(try_validate_utf8(col(text_column).cast("string")), lit(""))
    return with_struct_fields(docs, align_udf(concat(lit(" "), text)))


def pair_counts(aligned: DataFrame, a: ByteTokenizer, b: ByteTokenizer) -> DataFrame:
    """Return the link `count` per (`a_id`, `b_id`) in `packed_pairs`; `is_best` marks the highest for each `b_id`.

    All ties are marked. Tasks pre-aggregate their links, so a frequent pair shuffles no more rows than a rare one.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in slices(
            (batch["packed_pairs"] for batch in batches), _COUNTED_BYTES
        ):
            pairs, counts = np.unique(
                _unpack_pairs(packed, dtype)[0], return_counts=True
            )
            yield pa.record_batch({"pair": pairs.astype(np.int64), "count": counts})

    dtype = _pair_type(a, b)
    b_size = len(b.token_bytes)
    counts = (
        aligned.select("packed_pairs")
        .mapInArrow(count_pairs, "pair bigint, count bigint")
        .groupBy("pair")
        .sum("count")
    )
    counts = counts.selectExpr(
        f"int(pair DIV {b_size}) AS a_id",
        f"int(pair % {b_size}) AS b_id",
        "`sum(count)` AS count",
    )
    counts = spilled(counts)
    # Small enough to broadcast: at most one row per token in B's vocabulary.
    max_counts = broadcast(counts.groupBy("b_id").agg(F.max("count").alias("highest")))
    return counts.join(max_counts, "b_id").selectExpr(
        "a_id", "b_id", "count", "count = highest AS is_best"
    )


def score_links(
    aligned: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    max_common_pairs: int = MAX_COMMON_PAIRS,
) -> DataFrame:
    """Replace `packed_pairs` with `count_sum` and `n_best`, the corpus-wide `pair_counts` summed over a row's links.

    The most frequent pairs use a map-side lookup. The remaining links are joined to their counts, so the join has
    no hot keys. Duplicate rows are each counted, and a row without links gets zeros.
    """
    payload = struct("*").withField("packed_pairs", lit(False)).alias("kept")
    # Materialise once to keep the row ids stable.
    rows = spilled(
        aligned.select(
            payload, "packed_pairs", monotonically_increasing_id().alias("row")
        )
    )
    pair = col("a_id").cast("bigint") * len(b.token_bytes) + col("b_id")
    counts = spilled(
        pair_counts(rows, a, b).select(pair.alias("pair"), "count", "is_best")
    )
    common = counts.where(
        col("count") >= _common_count_threshold(counts, max_common_pairs)
    ).toArrow()

    score_common = _CommonPairs(
        _pair_type(a, b), *(common[name].to_numpy() for name in counts.columns)
    ).score
    score_udf = batch_udf(
        score_common, "count_sum bigint, n_best bigint, rare array<bigint>"
    )
    scored = spilled(
        with_struct_fields(rows, score_udf(col("packed_pairs"))).drop("packed_pairs")
    )
    rare = (
        scored.select("row", explode("rare").alias("pair"))
        .join(counts, "pair")
        .groupBy("row")
    )
    rare = rare.agg(
        F.sum("count").alias("rare_sum"), count_if("is_best").alias("rare_best")
    )
    result = col("kept").withField(
        "count_sum", col("count_sum") + zeroifnull("rare_sum")
    )
    result = result.withField(
        "n_best", col("n_best") + zeroifnull("rare_best")
    ).dropFields("packed_pairs")
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .select(result.alias("kept"))
        .select("kept.*")
    )


class _TaskTokenizer:
    """Task-local tokenizer state: the encoder and vocabulary lookup tables."""

    def __init__(self, tokenizer: ByteTokenizer):
        self.tokenizer = tokenizer
        self.encode = tokenizer.encoder()
        self.spellings = pa.array(tokenizer.token_bytes, pa.binary())
        self.widths = pc.binary_length(self.spellings).to_numpy()

    def encode_exactly(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's token ids and whether they decode back to the word."""
        chunks = (
            chunk.to_numpy(zero_copy_only=False).tolist()
            for chunk in slices([words], _ALIGNED_BYTES)
        )
        ids = pa.concat_arrays([_NO_IDS, *map(self.encode, chunks)])
        decoded, offsets = strings_to_buffers(self.spellings.take(ids.values))
        is_exact = pc.equal(
            buffers_to_strings(decoded, offsets[ids.offsets], pa.binary()),
            words.cast(pa.binary()),
        )
        return ids, is_exact.to_numpy(zero_copy_only=False)

    @cached_property
    def numerals(self) -> pa.Array:
        """Every token id as a decimal string, once with each trailing delimiter: `,`, `|` and `;`."""
        return pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(len(self.widths))
                for delimiter in ",|;"
            ]
        )


@dataclass(frozen=True)
class _Tokens:
    """One side's flattened tokens for a batch of texts. Text `i` spans `offsets[i]` to `offsets[i + 1]`."""

    side: _TaskTokenizer
    ids: np.ndarray
    offsets: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Byte offsets of each token's start and the last token's end. They accumulate across texts, so are sorted."""
        return lengths_to_offsets(self.side.widths[self.ids])

    @cached_property
    def table(self) -> pd.DataFrame:
        docs = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        return pd.DataFrame(
            {"doc": docs, "start": self.bounds[:-1], "token": np.arange(len(docs))},
            copy=False,
        )

    def covering(self, other: "_Tokens") -> np.ndarray:
        """For each token in `other`, return the index of this side's token that covers its first byte."""
        merged = pd.merge_asof(
            other.table, self.table, on="start", by="doc", suffixes=("_asking", "")
        )
        return merged["token"].to_numpy(np.int64)


def _tokenize_slices(
    texts: pa.Array, sides: Sequence[_TaskTokenizer]
) -> Iterator[list[_Tokens]]:
    """Yield each side's tokens, one small slice of texts at a time."""
    data, offsets = strings_to_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if all(side.tokenizer.splits_at_words for side in sides):
        is_boundary[1:-2] = (
            (data[1:-1] == 0x20) & (data[:-2] != 0x20) & _STARTS_WORD[data[2:]]
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = buffers_to_strings(data, boundaries).dictionary_encode()
    first_words = np.searchsorted(boundaries, offsets)
    encoded = [side.encode_exactly(words.dictionary) for side in sides]
    is_lossy = ~np.logical_and.reduce([is_exact for _, is_exact in encoded])
    word_ids = words.indices.to_numpy()

    for text_slice in slice_by_size(np.diff(offsets), _ALIGNED_BYTES):
        bounds = first_words[text_slice.start : text_slice.stop + 1]
        slice_word_ids, counts = word_ids[bounds[0] : bounds[-1]], np.diff(bounds)
        is_valid = sum_segments(is_lossy[slice_word_ids], bounds - bounds[0]) == 0
        slice_word_ids, bounds = slice_word_ids[
            is_valid.repeat(counts)
        ], lengths_to_offsets(counts * is_valid)
        token_ids = (ids.take(slice_word_ids) for ids, _ in encoded)
        yield [
            _Tokens(side, ids.values.to_numpy(), ids.offsets.to_numpy()[bounds])
            for side, ids in zip(sides, token_ids)
        ]


class _Alignment:
    """Links and groups for a batch of texts, with one attribute per entry in `OUTPUTS`."""

    def __init__(self, a: _Tokens, b: _Tokens):
        self.a, self.b = a, b
        b_at_a, a_at_b = b.covering(a), a.covering(b)
        # Tokens with the same start match in both directions and share a link. Every other start adds its own.
        b_only = np.flatnonzero(a.bounds[a_at_b] != b.bounds[:-1])
        self.link_a = np.insert(
            np.arange(len(a.ids)), a_at_b[b_only] + 1, a_at_b[b_only]
        )
        self.link_b = np.insert(b_at_a, a_at_b[b_only] + 1, b_only)
        ends_group = a.bounds[self.link_a + 1] == b.bounds[self.link_b + 1]
        self.last_a, self.last_b = self.link_a[ends_group], self.link_b[ends_group]

        self.link_offsets, self.group_offsets = (
            np.searchsorted(idx, a.offsets) for idx in (self.link_a, self.last_a)
        )
        all_offsets = (a.offsets, b.offsets, self.group_offsets, self.link_offsets)
        self.n_a, self.n_b, self.n_groups, self.n_links = (
            np.diff(offsets).astype(np.int64) for offsets in all_offsets
        )

    @property
    def a_ids(self) -> pa.Array:
        return _to_list_array(self.a.offsets, self.a.ids)

    @property
    def b_ids(self) -> pa.Array:
        return _to_list_array(self.b.offsets, self.b.ids)

    @property
    def links(self) -> pa.Array:
        return self._within_texts(self.link_offsets, self.link_a, self.link_b)

    @property
    def group_ends(self) -> pa.Array:
        return self._within_texts(self.group_offsets, self.last_a + 1, self.last_b + 1)

    @property
    def groups(self) -> pa.Array:
        def format_side(
            tokens: _Tokens, last_indices: np.ndarray, delimiter_index: int
        ) -> pa.Array:
            numeral_indices = tokens.ids * 3
            numeral_indices[last_indices] += delimiter_index
            data, starts = strings_to_buffers(
                tokens.side.numerals.take(numeral_indices)
            )
            return buffers_to_strings(data, starts[np.append(0, last_indices + 1)])

        groups = pc.binary_join_element_wise(
            format_side(self.a, self.last_a, 1), format_side(self.b, self.last_b, 2), ""
        )
        data, starts = strings_to_buffers(groups)
        return pc.ascii_rtrim(buffers_to_strings(data, starts[self.group_offsets]), ";")

    @property
    def packed_pairs(self) -> pa.Array:
        dtype = _pair_type(self.a.side.tokenizer, self.b.side.tokenizer)
        pairs = (
            self.a.ids[self.link_a].astype(np.int64) * len(self.b.side.widths)
            + self.b.ids[self.link_b]
        )
        return buffers_to_strings(
            pairs.astype(dtype), self.link_offsets * dtype.itemsize, pa.binary()
        )

    def _within_texts(
        self, offsets: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> pa.Array:
        first_a, first_b = (
            tokens.offsets[:-1].repeat(np.diff(offsets)) for tokens in (self.a, self.b)
        )
        return _to_list_array(
            offsets,
            to_struct_array(
                a=(a - first_a).astype(np.int32), b=(b - first_b).astype(np.int32)
            ),
        )


@dataclass(frozen=True)
class _CommonPairs:
    """Lookup table of counts for the most frequent pairs, sent to every task."""

    kind: np.dtype
    pairs: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """The pair index and its value arrays. Unknown pairs map to position -1, which holds a zero sentinel."""
        return (
            pd.Index(self.pairs.astype(self.kind)),
            np.append(self.counts, 0),
            np.append(self.is_best, False),
        )

    def score(self, packed: pa.Array) -> pa.StructArray:
        """For each text, sum over the links found in the lookup table and return the remaining pairs as `rare`."""
        (pairs, offsets), (index, counts, is_best) = (
            _unpack_pairs(packed, self.kind),
            self._index,
        )
        positions = index.get_indexer(pairs)
        rare = np.flatnonzero(positions < 0)
        return to_struct_array(
            count_sum=sum_segments(counts[positions], offsets),
            n_best=sum_segments(is_best[positions], offsets),
            rare=_to_list_array(
                np.searchsorted(rare, offsets), pairs[rare].astype(np.int64)
            ),
        )


def _common_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return a count threshold that at most `limit` pairs reach. Only a few histogram buckets are collected."""
    buckets = (
        counts.groupBy(floor(4 * log2("count")))
        .agg(F.max("count"), count("*"))
        .collect()
    )
    for _, max_count, num_pairs in sorted(buckets, reverse=True):
        if (limit := limit - num_pairs) < 0:
            return max_count + 1
    return 1


def _pair_type(a: ByteTokenizer, b: ByteTokenizer) -> np.dtype:
    return np.min_scalar_type(len(a.token_bytes) * len(b.token_bytes))


def _unpack_pairs(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = strings_to_buffers(packed)
    return data.view(dtype), offsets // dtype.itemsize


def _to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
