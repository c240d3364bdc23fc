"""Benchmark decontamination: detect and remove passages that training documents share with benchmark items.

Benchmark items are indexed word by word in a generalised suffix automaton. A single pass over a document then gives,
at each word, the longest word sequence ending there that occurs in any item.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    get,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardmart.llm.batches import Words, batch_udf, slices, to_struct_array
from cardmart.llm.columns import (
    let,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from cardmart.llm.corpus import read_table
from cardmart.llm.spans import replace_spans, prefix_scan
from cardmart.llm.window_filter import WindowFilter, window_hashes
from cardmart.operators.skew import find_skewed_keys, salted_join
from cardmart.sources.frames import broadcast_if_small
from cardmart.sources.scratch import spilled

# All non-alphanumeric ASCII characters are word separators.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# The ellipsis counts as a word, so the words on either side of a removed span cannot form a new match.
CUT_MARK = "[…]"

# Each task scans about this multiple of its shard's size, to amortise the cost of building the automaton.
_BLOCK_SHARDS = 16

_SPAN_FIELDS = ("start", "end", "start_word", "end_word")
_SPANS = pa.list_(pa.struct({name: pa.int32() for name in _SPAN_FIELDS}))
_MATCHES = f"""n_words bigint, longest_match bigint, item_ids array<string>,
    spans array<struct<{", ".join(f"{name}: int" for name in _SPAN_FIELDS)}>>"""
_KEYED_MATCHES = f"key struct<row: bigint, text: string>, hit struct<{_MATCHES}>"


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Report each document's 10-gram overlap with the `benchmark` table: matched word count, items and spans."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return decontaminate(docs, read_table(spark, location, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        expr(
            "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',')"
        ).alias("spans"),
        "keep",
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    window: int = 10,
    max_coverage: float = 0.5,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate `docs` with their overlap with the benchmark `items` (`item_id`, `text`) and their cleaned text.

    A word matches if it is part of at least `window` consecutive words shared with an item, or of a shorter item that
    appears in full. ASCII case and punctuation are ignored. Adds `n_words`, `n_hit` (matched words), `longest_match`
    (in words), `item_ids` (sorted, as strings), `spans` (matched ranges, as code point and word offsets),
    `clean_text` (each span replaced by `CUT_MARK`) and `keep` (false if the matched fraction exceeds `max_coverage`).

    Each automaton indexes about `shard_bytes` of item text. A benchmark that fits in one shard is matched in a single
    pass with no shuffle. A larger one takes one extra pass regardless of size: a `WindowFilter` selects candidate
    documents, and each is routed only to the shards it shares a window hash with. Each task builds the automaton for
    one shard and scans one block of its candidates, and the matches are joined back.

    Null and empty texts have no words and are kept unchanged. Items without words match nothing. Items that share an
    id count as one, and an item with a null id can match but is not listed. Duplicate rows get identical results.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = items.select(
        col("item_id").cast("string"), null_to_empty("text").alias("text")
    ).distinct()
    item_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(item_bytes / shard_bytes))

    text = null_to_empty(text_column)
    key_col, first_col, sharded_col = (
        unique_column_name(docs, name) for name in ("_key", "_first", "_further")
    )
    # With multiple shards, the first pass only counts words.
    rows = items.collect() if shards == 1 else []
    matcher = ItemMatcher(
        [row.item_id for row in rows], [row.text for row in rows], window
    )
    scanned = docs.withColumn(first_col, batch_udf(matcher.scan, _MATCHES)(text))
    matches = array(first_col)
    if shards > 1:
        # Hash the other columns too, so duplicate texts are spread across join keys.
        hashable = [
            col(f"`{name}`")
            for name, dtype in docs.dtypes
            if "map<" not in dtype and dtype != "variant"
        ]
        row_key = struct(xxhash64(*hashable).alias("row"), md5(text).alias("text"))
        items = spilled(
            items.withColumn("shard", pmod(xxhash64("item_id", "text"), lit(shards)))
        )
        prefilter = WindowFilter.of(items, item_bytes, window, SEPARATORS)
        candidates = docs.where(batch_udf(prefilter.may_match, "boolean")(text))
        candidates = spilled(
            candidates.select(row_key.alias("key"), text.alias("text"))
        )
        routed = spilled(
            route_candidates_to_shards(candidates, items, prefilter, window)
        )
        hits = _sharded_matches(
            routed, items, shards, _BLOCK_SHARDS * shard_bytes, window
        ).toDF(key_col, sharded_col)
        scanned = scanned.join(hits, row_key == col(key_col), "left")
        matches = concat(matches, coalesce(sharded_col, array()))
    summary = let(
        matches,
        lambda doc_matches: _summarise_matches(
            col(text_column), doc_matches, max_coverage
        ),
    )
    return with_struct_fields(scanned, summary).drop(key_col, first_col, sharded_col)


def route_candidates_to_shards(
    docs: DataFrame, items: DataFrame, prefilter: WindowFilter, window: int
) -> DataFrame:
    """Return one row per distinct candidate (`key`, `text`) and `shard` of `items` that share a window hash."""

    def hashes_column(hash_fn) -> Column:
        return batch_udf(hash_fn, "array<bigint>")("text").alias("hashes")

    shard_hashes = items.select(
        "shard",
        hashes_column(partial(window_hashes, window=window, separators=SEPARATORS)),
    )
    shard_hashes = shard_hashes.selectExpr(
        "shard", "explode(hashes) AS hash"
    ).distinct()
    doc_hashes = spilled(
        docs.select("key", hashes_column(prefilter.candidates))
    ).selectExpr("key", "explode(hashes) AS hash")
    # Salt the join: a window that occurs in many documents is a hot key.
    routes = salted_join(
        doc_hashes.distinct(),
        shard_hashes,
        find_skewed_keys(doc_hashes, "hash"),
        spread_by=["key"],
    )
    return docs.distinct().join(routes.select("key", "shard").distinct(), "key")


def _sharded_matches(
    visitors: DataFrame, items: DataFrame, shards: int, block_bytes: int, window: int
) -> DataFrame:
    """Match the routed candidates (`visitors`) against their shards and collect the matches by `key`.

    Keys without matches are omitted, and the result is broadcast if small. Each shard's block count depends only on
    the size of its own candidates, so a frequently matched item adds no work to other shards.
    """

    def scan_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        matcher = ItemMatcher(
            shard["item_id"].to_pylist(), shard["text"].to_pylist(), window
        )
        batches = list(slices(block["text"].chunks)) or [pa.array([], pa.string())]
        return pa.table(
            {"key": block["key"], "hit": pa.chunked_array(map(matcher.scan, batches))}
        )

    sizes = visitors.groupBy("shard").agg(
        ceil(F.sum(octet_length("text")) / block_bytes).alias("blocks")
    )
    sizes = broadcast_if_small(spilled(sizes), shards)
    block_items = items.join(sizes, "shard").withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )
    block_docs = visitors.join(sizes, "shard").withColumn(
        "block", expr("pmod(xxhash64(key), blocks)")
    )
    item_groups, doc_groups = (
        df.drop("blocks").groupBy("shard", "block") for df in (block_items, block_docs)
    )
    hits = spilled(
        item_groups.cogroup(doc_groups)
        .applyInArrow(scan_block, _KEYED_MATCHES)
        .where("size(hit.spans) > 0")
    )
    n_entries = (
        hits.selectExpr("sum(size(hit.spans) + size(hit.item_ids))").first()[0] or 0
    )
    return broadcast_if_small(hits.groupBy("key").agg(collect_set("hit")), n_entries)


def _summarise_matches(text: Column, matches: Column, max_coverage: float) -> Column:
    """Combine a document's matches from all shards into a summary struct."""

    def build_summary(spans: Column) -> Column:
        n_words = matches[0]["n_words"]
        n_hit = aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda n, span: n + span["end_word"] - span["start_word"],
        )
        return struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            array_max(matches["longest_match"]).alias("longest_match"),
            sort_array(array_distinct(flatten(matches["item_ids"]))).alias("item_ids"),
            spans.alias("spans"),
            replace_spans(text, spans, lambda _: lit(CUT_MARK)).alias("clean_text"),
            (n_hit <= max_coverage * n_words).alias("keep"),
        )

    spans = flatten(matches["spans"])
    return let(
        when(size(matches) == 1, spans).otherwise(
            let(sort_array(spans), _merge_overlaps)
        ),
        build_summary,
    )


def _merge_overlaps(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent. A span starting after all earlier ends begins a new group."""

    def merge(running_max: Column) -> Column:
        def merge_group(first: Column, stop: Column) -> Column:
            return (
                spans[first]
                .withField("end", running_max["end"][stop])
                .withField("end_word", running_max["end_word"][stop])
            )

        def build_spans(bounds: Column) -> Column:
            return transform(
                F.slice(bounds, 2, size(bounds)),
                lambda stop, index: merge_group(bounds[index], stop),
            )

        def is_boundary(index: Column) -> Column:
            return index.isin(0, size(spans)) | (
                get(spans, index)["start_word"] > running_max["end_word"][index]
            )

        return let(F.filter(F.sequence(lit(0), size(spans)), is_boundary), build_spans)

    return let(
        struct(
            *(
                prefix_scan(spans[name], greatest).alias(name)
                for name in ("end", "end_word")
            )
        ),
        merge,
    )


class SuffixAutomaton:
    """An automaton that accepts every substring of the added sequences (Blumer et al., 1987), starting at state 0.

    Each state represents the substrings with the same set of end positions. The longest has `length[state]` symbols,
    and the suffix link `link[state]` points to the state of its longest suffix that has more end positions.
    """

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: Sequence[int]) -> list[int]:
        """Add a sequence and return, for each prefix, the state whose longest substring is that prefix."""
        state = 0
        return [state := self._extend(state, symbol) for symbol in sequence]

    def walk(self, sequence: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each position."""
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for symbol in sequence:
            while state and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._exact_successor(last, symbol)
        new_state = self._new_state(self.length[last] + 1, 0, {})
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor on `symbol`, cloning it first if it also represents longer substrings."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1


class ItemMatcher:
    """Matches texts against benchmark items using a suffix automaton whose window states map to item ids."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[str], window: int
    ):
        words = Words.of(pa.array(texts, pa.string()), SEPARATORS)
        self.window = window
        self.vocabulary = words.values.unique()
        self.automaton = automaton = SuffixAutomaton()
        symbols = words.positions_in(self.vocabulary).tolist()
        paths = [
            automaton.add(symbols[start:end])
            for start, end in zip(words.offsets, words.offsets[1:])
        ]
        self.shortest = min([window, *(len(path) for path in paths if path)])

        # Map each state to the state of its last `window` words, and to the states of short items that are suffixes.
        short_items = {path[-1] for path in paths if 0 < len(path) < window}
        self.last_window = list(range(len(automaton.length)))
        self.short_suffixes: list[tuple[int, ...]] = [()] * len(automaton.length)
        for state in sorted(self.last_window[1:], key=automaton.length.__getitem__):
            parent = automaton.link[state]
            if automaton.length[parent] >= window:
                self.last_window[state] = self.last_window[parent]
            self.short_suffixes[state] = self.short_suffixes[parent] + (
                (state,) if state in short_items else ()
            )

        self.owners: dict[int, set[str | None]] = {}
        for item_id, path in zip(item_ids, paths):
            for state in path[window - 1 :] or path[-1:]:
                self.owners.setdefault(self.last_window[state], set()).add(item_id)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, SEPARATORS)
        symbols = words.positions_in(self.vocabulary)
        longest = np.zeros(len(texts), np.int64)
        windows: list[set[int]] = [set() for _ in range(len(texts))]
        ranges: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        for row, segment_start, segment_end in self._stretches(symbols, words.offsets):
            for length, end, window_state in self._hits(
                symbols[segment_start:segment_end].tolist(), segment_start
            ):
                longest[row] = max(longest[row], length)
                windows[row].add(window_state)
                start = end - length
                while ranges[row] and ranges[row][-1][1] >= start:
                    start = min(start, ranges[row].pop()[0])
                ranges[row].append((start, end))
        item_ids = [
            sorted({item for state in states for item in self.owners[state]} - {None})
            for states in windows
        ]
        spans = [
            _ranges_to_spans(matches, texts, words, row) if matches else []
            for row, matches in enumerate(ranges)
        ]
        return to_struct_array(
            n_words=np.diff(words.offsets),
            longest_match=longest,
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            spans=pa.array(spans, _SPANS),
        )

    def _stretches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Split at out-of-vocabulary words and return the row and word range of each segment long enough to match."""
        oov_positions = np.flatnonzero(symbols < 0)
        starts = np.sort(np.concatenate([offsets[:-1], oov_positions + 1]))
        ends = np.sort(np.concatenate([offsets[1:], oov_positions]))
        is_long_enough = ends - starts >= self.shortest
        rows = np.searchsorted(offsets, starts[is_long_enough], side="right") - 1
        return zip(
            rows.tolist(),
            starts[is_long_enough].tolist(),
            ends[is_long_enough].tolist(),
        )

    def _hits(self, symbols: list[int], offset: int) -> Iterator[tuple[int, int, int]]:
        """Yield (length, end, window state) for each match that covers a full window or an entire short item."""
        for end, (state, match_length) in enumerate(
            self.automaton.walk(symbols), offset + 1
        ):
            if match_length >= self.window:
                yield match_length, end, self.last_window[state]
            for item_state in self.short_suffixes[state]:
                if match_length >= self.automaton.length[item_state]:
                    yield self.automaton.length[item_state], end, item_state


def _ranges_to_spans(
    ranges: list[tuple[int, int]], texts: pa.Array, words: Words, row: int
) -> list[tuple]:
    """Convert batch-level word ranges to code point and word offsets within the text at `row`."""
    data = np.frombuffer(texts[row].as_buffer(), np.uint8)
    code_points = np.flatnonzero(data & 0xC0 != 0x80) + words.text_starts[row]
    start_words, end_words = np.array(ranges).T
    starts, ends = np.searchsorted(
        code_points, [words.starts[start_words], words.ends[end_words - 1]]
    )
    return list(
        zip(
            starts,
            ends,
            start_words - words.offsets[row],
            end_words - words.offsets[row],
        )
    )
