import hashlib
import random
import re
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm import decontamination, window_filter
from cardmart.llm.decontamination import (
    ItemMatcher,
    SuffixAutomaton,
    benchmark_overlap,
    decontaminate,
)
from cardmart.sources.frames import literal_frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_random_text,
    collect_sorted_by_id,
    documents,
    stored,
)
from tests.support import values


def make_items_df(spark, items):
    return literal_frame(spark, items, {"item_id": "bigint", "text": "string"})


def words_of(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(texts, items, window):
    """Yield (word count, matched word count, matched item IDs) for each text by looking up every n-gram."""
    ngram_index = {}
    for item_id, item_text in items:
        words = words_of(item_text)
        for start in range(max(len(words) - window + 1, 1 if words else 0)):
            ngram_index.setdefault(words[start : start + window], set()).add(
                str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))
    for words in map(words_of, texts):
        matches = [
            (offset, n)
            for n in ngram_sizes
            for offset in range(len(words) - n + 1)
            if words[offset : offset + n] in ngram_index
        ]
        matched_positions = {
            position for offset, n in matches for position in range(offset, offset + n)
        }
        yield len(words), len(matched_positions), sorted(
            {
                matched_id
                for offset, n in matches
                for matched_id in ngram_index[words[offset : offset + n]]
            }
        )


sequences = st.lists(st.integers(0, 2), max_size=12)


@given(st.lists(sequences, max_size=4), sequences)
def test_automaton_tracks_longest_match(indexed_sequences, query):
    automaton = SuffixAutomaton()
    for sequence in indexed_sequences:
        automaton.add(sequence)
    substrings = {
        tuple(s[a:b])
        for s in indexed_sequences
        for a in range(len(s))
        for b in range(a, len(s) + 1)
    } | {()}
    expected_lengths = [
        max(end - a for a in range(end + 1) if tuple(query[a:end]) in substrings)
        for end in range(1, 13)
    ]
    assert [
        match_length for _, match_length in automaton.walk(query)
    ] == expected_lengths[: len(query)]


@settings(deadline=None)
@given(
    st.lists(st.text("abé ,", max_size=16), max_size=4),
    st.lists(st.text("aBéc ", max_size=30)),
    st.integers(1, 4),
)
def test_item_matcher_matches_brute_force(items, texts, window):
    matcher = ItemMatcher(list(map(str, range(len(items)))), items, window)
    actual = [
        (
            row["n_words"],
            sum(span["end_word"] - span["start_word"] for span in row["spans"]),
            row["item_ids"],
        )
        for row in matcher.scan(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == list(brute_force_contamination(texts, enumerate(items), window))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_single_and_sharded_automata_match_brute_force(spark, shard_bytes):
    rng = random.Random(1)
    items = [
        *enumerate(
            generate_random_text(rng, rng.randrange(3, 14), 3) for _ in range(12)
        ),
        (12, None),
        (13, "?!"),
        (2, "one"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, 60, 3) for _ in range(30)),
        generate_random_text(rng, 3000, 4),
    ]
    rows = collect_sorted_by_id(
        decontaminate(
            documents(spark, texts),
            make_items_df(spark, items),
            window=5,
            shard_bytes=shard_bytes,
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == list(
        brute_force_contamination(texts, items, 5)
    )


def test_sharded_automata_are_built_on_executors(spark, monkeypatch):
    rng = random.Random(2)
    passages = [generate_random_text(rng, 12) for _ in range(8)]
    texts = [
        " ".join([generate_random_text(rng, 20), *rng.sample(passages, index % 3)])
        for index in range(60)
    ]
    docs = documents(spark, texts)
    items_df = make_items_df(spark, enumerate(passages))
    expected = collect_sorted_by_id(decontaminate(docs, items_df))
    added_on_driver = []
    original_add = SuffixAutomaton.add
    monkeypatch.setattr(
        SuffixAutomaton,
        "add",
        lambda self, words: added_on_driver.append(words) or original_add(self, words),
    )
    rows = collect_sorted_by_id(decontaminate(docs, items_df, shard_bytes=100))
    assert added_on_driver == []
    assert rows == expected and sum(row.n_hit for row in rows) == 60 * 12
    assert (
        decontaminate(docs.where("doc_id = 0"), items_df, shard_bytes=100).first()
        == expected[0]
    )


def test_routes_texts_only_to_matching_shards_when_filter_is_saturated(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(window_filter, "MAX_CELLS", 1)
    rng = random.Random(3)
    items = list(
        enumerate(["so common", *(generate_random_text(rng, 12) for _ in range(20))])
    )
    texts = [
        f"{generate_random_text(rng, 15)} so common {items[index][1] if index < 10 else ''}"
        for index in range(120)
    ] + [generate_random_text(rng, 30)]
    with patch.object(
        decontamination, "_sharded_matches", wraps=decontamination._sharded_matches
    ) as sharded_matches_spy:
        rows = collect_sorted_by_id(
            decontaminate(
                documents(spark, texts), make_items_df(spark, items), shard_bytes=100
            )
        )
    expected = list(brute_force_contamination(texts, items, 10))
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == expected

    routed_texts_df, sharded_items_df, num_shards, *_ = (
        sharded_matches_spy.call_args.args
    )
    shard_by_item_id = dict(values(sharded_items_df, "item_id", "shard"))
    expected_routes = {
        (text, shard_by_item_id[item_id])
        for text, (_, _, item_ids) in zip(texts, expected)
        for item_id in item_ids
    }
    assert num_shards > 8 and values(routed_texts_df, "text", "shard") == sorted(
        expected_routes
    )


def test_removes_matched_passages_and_flags_heavily_contaminated_texts(spark):
    items_df = make_items_df(spark, [(7, "a b c d e f"), (None, "p q r")])
    texts = [
        "é🙂 one two three four five: B, c; d E! six",
        "a b p q r c d",
        "x a b c y",
        None,
    ]
    rows = collect_sorted_by_id(
        decontaminate(documents(spark, texts), items_df, window=4, max_coverage=0.4)
    )
    assert [
        (row.clean_text, row.longest_match, row.item_ids, row.keep) for row in rows
    ] == [
        ("é🙂 one two three four five: […]! six", 4, ["7"], True),
        ("a b […] c d", 3, [], False),
        ("x a b c y", 0, [], True),
        (None, 0, [], True),
    ]
    cleaned_df = documents(spark, [row.clean_text for row in rows])
    assert decontaminate(cleaned_df, items_df, window=4).where("n_hit > 0").isEmpty()


def test_handles_empty_tables_duplicate_rows_and_column_name_collisions(spark):
    items_df = make_items_df(spark, [(1, "a b"), (1, "a b")])
    docs = documents(spark, ["a b c"])
    assert decontaminate(docs.limit(0), items_df).collect() == []
    assert decontaminate(docs, items_df.limit(0)).first().n_hit == 0
    colliding_df = docs.union(docs).selectExpr(
        "*", "'old' AS n_hit", "1 AS _first", "2 AS _KEY", "map(1, 2) AS hit"
    )
    rows = decontaminate(colliding_df, items_df, shard_bytes=2).collect()
    assert [(row.n_hit, row["_first"], row["_KEY"]) for row in rows] == [(2, 1, 2)] * 2


def test_sample_corpus_overlap_matches_brute_force(spark, data_root):
    sf_dir = data_root / "sf0.01"
    items = [(item["item_id"], item["text"]) for item in stored(sf_dir, "benchmark")]
    texts = [
        doc["text"]
        for doc in sorted(stored(sf_dir, "documents"), key=lambda doc: doc["doc_id"])
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, item_ids in brute_force_contamination(texts, items, 10)
    ]
    assert [
        tuple(row[1:6])
        for row in collect_sorted_by_id(benchmark_overlap(spark, str(sf_dir)))
    ] == expected
    assert any(row[-1] for row in expected)
