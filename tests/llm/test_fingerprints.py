import math
import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from cardmart.llm.fingerprints import (
    SAMPLES,
    fingerprint_similarity,
    weighted_fingerprints,
)
from cardmart.sources.frames import literal_frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    collect_sorted_by_id,
    documents,
)
from tests.support import values

# Pairs of weight vectors. The first two pairs differ only in weight, so their unweighted signatures would match.
WEIGHTS = [
    ((1, 1, 1), (9, 1, 2)),
    ((40, 3), (50, 1)),
    ((5, 2, 0, 1), (4, 0, 3, 1)),
    ((1, 0), (0, 1)),
]
TRIALS = 150


def reference_rank(word, weight, sample):
    def draw_uniforms(stream):
        bits = xxh64_intdigest(
            (xxh64_intdigest(word.encode(), 42) ^ (2 * sample + stream)).to_bytes(
                8, "little"
            ),
            42,
        )
        return [((bits >> 21 * index) % 2**21 + 0.5) / 2**21 for index in range(3)]

    (u, v, beta), (x, y, _) = draw_uniforms(0), draw_uniforms(1)
    r, c = -math.log(u * v), -math.log(x * y)
    return c / math.exp(r * (math.floor(math.log(weight) / r + beta) - beta + 1))


def test_each_sample_uses_minimum_reference_rank(spark):
    rng = random.Random(1)
    texts = [
        generate_random_text(rng, num_words, vocab_size)
        for num_words in (1, 7, 300, 2000)
        for vocab_size in (3, 200, 10**6)
    ]
    min_ranks = [
        (
            doc_id,
            [
                min(reference_rank(*entry, sample) for entry in word_counts.items())
                for sample in range(SAMPLES)
            ],
        )
        for doc_id, word_counts in enumerate(Counter(text.split()) for text in texts)
    ]
    fingerprint_expr = "array_join(transform(ranks, rank -> format_string('%04x', pmod(hash(float(rank)), 65536))), '')"
    expected_df = literal_frame(
        spark, min_ranks, {"doc_id": "bigint", "ranks": "array<double>"}
    )
    assert collect_sorted_by_id(
        weighted_fingerprints(documents(spark, texts))
    ) == collect_sorted_by_id(expected_df.selectExpr("doc_id", fingerprint_expr))


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    rows = [
        (
            case,
            trial,
            side,
            " ".join(
                Counter(
                    {f"t{trial}w{word}": n for word, n in enumerate(weights)}
                ).elements()
            ),
        )
        for case, pair in enumerate(WEIGHTS)
        for trial in range(TRIALS)
        for side, weights in enumerate(pair)
    ]
    docs = literal_frame(
        spark, rows, {"pair": "int", "trial": "int", "side": "int", "text": "string"}
    )
    pairs = weighted_fingerprints(docs, ["pair", "trial", "side"]).groupBy(
        "pair", "trial"
    )
    rates = pairs.agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    rates = rates.select("pair", fingerprint_similarity(col("a"), col("b"))).collect()
    for case, (left, right) in enumerate(WEIGHTS):
        jaccard = sum(map(min, left, right)) / sum(map(max, left, right))
        standard_error = (jaccard * (1 - jaccard) / (TRIALS * SAMPLES)) ** 0.5
        assert fmean(rate for pair, rate in rates if pair == case) == pytest.approx(
            jaccard, abs=4 * standard_error
        )


def test_fingerprints_depend_only_on_bag_of_words(spark):
    long_text = generate_random_text(random.Random(0), 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "b A a",
        "a\nB  a",
        "a b b b b b b b b",
        long_text,
        f"{long_text} {'tail ' * 60_000}",
    ]
    fingerprints = [
        row.fingerprint
        for row in collect_sorted_by_id(weighted_fingerprints(documents(spark, texts)))
    ]
    assert {len(value) for value in fingerprints} == {4 * SAMPLES}
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        13,
    ]


def test_handles_empty_tables_null_ids_duplicate_rows_and_column_name_collisions(spark):
    assert weighted_fingerprints(documents(spark, [])).collect() == []
    docs = literal_frame(
        spark,
        [(None, "a"), (1, "a"), (1, "a"), (1, "b")],
        {"term": "bigint", "text": "string"},
    )
    fingerprints_df = weighted_fingerprints(
        docs.selectExpr("*", "1 AS keys", "2 AS fingerprint"), ["term", "fingerprint"]
    )
    assert values(fingerprints_df, "term") == [(None,), (1,), (1,)]
    assert fingerprints_df.select("fingerprint").distinct().count() == 2
    assert (
        fingerprints_df.select(
            fingerprint_similarity(col("fingerprint"), lit(None).cast("string"))
        ).first()[0]
        is None
    )
