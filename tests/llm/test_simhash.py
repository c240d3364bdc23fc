import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cardmart.llm import simhash
from cardmart.llm.simhash import (
    anchor_flip_masks,
    drop_near_duplicates,
    build_index_and_probes,
    near_duplicate_groups,
    simhash_groups,
    spanning_edges,
)
from cardmart.sources.frames import literal_frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    collect_sorted_by_id,
    documents,
    split_words,
    stored,
)
from tests.support import values

UINT64_MASK = (1 << 64) - 1


def fingerprint(text):
    words = split_words(text)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]), 42)
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hashes))) for column in bit_columns
        ),
        2,
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_simhash_clusters(texts):
    fingerprints = list(map(fingerprint, texts))
    edges = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return list(
        zip(
            fingerprints,
            reference_connected_components(range(len(texts)), edges).values(),
        )
    )


def test_each_syndrome_has_one_index_anchor_and_about_170_probes():
    flip_masks = anchor_flip_masks(4)
    index_syndromes = [
        syndrome
        for side, syndrome, mask in flip_masks
        if side == 0 and mask.bit_count() <= 1
    ]
    assert sorted(index_syndromes) == list(range(32))
    assert len(flip_masks) // 32 == 171


@pytest.mark.parametrize("divided", [False, True])
@pytest.mark.parametrize("distance", [0, 1, 4, 5])
def test_spanning_edges_match_brute_force_components(spark, distance, divided):
    rng = random.Random(distance)

    def flip_random_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, distance + rng.randrange(2)) for centre in centres),
        0,
        UINT64_MASK,
        1 << 63,
    }
    fingerprints |= {
        flip_random_bits(centres[0], 3, range(32, 64)) for _ in range(600)
    }  # Make one anchor a hot key.
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    actual_edges = spanning_edges(
        literal_frame(spark, signed_rows, {"fingerprint": "bigint"}), distance, divided
    ).collect()

    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    assert reference_connected_components(
        fingerprints, [(a & UINT64_MASK, b & UINT64_MASK) for a, b in actual_edges]
    ) == reference_connected_components(fingerprints, reference_edges)
    assert len(actual_edges) < 10 * len(fingerprints)


def test_subdividing_dense_anchors_reduces_candidate_pairs(spark):
    # The low 32 bits simulate the density of billions of fingerprints; the high 32 bits are random.
    fingerprints_df = spark.range(2000).selectExpr(
        "shiftleft(xxhash64(id), 32) | pmod(xxhash64(id, 1), 4096) AS fingerprint"
    )

    def count_candidate_pairs(divided):
        index_df, probes_df = build_index_and_probes(fingerprints_df, 4, divided)
        return (
            probes_df.join(index_df.toDF("resident", "anchor"), "anchor")
            .where("resident < fingerprint")
            .count()
        )

    assert (
        0
        < 50 * count_candidate_pairs(divided=True)
        < count_candidate_pairs(divided=False)
    )


def test_tile_size_is_bounded_for_anchors_beyond_heavy_key_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(simhash, "MAX_HEAVY_KEYS", 1)
    index_df = spark.range(5000).selectExpr(
        "id AS fingerprint", "least(id DIV 1500, 2) AS anchor"
    )
    tiles_df, heavy_keys_df = simhash._tile_index(index_df)
    assert values(heavy_keys_df, "anchor", "salts") == [(2, 8)]
    tile_fingerprints = [row.residents for row in tiles_df.where("salt = 0").collect()]
    assert max(map(len, tile_fingerprints)) < 320
    assert sorted(value for tile in tile_fingerprints for value in tile) == list(
        range(5000)
    )


def test_handles_edge_case_texts_and_large_duplicate_cluster(spark, as_if_large):
    rng = random.Random(0)
    long_text = generate_random_text(rng, 4000)
    texts = [
        *EDGE_CASE_TEXTS,
        *["A b c d E f"] * 200,
        *(f"{long_text} {generate_random_text(rng, 12)}" for _ in range(8)),
        "a B  c\nd e f",
    ]
    rows = collect_sorted_by_id(simhash_groups(documents(spark, texts)))
    assert [
        (row.fingerprint & UINT64_MASK, row.component_id) for row in rows
    ] == brute_force_simhash_clusters(texts)


def test_handles_empty_input_null_ids_duplicate_rows_and_column_collisions(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
    rows = [(None, "a"), (5, "a"), (5, "a"), (6, "a"), (7, "b")]
    docs = literal_frame(spark, rows, {"doc_id": "bigint", "text": "string"})
    deduplicated_df = drop_near_duplicates(
        docs.selectExpr("*", "1 AS fingerprint", "2 AS component_id", "3 AS _duplicate")
    )
    assert values(deduplicated_df, "doc_id", "_duplicate") == [
        (None, 3),
        (5, 3),
        (5, 3),
        (7, 3),
    ]


def test_sample_corpus_matches_brute_force(spark, data_root):
    sf_dir = data_root / "sf0.001"
    expected = brute_force_simhash_clusters(
        [
            doc["text"]
            for doc in sorted(
                stored(sf_dir, "documents"), key=lambda doc: doc["doc_id"]
            )
        ]
    )
    rows = collect_sorted_by_id(near_duplicate_groups(spark, str(sf_dir)))
    assert [(row.fingerprint, row.component_id) for row in rows] == [
        (f"{fp:016x}", component_id) for fp, component_id in expected
    ]
    assert any(row.component_id != row.doc_id for row in rows)
