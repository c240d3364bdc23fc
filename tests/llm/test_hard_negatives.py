import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardmart.llm.gnat import Tree, pairwise_distances
from cardmart.llm.hard_negatives import mine_hard_negatives
from cardmart.sources.frames import literal_frame

COLUMNS = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
SMALL_TASKS = {"sample_size": 200, "task_rows": 60, "leaf_rows": 8, "fanout": 3}


def brute_force_triples(rows, every, scale=256):
    points = {
        vec_id: (label, [math.floor(scale * value) for value in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    triples = []
    for anchor, (label, vector) in points.items():
        if anchor % every == 0:
            scores = {
                candidate: sum(a * b for a, b in zip(vector, point))
                for candidate, (_, point) in points.items()
            }
            ranked_ids = sorted(
                scores.keys() - {anchor},
                key=lambda candidate: (-scores[candidate], candidate),
            )
            for positive in [
                candidate for candidate in ranked_ids if points[candidate][0] == label
            ][:5]:
                in_range_ids = [
                    n
                    for n in ranked_ids
                    if 50 * scores[positive] <= 100 * scores[n] <= 95 * scores[positive]
                ]
                negatives = enumerate(
                    [
                        candidate
                        for candidate in in_range_ids
                        if points[candidate][0] != label
                    ][:3],
                    1,
                )
                triples += [
                    (anchor, positive, rank, n, scores[positive], scores[n])
                    for rank, n in negatives
                ]
    return sorted(triples)


def mine_triples(spark, rows, every, **options):
    embeddings_df = literal_frame(spark, rows, COLUMNS).selectExpr(
        "*", "1 AS id", "2 AS rank", "3 AS vector"
    )
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                embeddings_df, col("vec_id") % every == 0, **options
            ).collect(),
        )
    )


def test_annulus_search_prunes_most_leaves_without_false_negatives():
    rng = np.random.default_rng(0)
    points = rng.uniform(size=(40_000, 3))
    queries = rng.uniform(size=(50, 3))
    inner_radii = rng.uniform(0, 0.8, 50)
    tree = Tree.grow(points[:8000], 4, 6)
    leaves = tree.insert(points)
    visited = np.zeros((50, 40_000), bool)
    for leaf, rows in tree.search(
        queries, lambda rows: (inner_radii[rows], inner_radii[rows] + 0.02)
    ):
        visited[np.ix_(rows, leaves == leaf)] = True
    radial_offsets = pairwise_distances(queries, points) - inner_radii[:, None]
    assert visited[(radial_offsets >= 0) & (radial_offsets <= 0.02)].all()
    assert (
        visited[radial_offsets < 0].mean() < 0.4
        and visited[radial_offsets > 0.02].mean() < 0.4
    )


def test_triples_match_brute_force_with_ties_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    vectors = [
        (rng.integers(-6, 7, 3) / 256).tolist() if index % 3 else [0.02, 0.01, -0.01]
        for index in range(600)
    ]
    rows = [
        (index - 100, vector, int(rng.integers(4)))
        for index, vector in enumerate(vectors)
    ]
    edge_case_vectors = [
        None,
        [],
        [0.02],
        [0.0] * 3,
        [0.01] * 5,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, -math.inf, 1.0],
    ]
    rows += [
        (1001 + 7 * index, vector, 1) for index, vector in enumerate(edge_case_vectors)
    ]
    rows += [
        (None, [1.0] * 3, 1),
        (2002, [1.0] * 3, None),
        (2009, [0.02] * 3, 77),
        *rows[:50],
    ]
    assert mine_triples(spark, rows, 7, **SMALL_TASKS) == brute_force_triples(rows, 7)


def test_large_scores_are_exact_and_score_bounds_are_inclusive(spark):
    base = 2**26 + 1
    labels = {
        base: 0,
        20 * base: 0,
        19 * base + 1: 1,
        19 * base: 1,
        10 * base: 1,
        10 * base - 1: 1,
        -base: 0,
    }
    rows = [
        (vec_id, [float(value)], label)
        for vec_id, (value, label) in enumerate(labels.items())
    ]
    triples = mine_triples(spark, rows, 100, scale=1)
    assert triples == brute_force_triples(rows, 100, scale=1) and [
        triple[3] for triple in triples
    ] == [3, 4]
    with pytest.raises(ValueError, match="smaller scale"):
        mine_triples(spark, rows, 100)


def test_empty_table_returns_no_triples(spark):
    assert mine_triples(spark, [], 1) == []
