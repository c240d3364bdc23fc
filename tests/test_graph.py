import random
from itertools import islice

import pytest
from pyspark.sql.functions import spark_partition_id

from cardmart.operators.graph import (
    Hubs,
    _chain_shortcuts,
    connected_components,
    nearest_sources,
    personalised_pagerank,
)
from cardmart.sources.frames import literal_frame
from tests.support import settings, values

MEMBERSHIP_COLUMNS = {"node": "int", "group": "int"}


def make_chain_graph(nodes: list[int]) -> list[tuple[int, int]]:
    return [(node, i + offset) for i, node in enumerate(nodes) for offset in (0, 1)]


def make_ladder_graph(levels: int) -> list[tuple[int, int]]:
    """Build a graph without simple chains: two nodes per level, each adjacent to both nodes of neighbouring levels."""
    return [
        (2 * level + offset, level) for level in range(levels) for offset in range(4)
    ]


def make_random_graph(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(150), rng.randrange(130)) for _ in range(230)]


def distances_from(source: int, memberships: list[tuple[int, int]]) -> dict[int, int]:
    distances, frontier, depth = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        groups = {group for node, group in memberships if node in frontier}
        frontier, depth = {
            node for node, group in memberships if group in groups
        } - set(distances), depth + 1
    return distances


@pytest.mark.parametrize(
    "memberships", [make_random_graph(1), make_random_graph(2), []]
)
def test_connected_components_match_bfs_reference(spark, memberships):
    expected = {node: min(distances_from(node, memberships)) for node, _ in memberships}
    components_df = connected_components(
        literal_frame(spark, memberships, MEMBERSHIP_COLUMNS)
    )
    assert values(components_df, "node", "component") == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_long_chain_and_large_group_form_one_component(spark):
    large_group_df = spark.range(499, 100_000).selectExpr(
        "int(id) AS node", "-1 AS group"
    )
    components_df = connected_components(
        literal_frame(
            spark, make_chain_graph(list(range(500))), MEMBERSHIP_COLUMNS
        ).union(large_group_df)
    )
    assert values(components_df.groupBy("component").count(), "*") == [(0, 99_999)]


@pytest.mark.parametrize(
    ("memberships", "sources"),
    [
        (make_random_graph(3), [5, 60, 61, 149, 999]),
        (make_random_graph(4), [7]),
        (make_random_graph(5), []),
        (make_chain_graph(random.Random(0).sample(range(1, 600), 599) + [0]), [0, 30]),
        (make_chain_graph([*range(40), 0]) + [(0, 41), (99, 17)], [3]),
        (
            make_ladder_graph(20)
            + [
                (100 + node % 3, -group)
                for group in (1, 2, 3)
                for node in (group, group + 1)
            ],
            [0],
        ),
    ],
)
def test_nearest_sources_match_bfs_reference(spark, memberships, sources):
    expected = {}
    for source in sources:
        for node, distance in distances_from(source, memberships).items():
            expected[node] = min(
                expected.get(node, (distance, source)), (distance, source)
            )
    sources_df = literal_frame(
        spark, [(source,) for source in sources * 2], {"node": "int"}
    )
    nearest_df = nearest_sources(
        literal_frame(spark, memberships, MEMBERSHIP_COLUMNS), sources_df
    )
    assert values(nearest_df, "node", "distance", "source") == [
        (node, *expected[node]) for node in sorted(expected)
    ]


def test_skew_join_spreads_hub_edges_across_partitions_without_aqe(spark, as_if_large):
    edges_df = spark.range(3000).selectExpr(
        "struct(IF(id % 3 = 0, 0, id) AS name) AS origin", "id AS target"
    )
    summary_df = edges_df.where("target < 1500").groupBy("origin").count()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Hubs.of(edges_df, "origin").join(edges_df, summary_df, "left")
        partition_counts_df = (
            joined_df.where("origin.name = 0").groupBy(spark_partition_id()).count()
        )
        assert max(values(partition_counts_df, "count"))[0] < 400
        assert values(joined_df, "target", "count") == values(
            edges_df.join(summary_df, "origin", "left"), "target", "count"
        )


def test_splitting_hubs_preserves_results(spark, as_if_large):
    """Cover two hubs: group 0 has 100 nodes, and node 99 shares a separate group with each of 100 other nodes."""
    spokes = [(node, group) for group in range(100, 200) for node in (99, group)]
    memberships = [*((node, 0) for node in range(100)), *spokes]
    memberships_df = literal_frame(spark, memberships, MEMBERSHIP_COLUMNS)
    assert values(connected_components(memberships_df), "node", "component") == [
        (node, 0) for node in range(1, 200)
    ]
    nearest_df = nearest_sources(
        memberships_df, literal_frame(spark, [(5,)], {"node": "int"})
    )
    assert values(nearest_df, "node", "distance") == sorted(
        distances_from(5, memberships).items()
    )
    star_edges_df = spark.range(1, 101).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (node, target)", "1 AS weight"
    )
    scores_df = personalised_pagerank(
        star_edges_df, spark.sql("SELECT 0 AS node, 1D AS score"), 1, 0.5
    )
    assert dict(values(scores_df, "node", "score")) == pytest.approx(
        {0: 0.5} | dict.fromkeys(range(1, 101), 0.005)
    )


def test_shortcut_doubling_terminates_on_cycle(spark):
    triangle = [(a, b, 2) for a in range(3) for b in range(3) if a != b]
    shortcuts = _chain_shortcuts(
        literal_frame(
            spark, triangle, {"origin": "int", "target": "int", "length": "bigint"}
        )
    )
    assert [edges_df.count() for edges_df in islice(shortcuts, 5)] == [6, 0]


def test_pagerank_distributes_scores_by_weight_and_preserves_total(spark):
    edges = [
        ("a", "b", 1),
        ("a", "c", 2),
        ("a", "c", 1),
        ("b", "a", 1),
        ("c", "a", 3),
        ("d", "d", 1),
    ]
    initial_scores_df = literal_frame(
        spark, [("a", 1.0)], {"node": "string", "score": "double"}
    )
    scores_df = personalised_pagerank(
        literal_frame(
            spark, edges, {"node": "string", "target": "string", "weight": "int"}
        ),
        initial_scores_df,
        1,
        0.8,
    )
    assert dict(values(scores_df, "node", "score")) == pytest.approx(
        {"a": 0.2, "b": 0.2, "c": 0.6, "d": 0.0}
    )
