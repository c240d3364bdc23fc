"""Graph algorithms as iterative joins and aggregations. No step enumerates a group's pairs or collects a node's edges.

Several take `memberships`: (`node`, `group`) columns of the same type, where all nodes in a group are one hop apart.
Hubs are detected by sampling, and their edges are spread across tasks with a salted join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from cardmart.operators.grouping import join_summary
from cardmart.operators.skew import SkewedKeys, find_skewed_keys, salted_join
from cardmart.sources.frames import union_all
from cardmart.sources.scratch import pinned, spilled

# Number of iterations a plan may accumulate before its lineage is truncated.
STEPS_PER_CHECKPOINT = 5
DOUBLINGS_PER_CHECKPOINT = 2


@dataclass(frozen=True)
class Hubs:
    """Skewed values of `key` with too many edges for one task. They are tracked by hash, so the key may be a struct."""

    key: str
    hashes: SkewedKeys

    @classmethod
    def of(cls, edges: DataFrame, key: str, at_most: int | None = None) -> "Hubs":
        return cls(
            key,
            find_skewed_keys(
                edges.select(xxhash64(key).alias("_hash")), "_hash", at_most=at_most
            ),
        )

    def join(
        self, edges: DataFrame, summary: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join edges to a table with few rows per key, salting hubs to spread their edges across tasks."""
        if not self.hashes.values:
            return join_summary(edges, summary, self.key, how)
        # Equal numbers of different types hash differently, so cast both sides to the key type of `edges`.
        key_hash = xxhash64(
            col(self.key).cast(edges.schema[self.key].dataType.simpleString())
        )
        hashed_edges, lookup = (
            df.withColumn("_hash", key_hash) for df in (edges, summary)
        )
        lookup = lookup.withColumnRenamed(self.key, "_hub")
        joined = salted_join(
            hashed_edges,
            lookup,
            self.hashes,
            how,
            col(self.key) == col("_hub"),
            edges.columns,
        )
        return joined.drop("_hash", "_hub")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`. The minimum nodes themselves are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a chain of length n converges in about log(n) iterations.
    """

    def get_min_parents(edges: DataFrame, key: str) -> DataFrame:
        return edges.groupBy(col("node").alias(key)).agg(F.min("parent").alias("least"))

    groups = memberships.groupBy("group").agg(
        F.min("node").alias("parent"), F.max("node").alias("greatest")
    )
    stars = Hubs.of(memberships, "group").join(
        memberships, groups.where("parent != greatest")
    )
    edges = spilled(stars.where("node != parent").select("node", "parent"))
    edge_count = edges.count()
    while True:
        parent_hubs, node_hubs = (
            Hubs.of(edges, key, edge_count) for key in ("parent", "node")
        )
        large_star = parent_hubs.join(
            edges, get_min_parents(edges, "parent"), "left"
        ).selectExpr(
            "node", "coalesce(least, parent) AS parent", "least IS NOT NULL AS moved"
        )
        small_star = node_hubs.join(
            large_star, get_min_parents(large_star, "node")
        ).selectExpr(
            "IF(parent = least, node, parent) AS node",
            "least AS parent",
            "moved OR parent != least AS moved",
        )
        edges = spilled(
            small_star.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        if edges.where("moved").isEmpty():
            return edges.selectExpr("node", "parent AS component")


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its `distance` for each reachable `node`. Ties go to the smallest source.

    Labels propagate from a frontier for a few steps, then propagation restarts from the vertices that just improved,
    until none remain. To avoid one step per edge on long chains, shortcuts of doubling length are added as the
    search proceeds. Each shortcut represents a real path, so results are unaffected.
    """
    sources = pinned(
        sources.selectExpr(f"{_vertex('node')} AS origin", "node AS source").distinct()
    )
    edges = _build_edges(memberships).union(sources.selectExpr("origin", "origin", "0"))
    bidirectional_with_loops = "stack(4, a, b, length, b, a, length, a, a, 0L, b, b, 0L) AS (origin, target, length)"
    arcs = spilled(edges.selectExpr(bidirectional_with_loops).distinct())
    shortcuts = _chain_shortcuts(arcs.where("length > 0"))
    hubs = Hubs.of(arcs, "origin")

    # A zero-length self-loop preserves each vertex's label. Ties go to the earliest step, so a label records the
    # step in which it last improved.
    labels = frontier = sources.selectExpr(
        "origin", "struct(0L AS length, source, 0 AS step) AS label"
    )
    for step in count(1):
        label_step = f"IF(length = 0, label.step, {step})"
        best_label = expr(
            f"min(struct(label.length + length AS length, label.source, {label_step} AS step)) AS label"
        )
        frontier = (
            hubs.join(arcs, frontier)
            .groupBy(col("target").alias("origin"))
            .agg(best_label)
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            labels = spilled(
                labels.union(frontier)
                .groupBy("origin")
                .agg(F.min("label").alias("label"))
            )
            frontier = labels.where(f"label.step = {step}")
            if frontier.isEmpty():
                break
            arcs = union_all([arcs, *islice(shortcuts, DOUBLINGS_PER_CHECKPOINT)])
    reached = labels.where("NOT origin.is_group")
    return reached.selectExpr(
        "origin.name AS node", "int(label.length DIV 2) AS distance", "label.source"
    )


def _vertex(column: str, is_group: bool = False) -> str:
    return f"struct({is_group} AS is_group, {column} AS name)"


def _build_edges(memberships: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`, `length`) in half hops. Pairs connect directly, larger groups through a group vertex."""
    members = pinned(memberships.distinct())
    groups = members.groupBy("group").agg(
        expr("min(node) AS low"), expr("max(node) AS high"), expr("count(*) AS size")
    )
    pairs = groups.where("size = 2").selectExpr(
        f"{_vertex('low')} AS a", f"{_vertex('high')} AS b", "2L AS length"
    )
    large_group_members = Hubs.of(members, "group").join(
        members, groups.where("size > 2")
    )
    return pairs.union(
        large_group_members.selectExpr(
            _vertex("node"), _vertex("group", is_group=True), "1"
        )
    )


def _chain_shortcuts(arcs: DataFrame) -> Iterator[DataFrame]:
    """Yield arcs that span 2, 4, 8, ... edges through degree-2 vertices, at most two per vertex in each round."""
    chain_vertices = arcs.groupBy("origin").count().where("count = 2").drop("count")
    walks = (
        Hubs.of(arcs, "origin")
        .join(arcs, chain_vertices)
        .selectExpr("*", "target AS second", "origin AS penultimate")
    )
    # Any longer walk must have traversed a cycle. This also bounds the number of walks.
    max_length = 2 * chain_vertices.count()
    while not walks.isEmpty():
        tails = walks.selectExpr(
            "origin AS target", "struct(target, length, second, penultimate) AS tail"
        )
        extended = (
            Hubs.of(walks, "target", max_length)
            .join(walks, tails)
            .where("penultimate != tail.second")
        )
        doubled = extended.selectExpr(
            "origin",
            "tail.target",
            "length + tail.length AS length",
            "second",
            "tail.penultimate",
        )
        walks = spilled(doubled.where(col("length") <= max_length))
        yield walks.select("origin", "target", "length")


def personalised_pagerank(
    arcs: DataFrame, initial_scores: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Run personalised PageRank for a fixed number of steps.

    `arcs` lead from a `node` to a `target` with a `weight`, and `initial_scores` gives the seed nodes a `score`. In
    each step, a node distributes its score to its targets by weight. Its new score is `damping` times its incoming
    contributions plus `1 - damping` times its initial score. Returns the `score` of every `node`.
    """
    totals = pinned(arcs.groupBy("node").agg(F.sum("weight").alias("total")))
    hubs = Hubs.of(arcs, "node")
    transitions = pinned(
        hubs.join(arcs, totals).selectExpr("node", "target", "weight / total AS share")
    )
    initial_scores = scores = pinned(initial_scores)
    restart = initial_scores.select(
        "node", ((1 - damping) * col("score")).alias("score")
    )
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            scores = pinned(scores)
        contributions = hubs.join(transitions, scores).select(
            col("target").alias("node"),
            (damping * expr("share * score")).alias("score"),
        )
        scores = (
            contributions.union(restart)
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )
    return totals.join(scores, "node", "left").selectExpr(
        "node", "coalesce(score, 0D) AS score"
    )
