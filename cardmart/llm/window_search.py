"""Exact maximum inner product search over integer vectors within a score window, using a distributed `gnat.Tree`.

An extra coordinate lifts every vector onto a sphere, where a higher score means a shorter distance (Bachrach et
al., "Speeding Up the Xbox Recommender System Using a Euclidean Transformation", 2014). A window is then an annulus.

The top-level tree partitions the rows into regions, with split points from a sample and ranges from all rows.
Queries are routed only to the regions it cannot prune. Each task then builds a subtree over a bounded cell of
rows and computes exact scores on the unpruned leaves for a bounded block of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardmart.llm.gnat import Tree
from cardmart.sources.scratch import spilled

# Scores must fit in 64 bits. Below the second limit, they are also exact in floating point.
MAX_SQUARED_NORM = 2.0**62
_EXACT_FLOAT_LIMIT = 2.0**52

# Annuli are widened by this fraction of the sphere's radius, which far exceeds any rounding error in a distance.
_TOLERANCE = 1e-5

# Regions with this few sampled rows are not split, so the sample size bounds the top-level tree and region tables.
_MIN_SAMPLED_ROWS = 32
_ROUTED_ROWS = 1024

_RANGES_SCHEMA = "node bigint, split int, child int, low double, high double"
_MATCHES_SCHEMA = "query_id bigint, window int, id bigint, score bigint"


@dataclass(frozen=True)
class Sphere:
    """The sphere onto which all vectors of up to `dimensions` components are lifted."""

    dimensions: int
    squared_radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert integer vectors to zero-padded matrix rows, using a dtype that keeps their products exact."""
        lengths = pc.list_value_length(vectors).to_numpy()
        rows = np.zeros(
            (len(lengths), self.dimensions),
            float if self.squared_radius < _EXACT_FLOAT_LIMIT else np.int64,
        )
        rows[np.arange(self.dimensions) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return rows

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [rows, np.sqrt(np.maximum(self.squared_radius - _squared_norms(rows), 0))]
        )

    def annuli(
        self, squared_norms: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner and outer radii around each query where lifted vectors score from `low` to `high`."""
        margin = _TOLERANCE * (math.sqrt(self.squared_radius) + 1)
        inner, outer = (
            np.sqrt(np.maximum(squared_norms + self.squared_radius - 2.0 * bound, 0))
            for bound in (high, low)
        )
        return inner - margin, outer + margin


@dataclass(frozen=True)
class _Windows:
    """Flattened windows for a batch of queries. `owners` is each one's query row, `places` its index in that query."""

    vectors: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table | pa.RecordBatch, sphere: Sphere) -> "_Windows":
        counts = pc.list_value_length(queries["windows"]).to_numpy()
        query_rows = np.repeat(np.arange(len(counts)), counts)
        windows = pc.list_flatten(queries["windows"])
        positions = np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)
        low, high = (
            pc.struct_field(windows, bound).to_numpy() for bound in ("low", "high")
        )
        return cls(
            sphere.matrix(queries["vector"]),
            *(values[low <= high] for values in (query_rows, positions, low, high)),
        )

    def search(
        self, tree: Tree, sphere: Sphere, low: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the leaves where each window may score at least `low`. The caller may increase `low` while iterating."""
        points = np.column_stack(
            [self.vectors[self.owners], np.zeros(len(self.owners))]
        )
        squared_norms = _squared_norms(points)
        return tree.search(
            points,
            lambda rows: sphere.annuli(squared_norms[rows], low[rows], self.high[rows]),
        )


@dataclass(frozen=True)
class VectorIndex:
    """An index of rows with a unique `id`, a `label`, an integer `vector` and a `region` of the top-level `tree`.

    `regions` holds the number of `cells` that each region's rows are hash-partitioned into.
    """

    rows: DataFrame
    regions: DataFrame
    sphere: Sphere
    tree: Tree
    task_rows: int
    leaf_rows: int
    fanout: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        sample_size: int = 20_000,
        task_rows: int = 16_384,
        leaf_rows: int = 512,
        fanout: int = 8,
    ) -> "VectorIndex":
        """Index all rows in three scans, collecting at most `sample_size` of them to choose split points.

        Each task gets at most about `task_rows` rows and as many windows, regardless of duplicate vectors.
        """
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
        count, dimensions, squared_radius = rows.agg(
            F.count("*"), F.max(size("vector")), F.max(squared_norm)
        ).first()
        sphere = Sphere(dimensions or 0, squared_radius or 0.0)
        if sphere.squared_radius >= MAX_SQUARED_NORM:
            raise ValueError(
                "the vectors are too long for 64-bit scores; use a smaller scale"
            )

        bucket = pmod(xxhash64("id"), lit(max(count, 1)))
        sample = (
            rows.where(bucket < sample_size)
            .orderBy(bucket, "id")
            .limit(sample_size)
            .select("vector")
            .toArrow()
        )
        target_regions = max(
            count / task_rows, rows.sparkSession.sparkContext.defaultParallelism
        )
        region_size = max(len(sample) / target_regions, _MIN_SAMPLED_ROWS)
        tree = Tree.grow(
            sphere.lifted(sphere.matrix(sample["vector"])), region_size, fanout
        )

        # Compute regions and ranges in one pass so they stay consistent however rounding breaks a tie.
        schema = _schema_with(
            rows, region="bigint", ranges=f"array<struct<{_RANGES_SCHEMA}>>"
        )
        assigned = spilled(
            rows.mapInArrow(partial(_place, sphere=sphere, tree=tree), schema)
        )
        ranges = (
            assigned.select(inline("ranges"))
            .groupBy("node", "split", "child")
            .agg(F.min("low"), F.max("high"))
        )
        for node_id, split, child, low, high in ranges.collect():
            (
                tree.nodes[node_id].low[split, child],
                tree.nodes[node_id].high[split, child],
            ) = (low, high)
        regions = spilled(
            assigned.groupBy("region").agg(
                ceil(F.count("*") / task_rows).alias("cells")
            )
        )
        return cls(
            assigned.drop("ranges"), regions, sphere, tree, task_rows, leaf_rows, fanout
        )

    def best_matches(
        self, queries: DataFrame, count: int, same_label: bool
    ) -> DataFrame:
        """Find each window's top `count` other rows with the same or a different label, by descending score, then id.

        `queries` are indexed `rows` with an array of `windows`, each an inclusive `low` to `high` score range. Returns
        `query_id`, `window` (0-based index), `rank`, `id` and `score`. Each query first probes its own cell, and the
        results narrow its windows for the full tree search.
        """
        probe_matches = self._search(
            queries.withColumn("is_probe", lit(True)), count, same_label
        )
        thresholds = probe_matches.where(col("rank") == count).groupBy(
            col("query_id").alias("id")
        )
        thresholds = thresholds.agg(
            map_from_entries(collect_list(struct("window", "score"))).alias("floors")
        )
        narrowed = transform(
            "windows",
            lambda w, i: w.withField("low", greatest(w["low"], col("floors")[i])),
        )
        queries = (
            queries.join(thresholds, "id", "left")
            .withColumn("windows", narrowed)
            .drop("floors", "region")
        )

        schema = _schema_with(queries, regions="array<bigint>")
        routed = spilled(
            queries.mapInArrow(
                partial(_route_queries, sphere=self.sphere, tree=self.tree), schema
            )
        )
        region_queries = routed.withColumn("region", explode("regions")).drop("regions")
        return self._search(
            region_queries.withColumn("is_probe", lit(False)), count, same_label
        )

    def _search(
        self, region_queries: DataFrame, count: int, same_label: bool
    ) -> DataFrame:
        """Search every cell of a region with each block of its queries. A probe searches only its own cell."""
        is_probe = col("is_probe")
        own_cell = pmod(xxhash64("id"), "cells")
        load = F.sum(size("windows") / when(is_probe, col("cells")).otherwise(1))
        by_region = region_queries.join(broadcast(self.regions), "region").groupBy(
            "region", "cells"
        )
        grid = broadcast(
            spilled(
                by_region.agg(
                    greatest(ceil(load / self.task_rows), lit(1)).alias("blocks")
                )
            )
        )

        cells = when(is_probe, array(own_cell)).otherwise(
            sequence(lit(0), col("cells") - 1)
        )
        query_df = region_queries.join(grid, "region").withColumn(
            "cell", explode(cells)
        )
        query_df = query_df.withColumn("block", pmod(F.hash("id"), "blocks"))
        index_df = self.rows.join(grid, "region").withColumn("cell", own_cell)
        index_df = index_df.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )

        def group_by_task(rows: DataFrame, *columns: str) -> GroupedData:
            task = struct("region", "cell", "block").alias("task")
            return rows.select(
                task, *(col(name).alias(name) for name in columns)
            ).groupBy("task")

        options = {
            "sphere": self.sphere,
            "leaf_rows": self.leaf_rows,
            "fanout": self.fanout,
        }
        search = partial(_search_cell, count=count, same_label=same_label, **options)
        cogrouped = group_by_task(index_df, "id", "label", "vector").cogroup(
            group_by_task(query_df, "id", "label", "vector", "windows")
        )
        matches = cogrouped.applyInArrow(
            lambda rows, queries: search(rows, queries), _MATCHES_SCHEMA
        )
        rank = row_number().over(
            Window.partitionBy("query_id", "window").orderBy(desc("score"), "id")
        )
        return matches.withColumn("rank", rank).where(col("rank") <= count)


def _schema_with(rows: DataFrame, **types: str) -> StructType:
    return rows.withColumns(
        {name: lit(None).cast(type_) for name, type_ in types.items()}
    ).schema.toNullable()


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.square(rows, dtype=float).sum(axis=1)


def _place(
    batches: Iterator[pa.RecordBatch], sphere: Sphere, tree: Tree
) -> Iterator[pa.RecordBatch]:
    """Assign each row a `region`. The first row of each batch also holds the tree's `ranges` accumulated so far."""
    range_type = pa.struct(
        {
            "node": pa.int64(),
            "split": pa.int32(),
            "child": pa.int32(),
            "low": "f8",
            "high": "f8",
        }
    )
    for batch in filter(len, batches):
        regions = tree.insert(sphere.lifted(sphere.matrix(batch["vector"])))
        ranges = [
            (node_id, split, child, node.low[split, child], node.high[split, child])
            for node_id, node in tree.nodes.items()
            for split, child in np.argwhere(np.isfinite(node.low))
        ]
        ranges_column = pa.array(
            [ranges, *[None] * (len(batch) - 1)], pa.list_(range_type)
        )
        yield batch.append_column("region", pa.array(regions)).append_column(
            "ranges", ranges_column
        )


def _route_queries(
    batches: Iterator[pa.RecordBatch], sphere: Sphere, tree: Tree
) -> Iterator[pa.RecordBatch]:
    """Add each query's candidate `regions`: those the top-level tree cannot prune for at least one of its windows."""
    for batch in (
        source.slice(i, _ROUTED_ROWS)
        for source in batches
        for i in range(0, len(source), _ROUTED_ROWS)
    ):
        windows, leaves, query_masks = _Windows.of(batch, sphere), [], []
        for leaf, rows in windows.search(tree, sphere, windows.low):
            leaves.append(leaf)
            query_masks.append(
                np.bincount(windows.owners[rows], minlength=len(batch)) > 0
            )
        leaves, leaf_masks = (
            np.array(leaves, np.int64),
            np.array(query_masks, bool).reshape(len(leaves), len(batch)).T,
        )
        yield batch.append_column(
            "regions",
            pa.array([leaves[mask] for mask in leaf_masks], pa.list_(pa.int64())),
        )


def _search_cell(
    rows: pa.Table,
    queries: pa.Table,
    count: int,
    same_label: bool,
    sphere: Sphere,
    leaf_rows: int,
    fanout: int,
) -> pa.Table:
    """Build a cell's subtree and return its top `count` rows for each window."""
    ids = rows["id"].to_numpy()
    vectors = sphere.matrix(rows["vector"])
    windows = _Windows.of(queries, sphere)
    points = sphere.lifted(vectors)
    tree = Tree.grow(points, leaf_rows, fanout)
    leaves = tree.insert(points)
    label_set = pc.unique(rows["label"])
    query_ids = queries["id"].to_numpy()[windows.owners]
    labels, query_labels = (
        pc.index_in(side["label"], label_set).fill_null(-1).to_numpy()
        for side in (rows, queries)
    )

    # Until a window has `count` matches, its last slot holds a sentinel that scores just below it and wins all ties.
    best_scores = np.repeat(windows.low[:, None] - 1, count, axis=1)
    best_ids = np.full(best_scores.shape, np.iinfo(np.int64).min)
    id_order = np.argsort(ids)
    for leaf, active in windows.search(tree, sphere, best_scores[:, -1]):
        members = id_order[leaves[id_order] == leaf]
        query_rows, inverse = np.unique(windows.owners[active], return_inverse=True)
        # Score in chunks, since a leaf of duplicate vectors can be arbitrarily large.
        for chunk in np.split(members, range(leaf_rows, len(members), leaf_rows)):
            scores = (windows.vectors[query_rows] @ vectors[chunk].T).astype(np.int64)[
                inverse
            ]
            thresholds = best_scores[active, -1:] - (ids[chunk] < best_ids[active, -1:])
            active_idx, chunk_idx = np.nonzero(
                (scores > thresholds) & (scores <= windows.high[active, None])
            )
            window, row = active[active_idx], chunk[chunk_idx]
            is_match = (
                (labels[row] == query_labels[windows.owners[window]]) == same_label
            ) & (ids[row] != query_ids[window])
            _merge_top_k(
                best_scores,
                best_ids,
                window[is_match],
                scores[active_idx, chunk_idx][is_match],
                ids[row[is_match]],
            )

    filled = np.nonzero(best_scores >= windows.low[:, None])
    columns = [
        query_ids[filled[0]],
        windows.places[filled[0]].astype(np.int32),
        best_ids[filled],
        best_scores[filled],
    ]
    return pa.table(columns, names=["query_id", "window", "id", "score"])


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    windows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
):
    """Merge candidates into each window's sorted top-k results, in place."""
    changed = np.unique(windows)
    count = best_scores.shape[1]
    windows = np.append(windows, changed.repeat(count))
    scores = np.append(scores, best_scores[changed])
    ids = np.append(ids, best_ids[changed])
    order = np.lexsort((ids, -scores, windows))
    top_k = order[np.searchsorted(windows[order], changed)[:, None] + np.arange(count)]
    best_scores[changed], best_ids[changed] = scores[top_k], ids[top_k]
