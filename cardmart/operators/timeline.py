"""Ordered window operations per key that stay parallel under data skew.

A window partitioned by card sends all rows of the service card to one task. A `Timeline` produces the same
results as that window without the bottleneck:

* Non-skewed keys use a regular window.
* Skewed keys are range-partitioned by their sort order into slices, and each slice gets its own window. State
  that crosses slice boundaries (preceding rows, running totals) is computed from one summary row per slice and
  joined back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    flatten,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from cardmart.operators.skew import SkewedKeys, find_skewed_keys
from cardmart.sources.scratch import pinned, ensure_checkpoint_root

# Limits the size of the broadcast summaries: at most one row per slice, plus one per skewed key.
MAX_SLICES = 20_000

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's rows up to the current one, or over all of them if `to_end` is set."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    to_end: bool = False

    def over(self, window: WindowSpec, up_to: int = Window.currentRow) -> Column:
        frame_end = Window.unboundedFollowing if self.to_end else up_to
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def running_sum(value: Column) -> RunningAggregate:
    """Return the running sum of non-null values."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def running_min(value: Column) -> RunningAggregate:
    """Return the running minimum of non-null values."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Return the running maximum of non-null values. For a struct led by the sort columns, this is the latest."""
    return RunningAggregate(value, F.max, greatest)


def position() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return running_sum(lit(1))


def key_row_count() -> RunningAggregate:
    """Return the total row count for each key."""
    return RunningAggregate(lit(1), F.sum, _null_safe_add, to_end=True)


def key_min(value: Column) -> RunningAggregate:
    """Return the minimum non-null value for each key."""
    return RunningAggregate(value, F.min, least, to_end=True)


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending `order` within each `key`. The order must be unique within a key."""

    key: str
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        skewed_keys: SkewedKeys | None = None,
    ) -> "Timeline":
        """Build a timeline from `df`. Pass `skewed_keys` if already known or cheaper to compute from another table."""
        # Only skewed keys need the checkpoint directory, but a missing setting should fail fast on small data too.
        ensure_checkpoint_root(df.sparkSession)
        skewed_keys = skewed_keys or find_skewed_keys(df, key)
        if not skewed_keys.values:
            return cls(key, tuple(order), df)
        is_skewed = skewed_keys.selects()
        num_slices = min(MAX_SLICES, skewed_keys.slices(df.sparkSession))
        sliced = (
            df.where(is_skewed)
            .repartitionByRange(num_slices, key, *order)
            .withColumn(_SLICE, spark_partition_id())
        )
        # Range bounds are sampled, so materialize the slices to give both downstream plans the same boundaries.
        return cls(
            key,
            tuple(order),
            df.where(col(skewed_keys.column).isNull() | ~is_skewed),
            pinned(sliced),
        )

    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE))
        )

    def where(self, condition: Column) -> "Timeline":
        return self._each(lambda df, _: df.where(condition))

    def settled(self) -> "Timeline":
        """Materialize the skewed keys' slices to avoid recomputation, since each later step reads them twice."""
        return (
            self if self.sliced is None else replace(self, sliced=pinned(self.sliced))
        )

    def with_previous(self, columns: Sequence[str], depth: int = 1) -> "Timeline":
        """Add structs `prev1` to `prev<depth>` with `columns` of the preceding rows; null before the first row."""
        payload = struct(*columns)
        lags = {f"prev{offset}": offset for offset in range(1, depth + 1)}
        partial = self._each(
            lambda df, window: df.withColumns(
                {name: lag(payload, n).over(window) for name, n in lags.items()}
            )
        )
        if self.sliced is None:
            return partial

        latest_first = Window.partitionBy(self.key, _SLICE).orderBy(
            *(desc(name) for name in self.order)
        )
        slice_tails = (
            self.sliced.withColumn("_from_end", row_number().over(latest_first))
            .where(col("_from_end") <= depth)
            .groupBy(self.key, _SLICE)
            .agg(
                collect_list(struct(*self.order, payload.alias("_row"))).alias("_tail")
            )
        )
        # Every summarized slice has at least one row, so looking back `depth` slices is always enough.
        preceding = flatten(
            collect_list("_tail").over(self._across_slices().rowsBetween(-depth, -1))
        )
        boundary_df = slice_tails.select(
            self.key,
            _SLICE,
            F.slice(sort_array(preceding, asc=False), 1, depth).alias("_before"),
        )
        row_num = row_number().over(self._inside_slice())
        return partial._stitched(
            boundary_df,
            {
                name: coalesce(name, get("_before._row", lit(n) - row_num))
                for name, n in lags.items()
            },
        )

    def with_next(self, columns: Sequence[str]) -> "Timeline":
        """Add a struct `next1` with `columns` of the following row; null after the last row."""
        payload = struct(*columns)
        partial = self._each(
            lambda df, window: df.withColumn("next1", lead(payload).over(window))
        )
        if self.sliced is None:
            return partial

        slice_heads = self.sliced.groupBy(self.key, _SLICE).agg(
            min_by(payload, struct(*self.order)).alias("_head")
        )
        boundary_df = slice_heads.select(
            self.key, _SLICE, lead("_head").over(self._across_slices()).alias("_after")
        )
        return partial._stitched(boundary_df, {"next1": coalesce("next1", "_after")})

    def with_running(self, **measures: RunningAggregate) -> "Timeline":
        """Add one column per running aggregate in `measures`."""

        def add_measures(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: measure.over(window) for name, measure in measures.items()}
            )

        partial = self._each(add_measures)
        if self.sliced is None:
            return partial

        slice_totals = self.sliced.groupBy(self.key, _SLICE).agg(
            *(
                measure.aggregate(measure.value).alias(f"_{name}")
                for name, measure in measures.items()
            )
        )
        boundary_cols, merged_cols = {}, {}
        for name, measure in measures.items():
            summary_col = col(f"_{name}")
            boundary_cols[f"_{name}"] = replace(measure, value=summary_col).over(
                self._across_slices(), up_to=-1
            )
            merged_cols[name] = (
                summary_col if measure.to_end else measure.merge(summary_col, col(name))
            )
        return partial._stitched(slice_totals.withColumns(boundary_cols), merged_cols)

    def with_dense_rank(self, name: str) -> "Timeline":
        """Add a dense rank over all sort columns except the last, which is only a tiebreaker."""
        rank_cols = self.order[:-1]
        partial = self._each(
            lambda df, window: df.withColumn(
                name, dense_rank().over(window.orderBy(*rank_cols)).cast("bigint")
            )
        )
        if self.sliced is None:
            return partial

        distinct_values = self.sliced.select(
            self.key, _SLICE, struct(*rank_cols).alias("_value")
        ).distinct()
        slice_stats = distinct_values.groupBy(self.key, _SLICE).agg(
            count("*").alias("_ranks"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        # A value that spans a slice boundary was already ranked in the previous slice.
        spans_boundary = (
            lag("_high").over(self._across_slices()).eqNullSafe(col("_low")).cast("int")
        )
        rank_counts = slice_stats.withColumn("_new", col("_ranks") - spans_boundary)
        offset = F.sum("_new").over(self._across_slices()) - col("_ranks")
        boundary_df = rank_counts.select(self.key, _SLICE, offset.alias("_ranked"))
        return partial._stitched(boundary_df, {name: col(name) + col("_ranked")})

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(self.key, _SLICE).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(_SLICE)

    def _each(
        self, transform: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> "Timeline":
        """Apply `transform` per key to non-skewed keys and per slice to skewed keys."""
        whole = transform(self.whole, Window.partitionBy(self.key).orderBy(*self.order))
        sliced = (
            None
            if self.sliced is None
            else transform(self.sliced, self._inside_slice())
        )
        return replace(self, whole=whole, sliced=sliced)

    def _stitched(
        self, boundary_df: DataFrame, merged_cols: dict[str, Column]
    ) -> "Timeline":
        """Merge per-slice results with the cross-slice state in `boundary_df` using a broadcast join."""
        temp_cols = [
            name for name in boundary_df.columns if name not in (self.key, _SLICE)
        ]
        joined = self.sliced.join(broadcast(boundary_df), [self.key, _SLICE], "left")
        return replace(self, sliced=joined.withColumns(merged_cols).drop(*temp_cols))
