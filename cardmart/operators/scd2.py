"""Merge staged rows into the history table of a type 2 slowly changing dimension (SCD2).

Multiple batches are merged in a single pass, with the same result as merging them sequentially.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    struct,
)

from cardmart.functions.clock import clamp_timestamp
from cardmart.operators.keys import assign_surrogate_keys
from cardmart.operators.skew import (
    SkewedKeys,
    find_skewed_keys,
    salted_join,
    slice_rows,
)
from cardmart.operators.timeline import Timeline, key_min
from cardmart.schema import CLOSED, INSERTED, PARENTS, TIME_ORDER, Dimension
from cardmart.sources.frames import broadcast_if_small, union_all
from cardmart.sources.scratch import pinned, spilled

WALK_ORDER = ("load_ts", *TIME_ORDER)


class Changes(NamedTuple):
    """Counts of versions opened by a batch: `inserts` for entities with no current version, `updates` for the rest."""

    inserts: int = 0
    updates: int = 0


@dataclass(frozen=True)
class HistoryMerge:
    """The result of an SCD2 merge.

    `opened` holds the new versions, with their source batch in `opened_by`. `former` holds the previously open
    versions of the merged entities, with `is_current` marking each entity's latest. In both, `closed_by` is the batch
    that closed the version, if any. `shards` lists the shards of the entities that received a new version.
    """

    dimension: Dimension
    stored: DataFrame
    opened: DataFrame
    former: DataFrame
    changes: dict[datetime, Changes]
    shards: set[str]
    last_key: int
    heavy: SkewedKeys

    def history(self, stored: DataFrame | None = None) -> DataFrame:
        """Return the stored versions (or the given subset) with updated end dates, plus the new versions.

        An entity's first new version closes all of its open versions.
        """
        entity = self.dimension.entity
        end_dates = self.former.where(
            "is_current AND closed_by IS NOT NULL"
        ).selectExpr(entity, "end_dt AS closed_at")
        update_count = sum(counts.updates for counts in self.changes.values())
        stored = (self.stored if stored is None else stored).join(
            broadcast_if_small(end_dates, update_count), entity, "left"
        )
        updated = stored.withColumn("end_dt", coalesce("end_dt", "closed_at"))
        return union_all(
            df.selectExpr(*self.dimension.history.columns)
            for df in (updated, self.opened)
        )

    def changed_rows(self) -> DataFrame:
        """Return the post-batch state and `change` type of each version inserted or closed, per `load_ts`."""
        batches = explode(array_distinct(array("opened_by", "closed_by")))
        events = (
            union_all([self.opened, self.former])
            .withColumn("load_ts", batches)
            .where("load_ts IS NOT NULL")
        )
        return events.selectExpr(
            *(name for name in self.dimension.history.columns if name != "end_dt"),
            "IF(load_ts = closed_by, end_dt, NULL) AS end_dt",
            "load_ts",
            f"IF(load_ts = opened_by, '{INSERTED}', '{CLOSED}') AS change",
        )

    def link(
        self,
        rows: DataFrame,
        required: bool = True,
        heavy: SkewedKeys | None = None,
        through: DataFrame | None = None,
    ) -> DataFrame:
        """Add the surrogate key of the version that is current as of the end of each row's batch.

        Unmatched rows fail the job if `required` is true, and are dropped otherwise. `heavy` gives the skewed keys
        of `rows` when they differ from the merged rows. Its column may be an alternate key for the entity, resolved
        via the lookup table `through` (one row per entity). Only the versions are joined to that table.
        """
        entity = self.dimension.entity
        key = self.dimension.key
        heavy = heavy or self.heavy
        # Exclude versions opened and closed in the same batch. At most one per entity and batch bounds join fan-out.
        effective_versions = self.opened.where(
            "closed_by IS NULL OR opened_by < closed_by"
        )
        intervals = effective_versions.selectExpr(
            entity, key, "opened_by AS _from", "closed_by AS _until"
        )
        intervals = intervals.union(
            self.former.where("is_current").selectExpr(entity, key, "NULL", "closed_by")
        )
        if through is not None:
            intervals = intervals.join(
                through.select(entity, heavy.column), entity
            ).drop(entity)
            entity = heavy.column
        in_interval = expr(
            "(_from IS NULL OR _from <= load_ts) AND (_until IS NULL OR load_ts < _until)"
        )
        key_or_error = f"coalesce({key}, raise_error(concat_ws(' ', 'no current version for {entity}', string({entity}))))"
        joined = salted_join(
            rows, intervals, heavy, "left" if required else "inner", also=in_interval
        )
        return joined.withColumn(key, expr(key_or_error)).drop("_from", "_until")


def merge_history(
    history: DataFrame,
    rows: DataFrame,
    dimension: Dimension,
    last_key: int,
    heavy: SkewedKeys | None = None,
    not_before: datetime | None = None,
    shard: Column | None = None,
) -> HistoryMerge:
    """Merge `rows` in batch and time order, opening a version whenever an entity's tracked attributes change.

    A version starts at the later of its row's `load_ts` and `not_before`, and gets a surrogate key above `last_key`.
    Comparisons are null-safe, reverting to earlier values counts as a change, and entities absent from `rows` are
    unchanged. `heavy` gives the skewed entity keys, if already known, and `shard` computes an entity's storage shard.
    `history` only needs to contain the open versions of the entities in `rows`.
    """
    entity = dimension.entity
    key = dimension.key
    tracked = dimension.tracked
    rows = rows.selectExpr(entity, *tracked, *WALK_ORDER)
    open_versions = history.where("end_dt IS NULL").selectExpr(
        entity, key, *tracked, "start_dt"
    )

    # Stored versions have a null load_ts and sort first, so an entity's first row is compared with its current version.
    heavy = heavy or find_skewed_keys(rows, entity)
    timeline = Timeline.of(
        union_all([rows, open_versions]), entity, [*WALK_ORDER, key], heavy
    ).with_previous(tracked)
    version_timeline = timeline.where(
        col("load_ts").isNull() | ~struct(*tracked).eqNullSafe(col("prev1"))
    ).settled()
    versions = (
        version_timeline.with_next(["load_ts"])
        .with_running(first_change=key_min(col("load_ts")))
        .rows()
    )
    versions = pinned(
        versions.withColumn("is_first", col("prev1").isNull()).drop("prev1")
    )

    new_versions = versions.where("load_ts IS NOT NULL")
    shards = collect_set(lit("") if shard is None else shard)
    batch_stats = (
        new_versions.groupBy("load_ts")
        .agg(count_if("is_first"), count_if(~col("is_first")), shards)
        .collect()
    )
    changes = {
        batch: Changes(inserts, updates) for batch, inserts, updates, _ in batch_stats
    }
    batch_sizes = {batch: sum(counts) for batch, counts in changes.items()}

    def boundary_columns(
        batch_col: str, batch_alias: str, timestamp_alias: str
    ) -> list[Column]:
        return [
            col(batch_col).alias(batch_alias),
            clamp_timestamp(batch_col, not_before).alias(timestamp_alias),
        ]

    validity_columns = [
        *boundary_columns("load_ts", "opened_by", "start_dt"),
        *boundary_columns("next1.load_ts", "closed_by", "end_dt"),
    ]
    keyed = assign_surrogate_keys(
        new_versions.drop(key), key, [entity, *TIME_ORDER], last_key, batch_sizes
    )
    opened = keyed.select(entity, key, *tracked, *validity_columns)
    if sum(batch_sizes.values()) > slice_rows(rows.sparkSession):
        # Materialize to avoid recomputing surrogate keys for the history table, each key lookup and the change log.
        opened = spilled(opened)
    is_current = expr("next1 IS NULL OR next1.load_ts IS NOT NULL AS is_current")
    previously_open = versions.where("load_ts IS NULL").select(
        entity,
        key,
        *tracked,
        "start_dt",
        *boundary_columns("first_change", "closed_by", "end_dt"),
        is_current,
    )
    affected_shards = {name for *_, shard_names in batch_stats for name in shard_names}
    return HistoryMerge(
        dimension,
        history,
        opened,
        previously_open,
        changes,
        affected_shards,
        last_key + sum(batch_sizes.values()),
        heavy,
    )


def drop_unchanged_rows(
    rows: DataFrame, dimension: Dimension, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Drop consecutive duplicate feed rows for each entity. This does not affect the merge result.

    An entity with a parent also keeps its first row of every batch, since the parent may have a new version by then.
    """
    key = dimension.natural_key
    attributes = dimension.overwritten
    compare_columns = [*attributes, "load_ts"] if dimension in PARENTS else attributes
    timeline = Timeline.of(
        rows.select(key, *attributes, *WALK_ORDER), key, WALK_ORDER, heavy
    ).with_previous(compare_columns)
    return (
        timeline.rows()
        .where(~struct(*compare_columns).eqNullSafe(col("prev1")))
        .drop("prev1")
    )


def unseen_states(
    history: DataFrame, rows: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the first row for each combination of entity and tracked attributes that is not in `history`.

    Merging only these rows deduplicates against the full history. Stale attributes never reopen an old state, but
    a genuine reversion to earlier values is missed.
    """
    state_columns = [dimension.entity, *dimension.tracked]
    first_rows = (
        rows.groupBy(*state_columns)
        .agg(F.min(struct(*WALK_ORDER)).alias("_first"))
        .select(*state_columns, "_first.*")
    )
    known_states = history.select(struct(*state_columns).alias("_known"))
    return first_rows.join(
        known_states, struct(*state_columns) == col("_known"), "left_anti"
    )
