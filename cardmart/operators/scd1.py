"""Upsert staged rows into a type 1 slowly changing dimension (SCD1)."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, lag, lead, struct, when

from cardmart.functions.clock import clamp_timestamp
from cardmart.operators.grouping import last_row_per_group
from cardmart.schema import INSERTED, TIME_ORDER, UPDATED, Dimension
from cardmart.sources.frames import broadcast_if_small, union_all


def changed_states(
    stored: DataFrame,
    rows: DataFrame,
    dimension: Dimension,
    not_before: datetime | None = None,
    is_even: bool = False,
) -> DataFrame:
    """Detect changes across batches, returning the post-batch state of each changed entity per `load_ts`.

    Each batch is deduplicated to the latest row per entity. A new entity is inserted and gets `create_dt`; an
    existing one is updated and gets `update_dt` if any attribute differs under null-safe comparison. Both timestamps
    are the later of `load_ts` and `not_before`. `change` holds the change type, and `is_last` marks an entity's
    final state.

    Set `is_even` to save a shuffle when the rows are not skewed, i.e. no entity is too large for one task.
    """
    key = dimension.natural_key
    attributes = dimension.overwritten
    stored = stored.selectExpr(key, *attributes, "create_dt")
    rows = rows.selectExpr(key, "load_ts", *TIME_ORDER, *attributes)
    if is_even:
        next_load_ts = lead("load_ts").over(
            Window.partitionBy(key).orderBy("load_ts", *TIME_ORDER)
        )
        combined = union_all([stored, rows]).withColumn(
            "superseded", next_load_ts == col("load_ts")
        )
        states = combined.where("superseded IS NOT TRUE").drop(
            "superseded", *TIME_ORDER
        )
    else:
        states = union_all(
            [
                stored,
                last_row_per_group(rows, [key, "load_ts"], TIME_ORDER).drop(
                    *TIME_ORDER
                ),
            ]
        )

    # Each entity now has one row per batch. Its stored row has a null load_ts, so it sorts first.
    entity_window = Window.partitionBy(key).orderBy("load_ts")
    values = struct(*attributes)
    effective_ts = clamp_timestamp("load_ts", not_before)
    created_ts = first(coalesce("create_dt", effective_ts)).over(entity_window)
    lagged = states.withColumns(
        {"before": lag(values).over(entity_window), "create_dt": created_ts}
    )
    is_update = col("before").isNotNull()
    return lagged.where(
        col("load_ts").isNotNull() & ~values.eqNullSafe(col("before"))
    ).select(
        *states.columns,
        when(is_update, effective_ts).alias("update_dt"),
        when(is_update, UPDATED).otherwise(INSERTED).alias("change"),
        lead("load_ts").over(entity_window).isNull().alias("is_last"),
    )


def overwritten(
    stored: DataFrame, changes: DataFrame, key: str, change_count: int
) -> DataFrame:
    """Upsert `changes` into `stored`, replacing rows that match on `key`."""
    unchanged = stored.join(
        broadcast_if_small(changes.select(key), change_count), key, "left_anti"
    )
    return unchanged.unionByName(changes.select(*stored.columns))
