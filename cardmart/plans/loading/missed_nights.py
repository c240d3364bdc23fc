"""Backfill missed nightly batches after later ones have been loaded."""

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cardmart.functions.validation import is_valid
from cardmart.operators.triage import (
    CONFLICT,
    DELIVERY,
    INVALID,
    LOADED,
    OUT_OF_PERIOD,
    RESENT,
    batch_sizes,
)
from cardmart.plans.loading.facts import linked_versions
from cardmart.plans.loading.warehouse import LOAD_LOG, Warehouse
from cardmart.schema import QUARANTINE, STAGED
from cardmart.sources.frames import broadcast_if_small, union_all
from cardmart.sources.scratch import new_scratch_path
from cardmart.sources.tables import open_tables

_VERSION_COLUMNS = ("card_version_no", "terminal_version_no", "card_start_dt")


def get_delivery_order(
    batches: Sequence[datetime], missed: Sequence[int]
) -> list[datetime]:
    """Sort the batches, then swap the batch at each 1-based position in `missed` with its successor."""
    order = sorted(batches)
    for position in (position for position in missed if position < len(order)):
        order[position - 1], order[position] = order[position], order[position - 1]
    return order


def get_delivery_outcomes(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return the effective time, period and load `status` for each batch and id in `staged`.

    Loaded ids include their card and terminal version numbers. A valid id found in neither the batch's facts nor
    the quarantine counts as resent. An id is invalid only if all of its rows are invalid.
    """
    facts = union_all(
        linked_versions(period.snapshot())
        for period in warehouse.periods() or [warehouse.current()]
    )
    was_valid = f"violations IN {CONFLICT, OUT_OF_PERIOD}"
    status_candidates = [
        facts.selectExpr(
            *DELIVERY, "1 AS precedence", f"'{LOADED}' AS status", *_VERSION_COLUMNS
        ),
        warehouse.read_all_periods(QUARANTINE).selectExpr(
            *DELIVERY,
            f"IF({was_valid}, 2, 4) AS precedence",
            f"IF({was_valid}, violations, '{INVALID}') AS status",
        ),
        staged.where(is_valid()).selectExpr(
            *DELIVERY, "3 AS precedence", f"'{RESENT}' AS status"
        ),
    ]
    outcomes = (
        union_all(status_candidates)
        .groupBy(*DELIVERY)
        .agg(F.min(struct("precedence", "status", *_VERSION_COLUMNS)).alias("fate"))
    )

    loads = warehouse.read_all_periods(LOAD_LOG).join(
        staged.select("load_ts").distinct(), "load_ts", "left_semi"
    )
    loads = loads.groupBy("load_ts").agg(
        F.min(struct("load_no", "applied_ts", "period_start")).alias("first")
    )
    return outcomes.join(
        broadcast_if_small(loads, len(warehouse.completed())), "load_ts"
    ).select(
        *DELIVERY,
        "first.applied_ts",
        "first.period_start",
        *(f"fate.{name}" for name in ("status", *_VERSION_COLUMNS)),
    )


def missed_night_load(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    missed: Sequence[int] = (1, 4),
) -> DataFrame:
    """Replay the staged batches with each `missed` batch arriving one night late, and return the outcome of every id.

    Each batch takes effect at the timestamp of the latest batch delivered so far, and keeps its own `load_ts`.
    """
    source = open_tables(spark, location)
    staged = source.read(STAGED)
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    warehouse.adopt(source)
    order = get_delivery_order(list(batch_sizes(staged)), missed)
    pending = warehouse.pending(staged)
    for batch, applied_ts in zip(order, accumulate(order, max)):
        if batch in pending:
            warehouse.load_deliveries(staged, {batch: pending[batch]}, applied_ts)
    return get_delivery_outcomes(warehouse, staged)
