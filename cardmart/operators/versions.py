"""Queries on SCD Type 2 history tables: current versions, version numbers and point-in-time views."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardmart.functions.clock import timestamp
from cardmart.operators.grouping import last_row_per_group
from cardmart.operators.timeline import Timeline, position
from cardmart.schema import Dimension


def current_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each entity's open version. If an earlier load left several open, use the highest surrogate key."""
    return last_row_per_group(
        history.where(col("end_dt").isNull()).drop("end_dt"),
        [dimension.entity],
        [dimension.key],
    )


def versions_as_of(
    history: DataFrame, dimension: Dimension, as_of: datetime | None
) -> DataFrame:
    """Return each entity's version effective at `as_of`, as recorded in the warehouse at that time."""
    as_of_ts = timestamp(as_of)
    is_effective = (col("start_dt") <= as_of_ts) & (
        col("end_dt").isNull() | (col("end_dt") > as_of_ts)
    )
    return last_row_per_group(
        history.where(is_effective).drop("start_dt", "end_dt"),
        [dimension.entity],
        [dimension.key],
    )


def version_chains(history: DataFrame, dimension: Dimension) -> Timeline:
    """Return a timeline of each entity's versions, ordered by surrogate key."""
    return Timeline.of(history, dimension.entity, [dimension.key])


def with_version_no(
    history: DataFrame, dimension: Dimension, output_col: str = "version_no"
) -> DataFrame:
    """Add a 1-based version number within each entity."""
    return (
        version_chains(history, dimension)
        .with_running(**{output_col: position()})
        .rows()
    )
