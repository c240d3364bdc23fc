"""Per-group operations that are robust to data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, ordered by `order_by`.

    Uses an aggregate instead of a window function, so large groups are partially aggregated before the shuffle.
    """
    other_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    last_row = expr(f"max(struct({', '.join([*order_by, *other_columns])})) AS _last")
    return df.groupBy(*keys).agg(last_row).selectExpr(*keys, "_last.*")


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate that has one row per non-null `key`.

    Adaptive query execution splits a skewed key only if both sides of the join come directly from a shuffle, and an
    aggregate on the join key is not reshuffled. Wrapping the key in a struct costs one extra shuffle of the small
    side but enables skew join handling.
    """
    wrapped = summary.withColumn("_key", struct(key)).drop(key)
    return df.join(wrapped, struct(key) == col("_key"), how).drop("_key")
