"""Dense, increasing and deterministic surrogate keys."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cardmart.functions.clock import timestamp
from cardmart.operators.skew import SkewedKeys, slice_rows
from cardmart.operators.timeline import Timeline, position


def assign_surrogate_keys(
    df: DataFrame,
    key_column: str,
    order_by: Sequence[str],
    last_key: int,
    batch_sizes: Mapping[datetime, int],
) -> DataFrame:
    """Assign consecutive keys starting at `last_key + 1`, ordered by `load_ts` and then `order_by`.

    `batch_sizes` must hold the exact row count of each batch. Keys depend only on row values, so they are stable
    across task retries, repartitioning and loading the batches one at a time.
    """
    sizes = {batch: size for batch, size in sorted(batch_sizes.items()) if size}
    if not sizes:
        return df.withColumn(key_column, lit(None).cast("bigint"))
    offsets = dict(zip(sizes, accumulate(sizes.values(), initial=last_key)))
    offset = coalesce(
        *(
            when(col("load_ts") == timestamp(batch), start)
            for batch, start in offsets.items()
        )
    )
    skew_threshold = slice_rows(df.sparkSession)
    large_batches = {
        offsets[batch]: size for batch, size in sizes.items() if size > skew_threshold
    }
    skewed_keys = SkewedKeys(
        "_offset", list(large_batches), sum(large_batches.values())
    )
    timeline = Timeline.of(
        df.withColumn("_offset", offset), "_offset", order_by, skewed_keys
    )
    numbered = timeline.with_running(place=position()).rows()
    return numbered.withColumn(key_column, col("_offset") + col("place")).drop(
        "_offset", "place"
    )
