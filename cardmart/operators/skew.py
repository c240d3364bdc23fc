"""Skewed key detection and salted joins.

Skew is estimated from a sample, since the choice of skewed keys affects only performance, never results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SLICE_ROWS_SETTING = "spark.cardmart.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Any key outside the top 10,000 holds under 0.01% of the rows and gets no skew handling.
MAX_HEAVY_KEYS = 10_000
MAX_SALTS = 1_024

_SAMPLES_PER_SLICE = 32


def slice_rows(spark: SparkSession) -> int:
    """Return the number of rows per key that a single task is expected to handle."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class SkewedKeys:
    """Keys with too many rows for one task, selected by the predicate `column IN values`.

    `column` is usually the key itself, but may be any column that selects all rows of the same keys and allows
    earlier filtering. `rows` is the estimated total row count of those keys.
    """

    column: str
    values: Sequence = ()
    rows: int = 0

    def selects(self) -> Column:
        return col(self.column).isin(list(self.values))

    def slices(self, spark: SparkSession) -> int:
        """Return the number of tasks to distribute the skewed rows across."""
        return math.ceil(self.rows / slice_rows(spark))


def find_skewed_keys(
    df: DataFrame,
    key: str,
    through: DataFrame | None = None,
    at_most: int | None = None,
) -> SkewedKeys:
    """Estimate which values of `key` exceed the `slice_rows` threshold.

    If the key is in a lookup table, pass that table as `through`; only the sample is joined to it, on their common
    columns. `at_most` is an optional upper bound on the row count, used to skip the scan for small inputs.
    """
    if at_most is not None and at_most <= slice_rows(df.sparkSession):
        return SkewedKeys(key)
    return find_skewed_keys_by_column(df, [key], through)[key]


def find_skewed_keys_by_column(
    df: DataFrame, keys: Sequence[str], through: DataFrame | None = None
) -> dict[str, SkewedKeys]:
    """Estimate the skewed keys of several columns from a single sample. See `find_skewed_keys`."""
    threshold = slice_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SLICE / threshold)
    sample = df.sample(fraction, seed=0)
    if through is not None:
        sample = sample.join(
            through, [name for name in through.columns if name in df.columns], "left"
        )
    grouped = (
        sample.groupingSets([[key] for key in keys], *keys)
        if len(keys) > 1
        else sample.groupBy(*keys)
    )
    key_counts = grouped.agg(count("*").alias("_size")).where(
        f"_size > {threshold * fraction}"
    )
    top_counts = key_counts.orderBy(desc("_size")).take(MAX_HEAVY_KEYS * len(keys))

    def build_skewed_keys(key: str) -> SkewedKeys:
        key_rows = [row for row in top_counts if row[key] is not None][:MAX_HEAVY_KEYS]
        return SkewedKeys(
            key,
            [row[key] for row in key_rows],
            int(sum(row["_size"] for row in key_rows) / fraction),
        )

    return {key: build_skewed_keys(key) for key in keys}


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    skewed_keys: SkewedKeys,
    how: str = "inner",
    also: Column | None = None,
    spread_by: Sequence[str] = ("trans_id",),
) -> DataFrame:
    """Inner or left join `df` to `lookup_df` on `skewed_keys.column` and the optional extra condition `also`.

    Rows with a skewed key are salted with a hash of their `spread_by` columns to distribute them across tasks.
    The lookup rows for that key are replicated once per salt value.
    """
    join_key = skewed_keys.column
    conditions = [col(join_key) == col("_key"), *([] if also is None else [also])]
    if skewed_keys.values:
        num_salts = (
            when(
                skewed_keys.selects(),
                min(MAX_SALTS, skewed_keys.slices(lookup_df.sparkSession)),
            )
            .otherwise(1)
            .cast("bigint")
        )
        df = df.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts))
        lookup_df = lookup_df.withColumn(
            "_copy", explode(sequence(lit(0), num_salts - 1))
        )
        conditions.append(col("_salt") == col("_copy"))
    return df.join(lookup_df.withColumnRenamed(join_key, "_key"), conditions, how).drop(
        "_key", "_salt", "_copy"
    )
