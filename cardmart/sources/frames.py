"""Small DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmart.schema import ddl

MAX_BROADCAST_ROWS = 500_000


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    select_list = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {select_list} LIMIT 0")


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a local relation from a few Python rows. The optimizer knows its size, and it needs no Python worker."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, columns)
    schema = StructType.fromDDL(ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast limit and the session allows broadcast joins."""
    return (
        row_count <= MAX_BROADCAST_ROWS
        and spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count` allows it; otherwise joins fall back to a shuffle."""
    return df.hint("broadcast") if can_broadcast(df.sparkSession, row_count) else df
