"""Table storage profiling and maintenance log queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lead, lit, min_by, when

from cardmart.sources.frames import empty_frame, union_all


def row_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the file path of each row in a Parquet table as `shard`. Only file footers are read."""
    if not paths:
        return empty_frame(spark, {"shard": "string"})
    reader = spark.read.schema("no_column boolean").option("recursiveFileLookup", True)
    return reader.parquet(*paths).selectExpr("_metadata.file_path AS shard")


def format_count_pair(first: Column, second: Column) -> Column:
    """Format two row counts as `a : b`, or return null if either is null."""
    return concat(first.cast("string"), lit(" : "), second.cast("string"))


def pair_adjacent(shard_counts: DataFrame, group_col: str) -> DataFrame:
    """Add `next_pair`, which pairs each shard's `row_count` with that of the next shard in its group."""
    next_count = lead("row_count").over(Window.partitionBy(group_col).orderBy("shard"))
    return shard_counts.withColumn(
        "next_pair", format_count_pair(col("row_count"), next_count)
    )


def storage_profile(files: DataFrame, previous_profile: DataFrame) -> DataFrame:
    """Compute each table's row count and the row distribution across its first two non-empty shards.

    `files` is the output of `row_files` plus `table_name`. `previous_profile` represents the table's older files as
    a single shard that sorts first. If its distribution is null, those rows really are in one shard.
    """
    baseline = previous_profile.where("count_rows > 0").selectExpr(
        "table_name", "'' AS shard", "count_rows", "part_distribution"
    )
    combined = union_all([files.withColumn("count_rows", lit(1)), baseline])
    shard_counts = combined.groupBy("table_name", "shard", "part_distribution").agg(
        F.sum("count_rows").alias("row_count")
    )
    distribution = min_by(coalesce("part_distribution", "next_pair"), "shard")
    return (
        pair_adjacent(shard_counts, "table_name")
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("count_rows"),
            distribution.alias("part_distribution"),
        )
    )


def last_operations(maintenance_log: DataFrame, schema_name: str) -> DataFrame:
    """Return the latest logged operation and the latest vacuum time for each table in a schema.

    Timestamp ties are broken by action, subtype, user and id, ascending with nulls last.
    """
    sort_key = expr(
        "struct(TIMESTAMP_NTZ'1970-01-01' - statime, actionname, "
        "subtype IS NULL, subtype, usename IS NULL, usename, objid, statime)"
    )
    latest = (
        maintenance_log.where(col("schemaname") == schema_name)
        .groupBy(col("objname").alias("table_name"))
        .agg(
            F.min(sort_key).alias("last"),
            F.max(when(col("actionname") == "VACUUM", col("statime"))).alias(
                "last_vacuum"
            ),
        )
    )
    return latest.selectExpr(
        "table_name",
        "last.objid AS table_id",
        "last.usename",
        "last_vacuum",
        "last.actionname AS operation",
        "last.subtype AS type_operation",
        "last.statime AS date_last_operation",
    )
