"""Table profiles and column statistics."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardmart.operators.profiling import last_operations, row_files, storage_profile
from cardmart.operators.statistics import merge_summaries, summarise_columns
from cardmart.schema import (
    COLUMN_STATISTICS,
    HISTORY_MODEL,
    OVERWRITE_MODEL,
    PROFILED_PREFIXES,
    TABLE_OPERATIONS,
    TABLE_PROFILE,
    Table,
)
from cardmart.session import run_concurrently
from cardmart.sources.files import Folder
from cardmart.sources.frames import literal_frame, union_all
from cardmart.sources.statistics import ANALYSED
from cardmart.sources.store import Transaction
from cardmart.sources.tables import Tables, open_tables, open_output_store

WAREHOUSE_SCHEMA = "dwh"

# Commit metadata key that lists the paths covered by each table's stored profile.
PROFILED = "profiled"


def list_tables(
    tables: Tables, prefixes: tuple[str, ...] = PROFILED_PREFIXES
) -> list[str]:
    """Return the table names that start with any of `prefixes` (dimension and fact tables by default)."""
    return [name for name in tables.table_names() if name.startswith(prefixes)]


def profile_tables(
    paths: Mapping[str, Sequence[str]], previous_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Return one row per table in `paths` with its row count, size in bytes, skew and last operation in `log_df`.

    A table's profile in `previous_df`, if any, covers its other directories and is merged into the result.
    """
    spark = log_df.sparkSession
    sizes_df = literal_frame(
        spark,
        [
            (name, sum(Folder(spark, path).size() for path in paths[name]))
            for name in paths
        ],
        {"table_name": "string", "size_t": "bigint"},
    )
    sizes_df = sizes_df.unionByName(previous_df.select(*sizes_df.columns)).coalesce(1)
    files_df = union_all(
        row_files(spark, paths[name]).withColumn("table_name", lit(name))
        for name in paths
    )
    return (
        sizes_df.groupBy("table_name")
        .agg(F.sum("size_t").alias("size_t"), lit(WAREHOUSE_SCHEMA).alias("schemaname"))
        .join(storage_profile(files_df, previous_df), "table_name", "left")
        .join(last_operations(log_df, WAREHOUSE_SCHEMA), "table_name", "left")
        .fillna(0, ["count_rows"])
    )


def refresh_profiles(txn: Transaction, tables: Tables, log_df: DataFrame) -> None:
    """Upsert the profiles of `tables`, leaving other tables' profiles unchanged.

    If a table has only been appended to since the last refresh, only its new directories are read.
    """
    if paths := {name: tables.paths(name) for name in list_tables(tables)}:
        profiled_paths = _update_refresh_checkpoint(txn, PROFILED, paths)
        new_paths = {
            name: [
                path for path in paths[name] if path not in profiled_paths.get(name, ())
            ]
            for name in paths
        }
        existing_df = txn.read(TABLE_PROFILE)
        profiles_df = profile_tables(
            new_paths, existing_df.where(_table_name_in(profiled_paths)), log_df
        )
        txn.replace(
            TABLE_PROFILE,
            existing_df.where(~_table_name_in(paths)).unionByName(profiles_df),
        )


def refresh_statistics(txn: Transaction, tables: Sequence[Table]) -> None:
    """Replace the column statistics of a store's tables.

    If a table has only been appended to since the last refresh, only its new directories are read.
    """
    analysed_dirs = _update_refresh_checkpoint(
        txn, ANALYSED, {table.name: txn.folders_of(table.name) for table in tables}
    )
    new_dfs = {
        table: txn.read(table, skip=analysed_dirs.get(table.name, ()))
        for table in tables
    }
    previous_df = (
        txn.read(COLUMN_STATISTICS)
        .where(_table_name_in(analysed_dirs))
        .drop("distinct_estimate")
    )
    txn.replace(
        COLUMN_STATISTICS,
        merge_summaries(summarise_columns(new_dfs).unionByName(previous_df)),
    )


def log_operation(txn: Transaction, action: str, action_ts: datetime) -> DataFrame:
    """Record a maintenance action on both models, and return a log with the latest timestamp of each action."""
    last_run_times = txn.notes.setdefault("maintenance", {})
    last_run_times[action] = action_ts.isoformat()
    user = txn.spark.sparkContext.sparkUser()
    log_rows = [
        (
            table_id,
            WAREHOUSE_SCHEMA,
            table.name,
            user,
            action_name,
            None,
            datetime.fromisoformat(run_ts),
        )
        for table_id, table in enumerate((*OVERWRITE_MODEL, *HISTORY_MODEL), 1)
        for action_name, run_ts in last_run_times.items()
    ]
    return literal_frame(txn.spark, log_rows, TABLE_OPERATIONS.columns)


def refresh_metadata(txn: Transaction, refresh_ts: datetime) -> None:
    """Refresh the statistics and profiles of both models after a load, logging an ANALYZE at `refresh_ts`."""
    tables = (*OVERWRITE_MODEL, *HISTORY_MODEL)
    log_df = log_operation(txn, "ANALYZE", refresh_ts)
    run_concurrently(
        txn.spark,
        lambda: refresh_statistics(txn, tables),
        lambda: refresh_profiles(txn, txn, log_df),
    )


def table_profile(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Refresh the profile of every dimension and fact table: row count, size, skew and last maintenance."""
    tables = open_tables(spark, location)
    store = open_output_store(spark, output, "profiles")
    with store.transaction() as txn:
        # External files can change in place, so force a full refresh.
        txn.notes.pop(PROFILED, None)
        refresh_profiles(txn, tables, tables.read(TABLE_OPERATIONS))
    return store.read(TABLE_PROFILE)


def column_statistics(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Fully recompute the column statistics of the history model and store them alongside its tables.

    Returns the counts and maximum string length of the business columns. The stored table also has ranges and sketches.
    """
    tables = open_tables(spark, location)
    store = open_output_store(spark, output, "statistics")
    with store.transaction() as txn:
        txn.notes.pop(ANALYSED, None)
        for table in HISTORY_MODEL:
            txn.attach(table, *tables.paths(table.name))
        refresh_statistics(txn, HISTORY_MODEL)
    technical_cols = [
        "load_ts",
        *(name for table in HISTORY_MODEL for name in table.partition_names),
    ]
    business_stats_df = store.read(COLUMN_STATISTICS).where(
        ~col("column_name").isin(technical_cols)
    )
    return business_stats_df.drop("total_length", "min_value", "max_value", "sketch")


def _update_refresh_checkpoint(
    txn: Transaction, metadata_key: str, paths: dict[str, list[str]]
) -> dict[str, set[str]]:
    """Checkpoint the `paths` this refresh covers, and return the previous paths of tables with no paths removed."""
    previous, txn.notes[metadata_key] = txn.notes.get(metadata_key, {}), paths
    return {
        name: set(old)
        for name, old in previous.items()
        if old and set(old).issubset(paths.get(name, ()))
    }


def _table_name_in(names: Collection[str]) -> Column:
    return col("table_name").isin(list(names))
