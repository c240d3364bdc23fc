"""Jobs that write tables in different physical layouts and measure the resulting data distribution."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cardmart.operators.periods import Period, expiry_bounds, with_expiry_band
from cardmart.operators.profiling import pair_adjacent
from cardmart.operators.snowflake import Snowflake
from cardmart.schema import ACCOUNTS, CARDS, CLIENTS, FACT, Dimension, Partition, Table
from cardmart.session import run_concurrently
from cardmart.sources.csv_feed import EXPORT_COMPRESSION, read_export, write_export
from cardmart.sources.files import Folder
from cardmart.sources.frames import literal_frame, union_all
from cardmart.sources.scratch import new_scratch_path
from cardmart.sources.tables import open_tables, open_output_store

SHARDS = 16

# The layouts to compare, mapped to their shard keys.
LAYOUT_KEYS = {"trans_id": "trans_id", "card_key": "card_key", "even": None}


def with_shard(df: DataFrame, shards: int, shard_key: str | None = None) -> DataFrame:
    """Add a `shard` column by hashing `shard_key`, or round-robin within each partition if no key is given."""
    shard_expr = (
        xxhash64(shard_key)
        if shard_key
        else monotonically_increasing_id() + spark_partition_id()
    )
    return df.withColumn("shard", pmod(shard_expr, lit(shards)).cast("int"))


def measure_shards(df: DataFrame, shard_key: str | None) -> DataFrame:
    """For each non-empty shard, count its rows and the key values that also occur in another shard."""
    if shard_key is None:
        return df.groupBy("shard").agg(
            count("*").alias("row_count"), lit(None).cast("bigint").alias("split_keys")
        )
    # After aggregation each key has at most one row per shard, which bounds the window size.
    counts_df = (
        df.groupBy(shard_key, "shard")
        .count()
        .withColumn("shards", count("*").over(Window.partitionBy(shard_key)))
    )
    return counts_df.groupBy("shard").agg(
        expr("sum(count) AS row_count"), expr("count_if(shards > 1) AS split_keys")
    )


def shard_balance(
    spark: SparkSession, location: str, output: str | None = None, shards: int = SHARDS
) -> DataFrame:
    """Write the fact table sharded by transaction id, by card and round-robin, and report each layout's skew.

    Each shard is a directory written by many tasks, so a hot card key does not cause a straggler task.
    """
    fact_df = open_tables(spark, location).read(FACT)
    tables = {
        layout: Table(f"fact_by_{layout}", FACT.columns, (Partition("shard", "int"),))
        for layout in LAYOUT_KEYS
    }
    store = open_output_store(spark, output, "shards")
    with store.transaction() as txn:
        for layout, key in LAYOUT_KEYS.items():
            txn.replace(tables[layout], with_shard(fact_df, shards, key))

    shard_stats_df = union_all(
        measure_shards(store.read(tables[layout]), key).withColumn(
            "layout", lit(layout)
        )
        for layout, key in LAYOUT_KEYS.items()
    )
    all_shards_df = literal_frame(
        spark,
        [
            (layout, shard, key is not None)
            for layout, key in LAYOUT_KEYS.items()
            for shard in range(shards)
        ],
        {"layout": "string", "shard": "int", "keyed": "boolean"},
    )
    return all_shards_df.join(
        pair_adjacent(shard_stats_df, "layout"), ["layout", "shard"], "left"
    ).selectExpr(
        "layout",
        "shard",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(sum(row_count) OVER (PARTITION BY layout), 0) AS total_rows",
        "next_pair",
        "IF(keyed, coalesce(split_keys, 0), NULL) AS split_keys",
    )


def get_initial_expiry_bounds(history_df: DataFrame, dimension: Dimension) -> dict:
    """Return the expiry date range of the versions in a history table's initial load."""
    bounds_df = history_df.groupBy("start_dt").agg(expiry_bounds(dimension.expiry))
    return {
        dimension.expiry: row[dimension.expiry]
        for row in bounds_df.orderBy("start_dt").take(1)
    }


def expiry_band_layout(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write account and client versions partitioned by expiry band, so expiry rules can prune those not yet due."""
    model = Snowflake.open(spark, location)
    history_dfs = {ACCOUNTS: model.accounts, CLIENTS: model.clients}
    first_day, contract_bounds, passport_bounds = run_concurrently(
        spark,
        lambda: model.day_range[0],
        lambda: get_initial_expiry_bounds(model.accounts, ACCOUNTS),
        lambda: get_initial_expiry_bounds(model.clients, CLIENTS),
    )
    store = open_output_store(spark, output, "bands")
    with store.transaction() as txn:
        if first_day:
            txn.notes.update(
                Period.opening(first_day, contract_bounds | passport_bounds).to_notes()
            )
        for dimension, history_df in history_dfs.items():
            txn.replace(
                dimension.history, with_expiry_band(history_df, dimension, txn.notes)
            )

    return union_all(
        store.read(dimension.history)
        .groupBy(
            lit(dimension.name).alias("dimension"), col("expiry_band").alias("band")
        )
        .agg(
            count("*").alias("versions"),
            count_if(col("end_dt").isNull()).alias("open_versions"),
            F.min(dimension.expiry).alias("min_expiry"),
            F.max(dimension.expiry).alias("max_expiry"),
        )
        for dimension in history_dfs
    )


def denormalize_facts(model: Snowflake) -> DataFrame:
    """Left join facts to their dimension versions to build feed records. Unmatched dimensions yield nulls."""
    holders_df = model.with_card_number(model.holders("left"), "left")
    # Rebalance by day while the rows are still narrow, unless the join will shuffle them anyway.
    fact_df = (
        model.fact.hint("rebalance", "trans_day")
        if model.broadcasts(CARDS, wide=True)
        else model.fact
    )
    records_df = model.look_up(
        model.with_terminal(fact_df, "left"), CARDS, holders_df, "left", wide=True
    )
    return records_df.withColumnsRenamed(
        {"client_id": "client", "terminal_id": "terminal"}
    )


def transaction_flat_export(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    compression: str = EXPORT_COMPRESSION,
) -> DataFrame:
    """Export all stored transactions as twenty-column CSV partitioned by day, and read the export back.

    Each run adds the next numbered directory (`export=0001`, `export=0002`, ...) to `output`, visible once complete.
    Holder and terminal values repeat across records, so files are gzipped unless `compression` is set to "none".
    """
    export_dir = Folder(spark, output or new_scratch_path(spark, "export"))
    temp_name = f"_draft-{uuid4().hex}"
    write_export(
        denormalize_facts(Snowflake.open(spark, location)),
        f"{export_dir.path}/{temp_name}",
        compression,
    )
    export_numbers = [
        int(name.removeprefix("export="))
        for name in export_dir.names()
        if name.startswith("export=")
    ]
    export_name = f"export={max(export_numbers, default=0) + 1:04d}"
    export_dir.publish(temp_name, export_name)
    return read_export(spark, f"{export_dir.path}/{export_name}")
