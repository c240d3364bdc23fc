"""Mergeable column statistics, so that append-only tables never need to be rescanned."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hll_sketch_estimate, hll_union_agg, lit

from cardmart.schema import BY_TRANS_DAY, Table
from cardmart.sources.frames import literal_frame, union_all

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14


def summarise_columns(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per table and column with counts, string lengths or value range, and a HyperLogLog sketch.

    Dimensions share one aggregation. Fact tables have far more rows and fewer columns, so each gets its own.
    """
    fact_groups = [
        {table: df}
        for table, df in table_dfs.items()
        if BY_TRANS_DAY in table.partitions
    ]
    dimension_group = {
        table: df
        for table, df in table_dfs.items()
        if BY_TRANS_DAY not in table.partitions
    }
    return union_all(
        _summarise_in_one_scan(group)
        for group in (*fact_groups, dimension_group)
        if group
    )


def _summarise_in_one_scan(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Align columns by type and aggregate them in one scan. Strings are first reduced to their hash and length."""
    first_table = next(iter(table_dfs))
    slot_types = {
        slot: type_ for table in table_dfs for slot, (_, type_) in table.slots.items()
    }

    def align_columns(table: Table) -> DataFrame:
        slots = table.slots.items()
        hash_exprs = (
            f"IF({name} IS NULL, NULL, xxhash64({name})) AS hash_{slot}"
            for slot, (name, _) in slots
        )
        value_exprs = (
            f"{f'length({name})' if type_ == 'string' else name} AS {slot}"
            for slot, (name, type_) in slots
        )
        return table_dfs[table].selectExpr(
            f"'{table.name}' AS table_name", "1 AS one", *hash_exprs, *value_exprs
        )

    def build_summary_expr(slot: str) -> str:
        name_expr = " ".join(
            f"WHEN '{table.name}' THEN '{table.slots[slot][0]}'"
            for table in table_dfs
            if slot in table.slots
        )
        name_expr = (
            f"CASE table_name {name_expr} END"
            if len(table_dfs) > 1
            else f"'{first_table.slots[slot][0]}'"
        )
        if slot_types[slot] == "string":
            max_length = f"max({slot})"
            total_length = f"sum({slot})"
            min_value = "NULL"
            max_value = "NULL"
        else:
            max_length = "NULL"
            total_length = "NULL"
            min_value = f"min({slot})"
            max_value = f"max({slot})"
        return (
            f"struct({name_expr} AS column_name, count(one) AS row_count, "
            f"count(one) - count({slot}) AS null_count, int({max_length}) AS max_length, bigint({total_length}) AS total_length, "
            f"string({min_value}) AS min_value, string({max_value}) AS max_value, "
            f"hll_sketch_agg(hash_{slot}, {SKETCH_BITS}) AS sketch)"
        )

    summaries = expr(
        f"array({', '.join(map(build_summary_expr, slot_types))}) AS summaries"
    )
    if len(table_dfs) == 1:
        aggregated = align_columns(first_table).agg(
            lit(first_table.name).alias("table_name"), summaries
        )
    else:
        # Add a placeholder row of nulls per table so that empty tables still appear in the result.
        placeholders = literal_frame(
            table_dfs[first_table].sparkSession,
            [(table.name,) for table in table_dfs],
            {"table_name": "string"},
        )
        aggregated = (
            union_all([placeholders, *map(align_columns, table_dfs)])
            .groupBy("table_name")
            .agg(summaries)
        )
    return aggregated.selectExpr("table_name", "inline(summaries)").where(
        "column_name IS NOT NULL"
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each table's partial summaries and estimate the distinct count of each column."""
    merged = summaries.groupBy("table_name", "column_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "null_count", "total_length")
        ),
        F.max("max_length").alias("max_length"),
        _merge_range_bound("min"),
        _merge_range_bound("max"),
        hll_union_agg("sketch", True).alias("sketch"),
    )
    return merged.withColumn("distinct_estimate", hll_sketch_estimate("sketch"))


def _merge_range_bound(bound: str) -> Column:
    """Aggregate the `min` or `max` bound. Bounds are stored as strings but compared as numbers or timestamps."""
    value_col = f"{bound}_value"
    sort_key = f"struct(try_cast({value_col} AS decimal(38,6)), try_cast({value_col} AS timestamp_ntz))"
    return expr(
        f"{bound}_by({value_col}, {sort_key}) FILTER (WHERE {value_col} IS NOT NULL)"
    ).alias(value_col)
