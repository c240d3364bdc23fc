"""Data quality checks on staged batches before they are loaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    struct,
)

from cardmart.functions.banking import total
from cardmart.functions.clock import day_of
from cardmart.functions.labels import all_matching_labels
from cardmart.functions.validation import VIOLATION_KINDS, is_valid, violates
from cardmart.operators.skew import find_skewed_keys, salted_join
from cardmart.operators.snowflake import Snowflake
from cardmart.operators.triage import (
    DELIVERY,
    collapse_repeats,
    in_batches,
    invalid_rows,
    with_prior_occurrences,
    with_status,
)
from cardmart.schema import (
    BY_BATCH,
    CARDS,
    FACT,
    FEED_TYPES,
    QUARANTINE,
    STAGED,
    TIMESTAMP,
    TOTAL,
    Table,
)
from cardmart.sources.tables import open_tables, open_output_store

VALIDATED = Table(STAGED.name, FEED_TYPES, (BY_BATCH,))
ADMISSIONS = Table(
    "batch_admissions",
    {
        "load_ts": TIMESTAMP,
        "total_rows": "bigint",
        **{f"{kind}_rows": "bigint" for kind in VIOLATION_KINDS},
        "invalid_rows": "bigint",
        "conflicting_ids": "bigint",
        "admitted": "boolean",
    },
)

# Columns that can differ between a resent transaction and its stored copy.
RECONCILED_COLUMNS = (
    "amt",
    "card_num",
    "oper_result",
    "oper_type",
    "terminal",
    "trans_date",
)


def feed_quarantine(
    spark: SparkSession, location: str, output_path: str | None = None
) -> DataFrame:
    """Split staged rows into valid and quarantine tables, and return the quarantined rows with all their violations."""
    staged = open_tables(spark, location).read(STAGED)
    store = open_output_store(spark, output_path, "quarantine")
    with store.transaction() as txn:
        txn.replace(VALIDATED, staged.where(is_valid()))
        txn.replace(QUARANTINE, invalid_rows(staged))
    return store.read(QUARANTINE).select(
        "load_ts", "trans_id", "trans_date", "card_num", "violations"
    )


def validate_batches(staged: DataFrame) -> DataFrame:
    """Count violations and conflicting ids per batch. A batch is `admitted` only if it has neither."""
    violation_counts = staged.groupBy("load_ts").agg(
        count("*").alias("total_rows"),
        *(count_if(violates(kind)).alias(f"{kind}_rows") for kind in VIOLATION_KINDS),
        count_if(~is_valid()).alias("invalid_rows"),
    )
    conflict_counts = (
        collapse_repeats(staged)
        .groupBy("load_ts")
        .agg(count_if("conflict").alias("conflicting_ids"))
    )
    counts = violation_counts.join(conflict_counts, "load_ts", "left").fillna(
        0, ["conflicting_ids"]
    )
    return counts.withColumn(
        "admitted", expr("invalid_rows = 0 AND conflicting_ids = 0")
    )


def batch_admission(
    spark: SparkSession, location: str, output_path: str | None = None
) -> DataFrame:
    """Write batches that pass every check, reject the others entirely, and return a report row per batch."""
    staged = open_tables(spark, location).read(STAGED)
    store = open_output_store(spark, output_path, "admission")
    with store.transaction() as txn:
        txn.replace(ADMISSIONS, validate_batches(staged))
        admitted_batches = [
            row.load_ts for row in txn.read(ADMISSIONS).where("admitted").collect()
        ]
        txn.replace(VALIDATED, staged.where(in_batches(admitted_batches)))
    return store.read(ADMISSIONS)


def trans_id_triage(spark: SparkSession, location: str) -> DataFrame:
    """Classify each batch's transaction ids as new, stored, resent or conflicting, with row and variant counts."""
    tables = open_tables(spark, location)
    variants = tables.read(STAGED).where(is_valid()).groupBy(*STAGED.columns).count()
    deduplicated = variants.groupBy(*DELIVERY).agg(
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
        (count("*") > 1).alias("conflict"),
        F.min("trans_date").alias("trans_date"),
    )
    return with_status(with_prior_occurrences(deduplicated, tables.read(FACT))).drop(
        "trans_date"
    )


def resend_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compare resent transactions with their stored copies to find corrections that the load ignores."""
    model = Snowflake.open(spark, location)
    staged = model.tables.read(STAGED)
    resent = (
        staged.select(*DELIVERY, *RECONCILED_COLUMNS)
        .distinct()
        .select(*DELIVERY, struct(*RECONCILED_COLUMNS).alias("staged"))
    )
    # Join on id first so that few rows reach the dimension joins.
    matched = salted_join(
        resent,
        model.fact,
        find_skewed_keys(staged, "trans_id"),
        spread_by=["load_ts", "staged"],
    )
    matched = model.with_terminal(
        model.look_up(matched, CARDS, model.card_numbers(), "left"), "left"
    )
    mismatches = {
        name: ~col(f"staged.{name}").eqNullSafe(col(name))
        for name in RECONCILED_COLUMNS
    }
    return matched.withColumnRenamed("terminal_id", "terminal").select(
        *DELIVERY,
        array_join(all_matching_labels(mismatches), ",").alias("differences"),
        col("staged.amt").alias("staged_amt"),
        col("amt").alias("stored_amt"),
        (col("staged.amt") - col("amt")).cast(TOTAL).alias("amt_change"),
    )


def late_arrival_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each batch by transaction day and lateness, since the daily report never screens late-arriving rows."""
    staged = open_tables(spark, location).read(STAGED)
    daily_stats = staged.groupBy(
        "load_ts", day_of("trans_date").alias("trans_day")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("trans_id").alias("trans_ids"),
        total().alias("total_amt"),
    )
    return daily_stats.select(
        "load_ts",
        "trans_day",
        (datediff(day_of("load_ts"), "trans_day") - 1).alias("days_late"),
        "row_count",
        "trans_ids",
        "total_amt",
        (
            col("row_count") / F.sum("row_count").over(Window.partitionBy("load_ts"))
        ).alias("batch_share"),
    )
