"""Audits of version continuity and referential integrity, neither of which is enforced by a constraint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from cardmart.functions.labels import all_matching_labels
from cardmart.operators.versions import version_chains
from cardmart.schema import (
    ACCOUNTS_HIST,
    CARD_DIRECTORY,
    CARDS_HIST,
    CLIENTS_HIST,
    DIMENSIONS,
    FACT,
    TERMINALS_HIST,
    Dimension,
)
from cardmart.sources.frames import union_all
from cardmart.sources.tables import open_tables

# SQL condition for each type of version issue; next1 is the entity's next version.
CHAIN_ISSUES = {
    "unclosed": "next1 IS NOT NULL AND end_dt IS NULL",
    "gap": "end_dt < next1.start_dt",
    "overlap": "end_dt > next1.start_dt",
    "no_current": "next1 IS NULL AND end_dt IS NOT NULL",
    "reversed": "end_dt < start_dt",
    "zero_length": "end_dt = start_dt",
}

# Foreign keys of the history model, as (child table, join key, parent table).
FOREIGN_KEYS = {
    "fact_card": (FACT, "card_key", CARDS_HIST),
    "fact_terminal": (FACT, "terminal_key", TERMINALS_HIST),
    "card_directory": (CARDS_HIST, "card_dir_key", CARD_DIRECTORY),
    "card_account": (CARDS_HIST, "account_key", ACCOUNTS_HIST),
    "account_client": (ACCOUNTS_HIST, "client_key", CLIENTS_HIST),
}


def find_chain_issues(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Check a history table against `CHAIN_ISSUES` and return one row per version and issue found."""
    versions = history.select(dimension.entity, dimension.key, "start_dt", "end_dt")
    issues = all_matching_labels(
        {name: expr(condition) for name, condition in CHAIN_ISSUES.items()}
    )
    return (
        version_chains(versions, dimension)
        .with_next(["start_dt"])
        .rows()
        .withColumn("issue", explode(issues))
        .selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS version_key",
            "issue",
            f"string({dimension.entity}) AS entity",
            "start_dt",
            "end_dt",
            "next1.start_dt AS expected_end_dt",
        )
    )


def summarize_foreign_key(
    child_df: DataFrame, join_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return one row of integrity counts for a foreign key. Child rows are aggregated by key before the join."""
    is_closed_sql = "end_dt IS NOT NULL" if "end_dt" in parent_df.columns else "false"
    key_counts = (
        child_df.groupBy(join_key)
        .count()
        .join(
            parent_df.selectExpr(join_key, f"{is_closed_sql} AS closed"),
            join_key,
            "full",
        )
    )
    return key_counts.selectExpr(
        "coalesce(sum(count), 0) AS child_rows",
        "count(closed) AS parent_rows",
        "coalesce(sum(count) FILTER (WHERE closed IS NULL), 0) AS orphan_rows",
        "coalesce(sum(count) FILTER (WHERE closed), 0) AS closed_parent_rows",
        "count_if(count IS NULL) AS unused_parents",
        "coalesce(max(count) FILTER (WHERE closed IS NOT NULL), 0) AS max_children",
    )


def history_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find unclosed versions, gaps, overlaps and entities with no current version in the four history tables."""
    tables = open_tables(spark, location)
    return union_all(
        find_chain_issues(tables.read(dimension.history), dimension)
        for dimension in DIMENSIONS
    )


def link_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check the five foreign keys for orphan rows, references to closed versions and unreferenced parent rows."""
    tables = open_tables(spark, location)
    return union_all(
        summarize_foreign_key(
            tables.read(child), join_key, tables.read(parent)
        ).selectExpr(f"'{name}' AS link", "*")
        for name, (child, join_key, parent) in FOREIGN_KEYS.items()
    )
