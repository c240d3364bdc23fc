"""Reconcile the overwrite model (SCD Type 1) with the history model (SCD Type 2) and repair discrepancies."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    struct,
    when,
)

from cardmart.functions.clock import timestamp
from cardmart.functions.labels import all_matching_labels, first_matching_label
from cardmart.operators.periods import with_expiry_band
from cardmart.operators.snowflake import Snowflake
from cardmart.operators.versions import current_versions
from cardmart.plans.history.repair import day_after_last_version
from cardmart.plans.loading.warehouse import Warehouse
from cardmart.schema import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    FACT,
    NATURAL_FACT,
    TERMINALS,
    Dimension,
    Table,
)
from cardmart.session import run_concurrently
from cardmart.sources.frames import broadcast_if_small, union_all
from cardmart.sources.scratch import new_scratch_path, spilled
from cardmart.sources.store import TableStore
from cardmart.sources.tables import Tables, open_tables

_AUDIT_COLUMNS = ("create_dt", "update_dt", "load_ts")


@dataclass(frozen=True)
class Subject:
    """A table in the overwrite model. Its first column is the business key."""

    name: str
    table: Table
    dimension: Dimension | None = None

    @property
    def key(self) -> str:
        return next(iter(self.table.columns))

    @property
    def fields(self) -> list[str]:
        return [
            name
            for name in self.table.columns
            if name not in (self.key, *_AUDIT_COLUMNS)
        ]

    def stored_as(self, tables: Tables) -> Table:
        """Return the exported `overwrite_<subject>` table if it exists, otherwise the warehouse table."""
        export_name = f"overwrite_{self.name}"
        return (
            Table(export_name, self.table.columns)
            if export_name in tables.table_names()
            else self.table
        )


SUBJECTS = (
    Subject("transactions", NATURAL_FACT),
    *(
        Subject(dimension.name, dimension.latest, dimension)
        for dimension in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)
    ),
)


def build_expected_rows(model: Snowflake) -> dict[str, DataFrame]:
    """Derive each subject's expected rows from the history model. Unresolved foreign keys yield null identifiers."""
    facts = model.look_up(
        model.with_terminal(model.tables.read(FACT), "left"),
        CARDS,
        model.card_numbers(),
        "left",
    )
    accounts = model.accounts.select("account_key", "account_num")
    clients = model.clients.select("client_key", "client_id")
    current_accounts = current_versions(model.accounts, ACCOUNTS)
    return {
        "transactions": facts.withColumnRenamed("terminal_id", "terminal"),
        CARDS.name: model.follow(
            model.current_cards(), CARDS, accounts, "account_key", "left"
        ),
        ACCOUNTS.name: model.follow(
            current_accounts, ACCOUNTS, clients, "client_key", "left"
        ),
        CLIENTS.name: current_versions(model.clients, CLIENTS),
        TERMINALS.name: current_versions(model.terminals, TERMINALS),
    }


def find_issues(subject: Subject, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row per business key that differs between the models, with its expected values from history.

    Both inputs are unioned and compared in a single aggregation. A field mismatches if and only if its minimum or
    maximum stored value differs from history, so duplicates of a key reduce to one row per task.
    """
    audit_columns = [name for name in _AUDIT_COLUMNS if name in subject.table.columns]
    expected_values = expected.select(
        subject.key,
        struct(*subject.fields).alias("wanted"),
        *({"load_ts"} & set(audit_columns)),
    )
    actual_values = actual.select(
        subject.key,
        *audit_columns,
        *(struct(name).alias(f"_{name}") for name in subject.fields),
    )
    aggregated = (
        union_all([expected_values, actual_values])
        .groupBy(subject.key)
        .agg(
            F.max("wanted").alias("wanted"),
            count_if(col("wanted").isNull()).alias("overwrite_rows"),
            *(
                (F.max if name == "update_dt" else F.min)(name).alias(name)
                for name in audit_columns
            ),
            *(
                array(F.min(f"_{name}"), F.max(f"_{name}")).alias(f"_{name}")
                for name in subject.fields
            ),
        )
    )
    in_both_sql = "wanted IS NOT NULL AND overwrite_rows > 0"
    mismatch_conditions = {
        name: expr(
            f"{in_both_sql} AND NOT (_{name}[0].{name} <=> wanted.{name} AND _{name}[1].{name} <=> wanted.{name})"
        )
        for name in sorted(subject.fields)
    }
    issue_conditions = {
        "missing": expr("overwrite_rows = 0"),
        "extra": expr("wanted IS NULL"),
        "repeated": expr("overwrite_rows > 1"),
        "different": expr("differences != ''"),
    }
    compared = aggregated.withColumn(
        "differences", array_join(all_matching_labels(mismatch_conditions), ",")
    )
    return (
        compared.withColumn("issue", first_matching_label(issue_conditions))
        .where("issue IS NOT NULL")
        .select(
            subject.key,
            "issue",
            "overwrite_rows",
            "differences",
            "wanted.*",
            *audit_columns,
        )
    )


def find_issues_by_subject(tables: Tables) -> dict[Subject, DataFrame]:
    expected = build_expected_rows(Snowflake(tables))
    return {
        s: find_issues(s, expected[s.name], tables.read(s.stored_as(tables)))
        for s in SUBJECTS
    }


def overwrite_model_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """List the entities and transactions that differ between the two models. An empty result means they match."""
    return union_all(
        _select_with_subject_key(
            subject, issues, "issue", "overwrite_rows", "differences"
        )
        for subject, issues in find_issues_by_subject(
            open_tables(spark, location)
        ).items()
    )


def build_repaired_rows(
    model: Snowflake, subject: Subject, issues: DataFrame, sync_ts: datetime | None
) -> DataFrame:
    """Build one corrected row for each key that has an issue and exists in the history model."""
    repaired_rows = issues.where("issue != 'extra'")
    if subject.dimension is None:
        return repaired_rows
    versions = model.tables.read(subject.dimension.history)
    if subject.dimension is CARDS:
        versions = versions.join(model.directory, "card_dir_key")
    first_start_dates = versions.groupBy(subject.key).agg(
        F.min("start_dt").alias("start_dt")
    )
    return repaired_rows.join(first_start_dates, subject.key).withColumns(
        {
            "create_dt": coalesce("create_dt", "start_dt"),
            "update_dt": when(col("differences") != "", timestamp(sync_ts)).otherwise(
                col("update_dt")
            ),
        }
    )


def repair_overwrite_model(
    period_store: TableStore, sync_ts: datetime | None = None
) -> DataFrame:
    """Atomically sync a period's overwrite model with its history model and return the `action` per repaired key.

    Rows are deduplicated by key, and those missing from history are quarantined in `set_aside_<subject>`. Updated rows
    get `sync_ts` (default: one day after the latest version) as `update_dt`. Tables needing no change are skipped.
    """
    tables = period_store.snapshot()
    sync_ts = sync_ts or day_after_last_version(tables)
    subject_issues = find_issues_by_subject(tables)
    subject_issues = dict(
        zip(
            subject_issues,
            run_concurrently(
                period_store.spark,
                *(partial(spilled, issues) for issues in subject_issues.values()),
            ),
        )
    )
    issue_counts = {
        subject: issues.count() for subject, issues in subject_issues.items()
    }
    if subjects_to_rewrite := [
        subject
        for subject in SUBJECTS
        if issue_counts[subject] or tables.attached_folders(subject.table.name)
    ]:
        with period_store.transaction() as txn:
            txn.notes["mended_after"] = txn.version
            for subject in subjects_to_rewrite:
                table, issues = subject.table, subject_issues[subject]
                issue_keys = broadcast_if_small(
                    issues.select(subject.key, "issue"), issue_counts[subject]
                )
                labeled_rows = tables.read(table).join(issue_keys, subject.key, "left")
                txn.append(
                    Table(f"set_aside_{subject.name}", table.columns),
                    labeled_rows.where("issue = 'extra'"),
                )
                output_dfs = labeled_rows.where("issue IS NULL"), build_repaired_rows(
                    Snowflake(tables), subject, issues, sync_ts
                )
                synced_rows = union_all(df.select(*table.columns) for df in output_dfs)
                if subject.dimension:
                    synced_rows = with_expiry_band(
                        synced_rows, subject.dimension, tables.notes
                    )
                txn.replace(table, synced_rows)

    action_sql = "IF(issue = 'missing', 'inserted', IF(differences != '', 'updated', 'kept')) AS action"
    return union_all(
        _select_with_subject_key(subject, issues.where("issue != 'extra'"), action_sql)
        for subject, issues in subject_issues.items()
    )


def overwrite_model_backfill(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    sync_ts: datetime | None = None,
) -> DataFrame:
    """Backfill or repair a copy of the overwrite model from history and return each row with the action taken."""
    source = open_tables(spark, location)
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    warehouse.adopt(
        source, also={s.table: source.paths(s.stored_as(source).name) for s in SUBJECTS}
    )
    actions = repair_overwrite_model(warehouse.current(), sync_ts)

    tables = warehouse.current().snapshot()
    synced_rows = union_all(
        _select_with_subject_key(
            s,
            tables.read(s.table),
            *(name for name in s.table.columns if name not in (s.key, "load_ts")),
        )
        for s in SUBJECTS
    )
    fields = [name for subject in SUBJECTS for name in subject.fields]
    return synced_rows.join(actions, ["subject", "business_key"], "left").selectExpr(
        "subject",
        "business_key",
        "coalesce(action, 'kept') AS action",
        *fields,
        "create_dt",
        "update_dt",
    )


def _select_with_subject_key(
    subject: Subject, df: DataFrame, *columns: str
) -> DataFrame:
    return df.selectExpr(
        f"'{subject.name}' AS subject", f"{subject.key} AS business_key", *columns
    )
