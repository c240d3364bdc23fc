"""Dimension and fact load steps.

SCD2 versions cascade: an account references a client version, and a card references an account version. Clients are
therefore merged before accounts, and accounts before cards; all other steps are independent and run concurrently.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from cardmart.functions.clock import timestamp
from cardmart.operators.keys import assign_surrogate_keys
from cardmart.operators.periods import with_expiry_band
from cardmart.operators.scd1 import changed_states, overwritten
from cardmart.operators.scd2 import Changes, HistoryMerge, merge_history, unseen_states
from cardmart.operators.sieve import Sieve
from cardmart.operators.skew import (
    SkewedKeys,
    find_skewed_keys,
    salted_join,
    slice_rows,
)
from cardmart.operators.triage import batch_sizes, in_batches, get_rejected_rows
from cardmart.plans.loading.intake import Intake
from cardmart.plans.maintenance.metadata import refresh_metadata
from cardmart.schema import (
    ACCOUNTS,
    CARD_DIRECTORY,
    CARDS,
    CLIENTS,
    DIMENSION_CHANGES,
    DIMENSIONS,
    FACT,
    INSERTED,
    NATURAL_FACT,
    QUARANTINE,
    TERMINALS,
    Dimension,
    Table,
)
from cardmart.session import run_concurrently
from cardmart.sources.frames import literal_frame, union_all
from cardmart.sources.scratch import pinned, spilled
from cardmart.sources.store import Transaction, conform_to_schema

Merges = dict[Dimension, HistoryMerge]


@dataclass(frozen=True)
class FactKeyLookups:
    """Lookups that resolve each intake row's card and terminal surrogate keys as of its batch."""

    directory: DataFrame
    merges: Merges

    def resolve(self, intake: Intake) -> DataFrame:
        with_card_key_df = self.merges[CARDS].link(
            intake.rows, heavy=intake.heavy_cards, through=self.directory
        )
        return self.merges[TERMINALS].link(
            with_card_key_df, heavy=intake.heavy[TERMINALS.entity]
        )

    def changed_rows(self) -> dict[Table, DataFrame]:
        """Return the rows inserted or updated in each SCD2 history table and the card directory."""
        new_cards_df = self.directory.where("added_ts IS NOT NULL").withColumnRenamed(
            "added_ts", "load_ts"
        )
        scd2_changes = {
            dimension.history: merge.changed_rows()
            for dimension, merge in self.merges.items()
        }
        return scd2_changes | {
            CARD_DIRECTORY: new_cards_df.withColumn("change", lit(INSERTED))
        }


def merge_terminals(changes: Transaction, intake: Intake) -> HistoryMerge:
    """Merge terminals into their SCD2 history table."""
    return _merge(changes, intake, TERMINALS, intake.rows_for(TERMINALS))


def merge_clients(changes: Transaction, intake: Intake) -> HistoryMerge:
    """Merge clients into their SCD2 history table."""
    return _merge(changes, intake, CLIENTS, intake.rows_for(CLIENTS))


def merge_accounts(changes: Transaction, intake: Intake) -> Merges:
    """Merge clients, then accounts."""
    client_merge = merge_clients(changes, intake)
    source_df = client_merge.link(
        intake.rows_for(ACCOUNTS), not intake.legacy, intake.heavy[CLIENTS.entity]
    )
    return {
        CLIENTS: client_merge,
        ACCOUNTS: _merge(changes, intake, ACCOUNTS, source_df),
    }


def merge_cards(changes: Transaction, intake: Intake) -> tuple[DataFrame, Merges]:
    """Merge clients, accounts and the directory, then cards. Also returns the intake's directory entries."""
    parent_merges, directory_df = run_concurrently(
        changes.spark,
        lambda: merge_accounts(changes, intake),
        lambda: extend_directory(changes, intake),
    )
    source_df = parent_merges[ACCOUNTS].link(
        intake.rows_for(CARDS), not intake.legacy, intake.heavy[ACCOUNTS.entity]
    )
    source_df = salted_join(source_df, directory_df, intake.heavy_cards)
    return directory_df, parent_merges | {
        CARDS: _merge(changes, intake, CARDS, source_df, through=directory_df)
    }


def merge_histories(changes: Transaction, intake: Intake) -> FactKeyLookups:
    """Merge all four SCD2 history tables and the card directory."""
    (directory_df, merges), terminal_merge = run_concurrently(
        changes.spark,
        lambda: merge_cards(changes, intake),
        lambda: merge_terminals(changes, intake),
    )
    return FactKeyLookups(directory_df, merges | {TERMINALS: terminal_merge})


def extend_directory(changes: Transaction, intake: Intake) -> DataFrame:
    """Append new card numbers to the card directory.

    Returns an entry for every card in the intake. For new cards, `added_ts` is the `load_ts` of their first batch.
    """
    stored_df = _prefilter_stored_rows(
        changes.read(CARD_DIRECTORY), intake.sieve("card_num"), intake, CARDS
    ).drop("load_ts")
    union_df = (
        intake.rows_for(CARDS)
        .select("card_num", "load_ts")
        .unionByName(stored_df, allowMissingColumns=True)
    )
    cards_df = union_df.groupBy("card_num").agg(
        F.min("load_ts").alias("load_ts"), F.max("card_dir_key").alias("card_dir_key")
    )
    cards_df = pinned(cards_df.where("load_ts IS NOT NULL"))

    new_cards_df = cards_df.where("card_dir_key IS NULL")
    entries_df = cards_df.where("card_dir_key IS NOT NULL").withColumn(
        "load_ts", timestamp(None)
    )
    if batch_counts := batch_sizes(new_cards_df):
        last_key = _last_key(changes, "card_dir_key")
        keyed_df = assign_surrogate_keys(
            new_cards_df, "card_dir_key", ["card_num"], last_key, batch_counts
        )
        entries_df = entries_df.unionByName(
            changes.append_and_read(CARD_DIRECTORY, keyed_df)
        )
        changes.notes["last_keys"]["card_dir_key"] = last_key + sum(
            batch_counts.values()
        )
    return entries_df.withColumnRenamed("load_ts", "added_ts")


def overwrite_rows(
    changes: Transaction, table: Table, changed: DataFrame, expected_rows: int = 0
) -> None:
    """Upsert `changed` into the table. `changed` must have one row per shard key and is evaluated several times.

    Only the affected shards are rewritten, so nothing is written if `changed` is empty.
    """
    counts = dict(
        map(
            tuple,
            changed.groupBy(changes.shard_of(table, expected_rows)).count().collect(),
        )
    )
    if counts:
        df = conform_to_schema(changed, table)
        folders = changes.folders_to_rewrite(table, counts)
        if folders:
            df = overwritten(
                changes.read_folders(table, folders),
                df,
                table.shard_key,
                sum(counts.values()),
            )
        changes.replace_folders(table, folders, df)


def upsert_latest(
    changes: Transaction, intake: Intake, dimensions: tuple[Dimension, ...] = DIMENSIONS
) -> dict[Table, DataFrame]:
    """Upsert the SCD1 dimensions and return each table's changed rows, which are computed before writing."""

    def upsert(dimension: Dimension) -> tuple[Table, DataFrame]:
        table = dimension.latest
        source_df = intake.rows_for(dimension)
        stored_df = _prefilter_stored_rows(
            changes.read(table), intake.sieve(dimension.natural_key), intake, dimension
        )
        changed_df = pinned(
            changed_states(
                stored_df,
                source_df,
                dimension,
                intake.delayed_until,
                intake.is_even(dimension),
            )
        )
        overwrite_rows(
            changes,
            table,
            with_expiry_band(changed_df.where("is_last"), dimension, changes.notes),
            intake.size,
        )
        return table, changed_df

    return dict(
        run_concurrently(
            changes.spark, *(partial(upsert, dimension) for dimension in dimensions)
        )
    )


def append_versioned_facts(changes: Transaction, intake: Intake) -> None:
    """Merge the SCD2 history tables, then append the facts with their resolved surrogate keys."""
    changes.append(FACT, merge_histories(changes, intake).resolve(intake))


def append_natural_facts(changes: Transaction, intake: Intake) -> None:
    """Append the SCD1 model's facts, which use natural keys and need no dimension lookup."""
    changes.append(NATURAL_FACT, intake.rows)


def quarantine_rejected_rows(changes: Transaction, intake: Intake) -> None:
    """Quarantine invalid, conflicting and out-of-period rows with their rejection reasons.

    Rows already quarantined by an earlier delivery are skipped.
    """
    rejected_df = get_rejected_rows(
        intake.suspects, intake.triaged, intake.size
    ).select(*QUARANTINE.columns)
    if intake.delayed_until:
        rejected_df = spilled(rejected_df).exceptAll(
            changes.read(QUARANTINE).where(in_batches(intake.sizes))
        )
    changes.append(QUARANTINE, rejected_df)


def load_dimensions(
    changes: Transaction, intake: Intake
) -> tuple[FactKeyLookups, dict[Table, DataFrame]]:
    """Load the SCD1 and SCD2 dimensions, and return the fact key lookups and the changed SCD1 rows."""
    intake.condense(
        {dimension: _estimate_row_count(changes, dimension) for dimension in DIMENSIONS}
    )
    key_lookups, scd1_changes = run_concurrently(
        changes.spark,
        lambda: merge_histories(changes, intake),
        lambda: upsert_latest(changes, intake),
    )
    return key_lookups, scd1_changes


def load_models(changes: Transaction, intake: Intake) -> None:
    """Load the dimensions and facts of the SCD1 and SCD2 models, and log the changed dimension rows."""
    append_natural_facts(changes, intake)
    key_lookups, scd1_changes = load_dimensions(changes, intake)
    changes.append(FACT, key_lookups.resolve(intake))
    log_changed_rows(changes, intake, key_lookups.changed_rows() | scd1_changes)


def load_everything(changes: Transaction, intake: Intake) -> None:
    """Load the SCD1 and SCD2 models, then refresh their profiles and statistics."""
    load_models(changes, intake)
    refresh_metadata(changes, intake.applied_ts)


def log_changed_rows(
    changes: Transaction, intake: Intake, changed: Mapping[Table, DataFrame]
) -> None:
    """Append each table's changed rows to the dimension change log, tagged with their batch's load number."""

    def to_log_schema(table: Table) -> DataFrame:
        exprs = {name: name for name in ("load_ts", "change", *table.columns)} | {
            "table_name": f"'{table.name}'"
        }
        columns = DIMENSION_CHANGES.columns.items()
        return changed[table].selectExpr(
            *(
                f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
                for name, dtype in columns
            )
        )

    load_no_exprs = (
        when(in_batches([batch]), load_no)
        for batch, load_no in intake.load_numbers.items()
    )
    log_df = union_all(map(to_log_schema, changed)).withColumn(
        "load_no", coalesce(*load_no_exprs)
    )
    if intake.is_large and len(intake.sizes) == 1:
        # A single batch writes to one partition directory, so coalesce limits the file count without a shuffle.
        changes.append(
            DIMENSION_CHANGES,
            log_df.coalesce(intake.size // slice_rows(changes.spark) + 1),
            arranged=True,
        )
    else:
        changes.append(DIMENSION_CHANGES, log_df)


def _merge(
    changes: Transaction,
    intake: Intake,
    dimension: Dimension,
    source_df: DataFrame,
    through: DataFrame | None = None,
) -> HistoryMerge:
    """Merge `source_df` into an SCD2 history table and log one counter row per batch, even if nothing changed.

    Source rows are compared only with the open versions of matching entities. Shards containing changed entities are
    rewritten, and newly closed versions move to a new closed partition that later merges never modify.
    """
    table = dimension.history
    key_filter = Sieve.of(
        intake.rows_for(dimension) if through is None else through,
        dimension.entity,
        intake.size,
    )
    if intake.legacy:
        source_df = pinned(
            unseen_states(key_filter.caught(changes.read(table)), source_df, dimension)
        )
        skewed_keys = None
    elif intake.is_even(dimension):
        skewed_keys = SkewedKeys(dimension.entity)
    else:
        skewed_keys = find_skewed_keys(
            intake.rows_for(dimension), dimension.entity, through, at_most=intake.size
        )
    open_versions_df = _prefilter_stored_rows(
        changes.read_open(table), key_filter, intake, dimension
    )
    last_key = _last_key(changes, dimension.key)
    shard_col = changes.shard_of(table, intake.size)
    merge = merge_history(
        open_versions_df,
        source_df,
        dimension,
        last_key,
        skewed_keys,
        intake.delayed_until,
        shard_col,
    )
    changes.notes["last_keys"][dimension.key] = merge.last_key
    if merge.changes:
        folders = changes.folders_to_rewrite(table, merge.shards)
        merged_df = merge.history(changes.read_folders(table, folders))
        changes.replace_folders(
            table, folders, with_expiry_band(merged_df, dimension, changes.notes)
        )
    batch_stats = (
        (merge.changes.get(batch, Changes()), intake.applied(batch), batch)
        for batch in intake.sizes
    )
    log_counters(
        changes,
        dimension,
        [
            (counts.updates, counts.inserts, *timestamps)
            for counts, *timestamps in batch_stats
        ],
    )
    return merge


def log_counters(changes: Transaction, dimension: Dimension, rows: list[tuple]) -> None:
    """Append rows to a dimension's counters table."""
    changes.append(
        dimension.counters,
        literal_frame(changes.spark, rows, dimension.counters.columns).coalesce(1),
    )


def _prefilter_stored_rows(
    stored: DataFrame, key_filter: Sieve, intake: Intake, dimension: Dimension
) -> DataFrame:
    """Prefilter stored rows by key before a merge.

    The filter is skipped when intake rows outnumber stored rows, as it would cost more than it saves.
    """
    return stored if intake.outnumbers(dimension) else key_filter.caught(stored)


def _estimate_row_count(changes: Transaction, dimension: Dimension) -> int:
    """Estimate the row count of the larger of a dimension's SCD1 and SCD2 tables, using only commit metadata."""
    adopted_counts = changes.notes.get("adopted_rows", {})
    row_counts = (
        adopted_counts.get(table.name, 0)
        for table in (dimension.history, dimension.latest)
    )
    return max(_last_key(changes, dimension.key), *row_counts)


def _last_key(changes: Transaction, key: str) -> int:
    return changes.notes.setdefault("last_keys", {}).get(key, 0)
