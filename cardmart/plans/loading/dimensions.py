"""Jobs that each maintain one dimension from the staged batches at a location.

Each job writes to `output`, or to a new directory on shared storage, and returns the table read back from there. The
tables at `location` are never modified. Rerunning a job with the same `output` ingests only new batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardmart.operators.snowflake import Snowflake
from cardmart.operators.versions import with_version_no
from cardmart.plans.loading import steps
from cardmart.plans.loading.intake import with_full_history, run_job
from cardmart.schema import (
    ACCOUNTS,
    CARD_DIRECTORY,
    CARDS,
    CLIENTS,
    FACT,
    TERMINALS,
    VALIDITY_COLUMNS,
    Dimension,
)
from cardmart.sources.store import Snapshot

_ACCOUNT_MERGE_TABLES = (CLIENTS.history, ACCOUNTS.history)
_CARD_MERGE_TABLES = (*_ACCOUNT_MERGE_TABLES, CARD_DIRECTORY, CARDS.history)


def read_numbered_history(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    """Read a history table with each entity's versions numbered from 1."""
    numbered = with_version_no(snapshot.read(dimension.history), dimension)
    return numbered.selectExpr(
        dimension.entity,
        "version_no",
        dimension.key,
        *dimension.tracked,
        *VALIDITY_COLUMNS
    )


def build_version_lookup(
    snapshot: Snapshot, dimension: Dimension, version_col: str
) -> DataFrame:
    """Map each surrogate key of a history table to its entity and its version number, named `version_col`."""
    return with_version_no(
        snapshot.read(dimension.history).select(dimension.key, dimension.entity),
        dimension,
        version_col,
    )


def read_account_versions(snapshot: Snapshot) -> DataFrame:
    """Read account history with the client version that each row references."""
    clients = build_version_lookup(snapshot, CLIENTS, "client_version_no")
    joined = Snowflake(snapshot).follow(
        read_numbered_history(snapshot, ACCOUNTS),
        ACCOUNTS,
        clients,
        "client_key",
        "left",
    )
    return joined.selectExpr(
        "account_num",
        "version_no",
        "account_key",
        "valid_to",
        *clients.columns,
        *VALIDITY_COLUMNS
    )


def read_card_versions(snapshot: Snapshot) -> DataFrame:
    """Read the history of the cards in the card directory, with the account version that each row references."""
    model = Snowflake(snapshot)
    accounts = build_version_lookup(snapshot, ACCOUNTS, "account_version_no")
    cards = model.with_card_number(read_numbered_history(snapshot, CARDS))
    joined = model.follow(cards, CARDS, accounts, "account_key", "left")
    return joined.selectExpr(
        "card_num",
        "version_no",
        "card_key",
        "card_dir_key",
        *accounts.columns,
        *VALIDITY_COLUMNS
    )


def scd2_terminals_merge(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge staged terminals into their history, closing a version and opening the next on every change."""
    return read_numbered_history(
        run_job(
            spark, location, output, steps.merge_terminals, FACT, TERMINALS.history
        ),
        TERMINALS,
    )


def scd2_clients_merge(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge staged clients into their history, versioning every change of name, birth date, passport or phone."""
    return read_numbered_history(
        run_job(spark, location, output, steps.merge_clients, FACT, CLIENTS.history),
        CLIENTS,
    )


def scd2_accounts_merge(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge staged accounts into their history; a new contract date, owner or client version opens a version."""
    return read_account_versions(
        run_job(
            spark, location, output, steps.merge_accounts, FACT, *_ACCOUNT_MERGE_TABLES
        )
    )


def scd2_cards_merge(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge staged cards into their history, cascading client and account changes to new card versions."""
    return read_card_versions(
        run_job(spark, location, output, steps.merge_cards, FACT, *_CARD_MERGE_TABLES)
    )


def scd2_terminals_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge terminals against their full history, so a stale address never restores a previous state."""
    step = with_full_history(steps.merge_terminals)
    return read_numbered_history(
        run_job(spark, location, output, step, TERMINALS.history), TERMINALS
    )


def scd2_clients_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge clients against their full history, so stale or resent attributes never restore a previous state."""
    step = with_full_history(steps.merge_clients)
    return read_numbered_history(
        run_job(spark, location, output, step, CLIENTS.history), CLIENTS
    )


def scd2_accounts_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge clients and then accounts against their full history, so stale rows never restore a previous contract.

    An account references only its client's current version, even if an earlier load left several open.
    """
    step = with_full_history(steps.merge_accounts)
    return read_account_versions(
        run_job(spark, location, output, step, *_ACCOUNT_MERGE_TABLES)
    )


def scd2_cards_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge clients, accounts and then cards against their full history, so stale rows never revert a card's account.

    A card references only its account's current version, even if an earlier load left several open.
    """
    step = with_full_history(steps.merge_cards)
    return read_card_versions(
        run_job(spark, location, output, step, *_CARD_MERGE_TABLES)
    )


def card_directory_append(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append new card numbers to the insert-only card directory, and return it with the batch that added each new one."""
    snapshot = run_job(
        spark, location, output, steps.extend_directory, FACT, CARD_DIRECTORY
    )
    return snapshot.read(CARD_DIRECTORY).selectExpr(
        "card_num", "card_dir_key", "load_ts AS added_ts"
    )


def scd1_terminals_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert one row per terminal with its latest type, city and address."""
    return _upsert(spark, location, output, TERMINALS)


def scd1_clients_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert one row per client with the latest names, birth date, passport and phone."""
    return _upsert(spark, location, output, CLIENTS)


def scd1_accounts_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert one row per account with its latest contract expiry and owner."""
    return _upsert(spark, location, output, ACCOUNTS)


def scd1_cards_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert one row per card with its current account."""
    return _upsert(spark, location, output, CARDS)


def _upsert(
    spark: SparkSession, location: str, output: str | None, dimension: Dimension
) -> DataFrame:
    snapshot = run_job(
        spark, location, output, partial(steps.upsert_latest, dimensions=(dimension,))
    )
    return snapshot.read(dimension.latest).selectExpr(*dimension.latest.columns)
