"""Joins across the snowflake schema of the history model.

    fact -> card version -> account version -> client version
      |          +-> card directory
      +-> terminal version

Foreign keys reference specific versions, so every join is an equi-join on a unique key with no validity filter.
All dimensions grow with the bank, so a dimension is broadcast only after checking its row count. Otherwise a shuffle
join is used, salting the skewed cards and terminals, as well as accounts and clients referenced by many versions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from cardmart import schema
from cardmart.functions.clock import start_of_day, timestamp
from cardmart.operators.grouping import last_row_per_group
from cardmart.operators.periods import LATER, Period
from cardmart.operators.skew import (
    MAX_HEAVY_KEYS,
    SkewedKeys,
    find_skewed_keys_by_column,
    salted_join,
    slice_rows,
)
from cardmart.operators.timeline import Timeline
from cardmart.schema import TIME_ORDER, Dimension
from cardmart.sources.frames import can_broadcast
from cardmart.sources.tables import Tables, open_tables

_METADATA_COLUMNS = ("start_dt", "end_dt", "expiry_band")

# Size of a row with a full cardholder record relative to a narrow row, for broadcast size estimates.
_WIDE_ROW = 8


def drop_metadata_columns(history: DataFrame) -> DataFrame:
    """Drop the metadata columns shared by history tables to avoid name collisions in joins."""
    return history.drop(*_METADATA_COLUMNS)


@dataclass(frozen=True)
class Snowflake:
    """The history model over a set of tables. `scope` is an optional filter on the fact table."""

    tables: Tables
    scope: Column | None = None

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Snowflake":
        return cls(open_tables(spark, location))

    @cached_property
    def fact(self) -> DataFrame:
        facts = self.tables.read(schema.FACT).drop("load_ts")
        return facts if self.scope is None else facts.where(self.scope)

    @cached_property
    def terminals(self) -> DataFrame:
        return self.tables.read(schema.TERMINALS_HIST)

    @cached_property
    def directory(self) -> DataFrame:
        return self.tables.read(schema.CARD_DIRECTORY).drop("load_ts")

    @cached_property
    def cards(self) -> DataFrame:
        return self.tables.read(schema.CARDS_HIST)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.tables.read(schema.ACCOUNTS_HIST)

    @cached_property
    def clients(self) -> DataFrame:
        return self.tables.read(schema.CLIENTS_HIST)

    @cached_property
    def labels(self) -> DataFrame:
        return self.tables.read(schema.FRAUD_LABELS)

    @cached_property
    def day_range(self) -> tuple[date, date] | tuple[None, None]:
        """The earliest and latest transaction dates. An unfiltered warehouse provides them without a fact scan."""
        if self.scope is None and (days := self.tables.days(schema.FACT)) is not None:
            return min(days, default=None), max(days, default=None)
        return tuple(self.fact.agg(F.min("trans_day"), F.max("trans_day")).first())

    @property
    def business_day(self) -> date | None:
        """The date of the latest transaction. Reports use it as "today" instead of the system clock."""
        return self.day_range[1]

    def during(
        self,
        first_day: date | None,
        last_day: date | None,
        lookback: timedelta = timedelta(0),
    ) -> "Snowflake":
        """Filter the model to facts in an inclusive date range, plus those strictly less than `lookback` before it."""
        if first_day is None or last_day is None:
            return Snowflake(self.tables, lit(False))
        start = start_of_day(first_day) - lookback
        event_time = col("trans_date")
        after_start = (
            event_time > timestamp(start)
            if lookback
            else event_time >= timestamp(start)
        )
        return Snowflake(
            self.tables, after_start & col("trans_day").between(start.date(), last_day)
        )

    def expired_versions(self, dimension: Dimension, day: date | None) -> DataFrame:
        """Return the account or client versions that expire on or before `day`, pruning the `later` band if safe."""
        versions = self.tables.read(dimension.history).where(
            col(dimension.expiry) <= lit(day)
        )
        period = Period.from_notes(self.tables.notes)
        return (
            versions.where(col("expiry_band") != LATER)
            if period and day and day < period.end
            else versions
        )

    def confirmed_frauds(self) -> DataFrame:
        """Return the transactions that investigators confirmed as fraud."""
        return self.fact.join(
            self.labels.where("is_fraud = 1"), "trans_id", "left_semi"
        )

    def holders(self, how: str = "inner") -> DataFrame:
        """Denormalize card versions with their account and client, so that facts need one join instead of three."""
        return self.follow_holder(self.cards, self.accounts, self.clients, how)

    def follow_holder(
        self,
        cards: DataFrame,
        accounts: DataFrame,
        clients: DataFrame,
        how: str = "inner",
    ) -> DataFrame:
        """Join the given card versions to the given account and client versions."""
        with_account = self.follow(
            drop_metadata_columns(cards),
            schema.CARDS,
            drop_metadata_columns(accounts),
            "account_key",
            how,
        )
        return self.follow(
            with_account,
            schema.CARDS,
            drop_metadata_columns(clients),
            "client_key",
            how,
        )

    def follow(
        self,
        versions: DataFrame,
        dimension: Dimension,
        lookup_df: DataFrame,
        join_key: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join card or account versions to a lookup table that is unique on `join_key`, salting any skewed keys."""
        skewed_keys = self._heavy_links(dimension).get(join_key, SkewedKeys(join_key))
        return salted_join(
            versions, lookup_df, skewed_keys, how, spread_by=[dimension.key]
        )

    def with_card_number(self, cards: DataFrame, how: str = "inner") -> DataFrame:
        """Add `card_num` to card versions from the card directory."""
        return self.follow(cards, schema.CARDS, self.directory, "card_dir_key", how)

    def card_numbers(self) -> DataFrame:
        """Return the `card_num` of every `card_key` that has one."""
        return self.with_card_number(self.cards).select("card_key", "card_num")

    def current_cards(self) -> DataFrame:
        """Return the current `card_key` and `account_key` of each card, deduplicated by `card_num`."""
        open_cards = self.with_card_number(self.cards.where("end_dt IS NULL"))
        return last_row_per_group(
            open_cards.select("card_num", "card_key", "account_key"),
            ["card_num"],
            ["card_key"],
        )

    def look_up(
        self,
        df: DataFrame,
        dimension: Dimension,
        lookup_df: DataFrame,
        how: str = "inner",
        wide: bool = False,
    ) -> DataFrame:
        """Join facts, or fact aggregates, to a lookup table with at most one row per dimension version.

        Set `wide` if the result uses the lookup table's name and address columns.
        """
        # Salt on a column that distinguishes rows of the same version. An aggregate with none of these has no skew.
        salt_candidates = [
            name
            for name in ("trans_id", "card_key", "terminal_key")
            if name != dimension.key
        ]
        salt_columns = [name for name in salt_candidates if name in df.columns][:1]
        if not salt_columns:
            return df.join(lookup_df, dimension.key, how)
        if self.broadcasts(dimension, wide):
            return df.join(broadcast(lookup_df), dimension.key, how)
        return salted_join(
            df, lookup_df, self._heavy[dimension.key], how, spread_by=salt_columns
        )

    def broadcasts(self, dimension: Dimension, wide: bool = False) -> bool:
        """Return whether `look_up` can broadcast this dimension and avoid shuffling the facts."""
        return can_broadcast(
            self.tables.spark,
            self._version_count(dimension) * (_WIDE_ROW if wide else 1),
        )

    def with_card(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add `card_dir_key`, which identifies a card across its versions."""
        return self.look_up(
            df, schema.CARDS, self.cards.select("card_key", "card_dir_key"), how
        )

    def with_terminal(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the id, type, city and address of the referenced terminal version."""
        return self.look_up(
            df, schema.TERMINALS, drop_metadata_columns(self.terminals), how
        )

    def with_client(self, df: DataFrame) -> DataFrame:
        """Add client columns to facts that have `client_key`. If any card version is skewed, join on `card_key`."""
        if not self.heavy_card_versions.values:
            return df.join(drop_metadata_columns(self.clients), "client_key")
        clients = self.holders().select(
            "card_key", *drop_metadata_columns(self.clients).columns
        )
        return self.look_up(df.drop("client_key"), schema.CARDS, clients, wide=True)

    @property
    def heavy_cards(self) -> SkewedKeys:
        """The skewed cards in the fact table, by `card_dir_key`."""
        return self._heavy["card_dir_key"]

    @property
    def heavy_card_versions(self) -> SkewedKeys:
        """The skewed card versions in the fact table, by `card_key`."""
        return self._heavy["card_key"]

    @cached_property
    def heavy_clients(self) -> SkewedKeys:
        """The client versions that own the `heavy_card_versions`, by `client_key`."""
        skewed_keys = self.heavy_card_versions
        if not skewed_keys.values:
            return SkewedKeys("client_key")
        account_keys = self.cards.where(skewed_keys.selects()).select("account_key")
        client_keys = (
            self.accounts.join(broadcast(account_keys), "account_key", "left_semi")
            .select("client_key")
            .dropna()
        )
        return SkewedKeys(
            "client_key",
            sorted({row.client_key for row in client_keys.collect()}),
            skewed_keys.rows,
        )

    def by_card(
        self,
        df: DataFrame,
        key: str = "card_dir_key",
        order: Sequence[str] = TIME_ORDER,
    ) -> Timeline:
        """Build a per-card timeline from fact-derived rows, which must include `card_key` and `card_dir_key`.

        Skewed cards are selected by `card_key` unless they have too many versions to list. That filter is pushed
        down to the fact scan, so no fact is shuffled in both the skewed and the non-skewed branch.
        """
        skewed_keys = self.heavy_cards
        if skewed_keys.values:
            versions = (
                self.cards.where(skewed_keys.selects())
                .select("card_key")
                .take(MAX_HEAVY_KEYS + 1)
            )
            if len(versions) <= MAX_HEAVY_KEYS:
                skewed_keys = SkewedKeys(
                    "card_key",
                    [version.card_key for version in versions],
                    skewed_keys.rows,
                )
        return Timeline.of(df, key, order, skewed_keys)

    def card_timeline(self, *columns: str) -> Timeline:
        """Return each card's transactions in time order, across its versions, with the given columns.

        Transactions without a card version are dropped. `terminal_city` is null if no terminal version matches.
        """
        transactions = self.with_card(self.fact)
        if "terminal_city" in columns:
            transactions = self.with_terminal(transactions, "left")
        return self.by_card(
            transactions.selectExpr("card_dir_key", "card_key", *TIME_ORDER, *columns)
        )

    @cached_property
    def _version_count(self) -> Callable[[Dimension], int]:
        return cache(lambda dimension: self.tables.read(dimension.history).count())

    @cached_property
    def _heavy_links(self) -> Callable[[Dimension], dict[str, SkewedKeys]]:
        """A cached lookup of skewed foreign keys for cards or accounts, from one sample. Small tables are skipped."""

        def find_skewed_foreign_keys(dimension: Dimension) -> dict[str, SkewedKeys]:
            if self._version_count(dimension) <= slice_rows(self.accounts.sparkSession):
                return {}
            account_clients = self.accounts.select("account_key", "client_key")
            if dimension is schema.ACCOUNTS:
                return find_skewed_keys_by_column(account_clients, ["client_key"])
            return find_skewed_keys_by_column(
                self.cards,
                ["card_dir_key", "account_key", "client_key"],
                through=account_clients,
            )

        return cache(find_skewed_foreign_keys)

    @cached_property
    def _heavy(self) -> dict[str, SkewedKeys]:
        """The skewed cards, card versions and terminal versions, estimated from one sample of the fact table."""
        cards = self.cards.select("card_key", "card_dir_key")
        return find_skewed_keys_by_column(
            self.fact, ["card_dir_key", "card_key", "terminal_key"], through=cards
        )
