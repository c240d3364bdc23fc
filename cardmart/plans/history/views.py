"""Current-state, point-in-time and change views over the SCD2 history tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardmart.functions.banking import full_name
from cardmart.functions.clock import start_of_day, timestamp
from cardmart.functions.labels import first_matching_label
from cardmart.operators.grouping import join_summary
from cardmart.operators.snowflake import Snowflake
from cardmart.operators.timeline import Timeline, running_max
from cardmart.operators.versions import current_versions, version_chains, versions_as_of
from cardmart.schema import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    PERSONAL_FIELDS,
    TERMINALS,
    Table,
    feed_types,
)
from cardmart.sources.frames import union_all
from cardmart.sources.scratch import pinned
from cardmart.sources.tables import open_output_store

CARD_HOLDERS = Table(
    "card_holders",
    {
        **feed_types("card_num", "account_num", "valid_to"),
        "client_id": "string",
        "fio": "string",
        **feed_types("passport_num", "passport_valid_to", "phone"),
        "up_to_date": "boolean",
    },
)


def current_card_holders(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write and return the current snapshot of cards, accounts and holders with natural keys.

    An open version may reference a closed one, so each foreign key is resolved to its entity and then to that
    entity's current version. `up_to_date` is true if both foreign keys already referenced current versions.
    """
    model = Snowflake.open(spark, location)
    accounts = current_versions(model.accounts, ACCOUNTS).select(
        "account_num", "account_key", "valid_to", "client_key"
    )
    clients = current_versions(model.clients, CLIENTS).withColumnRenamed(
        "client_key", "current_client"
    )

    # Resolve accounts first, so that the many cards of one account go through only one join.
    account_owners = model.follow(
        accounts,
        ACCOUNTS,
        model.clients.select("client_key", "client_id"),
        "client_key",
        "left",
    )
    account_owners = join_summary(
        account_owners.withColumnRenamed("account_key", "current_account"),
        clients,
        "client_id",
        "left",
    )
    account_lookup = join_summary(
        model.accounts.select("account_key", "account_num"),
        account_owners,
        "account_num",
        "left",
    )
    holders = model.follow(
        model.current_cards(), CARDS, account_lookup, "account_key", "left"
    )
    up_to_date = expr(
        "(account_key = current_account AND client_key = current_client) <=> true"
    )

    store = open_output_store(spark, output, "holders")
    with store.transaction() as txn:
        txn.replace(
            CARD_HOLDERS,
            holders.withColumns({"fio": full_name(), "up_to_date": up_to_date}),
        )
    return store.read(CARD_HOLDERS)


def holders_as_of(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each card's holder as recorded in the warehouse at `as_of`, for audits and disputes.

    `as_of` defaults to midnight seven days before the start date of the latest card version.
    """
    model = Snowflake.open(spark, location)
    if as_of is None and (
        latest_start := model.cards.agg(F.max("start_dt")).first()[0]
    ):
        as_of = start_of_day(latest_start.date()) - timedelta(days=7)
    cards_as_of = model.with_card_number(
        versions_as_of(model.cards, CARDS, as_of), "left"
    )
    holders = model.follow_holder(
        cards_as_of, model.accounts, model.clients, "left"
    ).withColumn("as_of", timestamp(as_of))
    return holders.selectExpr(
        "card_dir_key",
        "as_of",
        "card_key",
        "card_num",
        "account_num",
        "valid_to",
        "client_id",
        "passport_num",
        "phone",
    )


def event_time_terminals(spark: SparkSession, location: str) -> DataFrame:
    """Find transactions whose terminal version, assigned at load time, differs from the one valid at event time.

    An equi-join finds the transactions outside their linked version's validity interval. Only those are unioned
    with the terminal versions and resolved in time order, which avoids joining each transaction to every version.
    """
    model = Snowflake.open(spark, location)
    version_timeline = Timeline.of(
        model.terminals, TERMINALS.entity, ["start_dt", TERMINALS.key]
    ).with_next(["start_dt"])
    out_of_range_facts = (
        model.look_up(model.fact, TERMINALS, version_timeline.rows())
        .where("trans_date < start_dt OR trans_date >= next1.start_dt")
        .selectExpr(
            "terminal_id", "trans_date", "trans_id", "terminal_key", "terminal_city"
        )
    )
    # Versions have a null trans_id, so they sort before transactions with the same timestamp.
    versions = model.terminals.selectExpr(
        "terminal_id", "start_dt AS trans_date", "terminal_key", "terminal_city"
    )
    facts_and_versions = pinned(union_all([out_of_range_facts, versions]))
    events = Timeline.of(
        facts_and_versions, "terminal_id", ["trans_date", "trans_id", "terminal_key"]
    )
    version_struct = expr(
        "IF(trans_id IS NULL, struct(trans_date, terminal_key, terminal_city), NULL)"
    )
    return (
        events.with_running(known=running_max(version_struct))
        .rows()
        .where("trans_id IS NOT NULL AND known IS NOT NULL")
        .selectExpr(
            "trans_id",
            "trans_date",
            "terminal_id",
            "terminal_key AS linked_key",
            "known.terminal_key AS known_key",
            "terminal_city AS linked_city",
            "known.terminal_city AS known_city",
            "terminal_city != known.terminal_city AS city_differs",
        )
    )


def client_change_log(spark: SparkSession, location: str) -> DataFrame:
    """Unpivot client history into one row per changed field, with its old and new value."""
    versions = (
        version_chains(Snowflake.open(spark, location).clients, CLIENTS)
        .with_previous(PERSONAL_FIELDS)
        .rows()
    )
    stack_args = ", ".join(
        f"'{name}', string(prev1.{name}), string({name})" for name in PERSONAL_FIELDS
    )
    return (
        versions.where("prev1 IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(PERSONAL_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .where("NOT old_value <=> new_value")
        .selectExpr(
            "client_key",
            "field",
            "client_id",
            "start_dt AS changed_dt",
            "old_value",
            "new_value",
        )
    )


def version_cascade_causes(spark: SparkSession, location: str) -> DataFrame:
    """Classify why each card version was opened: a move to another account, or a cascaded account or client change."""
    model = Snowflake.open(spark, location)
    column_by_cause = {
        "card_moved": "account_num",
        "owner_changed": "client_id",
        "contract_changed": "valid_to",
        "client_changed": "client_key",
    }
    condition_by_cause = {
        "unknown": expr("client_id IS NULL OR prev1.client_id IS NULL"),
        **{
            cause: expr(f"{name} != prev1.{name}")
            for cause, name in column_by_cause.items()
        },
    }
    holders = model.holders("left").join(
        model.cards.select("card_key", "start_dt"), "card_key"
    )
    versions = version_chains(
        holders.selectExpr(
            "card_dir_key", "card_key", "start_dt", *column_by_cause.values()
        ),
        CARDS,
    )
    return (
        versions.with_previous(["card_key", *column_by_cause.values()])
        .rows()
        .where("prev1 IS NOT NULL")
        .withColumn("cause", first_matching_label(condition_by_cause, "other"))
        .selectExpr(
            "card_key",
            "card_dir_key",
            "prev1.card_key AS previous_card_key",
            "start_dt",
            "cause",
        )
    )
