"""Expired and expiring passports and account contracts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, least, lit, max_by

from cardmart.functions.banking import is_successful, time_range_measures, total
from cardmart.operators.rules import is_expired
from cardmart.operators.snowflake import Snowflake
from cardmart.operators.versions import current_versions
from cardmart.schema import ACCOUNTS, CARDS, CLIENTS
from cardmart.sources.frames import union_all

DOCUMENTS = {"passport": CLIENTS, "contract": ACCOUNTS}


def expiry_watchlist(
    spark: SparkSession, location: str, days_ahead: int = 30
) -> DataFrame:
    """List current documents that are expired or expire within `days_ahead`, with usage, for holder outreach."""
    model = Snowflake.open(spark, location)
    as_of_date = model.business_day
    current_df = union_all(
        current_versions(
            model.tables.read(dim.history).select(
                dim.entity, dim.key, dim.expiry, "end_dt"
            ),
            dim,
        ).selectExpr(
            f"'{doc_type}' AS kind",
            f"{dim.entity} AS entity",
            f"{dim.expiry} AS expiry",
        )
        for doc_type, dim in DOCUMENTS.items()
    )
    expiring_df = current_df.where(
        col("expiry") <= lit(as_of_date and as_of_date + timedelta(days_ahead))
    )

    card_usage_df = model.fact.groupBy("card_key").agg(
        count("*").alias("uses"), F.max("trans_date").alias("last_dt")
    )
    stack_args = ", ".join(
        f"'{doc_type}', {dim.entity}" for doc_type, dim in DOCUMENTS.items()
    )
    document_usage_df = (
        card_usage_df.join(model.holders("left"), "card_key")
        .selectExpr(
            f"stack({len(DOCUMENTS)}, {stack_args}) AS (kind, entity)",
            "uses",
            "last_dt",
        )
        .groupBy("kind", "entity")
        .agg(F.sum("uses").alias("uses"), F.max("last_dt").alias("last_dt"))
    )
    return (
        expiring_df.join(document_usage_df, ["kind", "entity"], "left")
        .withColumn("days_left", datediff("expiry", lit(as_of_date)))
        .selectExpr(
            "kind",
            "entity",
            "expiry",
            "days_left",
            "days_left <= 0 AS expired",
            "coalesce(uses, 0) AS transactions",
            "last_dt",
        )
    )


def expired_document_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate each client's successful transactions made while the linked passport or contract was expired."""
    model = Snowflake.open(spark, location)
    passport_expired = is_expired(CLIENTS.expiry)
    contract_expired = is_expired(ACCOUNTS.expiry)
    expired_holders_df = model.holders().where(
        least(CLIENTS.expiry, ACCOUNTS.expiry) <= lit(model.business_day)
    )
    exposure_df = (
        model.look_up(model.fact.where(is_successful()), CARDS, expired_holders_df)
        .where(passport_expired | contract_expired)
        .groupBy("client_id")
        .agg(
            count("*").alias("transactions"),
            count_if(passport_expired).alias("passport_transactions"),
            count_if(contract_expired).alias("contract_transactions"),
            total().alias("total_amt"),
            *time_range_measures(),
        )
    )
    valid_now = max_by(CLIENTS.expiry, CLIENTS.key) > lit(model.business_day)
    return exposure_df.join(
        model.clients.groupBy("client_id").agg(valid_now.alias("passport_valid_now")),
        "client_id",
    )
