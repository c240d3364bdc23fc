"""Graph jobs that link clients, cards and terminals to each other and to confirmed fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit

from cardmart.operators.graph import (
    Hubs,
    connected_components,
    nearest_sources,
    personalised_pagerank,
)
from cardmart.operators.grouping import join_summary
from cardmart.operators.snowflake import Snowflake
from cardmart.schema import CARDS
from cardmart.sources.frames import union_all
from cardmart.sources.scratch import pinned, spilled

RISK_STEPS = 10
RISK_DAMPING = 0.85


def build_identifier_memberships(df: DataFrame, *identifier_cols: str) -> DataFrame:
    """Pair each client (`node`) with each of its non-null identifiers (`group`, formatted as `column:value`)."""
    groups_sql = ", ".join(f"concat('{name}:', {name})" for name in identifier_cols)
    return df.selectExpr(
        "client_id AS node", f"explode(array({groups_sql})) AS group"
    ).where("group IS NOT NULL")


def identity_rings(spark: SparkSession, location: str) -> DataFrame:
    """Group clients into rings: connected components linked by shared passports or phone numbers."""
    memberships = spilled(
        build_identifier_memberships(
            Snowflake.open(spark, location).clients, "passport_num", "phone"
        ).distinct()
    )
    ring_assignments = Hubs.of(memberships, "node").join(
        memberships, connected_components(memberships), "left"
    )
    ring_assignments = spilled(
        ring_assignments.selectExpr(
            "node AS client_id", "coalesce(component, node) AS ring_id", "group"
        )
    )
    members = ring_assignments.select("client_id", "ring_id").distinct()
    identifiers = ring_assignments.select("group", "ring_id").distinct()
    ring_stats = (
        union_all([members, identifiers])
        .groupBy("ring_id")
        .agg(
            count("client_id").alias("ring_size"),
            count_if(col("group").startswith("passport_num:")).alias("passports"),
            count_if(col("group").startswith("phone:")).alias("phones"),
        )
    )
    return Hubs.of(ring_assignments, "ring_id").join(members, ring_stats)


def fraud_link_distance(spark: SparkSession, location: str) -> DataFrame:
    """Compute the hop count to the nearest client with confirmed fraud via shared passports, phones, accounts or cards."""
    warehouse = Snowflake.open(spark, location)
    accounts = warehouse.accounts.select("account_key", "account_num", "client_key")
    memberships = union_all(
        [
            build_identifier_memberships(warehouse.clients, "passport_num", "phone"),
            build_identifier_memberships(
                Hubs.of(accounts, "client_key").join(accounts, warehouse.clients),
                "account_num",
            ),
            build_identifier_memberships(warehouse.holders(), "card_dir_key"),
        ]
    )
    fraud_cards = warehouse.confirmed_frauds().select("card_key").distinct()
    source_nodes = fraud_cards.join(warehouse.holders(), "card_key").selectExpr(
        "client_id AS node"
    )
    return nearest_sources(memberships, source_nodes).selectExpr(
        "node AS client_id", "distance", "source AS nearest_source"
    )


def terminal_risk_spread(
    spark: SparkSession, location: str, num_iterations: int = RISK_STEPS
) -> DataFrame:
    """Propagate risk from cards with confirmed fraud through the card-terminal graph using personalised PageRank."""
    warehouse = Snowflake.open(spark, location)
    card_node = "named_struct('kind', 'card', 'node', string(card_dir_key))"
    terminal_node = "named_struct('kind', 'terminal', 'node', terminal_id)"
    pair_counts = warehouse.with_terminal(
        warehouse.with_card(warehouse.fact.groupBy("card_key", "terminal_key").count())
    )
    bidirectional_edges_sql = f"stack(2, {card_node}, {terminal_node}, {terminal_node}, {card_node}) AS (node, target)"
    edges = pinned(
        pair_counts.select("card_dir_key", "terminal_id", "count")
    ).selectExpr(bidirectional_edges_sql, "count AS weight")

    frauds = warehouse.with_terminal(warehouse.with_card(warehouse.confirmed_frauds()))
    source_nodes = pinned(frauds.selectExpr(f"{card_node} AS node").distinct())
    initial_scores = source_nodes.withColumn(
        "score", lit(1 / max(source_nodes.count(), 1))
    )
    return personalised_pagerank(
        edges, initial_scores, num_iterations, RISK_DAMPING
    ).select("node.kind", "node.node", "score")


def common_compromise_points(
    spark: SparkSession, location: str, days_before: int = 7, min_victims: int = 2
) -> DataFrame:
    """Find terminals where several cards were used shortly before their first confirmed fraud."""
    warehouse = Snowflake.open(spark, location)
    frauds = warehouse.with_card(warehouse.confirmed_frauds())
    first_frauds = frauds.groupBy("card_dir_key").agg(
        F.min("trans_date").alias("struck")
    )
    cards = join_summary(
        warehouse.cards.select("card_key", "card_dir_key"),
        first_frauds,
        "card_dir_key",
        "left",
    )
    is_in_lookback = expr(
        f"trans_date < struck AND trans_date >= struck - INTERVAL {days_before:d} DAYS"
    )
    terminal_cards = (
        warehouse.with_terminal(warehouse.look_up(warehouse.fact, CARDS, cards))
        .groupBy("terminal_id", "card_dir_key")
        .agg(bool_or(is_in_lookback).alias("victim"))
    )
    return (
        terminal_cards.groupBy("terminal_id")
        .agg(count("*").alias("cards"), count_if("victim").alias("victims"))
        .where(col("victims") >= min_victims)
        .withColumn("victim_share", expr("victims / cards"))
    )
