"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from cardmart.operators.grouping import join_summary
from cardmart.operators.sieve import Sieve
from cardmart.operators.skew import find_skewed_keys, salted_join
from cardmart.operators.snowflake import Snowflake
from cardmart.operators.triage import check_staged_rows, get_rejected_rows, with_status
from cardmart.plans.fraud import daily_rules
from cardmart.plans.models.features import with_past_declines
from cardmart.schema import FACT, STAGED
from cardmart.sources.scratch import spilled
from cardmart.sources.tables import open_tables
from tests.small_bank import account, make_bank_tables, card, client, fact, staged
from tests.support import at, make_table_df, settings, values, write_tables

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_daily_rule_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_bank, plan_of
):
    plan = plan_of(daily_rules.fraud_expired_passport(spark, awkward_bank), "formatted")
    assert "GreaterThanOrEqual(trans_date," in plan
    assert "LessThanOrEqual(passport_valid_to," in plan
    assert "struct<trans_id:string,trans_date:timestamp_ntz,card_key:bigint>" in plan


def test_triage_shuffles_daily_batch_once(spark, awkward_bank, plan_of):
    tables = open_tables(spark, awkward_bank)
    with settings(spark, NO_BROADCASTS):
        plan = plan_of(
            check_staged_rows(
                tables.read(STAGED), tables.read(FACT), {at("2025-03-21"): 10**9}
            )
        )
    assert plan.count("Exchange hashpartitioning(trans_id") == 2
    assert "SortMergeJoin" in plan


def test_stored_ids_are_filtered_by_broadcast_semi_join_for_any_batch_size(
    spark, awkward_bank, plan_of
):
    tables = open_tables(spark, awkward_bank)
    for batch_size in (1_000, 10**9):
        plan = plan_of(
            check_staged_rows(
                tables.read(STAGED), tables.read(FACT), {at("2025-03-21"): batch_size}
            )
        )
        assert re.search("BroadcastHashJoin .* LeftSemi", plan)


def test_large_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    stored_df = spark.range(100_000).selectExpr(
        "string(id) AS key", "id % 20 = 0 AS wanted"
    )
    with settings(spark, NO_BROADCASTS):
        prefilter = Sieve.of(stored_df.where("wanted"), "key", at_most=5_000)
    match_counts = dict(
        values(prefilter.caught(stored_df).groupBy("wanted").count(), "*")
    )
    assert match_counts[True] == 5_000 and match_counts[False] < 2_000
    assert prefilter.passed(stored_df).count() == 95_000 - match_counts[False]


def test_salted_join_distributes_hot_key_without_aqe(spark, as_if_large):
    skewed_df = spark.range(9_000).selectExpr(
        "string(id) AS trans_id", "IF(id < 3000, 0, nullif(id, 3000)) AS key"
    )
    lookup_df = spark.range(8_000).selectExpr("id AS key", "-id AS found")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            skewed_df, lookup_df, find_skewed_keys(skewed_df, "key"), "left"
        )
        partition_sizes_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(values(partition_sizes_df, "count"))[0] < 1.5 * 9_000 / 8
        assert values(joined_df, "trans_id", "found") == values(
            skewed_df.join(lookup_df, "key", "left"), "trans_id", "found"
        )


def max_rows_per_task(df) -> int:
    """Return the row count of the largest partition with adaptive query execution (AQE) disabled."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return max(
            values(
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
                "count",
            )
        )[0]


@pytest.mark.parametrize("hot", ["account", "client"])
def test_cards_of_hot_account_or_client_are_distributed_across_partitions(
    spark, tmp_path, as_if_large, hot
):
    keys = range(1, 3001)
    one_to_one = dict(zip(keys, keys))
    skewed = {key: key if key % 3 else 1 for key in keys}
    account_by_card, client_by_account = (
        (skewed, one_to_one) if hot == "account" else (one_to_one, skewed)
    )
    tables = make_bank_tables(
        clients=list(map(client, keys)),
        accounts=[account(key, client_by_account[key]) for key in keys],
        cards=[*(card(key, account_by_card[key]) for key in keys), card(9000, 9000)],
    )
    model = Snowflake.open(spark, write_tables(tmp_path, **tables))
    assert max_rows_per_task(model.holders()) < len(keys) / 4
    expected = [(key, f"c{client_by_account[account_by_card[key]]}") for key in keys]
    assert values(model.holders("left"), "card_key", "client_id") == [
        *expected,
        (9000, None),
    ]


def test_conflicting_duplicates_are_rejected_without_partition_skew(spark, as_if_large):
    other_rows = [
        staged("0", "20", phone=None),
        staged("0", "20", 22),
        staged("1", "20"),
        staged("1", "19"),
    ]
    df = make_table_df(
        spark, STAGED, [staged("0", "20")] * 800 + other_rows
    ).repartition(8)
    batch_sizes = {at("2025-03-21 02:00"): 803, at("2025-03-22 02:00"): 1}
    rejected_df = get_rejected_rows(
        df, spilled(with_status(check_staged_rows(df, df.limit(0), batch_sizes))), 804
    )
    assert (
        values(rejected_df, "trans_id", "violations")
        == [("0", "conflict")] * 801 + [("1", "conflict")] * 2
    )
    assert max_rows_per_task(rejected_df) < 200


def test_hot_cards_and_terminals_are_salted_in_alerts_pairs_and_features(
    spark, tmp_path, as_if_large, plan_of
):
    model = Snowflake.open(
        spark,
        write_tables(
            tmp_path,
            **make_bank_tables(*(fact(str(n), "20", terminal=n) for n in range(300))),
        ),
    )
    joined_dfs = [
        model.with_client(model.fact.withColumn("client_key", model.fact.card_key)),
        model.with_card(model.fact.groupBy("card_key", "terminal_key").count()),
        with_past_declines(model.fact, model.fact, "card_key", None, "odds"),
    ]
    assert all(
        re.search(r"hashpartitioning\(card_key[^)]+ _salt", plan_of(df))
        for df in joined_dfs
    )


def test_join_to_aggregate_uses_aqe_skew_join(spark, plan_of):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id < 80000, 0, id) AS key", "xxhash64(id) AS payload"
    )
    with settings(spark, NO_BROADCASTS | small_partition_conf):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert len(joined_df.toArrow()) == 100_000
        assert "skew=true" in plan_of(joined_df)
