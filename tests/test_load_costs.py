"""Tests that large loads avoid unnecessary shuffles, scans and recomputation."""

from unittest.mock import patch

import pytest

from cardmart.operators import scd2, triage
from cardmart.operators.skew import SLICE_ROWS_SETTING
from cardmart.plans.loading import steps
from cardmart.plans.loading.intake import Intake
from cardmart.schema import CLIENTS, DIMENSION_TABLES, STAGED
from cardmart.sources.scratch import spilled
from cardmart.sources.store import TableStore
from tests.small_bank import staged
from tests.support import make_table_df, settings, values


@pytest.mark.parametrize("last_night", [21, 22])
def test_full_row_comparison_is_limited_to_duplicate_ids(
    spark, as_if_large, last_night
):
    duplicates = [
        staged("1", "20"),
        staged("2", "19"),
        staged("3", "20", last_night),
        staged("4", None),
    ]
    df = make_table_df(
        spark,
        STAGED,
        [*(staged(str(n), "20") for n in range(400)), *duplicates, staged(None, "20")],
    )
    stored_df = make_table_df(spark, STAGED, [staged("5", "19"), staged("other", "19")])
    is_single_batch = last_night == 21
    with patch.object(
        triage, "collapse_repeats", wraps=triage.collapse_repeats
    ) as dedup_spy:
        checked_df = triage.check_staged_rows(df, stored_df, triage.batch_sizes(df))
    assert dedup_spy.call_args.args[0].count() < 20
    expected_df = triage.with_prior_occurrences(
        triage.collapse_repeats(df, is_single_batch), stored_df, is_single_batch
    )
    assert checked_df.dtypes == expected_df.dtypes
    assert values(checked_df, "*") == values(expected_df, "*")


def test_large_batch_with_few_conflicts_finds_rejected_rows_in_one_scan(spark, capsys):
    edge_cases = [
        staged("1", "19"),
        staged("1", None),
        staged("1", "20", 22),
        staged(None, "20"),
    ]
    df = make_table_df(
        spark, STAGED, [staged("1", "20"), staged("2", "20"), *edge_cases]
    )
    triaged_df = spilled(
        triage.with_status(
            triage.check_staged_rows(df, df.limit(0), triage.batch_sizes(df))
        )
    )
    rejected_df = triage.get_rejected_rows(df.checkpoint(), triaged_df, 10**9)
    rejected_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Scan ExistingRDD") == 1 and "hashpartitioning" not in plan
    expected = [
        (None, "null:trans_id"),
        ("1", "conflict"),
        ("1", "conflict"),
        ("1", "null:trans_date"),
    ]
    assert values(rejected_df, "trans_id", "violations") == expected


def merge_one_hot_client(spark):
    """Run an SCD2 merge of 200 rows for a single client whose phone changes every two rows."""
    df = make_table_df(
        spark,
        STAGED,
        [staged(f"{n:03d}", "20", phone=f"+7{n // 2:02d}") for n in range(200)],
    )
    return scd2.merge_history(
        make_table_df(spark, CLIENTS.history, []),
        df.withColumn("client_id", df.client),
        CLIENTS,
        0,
    )


def test_hot_key_change_detection_is_materialized_before_effective_dating(
    spark, as_if_large, capsys
):
    with patch.object(scd2, "pinned", wraps=scd2.pinned) as pinned_spy:
        merge = merge_one_hot_client(spark)
    pinned_spy.call_args.args[0].explain()
    assert not [
        line
        for line in capsys.readouterr().out.splitlines()
        if "lag(" in line and "_slice" in line
    ]
    assert list(merge.changes.values()) == [scd2.Changes(inserts=1, updates=99)]


def test_large_merge_assigns_surrogate_keys_once(spark, as_if_large, capsys):
    merge = merge_one_hot_client(spark)
    merge.history().explain()
    merge.changed_rows().explain()
    assert "Window" not in capsys.readouterr().out
    assert values(merge.history(), "client_key", "phone") == [
        (n + 1, f"+7{n:02d}") for n in range(100)
    ]


def make_intake(spark, feed):
    df = make_table_df(spark, STAGED, feed)
    return Intake(
        df,
        spilled(df.selectExpr("*", f"'{triage.NEW}' AS status")),
        triage.batch_sizes(df),
    )


def test_facts_are_shuffled_once_per_dimension_join(
    spark, as_if_large, tmp_path, capsys
):
    feed = [
        staged("1", "20"),
        staged("2", "20", card_num="card-2"),
        staged("3", "21", 22, account_num="account-2"),
    ]
    intake = make_intake(spark, feed)
    with TableStore(spark, str(tmp_path)).transaction() as txn:
        facts_df = steps.merge_histories(txn, intake).resolve(intake)
    facts_df.explain("formatted")
    operators = capsys.readouterr().out.split("\n\n")
    assert (
        sum(") Exchange\n" in operator and "amt#" in operator for operator in operators)
        == 2
    )
    assert values(facts_df, "trans_id", "card_key", "terminal_key") == [
        ("1", 1, 1),
        ("2", 2, 1),
        ("3", 3, 1),
    ]


def test_large_batch_scans_stored_ids_once(spark, as_if_large):
    df = make_table_df(spark, STAGED, [staged(str(n), "20") for n in range(100)])
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    stored_df = (
        spark.range(98, 598)
        .selectExpr("string(id) AS trans_id")
        .mapInArrow(count_scanned_rows, "trans_id string")
    )
    checked_df = spilled(
        triage.check_staged_rows(df, stored_df, triage.batch_sizes(df))
    )
    assert values(checked_df.where("stored"), "trans_id") == [("98",), ("99",)]
    assert rows_scanned.value == 500


def test_scd1_and_scd2_merge_only_candidate_changes(spark, as_if_large, tmp_path):
    overrides = {50: {"phone": None}, 51: {"phone": None}, 100: {"terminal_city": "B"}}
    feed = [
        staged(f"{n:03d}", "20", 21 + n // 40, **overrides.get(n, {}))
        for n in range(120)
    ]
    filtered_store, baseline_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("condensed", "whole")
    )
    with filtered_store.transaction() as txn, patch.object(
        steps, "merge_history", wraps=scd2.merge_history
    ) as merge_spy:
        steps.load_dimensions(txn, make_intake(spark, feed))
    input_counts = {
        call.args[2].name: call.args[1].count() for call in merge_spy.call_args_list
    }
    assert input_counts == {"terminals": 3, "clients": 3, "accounts": 3, "cards": 3}

    with settings(
        spark, {SLICE_ROWS_SETTING: len(feed)}
    ), baseline_store.transaction() as txn:
        steps.load_dimensions(txn, make_intake(spark, feed))
    for table in DIMENSION_TABLES:
        assert values(filtered_store.read(table), "*") == values(
            baseline_store.read(table), "*"
        )
