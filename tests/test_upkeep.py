"""Tests for reconciliation and compaction of a live warehouse."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from cardmart.operators.snowflake import Snowflake
from cardmart.plans.history.overwrite_model import (
    overwrite_model_backfill,
    overwrite_model_reconciliation,
)
from cardmart.plans.history.repair import history_repair
from cardmart.plans.loading import steps
from cardmart.plans.loading.warehouse import Warehouse
from cardmart.plans.maintenance.vacuum import warehouse_compaction
from cardmart.schema import (
    CARD_DIRECTORY,
    FACT,
    STAGED,
    TABLE_PROFILE,
    Partition,
    Table,
)
from cardmart.sources import store as store_module
from cardmart.sources.compaction import compact_small_files
from cardmart.sources.store import TableStore
from cardmart.sources.tables import open_tables
from tests.small_bank import (
    account,
    make_bank_tables,
    card,
    client,
    day,
    fact,
    march_timestamp,
    staged,
    terminal,
)
from tests.support import make_table_df, values, write_tables

SHARDED = Table("sharded", {"id": "bigint"}, (Partition("shard", "int"),))


def test_drift_is_detected_and_backfill_is_idempotent(spark, tmp_path):
    audit_fields = {"create_dt": march_timestamp("02"), "update_dt": None}
    tables = make_bank_tables(
        fact("1", "20"),
        terminals=[terminal(1, "A")],
        clients=[client(1)],
        accounts=[account(1, 1)],
        cards=[card(1, 1)],
        overwrite_transactions=[
            staged("1", "20", amt=Decimal(1), oper_type=None),
            staged("stray", "20"),
        ],
        overwrite_terminals=[
            terminal(1, "A") | audit_fields,
            terminal(1, "A ") | audit_fields,
        ],
        overwrite_clients=[
            client(1) | audit_fields,
            client(1)
            | {"create_dt": march_timestamp("03"), "update_dt": march_timestamp("04")},
        ],
        overwrite_accounts=[account(1, 1, client_id="c1") | audit_fields],
    )
    source_path = write_tables(tmp_path / "tables", **tables)
    warehouse_root = str(tmp_path / "warehouse")
    assert values(overwrite_model_reconciliation(spark, source_path), "*") == [
        ("cards", "card-1", "missing", 0, ""),
        ("clients", "c1", "repeated", 2, ""),
        ("terminals", "T1", "repeated", 2, "terminal_city"),
        ("transactions", "1", "different", 1, "amt,oper_type"),
        ("transactions", "stray", "extra", 1, ""),
    ]
    backfill_df = overwrite_model_backfill(
        spark, source_path, warehouse_root, march_timestamp("30")
    )
    assert values(backfill_df, "subject", "action", "create_dt", "update_dt") == [
        ("accounts", "kept", march_timestamp("02"), None),
        ("cards", "inserted", march_timestamp("01"), None),
        ("clients", "kept", march_timestamp("02"), march_timestamp("04")),
        ("terminals", "updated", march_timestamp("02"), march_timestamp("30")),
        ("transactions", "updated", None, None),
    ]
    repaired_snapshot = open_tables(spark, warehouse_root)
    assert values(
        repaired_snapshot.read(repaired_snapshot.table("set_aside_transactions")),
        "trans_id",
    ) == [("stray",)]
    assert overwrite_model_reconciliation(spark, warehouse_root).isEmpty()
    overwrite_model_backfill(spark, source_path, warehouse_root)
    assert open_tables(spark, warehouse_root) == repaired_snapshot


def test_history_repair_is_idempotent(spark, awkward_bank, tmp_path):
    history_repair(spark, awkward_bank, str(tmp_path))
    folders = open_tables(spark, str(tmp_path)).folders
    history_repair(spark, awkward_bank, str(tmp_path))
    assert open_tables(spark, str(tmp_path)).folders == folders


def test_compaction_merges_only_small_files_and_deletes_only_current_run_files(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    target_bytes = 40_000

    def append_rows(num_rows, shard, num_files):
        hashed_df = spark.range(0, num_rows, 1, num_files).selectExpr(
            "xxhash64(id) AS id", f"{shard} AS shard"
        )
        with store.transaction() as txn:
            txn.append(SHARDED, hashed_df)

    append_rows(10, shard=0, num_files=1)
    (previous_run_file,) = tmp_path.rglob("part-*.parquet")
    monkeypatch.setattr(store_module, "_written_here", set())
    append_rows(20_000, shard=0, num_files=20)
    append_rows(10, shard=1, num_files=1)
    append_rows(10_000, shard=0, num_files=1)
    old_snapshot = store.snapshot()
    expected_rows = values(old_snapshot.read(SHARDED), "*")
    unchanged_folders = old_snapshot.folders_of(SHARDED.name)[2:]

    with pytest.raises(RuntimeError, match="power cut"), store.transaction() as txn:
        compact_small_files(txn, target_bytes)
        raise RuntimeError("power cut")
    assert store.snapshot() == old_snapshot

    with store.transaction() as txn:
        compact_small_files(txn, target_bytes)
    store.free_superseded()
    new_snapshot = store.snapshot()
    assert values(new_snapshot.read(SHARDED), "*") == expected_rows
    assert new_snapshot.folders_of(SHARDED.name)[:2] == unchanged_folders
    active_files = {
        file
        for folder in new_snapshot.paths(SHARDED.name)
        for file in Path(folder).glob("part-*.parquet")
    }
    small_file_partitions = [
        file.parent.name
        for file in active_files
        if 2 * file.stat().st_size < target_bytes
    ]
    assert (
        len(small_file_partitions) == len(set(small_file_partitions))
        and len(active_files) > 3
    )
    assert set(tmp_path.rglob("part-*.parquet")) == active_files | {previous_run_file}


def test_attached_facts_are_compacted_in_one_pass_with_one_task_per_day(
    spark, tmp_path
):
    external_path = tmp_path / "supplied"
    store = TableStore(spark, str(tmp_path / "store"))
    facts = [fact(str(index), f"{10 + index % 8}") for index in range(400)]
    make_table_df(spark, FACT, facts[2:]).repartition(12).write.parquet(
        str(external_path)
    )
    with store.transaction() as txn:
        txn.attach(FACT, str(external_path))
        for late_facts in (facts[:2], [fact("late", "10"), fact("later", "11")]):
            txn.append(FACT, make_table_df(spark, FACT, late_facts))
    expected_rows = values(store.read(FACT), "*")
    target_bytes = (
        sum(file.stat().st_size for file in external_path.glob("part-*")) // 3
    )

    with store.transaction() as txn, patch.object(
        txn, "replace_folders", wraps=txn.replace_folders
    ) as spy:
        compact_small_files(txn, target_bytes)
    assert spy.call_count == 1
    files = [
        file
        for folder in store.snapshot().paths(FACT.name)
        for file in Path(folder).glob("part-*")
    ]
    assert len(files) == len({file.name.split("-")[1] for file in files}) == 8
    assert values(store.read(FACT), "*") == expected_rows


@pytest.fixture(scope="module")
def three_nights(tmp_path_factory):
    staged_rows = [
        staged("a", "20 10:00", phone=None),
        staged("b", "20 10:30", 22, terminal_city="B"),
        staged("a", "20 10:00", 23),
        staged("c", "22", 23, card_num="new"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("nights"),
        **make_bank_tables(fact("stored", "19"), stg_data=staged_rows),
    )


def test_loads_continue_after_compaction(spark, three_nights, tmp_path):
    source_paths = sorted(Path(three_nights).iterdir())
    log_df = warehouse_compaction(spark, three_nights, str(tmp_path), every=2)
    assert values(log_df.where(log_df.table_name == FACT.name), "row_count") == [
        (3,),
        (4,),
    ]
    directory_log_df = log_df.where(log_df.table_name == CARD_DIRECTORY.name)
    assert values(directory_log_df, "row_count", "files_before", "files_after")[-1] == (
        4,
        2,
        1,
    )
    assert (
        log_df.count() == 12
        and log_df.where("fragmented > 0 OR files_after > files_before").isEmpty()
    )
    assert set(
        values(open_tables(spark, str(tmp_path)).read(TABLE_PROFILE), "last_vacuum")
    ) == {(march_timestamp("23 02:00"),)}
    assert sorted(Path(three_nights).iterdir()) == source_paths


def test_day_range_is_available_without_scanning_facts(
    spark, three_nights, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), steps.append_versioned_facts)
    warehouse.adopt(open_tables(spark, three_nights))
    warehouse.load_batch(
        make_table_df(spark, STAGED, [staged("a", "22")]), march_timestamp("23")
    )
    monkeypatch.setattr(Snowflake, "fact", None)
    assert Snowflake.open(spark, warehouse.root).day_range == (day(19), day(22))
