"""Tests for which data a load reads, shuffles and writes."""

import re
from pathlib import Path

import pytest

from cardmart.operators import sieve
from cardmart.operators.triage import check_staged_rows
from cardmart.plans.loading import steps
from cardmart.plans.loading.change_feed import changed_rows, sync_dimension_replica
from cardmart.plans.loading.intake import SEEN_IDS, FeedJob
from cardmart.plans.loading.seen_ids import ID_BUCKETS, stored_ids
from cardmart.plans.loading.warehouse import Warehouse
from cardmart.schema import (
    CARD_DIRECTORY,
    CLIENTS,
    DIMENSION_TABLES,
    NATURAL_FACT,
    STAGED,
)
from cardmart.sources.compaction import compact_small_files
from cardmart.sources.store import (
    MAX_SHARD_BYTES_SETTING,
    MIN_SHARDS_SETTING,
    ROWS_PER_SHARD,
    Snapshot,
    TableStore,
)
from cardmart.sources.tables import open_tables
from tests.small_bank import (
    make_bank_tables,
    load_staged_rows,
    fact,
    march_timestamp,
    staged,
)
from tests.support import make_table_df, settings, values, write_tables

CLIENT_TABLES = (CLIENTS.history, CLIENTS.latest)


@pytest.fixture(scope="module")
def commits(spark, tmp_path_factory):
    """Return the state after each of four batches: insert 50 clients, update one, no-op, update the same client."""
    root = tmp_path_factory.mktemp("layout") / "a 100% store"
    merges = []
    states = []

    def load_batch(txn, intake):
        merges.append(steps.merge_clients(txn, intake))
        steps.upsert_latest(txn, intake, (CLIENTS,))
        steps.extend_directory(txn, intake)

    job = FeedJob(TableStore(spark, str(root)), load_batch)
    for rows in (
        [staged(f"a{n}", "20", 21, client=f"c{n}") for n in range(50)],
        [
            staged("b", "20", 22, client="c7", phone=None),
            staged("same", "20", 22, client="c8"),
        ],
        [staged(f"c{n}", "20", 23, client=f"c{n}") for n in range(8, 50)],
        [staged("d", "20", 24, client="c7")],
    ):
        job.apply(make_table_df(spark, STAGED, rows))
        states.append((job.store.snapshot(), set(root.glob("dim_*/*")), merges[-1]))
    return states


@pytest.mark.parametrize("table", CLIENT_TABLES, ids=lambda table: table.name)
def test_single_update_rewrites_one_shard(commits, table):
    before, after = (
        set(snapshot.folders_of(table.name)) for snapshot, _, _ in commits[:2]
    )
    assert (len(before), len(before - after)) == (4, 1)
    assert commits[1][0].read_open(table).count() == 50


def test_merge_compares_only_open_versions_of_incoming_keys(commits):
    merge = commits[3][2]
    assert values(merge.former, "client_id", "phone") == [("c7", None)]
    assert not [file for file in merge.stored.inputFiles() if "closed" in file]


def test_noop_batch_skips_dimension_writes(commits):
    (before, paths_before, _), (after, paths_after, _) = commits[1:3]
    assert paths_after == paths_before
    for table in (*CLIENT_TABLES, CARD_DIRECTORY):
        assert after.folders_of(table.name) == before.folders_of(table.name)


def test_closed_versions_are_append_only(commits):
    def read_closed_versions(snapshot):
        folders = [
            folder
            for folder in snapshot.folders_of(CLIENTS.history.name)
            if folder.endswith("=closed")
        ]
        return [
            (folder, values(snapshot.read_folders(CLIENTS.history, [folder]), "end_dt"))
            for folder in folders
        ]

    first, second = read_closed_versions(commits[3][0])
    assert [first] == read_closed_versions(commits[1][0])
    assert (first[1], second[1]) == (
        [(march_timestamp("22 02:00"),)],
        [(march_timestamp("24 02:00"),)],
    )


def test_commit_references_only_directories(commits):
    snapshot = commits[3][0]
    assert all(
        Path(path).is_dir()
        for name in snapshot.table_names()
        for path in snapshot.paths(name)
    )


def test_shard_count_depends_on_table_size_and_configured_minimum(spark, tmp_path):
    with settings(spark, {MIN_SHARDS_SETTING: 16}), TableStore(
        spark, str(tmp_path)
    ).transaction() as txn:
        txn.shard_of(CLIENTS.history, 100 * ROWS_PER_SHARD)
        txn.shard_of(CLIENTS.latest, 100)
        txn.shard_of(CLIENTS.latest, 100 * ROWS_PER_SHARD)
    assert txn.shards == {CLIENTS.history.name: 100, CLIENTS.latest.name: 16}


def test_oversized_shards_are_split_once_and_later_updates_rewrite_one_shard(
    spark, tmp_path
):
    def load_batch(txn, intake):
        steps.merge_clients(txn, intake)
        steps.upsert_latest(txn, intake, (CLIENTS,))

    def apply_and_snapshot(*rows):
        job.apply(make_table_df(spark, STAGED, rows))
        return job.store.snapshot()

    job = FeedJob(TableStore(spark, str(tmp_path)), load_batch)
    new_clients = [staged(f"a{n}", "20", 21, client=f"c{n}") for n in range(60)]
    initial = apply_and_snapshot(
        *new_clients, staged("b", "20", 22, client="c7", phone=None)
    )
    with settings(spark, {MAX_SHARD_BYTES_SETTING: 2000}):
        resharded = apply_and_snapshot(staged("c", "20", 23, client="c8", phone=None))
    updated = apply_and_snapshot(staged("d", "20", 24, client="c9", phone=None))

    old_folders, new_folders = (
        set(snapshot.folders_of(CLIENTS.history.name))
        for snapshot in (initial, resharded)
    )
    assert (
        old_folders & new_folders
        == {folder for folder in old_folders if folder.endswith("=closed")}
        != set()
    )
    for table in CLIENT_TABLES:
        assert (
            initial.shards[table.name]
            < resharded.shards[table.name]
            == updated.shards[table.name]
        )
        assert (
            len(resharded.folders_of(table.name))
            > len(initial.folders_of(table.name)) + 1
        )
        assert (
            len(
                set(resharded.folders_of(table.name))
                - set(updated.folders_of(table.name))
            )
            == 1
        )
        current_df = updated.read_open(table).selectExpr("client_id", "phone IS NULL")
        assert values(current_df, "*") == sorted(
            (f"c{n}", n in (7, 8, 9)) for n in range(60)
        )
    assert updated.read(CLIENTS.history).count() == 63


def test_bucketed_write_does_not_sort_ids(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    ids_df = spark.range(999, 899, -1, 1).selectExpr("string(id) AS trans_id")
    with store.transaction() as txn:
        txn.shards[ID_BUCKETS.name] = 1
        txn.append(ID_BUCKETS, ids_df)
    assert store.read(ID_BUCKETS).collect() == ids_df.collect()


def test_stored_ids_are_not_shuffled_when_prefilter_is_saturated(
    spark, tmp_path, monkeypatch, capsys
):
    def make_batch(load_day, ids):
        return make_table_df(
            spark, STAGED, [staged(str(n), "20", load_day) for n in ids]
        )

    monkeypatch.setattr(sieve, "MAX_CELLS", 1)
    job = FeedJob(
        TableStore(spark, str(tmp_path / "a store")), steps.append_natural_facts
    )
    job.apply(make_batch(21, range(100)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with settings(spark, {"spark.sql.shuffle.partitions": 2}):
            job.apply(make_batch(22, range(50, 200)))
        job.apply(make_batch(23, range(150, 300)))
        with job.store.transaction() as txn:
            compact_small_files(txn)
        assert (txn.shards[ID_BUCKETS.name], len(txn.folders_of(ID_BUCKETS.name))) == (
            8,
            1,
        )

        with stored_ids(job.store, [SEEN_IDS], 400) as ids_df:
            checked_df = check_staged_rows(
                make_batch(24, range(400)), ids_df, {march_timestamp("24 02:00"): 400}
            )
            checked_df.explain()
            assert values(
                checked_df.where("stored").selectExpr("int(trans_id)"), "*"
            ) == [(n,) for n in range(300)]
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "SortMergeJoin" in plan
    assert len(re.findall(r"Exchange hashpartitioning\(trans_id", plan)) == 1
    assert job.store.read(NATURAL_FACT).count() == 300
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("cardmart_")
    ]


def test_replica_syncs_dimensions_from_change_feed_only(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), steps.load_models)
    warehouse.adopt(
        open_tables(
            spark,
            write_tables(tmp_path / "tables", **make_bank_tables(fact("stored", "19"))),
        )
    )
    replica = TableStore(spark, str(tmp_path / "copy"))
    sync_dimension_replica(warehouse, replica)

    feed = [
        staged("1", "20", phone=None, terminal_city="A"),
        staged("2", "21", 22, card_num="new", terminal_city="A"),
    ]
    load_staged_rows(warehouse, *feed)
    load_staged_rows(warehouse, *feed)
    client_changes_df = changed_rows(warehouse).where("table_name LIKE 'dim_clients%'")
    assert values(client_changes_df, "load_no", "client_key", "change", "end_dt") == [
        (1, None, "inserted", None),
        (1, 1, "closed", march_timestamp("21 02:00")),
        (1, 4, "inserted", None),
        (2, None, "updated", None),
        (2, 4, "closed", march_timestamp("22 02:00")),
        (2, 5, "inserted", None),
    ]
    assert changed_rows(warehouse).where("table_name = 'dim_terminals_hist'").isEmpty()
    assert changed_rows(warehouse, after=2).isEmpty()

    tables_read = set()
    read_folders = Snapshot.read_folders
    with monkeypatch.context() as patch:
        patch.setattr(
            Snapshot,
            "read_folders",
            lambda s, t, f: tables_read.add((s.root, t.name)) or read_folders(s, t, f),
        )
        sync_dimension_replica(warehouse, replica)
    assert {name for root, name in tables_read if root != replica.root} == {
        "dimension_changes"
    }
    for table in DIMENSION_TABLES:
        replica_df = replica.read(replica.snapshot().table(table.name))
        assert values(replica_df, *table.columns) == values(
            warehouse.current().read(table), *table.columns
        )
    before = replica.snapshot()
    sync_dimension_replica(warehouse, replica)
    assert replica.snapshot() == before
