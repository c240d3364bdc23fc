from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cardmart.schema import Partition, Table
from cardmart.sources.frames import literal_frame
from cardmart.sources.scratch import new_scratch_path, ensure_checkpoint_root
from cardmart.sources.store import TableStore
from tests.support import values

NUMBERS = Table("numbers", {"id": "bigint"})
DAILY = Table("daily", {"id": "bigint"}, (Partition("day", "date"),))
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def daily(spark, *rows):
    return literal_frame(spark, rows, DAILY.stored_columns)


def test_unwritten_table_reads_as_empty_with_schema(store):
    assert not store.exists()
    assert store.read(DAILY).dtypes == [("id", "bigint"), ("day", "date")]
    assert store.read(DAILY).isEmpty()


def test_writes_are_isolated_until_commit(spark, store):
    with store.transaction() as txn:
        txn.append(NUMBERS, spark.range(2))
        assert txn.read(NUMBERS).count() == 2
        assert store.read(NUMBERS).isEmpty()
    assert store.read(NUMBERS).count() == 2


def test_failed_write_aborts_transaction(spark, store):
    with pytest.raises(
        PySparkException, match="out of order"
    ), store.transaction() as txn:
        txn.append(DAILY, daily(spark, (1, MONDAY)))
        txn.append(
            NUMBERS, spark.range(1).selectExpr("raise_error('out of order') AS id")
        )
    assert not store.exists()


def test_snapshot_remains_readable_after_overwrite(spark, store):
    with store.transaction() as txn:
        txn.replace(NUMBERS, spark.range(3))
    old_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.replace(NUMBERS, txn.read(NUMBERS).where("id > 0"))
    assert (old_snapshot.read(NUMBERS).count(), store.read(NUMBERS).count()) == (3, 2)
    assert store.snapshot().unused_paths() == old_snapshot.paths(NUMBERS.name)


def test_snapshot_resolves_latest_commit(store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.notes["number"] = version
        assert (store.snapshot().version, store.snapshot().notes) == (
            version,
            {"number": version},
        )


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as outer_txn:
        outer_txn.append(NUMBERS, spark.range(5))
        with store.transaction() as inner_txn:
            inner_txn.append(NUMBERS, spark.range(1))
    assert store.read(NUMBERS).count() == 1


def test_replace_days_clears_partitions_without_new_rows(spark, store):
    with store.transaction() as txn:
        txn.append(DAILY, daily(spark, (1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)))
    with store.transaction() as txn:
        txn.replace_days(DAILY, daily(spark, (4, WEDNESDAY)), TUESDAY, WEDNESDAY)
    assert values(store.read(DAILY), "id", "day") == [(1, MONDAY), (4, WEDNESDAY)]


def test_replace_days_rejects_rows_outside_date_range(spark, store):
    with pytest.raises(
        ValueError, match="outside the replaced partitions"
    ), store.transaction() as txn:
        txn.replace_days(DAILY, daily(spark, (1, MONDAY)), TUESDAY)


def test_attached_data_is_read_in_place_and_not_modified(spark, store, tmp_path):
    external_path = tmp_path / "outside"
    spark.range(2).write.parquet(str(external_path))
    original_files = sorted(external_path.iterdir())
    with store.transaction() as txn:
        txn.attach(NUMBERS, str(external_path))
        txn.append(NUMBERS, spark.range(2, 3))
    assert values(store.read(NUMBERS), "id") == [(0,), (1,), (2,)]
    with store.transaction() as txn:
        txn.replace(NUMBERS, spark.range(0))
    assert sorted(external_path.iterdir()) == original_files


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
