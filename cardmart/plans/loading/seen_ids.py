"""Track ingested transaction ids, so a batch of any size can be deduplicated without shuffling the stored ids.

The ids of a small batch are broadcast and joined to the stored ids. The first batch too large to broadcast creates a
bucketed id table, and every later load appends to it. The table has at least as many buckets as there are shuffle
partitions, so only the batch side of the join is shuffled.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardmart.schema import Table
from cardmart.sources.catalog import read_buckets
from cardmart.sources.frames import can_broadcast, union_all
from cardmart.sources.store import Snapshot, TableStore, Transaction

ID_BUCKETS = Table("id_buckets", {"trans_id": "string"}, bucket_key="trans_id")


def read_stored_ids(snapshot: Snapshot, sources: Sequence[Table]) -> DataFrame:
    """Read all stored ids from the bucketed table if it exists, otherwise from `sources`."""
    id_tables = [ID_BUCKETS] if ID_BUCKETS.name in snapshot.shards else sources
    return union_all(snapshot.read(table).select("trans_id") for table in id_tables)


@contextmanager
def stored_ids(
    store: TableStore, sources: Sequence[Table], batch_rows: int
) -> Iterator[DataFrame]:
    """Yield the stored ids, ready to join with a batch of `batch_rows` rows inside the `with` block.

    Creating the bucketed table, or rebucketing it after `spark.sql.shuffle.partitions` is raised, is a separate commit.
    """
    snapshot = store.snapshot()
    if can_broadcast(store.spark, batch_rows) or not snapshot.version:
        yield read_stored_ids(snapshot, sources)
        return
    if snapshot.shards.get(ID_BUCKETS.name, 0) < _target_bucket_count(store.spark):
        with store.transaction() as txn:
            txn.shards[ID_BUCKETS.name] = _target_bucket_count(store.spark)
            txn.replace(ID_BUCKETS, read_stored_ids(snapshot, sources))
    with read_buckets(store.snapshot(), ID_BUCKETS) as ids:
        yield ids


def add_to_buckets(txn: Transaction, df: DataFrame, batch_rows: int) -> bool:
    """Append the ids in `df` to the bucketed table, if any, and return whether it exists. A large first batch creates it."""
    if not txn.version and not can_broadcast(txn.spark, batch_rows):
        txn.shards[ID_BUCKETS.name] = _target_bucket_count(txn.spark)
    if has_buckets := ID_BUCKETS.name in txn.shards:
        txn.append(ID_BUCKETS, df)
    return has_buckets


def _target_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
