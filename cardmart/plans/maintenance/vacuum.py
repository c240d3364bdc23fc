"""Small-file compaction of the live warehouse between loads."""

from collections.abc import Sequence
from datetime import datetime
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from cardmart.operators.triage import batch_sizes, in_batches
from cardmart.plans.loading.daily import row_counts
from cardmart.plans.loading.warehouse import Warehouse
from cardmart.plans.maintenance.metadata import log_operation, refresh_profiles
from cardmart.schema import HISTORY_MODEL, STAGED, TIMESTAMP, Table
from cardmart.sources.compaction import (
    TARGET_FILE_BYTES,
    list_data_files,
    compact_small_files,
    get_partition_sizes,
)
from cardmart.sources.files import Folder
from cardmart.sources.frames import literal_frame, union_all
from cardmart.sources.scratch import new_scratch_path
from cardmart.sources.statistics import ANALYSED
from cardmart.sources.store import Snapshot, TableStore
from cardmart.sources.tables import open_tables

_LOG_KEY_COLUMNS = {"load_ts": TIMESTAMP, "table_name": "string"}
_STORAGE_COLUMNS = dict.fromkeys(
    ["files_before", "files_after", "bytes_before", "bytes_after", "fragmented"],
    "bigint",
)

COMPACTION_LOG = Table(
    "compaction_log",
    {
        **_LOG_KEY_COLUMNS,
        "row_count": "bigint",
        "open_rows": "bigint",
        **_STORAGE_COLUMNS,
    },
)


def compact(
    store: TableStore,
    vacuum_ts: datetime | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the small files of every table in a period in one commit, logging a VACUUM at `vacuum_ts`.

    Superseded files written by this run are then deleted, so readers must not hold an older snapshot.
    """
    with store.transaction() as txn:
        analysed_dirs = txn.notes.get(ANALYSED, {})
        up_to_date_tables = [
            name for name, dirs in analysed_dirs.items() if dirs == txn.folders_of(name)
        ]
        compact_small_files(txn, target_bytes)
        analysed_dirs.update({name: txn.folders_of(name) for name in up_to_date_tables})
        refresh_profiles(
            txn, txn, log_operation(txn, "VACUUM", vacuum_ts or datetime.now())
        )
    store.free_superseded()


def get_storage_sizes(
    snapshot: Snapshot, table_names: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """Return each table's file count and bytes, covering managed files (even superseded) and attached files in use."""

    def list_table_files(name: str) -> DataFrame:
        managed_paths = (
            [f"{snapshot.root}/{name}"]
            if Folder(snapshot.spark, snapshot.root).has(name)
            else []
        )
        return list_data_files(
            snapshot.spark, managed_paths + snapshot.attached_folders(name)
        ).withColumn("table_name", lit(name))

    totals_df = (
        union_all(map(list_table_files, table_names))
        .groupBy("table_name")
        .agg(F.count("*"), F.sum("bytes"))
    )
    return dict.fromkeys(table_names, (0, 0)) | {
        name: (count, size) for name, count, size in totals_df.collect()
    }


def warehouse_compaction(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: int = 3,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load the staged batches in groups of up to `every`, compact after each group and return the compaction log."""
    source = open_tables(spark, location)
    staged_df = source.read(STAGED)
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    warehouse.adopt(source)
    compacted_batches = {
        row.load_ts for row in warehouse.read_all_periods(COMPACTION_LOG).collect()
    }
    batches = iter(batch_sizes(staged_df))
    while batch_group := list(islice(batches, every)):
        warehouse.load_pending(staged_df.where(in_batches(batch_group)))
        if batch_group[-1] not in compacted_batches:
            _compact_and_log(warehouse.current(), batch_group[-1], target_bytes)
    return warehouse.read_all_periods(COMPACTION_LOG)


def _compact_and_log(store: TableStore, load_ts: datetime, target_bytes: int) -> None:
    table_names = [table.name for table in HISTORY_MODEL]
    before = get_storage_sizes(store.snapshot(), table_names)
    compact(store, load_ts, target_bytes)
    with store.transaction() as txn:
        after = get_storage_sizes(txn, table_names)
        fragments_df = get_partition_sizes(txn, table_names, target_bytes).where(
            "is_fragment"
        )
        fragmented = dict(
            map(
                tuple,
                fragments_df.groupBy("table_name")
                .agg(count_distinct("partition"))
                .collect(),
            )
        )
        rows = [
            (
                load_ts,
                name,
                *chain(*zip(before[name], after[name])),
                fragmented.get(name, 0),
            )
            for name in table_names
        ]
        storage_df = literal_frame(
            store.spark, rows, _LOG_KEY_COLUMNS | _STORAGE_COLUMNS
        )
        txn.append(
            COMPACTION_LOG,
            storage_df.join(row_counts(txn, HISTORY_MODEL), "table_name"),
        )
