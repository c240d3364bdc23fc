"""Compact small files in a store's tables without changing the data."""

from collections import Counter
from collections.abc import Collection, Sequence
from itertools import accumulate, groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    input_file_name,
    lit,
    pmod,
    regexp_extract,
    substring_index,
    xxhash64,
)

from cardmart.schema import Table
from cardmart.sources.frames import (
    broadcast_if_small,
    empty_frame,
    literal_frame,
    union_all,
)
from cardmart.sources.store import Snapshot, Transaction, get_partition_levels

TARGET_FILE_BYTES = 128 * 2**20

# Compacted data compresses better, so a single pass can leave files that are still small.
_MAX_PASSES = 8

# Patterns for a data file's path below the table folder: the write ID, the partition levels and the file name.
_FOLDER_PATTERN = r"/(write=[^/]+(?:/[^/]+=[^/]+)?)(?:/[^/]+=[^/]+)*/[^/]+$"
_PARTITION_PATH_PATTERN = r"/write=[^/]+((?:/[^/]+=[^/]+)*)/[^/]+$"
_BUCKET_ID_PATTERN = r"_(\d{5})\.c\d+[^/]+$"


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List each file's `path`, size in `bytes` and leaf `partition` or bucket, without opening any file."""
    if not paths:
        return empty_frame(
            spark, {"path": "string", "bytes": "bigint", "partition": "string"}
        )
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        "path", col("length").alias("bytes"), _partition().alias("partition")
    )


def get_partition_sizes(
    snapshot: Snapshot,
    table_names: Collection[str],
    target_bytes: int,
    own_only: bool = False,
) -> DataFrame:
    """Return the total `bytes` and an `is_fragment` flag per table, `folder` and leaf `partition`.

    `is_fragment` is true if the group has a small file (under half the target size) and its partition has more than
    one across all folders. `folder` is null for attached data.
    """
    file_dfs = [
        list_data_files(snapshot.spark, []).selectExpr(
            "*", "'' AS table_name", "'' AS folder"
        )
    ]
    for name in table_names:
        attached_folders = snapshot.attached_folders(name)
        managed_paths = [
            path for path in snapshot.paths(name) if path not in attached_folders
        ]
        for paths, folder in (
            (managed_paths, regexp_extract("path", _FOLDER_PATTERN, 1)),
            ([] if own_only else attached_folders, lit(None)),
        ):
            if paths:
                file_dfs.append(
                    list_data_files(snapshot.spark, paths).withColumns(
                        {"table_name": lit(name), "folder": folder}
                    )
                )
    sizes = union_all(file_dfs).groupBy("table_name", "folder", "partition")
    sizes = sizes.agg(
        F.sum("bytes").alias("bytes"),
        count_if(2 * col("bytes") < target_bytes).alias("small"),
    )
    small_file_count = F.sum("small").over(
        Window.partitionBy("table_name", "partition")
    )
    return sizes.withColumn(
        "is_fragment", (col("small") > 0) & (small_file_count > 1)
    ).drop("small")


def compact_small_files(
    txn: Transaction, target_bytes: int = TARGET_FILE_BYTES, own_only: bool = False
) -> None:
    """Rewrite fragmented folders into files of roughly the target size, leaving other folders untouched."""
    needs_compaction = F.max("is_fragment").over(
        Window.partitionBy("table_name", "folder")
    )
    table_names = txn.table_names()
    for _ in range(_MAX_PASSES):
        sizes_df = get_partition_sizes(
            txn, table_names, target_bytes, own_only
        ).withColumn("due", needs_compaction)
        to_compact = sorted(
            sizes_df.where("due").collect(), key=attrgetter("table_name")
        )
        table_names = {row.table_name for row in to_compact}
        if not table_names:
            break
        for name, partition_stats in groupby(to_compact, attrgetter("table_name")):
            _rewrite(txn, txn.table(name), list(partition_stats), target_bytes)


def _rewrite(
    txn: Transaction, table: Table, partition_stats: list[Row], target_bytes: int
) -> None:
    """Rewrite the folders in `partition_stats`, distributing each partition over one task per output file."""
    folders = {row.folder for row in partition_stats}
    attached_folders = set(txn.attached_folders(table.name) if None in folders else ())
    folders = (folders - {None}) | attached_folders
    df = txn.read_folders(table, folders)
    if not table.bucket_key:
        partition_key, sizes = _current_partition(table), Counter()
        for row in partition_stats:
            sizes[row.partition] += row.bytes
        if attached_folders and (table.partitions or table.shard_key):
            # Attached files mix partitions. If treated as one, every task would write a small file to each partition.
            partition_key = _target_partition(txn, table)
            row_counts = Counter(
                dict(map(tuple, df.groupBy(partition_key).count().collect()))
            )
            bytes_per_row = sizes.total() / max(1, row_counts.total())
            sizes = {
                key: int(count * bytes_per_row) for key, count in row_counts.items()
            } or sizes
        file_counts = [max(1, size // target_bytes) for size in sizes.values()]
        columns = {"_partition": "string", "_files": "int", "_first": "int"}
        task_ranges_df = literal_frame(
            txn.spark,
            zip(sizes, file_counts, accumulate(file_counts, initial=0)),
            columns,
        )
        task_ranges_df = broadcast_if_small(task_ranges_df, len(file_counts))
        df = df.withColumn("_partition", partition_key).join(
            task_ranges_df, "_partition", "left"
        )
        task_id = col("_first") + pmod(xxhash64(*table.columns), "_files")
        df = df.repartitionById(sum(file_counts), task_id.cast("int"))
    txn.replace_folders(table, folders, df, arranged=True)


def _current_partition(table: Table) -> Column:
    """Derive `partition` from a row's file path in a non-bucketed table, avoiding a slow per-row regex match."""
    depth = len(get_partition_levels(table)) - 1
    partition_path = substring_index(
        substring_index(input_file_name(), "/", -depth - 1), "/", depth
    )
    return concat(lit("/"), partition_path) if depth else lit("")


def _target_partition(txn: Transaction, table: Table) -> Column:
    """Return a hash key identifying the leaf partition that a row will be written to."""
    shard_cols = [txn.shard_folder_of(table)] if table.shard_key else []
    return xxhash64(*shard_cols, *table.partition_names).cast("string")


def _partition() -> Column:
    return concat(
        *(
            regexp_extract(input_file_name(), pattern, 1)
            for pattern in (_PARTITION_PATH_PATTERN, _BUCKET_ID_PATTERN)
        )
    )
