"""Atomic transactions over a set of plain Parquet tables.

Every write goes to a new folder, `<root>/<table>/write=<id>`. A commit then publishes a small JSON manifest in
`<root>/_commits` listing each table's partition folders. Files are not tracked: a folder is kept or replaced as a
unit. Readers use the latest commit, so partial writes are never visible and retries need no cleanup. Data is never
overwritten. A store supports one writer at a time; a second concurrent writer fails on commit.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from cardmart.schema import CLOSED, Partition, Table, ddl
from cardmart.sources.files import Folder
from cardmart.sources.frames import empty_frame, union_all
from cardmart.sources.scratch import scratch_table

COMMITS = "_commits"
COMPRESSION = "zstd"
CONCURRENT_WRITES = 8

# Top-level partition column of a sharded table: the shard number, or `CLOSED` for immutable rows.
SHARD = "entity_shard"
MIN_SHARDS_SETTING = "spark.cardmart.minShards"
DEFAULT_MIN_SHARDS = 4
MAX_SHARDS = 4096
ROWS_PER_SHARD = 1_000_000
MAX_SHARD_BYTES_SETTING = "spark.cardmart.maxShardBytes"
DEFAULT_MAX_SHARD_BYTES = 128 * 2**20

# Write folders created by this process. Nothing outside them is ever deleted.
_written_here: set[str] = set()


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's declared columns, deriving any partition columns missing from `df`."""
    input_columns = set(df.columns)
    defaults = {
        partition.name: partition.default
        for partition in table.partitions
        if partition.name not in input_columns
    }
    return df.selectExpr(
        *(
            f"CAST({defaults.get(name, name)} AS {type_}) AS `{name}`"
            for name, type_ in table.stored_columns.items()
        )
    )


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read an externally written Parquet table using its declared schema."""
    df = spark.read.schema(ddl(table.columns)).parquet(*paths)
    return conform_to_schema(df, table) if table.partitions else df


def get_partition_levels(table: Table) -> dict[str, str]:
    """Return the name and type of each partition level under the table's root folder."""
    shard_level = {SHARD: "string"} if table.shard_key else {}
    return {
        "write": "string",
        **shard_level,
        **{partition.name: partition.type for partition in table.partitions},
    }


@dataclass
class Snapshot:
    """The tables of a store as of one commit.

    `folders` maps each table name to its folders: relative paths were written by the store, and absolute paths are
    attached external data. `shards` holds the shard or bucket count of each sharded or bucketed table. `notes` holds
    the metadata that the writing job needs to resume.
    """

    spark: SparkSession
    root: str
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    shards: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def table_names(self) -> list[str]:
        return sorted(self.folders)

    def table(self, name: str) -> Table:
        """Look up a table definition by name, as recorded by its last write."""
        if name not in self.schemas:
            raise ValueError(
                f"{self.root} has no table {name}; it has {', '.join(self.table_names())}"
            )
        schema = self.schemas[name]
        return Table(
            **schema
            | {
                "partitions": tuple(
                    Partition(**level) for level in schema["partitions"]
                )
            }
        )

    def folders_of(self, name: str) -> list[str]:
        return self.folders.get(name, [])

    def attached_folders(self, name: str) -> list[str]:
        return [folder for folder in self.folders_of(name) if _is_attached(folder)]

    def shard_folders(self, table: Table, shards: Collection[str]) -> list[str]:
        """Return the folders of the given shards, plus unsharded folders, which may also contain their rows."""
        return [
            folder
            for folder in self.folders_of(table.name)
            if not _parse_shard(folder) or _parse_shard(folder) in shards
        ]

    def paths(self, name: str) -> list[str]:
        """Return the absolute paths of a table's data."""
        return [self.path_of(name, folder) for folder in self.folders_of(name)]

    def path_of(self, name: str, folder: str) -> str:
        return folder if _is_attached(folder) else f"{self.root}/{name}/{folder}"

    def days(self, table: Table) -> list[date] | None:
        """Return the partition dates known from commit metadata, including the first and last, or None if unknown."""
        attached_days = (
            self.notes.get("adopted_days", {}).get(table.name)
            if self.attached_folders(table.name)
            else []
        )
        managed_days = [
            _first_partition_value(folder)
            for folder in self.folders_of(table.name)
            if not _is_attached(folder)
        ]
        return (
            None
            if attached_days is None
            else sorted(map(date.fromisoformat, {*attached_days, *managed_days}))
        )

    def unused_paths(self) -> list[str]:
        """The folders that this commit does not need: replaced partitions and failed attempts.

        They can be expired while no job is writing and no reader holds an older snapshot.
        """
        root, unused = Folder(self.spark, self.root), []
        for name in self.table_names():
            referenced = set(self.folders_of(name))
            partitioned_writes = {
                folder.partition("/")[0] for folder in referenced
            } - referenced
            for write in root.names(name):
                folders = (
                    [f"{write}/{part}" for part in root.names(f"{name}/{write}")]
                    if write in partitioned_writes
                    else [write]
                )
                unused += [
                    self.path_of(name, folder)
                    for folder in folders
                    if folder not in referenced
                ]
        return unused

    def is_intact(self) -> bool:
        """Return whether all referenced folders still exist. An old commit's folders may have been expired."""
        return all(
            Folder(self.spark, path).has("")
            for name in self.folders
            for path in self.paths(name)
        )

    def read(self, table: Table, skip: Collection[str] = ()) -> DataFrame:
        """Read a table with its partition columns, excluding the folders in `skip`. An unwritten table is empty."""
        return self.read_folders(
            table,
            [folder for folder in self.folders_of(table.name) if folder not in skip],
        )

    def read_open(self, table: Table) -> DataFrame:
        """Read the mutable rows of a sharded table. Closed partitions are pruned before file listing."""
        closed_folders = {
            folder
            for folder in self.folders_of(table.name)
            if _parse_shard(folder) == CLOSED
        }
        return self.read(table, skip=closed_folders).where(f"NOT ({table.closed_when})")

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given folders of a table."""
        base_path = f"{self.root}/{table.name}"
        levels = get_partition_levels(table)
        dfs = []
        if attached_paths := [folder for folder in folders if _is_attached(folder)]:
            dfs.append(read_parquet(self.spark, table, *attached_paths))
        if managed_paths := [
            f"{base_path}/{folder}" for folder in folders if not _is_attached(folder)
        ]:
            reader = self.spark.read.schema(ddl({**table.columns, **levels})).option(
                "basePath", base_path
            )
            dfs.append(reader.parquet(*managed_paths).drop("write", SHARD))
        return union_all(dfs) if dfs else empty_frame(self.spark, table.stored_columns)


@dataclass
class Transaction(Snapshot):
    """A set of changes that become visible to other readers only after all of them succeed.

    Writes to different tables run concurrently in the background. Reading a table blocks on its pending writes.
    """

    pool: ThreadPoolExecutor = field(
        default_factory=lambda: ThreadPoolExecutor(CONCURRENT_WRITES)
    )
    pending: dict[str, Future] = field(default_factory=dict)

    def folders_of(self, name: str) -> list[str]:
        return (
            self.pending[name].result()
            if name in self.pending
            else super().folders_of(name)
        )

    def create(self, table: Table) -> None:
        """Create the table if it does not exist, and record its schema and layout."""
        self.folders.setdefault(table.name, [])
        self.schemas[table.name] = asdict(table)

    def attach(self, table: Table, *paths: str) -> None:
        """Register existing Parquet data as a table without copying or modifying it."""
        self.create(table)
        self.folders[table.name] = [Folder(self.spark, path).uri() for path in paths]

    def shard_of(self, table: Table, expected_rows: int = 0) -> Column:
        """Return the shard for each row's key. The first call for a table sets its shard count from its expected size."""
        if table.name not in self.shards:
            min_shards = int(
                self.spark.conf.get(MIN_SHARDS_SETTING, str(DEFAULT_MIN_SHARDS))
            )
            row_count = expected_rows + self.notes.get("adopted_rows", {}).get(
                table.name, 0
            )
            self.shards[table.name] = max(
                min_shards, min(MAX_SHARDS, row_count // ROWS_PER_SHARD)
            )
        return expr(
            f"string(pmod(xxhash64({table.shard_key}), {self.shards[table.name]}))"
        )

    def shard_folder_of(self, table: Table) -> Column:
        """Return each row's shard partition value: its shard number, or `CLOSED`."""
        return when(expr(table.closed_when), CLOSED).otherwise(self.shard_of(table))

    def folders_to_rewrite(self, table: Table, shards: Collection[str]) -> list[str]:
        """Return the folders to pass to `replace_folders` when updating the given `shards`.

        Hashing distributes rows evenly, so sampling one shard shows whether they exceed the size limit. If so, the
        shard count doubles as often as needed and this update reshards all open rows. Closed partitions are untouched.
        """
        folders = self.shard_folders(table, shards)
        count = self.shards[table.name]
        sample_shard = min(shards)
        paths = [
            self.path_of(table.name, folder)
            for folder in folders
            if _parse_shard(folder) == sample_shard
        ]
        max_bytes = int(
            self.spark.conf.get(MAX_SHARD_BYTES_SETTING, str(DEFAULT_MAX_SHARD_BYTES))
        )
        doublings = (
            sum(Folder(self.spark, path).size() for path in paths) // max_bytes
        ).bit_length()
        if not doublings or count >= MAX_SHARDS:
            return folders
        self.shards[table.name] = min(MAX_SHARDS, count << doublings)
        return self.shard_folders(table, set(map(str, range(count))))

    def append(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        self._change(table, df, lambda old, new: old + new, arranged)

    def append_and_read(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` and return only the appended rows, read back from storage."""
        existing_folders = set(self.folders_of(table.name))
        self.append(table, df)
        return self.read(table, skip=existing_folders)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the entire table with `df`."""
        self._change(table, df, lambda old, new: new)

    def replace_days(
        self, table: Table, df: DataFrame, first_day: date, last_day: date = date.max
    ) -> None:
        """Replace an inclusive range of daily partitions, even days with no rows in `df`."""
        self._replace_partitions(
            table, df, lambda value: first_day <= date.fromisoformat(value) <= last_day
        )

    def replace_batches(
        self, table: Table, df: DataFrame, batches: Collection[datetime]
    ) -> None:
        """Replace the partitions of the given batches, even those with no rows in `df`."""
        self._replace_partitions(
            table, df, lambda value: datetime.fromisoformat(value) in batches
        )

    def replace_folders(
        self,
        table: Table,
        folders: Collection[str],
        df: DataFrame,
        arranged: bool = False,
    ) -> None:
        """Replace the given `folders` with `df`, leaving the table's other folders unchanged.

        Set `arranged` if `df` is already partitioned for writing, to avoid another shuffle.
        """
        replaced = set(folders)
        self._change(
            table,
            df,
            lambda old, new: [folder for folder in old if folder not in replaced] + new,
            arranged,
        )

    def forget_batches(self, table: Table, up_to: datetime) -> None:
        """Drop the table's batch partitions at or before `up_to`."""
        retained = [
            folder
            for folder in self.folders_of(table.name)
            if datetime.fromisoformat(_first_partition_value(folder)) > up_to
        ]
        self.pending.pop(table.name, None)
        self.folders[table.name] = retained

    def wait(self) -> None:
        """Block until all pending writes finish, and raise if any failed."""
        for name in list(self.pending):
            self.folders[name] = self.folders_of(name)

    def _replace_partitions(
        self, table: Table, df: DataFrame, should_replace: Callable[[str], bool]
    ) -> None:
        def exclude_replaced(folders: list[str]) -> list[str]:
            return [
                folder
                for folder in folders
                if not should_replace(_first_partition_value(folder))
            ]

        def merge_folders(old: list[str], new: list[str]) -> list[str]:
            if exclude_replaced(new):
                raise ValueError(
                    f"rows for {table.name} fall outside the replaced partitions: {exclude_replaced(new)}"
                )
            return exclude_replaced(old) + new

        self._change(table, df, merge_folders)

    def _change(
        self,
        table: Table,
        df: DataFrame,
        merge_folders: Callable[..., list[str]],
        arranged: bool = False,
    ) -> None:
        self.create(table)
        old_folders = self.folders_of(table.name)
        write_task = inheritable_thread_target(self.spark)(
            lambda: merge_folders(old_folders, self._write(table, df, arranged))
        )
        self.pending[table.name] = self.pool.submit(write_task)

    def _write(self, table: Table, df: DataFrame, arranged: bool) -> list[str]:
        """Write `df` to a new folder and return that folder, or its top-level partitions if the table has any."""
        folder, (_, *levels) = f"write={uuid4().hex[:16]}", get_partition_levels(table)
        target = Folder(self.spark, self.path_of(table.name, folder))
        _written_here.add(target.path)
        df = conform_to_schema(df, table)
        if table.bucket_key:
            _write_buckets(df, table.bucket_key, self.shards[table.name], target.uri())
            return [folder]
        if table.shard_key:
            df = df.withColumn(SHARD, self.shard_folder_of(table))
        if not arranged and (
            table.shard_key
            or any(partition.many_values for partition in table.partitions)
        ):
            # Rebalance to write one file per small partition and split large partitions across tasks.
            df = df.hint("rebalance", *levels)
        df.write.partitionBy(*levels).parquet(target.path, compression=COMPRESSION)
        return [f"{folder}/{name}" for name in target.names()] if levels else [folder]


@dataclass(frozen=True)
class TableStore:
    """A folder of tables that are committed together atomically.

    A named `branch` is a separate commit log over the same data folders, isolated from readers of other branches.
    `after_commit` is called after each commit is persisted.
    """

    spark: SparkSession
    root: str
    branch: str = ""
    after_commit: Callable[[], None] | None = field(default=None, compare=False)

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self._commits().has(_commit_file_name(1))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest (version 0 if there are no commits)."""
        return Snapshot(self.spark, self.root, **self._commit(version))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits only if the block exits without an exception."""
        changes = Transaction(self.spark, self.root, **self._commit())
        with changes.pool:
            yield changes
            changes.wait()
        manifest = {
            attr: getattr(changes, attr)
            for attr in ("folders", "schemas", "shards", "notes")
        }
        self._commits().publish_text(
            _commit_file_name(changes.version + 1), json.dumps(manifest, indent=1)
        )
        if self.after_commit:
            self.after_commit()

    def fork(self, branch: str, version: int) -> None:
        """Create a branch from the commits up to and including `version`. No data is copied."""
        target = replace(self, branch=branch)._commits()
        for name in map(_commit_file_name, range(1, version + 1)):
            target.publish_text(name, self._commits().read_text(name))

    def free_superseded(self) -> None:
        """Delete the `unused_paths` written by this process. Paths from earlier runs are left to retention tools."""
        owned_prefixes = tuple(f"{write_path}/" for write_path in list(_written_here))
        for path in self.snapshot().unused_paths():
            if f"{path}/".startswith(owned_prefixes):
                Folder(self.spark, path).remove()

    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.root}/{COMMITS}/{self.branch}")

    def _commit(self, version: int | None = None) -> dict[str, Any]:
        version = self._latest_version() if version is None else version
        return (
            {
                "version": version,
                **json.loads(self._commits().read_text(_commit_file_name(version))),
            }
            if version
            else {}
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on commits being numbered without gaps."""
        commits, upper_bound = self._commits(), 1
        while commits.has(_commit_file_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not commits.has(_commit_file_name(n)),
        )


def _write_buckets(df: DataFrame, key: str, count: int, path: str) -> None:
    """Write buckets via a scratch catalog table, as Spark requires. They are left unsorted because joins sort anyway."""
    with scratch_table(df.sparkSession) as name:
        writer = df.repartition(count, key).write.bucketBy(count, key)
        writer.saveAsTable(name, format="parquet", path=path, compression=COMPRESSION)


def _first_partition_value(folder: str) -> str:
    return unquote(folder.split("/")[1].partition("=")[2])


def _parse_shard(folder: str) -> str | None:
    return (
        _first_partition_value(folder)
        if not _is_attached(folder) and f"/{SHARD}=" in folder
        else None
    )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _is_attached(folder: str) -> bool:
    return not folder.startswith("write=")
