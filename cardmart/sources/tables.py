"""Helpers for opening a storage location as a set of tables."""

import re
from dataclasses import dataclass, field
from datetime import date
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from cardmart.schema import Table
from cardmart.sources.files import Folder
from cardmart.sources.periods import PERIODS, WarehouseFolder
from cardmart.sources.scratch import new_scratch_path
from cardmart.sources.store import COMMITS, TableStore, read_parquet


class Tables(Protocol):
    """Read-only access to named tables and the metadata recorded by their writer."""

    spark: SparkSession
    notes: dict[str, Any]

    def table_names(self) -> list[str]: ...

    def table(self, name: str) -> Table: ...

    def paths(self, name: str) -> list[str]: ...

    def days(self, table: Table) -> list[date] | None: ...

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder that stores each table as `<name>.parquet`, either a single file or a folder of files."""

    spark: SparkSession
    root: str
    notes: dict[str, Any] = field(default_factory=dict)

    def table_names(self) -> list[str]:
        names = Folder(self.spark, self.root).names()
        return [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]

    def table(self, name: str) -> Table:
        return Table(name, dict(self.spark.read.parquet(*self.paths(name)).dtypes))

    def paths(self, name: str) -> list[str]:
        return [f"{self.root}/{name}.parquet"]

    def days(self, table: Table) -> None:
        """Return None, since finding a plain Parquet table's dates requires a scan."""

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, table, *self.paths(table.name))


def resolve_store(spark: SparkSession, location: str) -> TableStore:
    """Resolve a location to a specific warehouse period, a warehouse's current period, or a standalone store."""
    folder = Folder(spark, location)
    if period_match := re.fullmatch(rf"(.+)/{PERIODS}/(\d{{4}})", folder.path):
        return WarehouseFolder(spark, period_match[1]).period(int(period_match[2]))
    return (
        WarehouseFolder(spark, folder.path).current()
        if folder.has(PERIODS)
        else TableStore(spark, folder.path)
    )


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open a table store, the current period of a warehouse, or a plain folder of Parquet tables."""
    folder = Folder(spark, location)
    if folder.has(COMMITS) or folder.has(PERIODS):
        return resolve_store(spark, location).snapshot()
    return ParquetFolder(spark, folder.path)


def open_output_store(
    spark: SparkSession, output: str | None, purpose: str
) -> TableStore:
    """Open a job's output store at `output`, defaulting to a new scratch folder on shared storage."""
    return resolve_store(spark, output or new_scratch_path(spark, purpose))
