"""Warehouse folder layout: one store per period, the withdrawal log, and markers for the published databases."""

from collections.abc import Callable, Iterable
from dataclasses import KW_ONLY, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardmart.operators.periods import with_expiry_band
from cardmart.schema import DIMENSIONS, WAREHOUSE_TABLES, Table
from cardmart.sources.catalog import CatalogPublisher, Version
from cardmart.sources.files import Folder
from cardmart.sources.frames import union_all
from cardmart.sources.statistics import current_statistics
from cardmart.sources.store import TableStore

PERIODS = "periods"
WITHDRAWALS = "withdrawals"
PUBLISHED = "published"

_DATABASE_MARKER_PREFIX = "database="


@dataclass(frozen=True)
class WarehouseFolder:
    """The table stores of the warehouse at `root`. Each commit refreshes the views in every published database.

    Periods are read from `branch`, which defaults to the branch set by the latest withdrawal. `before_switch` is called
    just before a new snapshot becomes visible in SQL.
    """

    spark: SparkSession
    root: str
    _: KW_ONLY
    branch: str | None = None
    before_switch: Callable[[], None] | None = None

    def periods(self) -> list[TableStore]:
        """Return the period stores that have at least one commit, oldest first."""
        stores = self._numbered(map(int, Folder(self.spark, self.root).names(PERIODS)))
        return [store for store in stores if store.exists()]

    def period(self, number: int) -> TableStore:
        return self._numbered([number])[0]

    def current(self) -> TableStore:
        """Return the latest period's store, or a placeholder numbered zero if no period has been opened."""
        return (self.periods() or [self.period(0)])[-1]

    def withdrawals(self) -> TableStore:
        return TableStore(
            self.spark, f"{self.root}/{WITHDRAWALS}", after_commit=self.refresh_names
        )

    def read_all_periods(self, table: Table) -> DataFrame:
        return union_all(
            store.read(table) for store in self.periods() or [self.current()]
        )

    def take_over(self, tables: Iterable[Table] = WAREHOUSE_TABLES) -> None:
        """Copy the current period's attached data into the warehouse's managed layout, keeping the source files."""
        store = self.current()
        snapshot = store.snapshot()
        dim_by_table = {
            table: dimension
            for dimension in DIMENSIONS
            for table in (dimension.history, dimension.latest)
        }
        if attached_tables := [
            table for table in tables if snapshot.attached_folders(table.name)
        ]:
            with store.transaction() as txn:
                for table in attached_tables:
                    folders = snapshot.attached_folders(table.name)
                    df = snapshot.read_folders(table, folders)
                    df = (
                        with_expiry_band(df, dim_by_table[table], snapshot.notes)
                        if table in dim_by_table
                        else df
                    )
                    txn.replace_folders(table, folders, df)

    def publish(self, database: str) -> None:
        """Publish the current period's seventeen tables and `view_report` to a database, now and after every commit."""
        self._show(database)
        marker_folder = Folder(self.spark, f"{self.root}/{PUBLISHED}")
        if not marker_folder.has(_DATABASE_MARKER_PREFIX + database):
            marker_folder.publish_text(_DATABASE_MARKER_PREFIX + database, "")

    def refresh_names(self) -> None:
        """Refresh the published views. This is a no-op if they are up to date or `branch` was set explicitly."""
        for marker in (
            Folder(self.spark, self.root).names(PUBLISHED)
            if self.branch is None
            else ()
        ):
            self._show(marker.removeprefix(_DATABASE_MARKER_PREFIX))

    def _show(self, database: str) -> None:
        self.take_over()
        snapshot = self.current().snapshot()
        versions = [Version.in_place(snapshot, table) for table in WAREHOUSE_TABLES]
        load_statistics = partial(current_statistics, snapshot)
        CatalogPublisher(self.spark, database).show(
            versions,
            snapshot.notes.get("report_day"),
            self.before_switch,
            load_statistics,
        )

    def _numbered(self, numbers: Iterable[int]) -> list[TableStore]:
        branch = (
            self.withdrawals().snapshot().notes.get("branch", "")
            if self.branch is None
            else self.branch
        )
        roots = (f"{self.root}/{PERIODS}/{number:04d}" for number in numbers)
        return [
            TableStore(self.spark, root, branch, self.refresh_names) for root in roots
        ]
