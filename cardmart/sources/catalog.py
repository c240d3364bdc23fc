"""Publish stored tables to the catalog as views that switch atomically.

Each table version is registered once, as an external table in the `<database>_versions` database. A single view there
unions the versions to publish, and each published name is a fixed view that filters that union down to its own rows.
The optimizer reduces this to a scan of the underlying table, with its partitions, buckets and statistics.

One `ALTER VIEW` therefore switches all published views. Spark resolves a view's definition once per statement, so even
a join planned during the switch sees a consistent snapshot. Dropping an external table never deletes its data.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession

from cardmart.schema import (
    PROFILED_PREFIXES,
    REPORT,
    VIEW_REPORT,
    WAREHOUSE_TABLES,
    Table,
    ddl,
)
from cardmart.session import run_concurrently
from cardmart.sources.files import Folder
from cardmart.sources.scratch import scratch_table
from cardmart.sources.statistics import set_statistics
from cardmart.sources.store import Snapshot, get_partition_levels


@dataclass(frozen=True)
class Version:
    """A table version. `content` changes whenever the rows do; `register` creates its catalog table by name.

    Providing stored column `statistics` avoids a table scan to compute them.
    """

    table: Table
    content: object
    register: Callable[[str], None]
    statistics: Sequence[Row] = ()

    @classmethod
    def in_place(cls, tables: Snapshot, table: Table) -> "Version":
        """Create a version that reads a stored table directly from its existing folders."""
        return cls(
            table,
            tables.folders_of(table.name),
            partial(register_folders, tables, table),
        )

    @property
    def name(self) -> str:
        return f"{self.table.name}_{sha256(repr((self.table, self.content)).encode()).hexdigest()[:16]}"

    @property
    def needs_statistics(self) -> bool:
        return self.table.name.startswith(PROFILED_PREFIXES)


@dataclass(frozen=True)
class CatalogPublisher:
    """Publishes warehouse tables as views in one database of the session catalog."""

    spark: SparkSession
    database: str

    @property
    def backstage(self) -> str:
        """The name of the database that holds the table versions."""
        return f"{self.database}_versions"

    def show(
        self,
        versions: Sequence[Version],
        report_day: str | None,
        before_switch: Callable[[], None] | None = None,
        load_statistics: Callable[[], Mapping[str, Sequence[Row]]] = dict,
    ) -> None:
        """Point the published views at `versions`, and `view_report` at the alerts for `report_day`.

        Only unpublished versions are registered, and only those not covered by `load_statistics` are scanned.
        Readers see no change until after `before_switch` returns, so an interrupted run is safe to retry.
        """
        sources = {
            version.table: quote_identifier(self.backstage, version.name)
            for version in versions
        }
        if REPORT in sources:
            sources[VIEW_REPORT] = (
                f"{sources[REPORT]} WHERE fraud_day = date({_sql_string_literal(report_day)})"
            )
        union_view = quote_identifier(self.backstage, "shown")
        new_sql = _union_all_sql(sources)
        current_sql = self._definition(union_view)
        existing_names = self._tables_in(self.database)
        if not current_sql and (
            conflicts := sorted(existing_names & {table.name for table in sources})
        ):
            raise ValueError(
                f"database {self.database} already has other tables named {', '.join(conflicts)}"
            )
        if new_sql != current_sql:
            for database in (self.database, self.backstage):
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
                )
            # Retain the currently published versions until the next switch, as running queries may still read them.
            for name in self._tables_in(self.backstage):
                if name not in current_sql:
                    self.spark.sql(
                        f"DROP TABLE {quote_identifier(self.backstage, name)}"
                    )
            unpublished = [
                version for version in versions if version.name not in current_sql
            ]
            stats = (
                load_statistics()
                if any(version.needs_statistics for version in unpublished)
                else {}
            )
            unpublished = [
                replace(version, statistics=stats.get(version.table.name, ()))
                for version in unpublished
            ]
            run_concurrently(
                self.spark,
                *(partial(self._prepare, version) for version in unpublished),
            )
            if before_switch:
                before_switch()
            self.spark.sql(
                f"{'ALTER' if current_sql else 'CREATE'} VIEW {union_view} AS {new_sql}"
            )
        run_concurrently(
            self.spark,
            *(
                partial(self._name, table, union_view)
                for table in sources
                if table.name not in existing_names
            ),
        )

    def planned_rows(self, names: Sequence[str]) -> list[int | None]:
        """Return the catalog row count of the table that each view's optimized plan scans, or None if unavailable."""

        def get_row_count(name: str) -> int | None:
            plan = (
                self.spark.table(quote_identifier(self.database, name))
                ._jdf.queryExecution()
                .optimizedPlan()
            )
            statistics = plan.collectLeaves().head().catalogTable().get().stats()
            has_row_count = (
                statistics.isDefined() and statistics.get().rowCount().isDefined()
            )
            return (
                int(str(statistics.get().rowCount().get())) if has_row_count else None
            )

        return run_concurrently(
            self.spark, *(partial(get_row_count, name) for name in names)
        )

    def _prepare(self, version: Version) -> None:
        name = quote_identifier(self.backstage, version.name)
        version.register(name)
        if version.statistics:
            set_statistics(self.spark, name, version.table, version.statistics)
        elif version.needs_statistics:
            self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")

    def _name(self, table: Table, union_view: str) -> None:
        columns = ", ".join(
            f"{slot} AS {name}" for slot, (name, _) in table.slots.items()
        )
        query = f"SELECT {columns} FROM {union_view} WHERE shown_as = '{table.name}'"
        self.spark.sql(
            f"CREATE VIEW {quote_identifier(self.database, table.name)} AS {query}"
        )

    def _definition(self, view: str) -> str:
        if not self.spark.catalog.tableExists(view):
            return ""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {view}").collect()
        return next(row.data_type for row in details if row.col_name == "View Text")

    def _tables_in(self, database: str) -> set[str]:
        """Return a database's table and view names. For the versions database, return only versioned table names."""
        if not self.spark.catalog.databaseExists(quote_identifier(database)):
            return set()
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(database)}"
        ).where("NOT isTemporary")
        if database == self.backstage:
            tables_df = tables_df.where("tableName RLIKE '_[0-9a-f]{16}$'")
        return {row.tableName for row in tables_df.collect()}


def register_folders(tables: Snapshot, table: Table, name: str) -> None:
    """Create an external table over only the committed folders of `table`, registering them as partitions."""
    spark = tables.spark
    levels = get_partition_levels(table)
    table_folder = Folder(spark, f"{tables.root}/{table.name}")
    empty_folder = Folder(spark, f"{tables.root}/no-rows")
    empty_folder.create()
    layout = f"USING parquet PARTITIONED BY ({', '.join(levels)})"
    if table.bucket_key:
        layout += f" CLUSTERED BY ({table.bucket_key}) INTO {tables.shards[table.name]} BUCKETS"
    spark.sql(
        f"CREATE TABLE {name} ({ddl({**table.columns, **levels})}) {layout} LOCATION {_sql_string_literal(empty_folder.uri())}"
    )

    partition_paths, location = tables.folders_of(table.name), table_folder.uri()
    for _ in list(levels)[2:]:
        partition_paths = [
            f"{folder}/{child}"
            for folder in partition_paths
            for child in table_folder.names(folder)
        ]

    def build_partition_clause(path: str) -> str:
        values = (
            _sql_string_literal(unquote(level.partition("=")[2]))
            for level in path.split("/")
        )
        return f"PARTITION ({', '.join(map('{} = {}'.format, levels, values))}) LOCATION {_sql_string_literal(f'{location}/{path}')}"

    if partition_paths:
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(build_partition_clause, partition_paths))}"
        )


@contextmanager
def read_buckets(tables: Snapshot, table: Table) -> Iterator[DataFrame]:
    """Yield a bucketed table that joins on its bucket key without a shuffle. Evaluate it inside the `with` block."""
    with scratch_table(tables.spark) as name:
        register_folders(tables, table, name)
        yield tables.spark.table(name).select(*table.stored_columns)


def quote_identifier(*parts: str) -> str:
    """Quote a database or table name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _union_all_sql(sources: Mapping[Table, str]) -> str:
    null_exprs = {
        slot: f"CAST(NULL AS {data_type})"
        for table in WAREHOUSE_TABLES
        for slot, (_, data_type) in table.slots.items()
    }

    def build_select(table: Table) -> str:
        slot_exprs = null_exprs | {
            slot: name for slot, (name, _) in table.slots.items()
        }
        columns = ", ".join(f"{expr} AS {slot}" for slot, expr in slot_exprs.items())
        return f"SELECT '{table.name}' AS shown_as, {columns} FROM {sources[table]}"

    return " UNION ALL ".join(map(build_select, sources))


def _sql_string_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
