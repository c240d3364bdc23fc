"""Change data feed for the dimension tables, so replicas can sync incrementally without full table scans.

Each load logs its changed rows to a separate partition, in the same commit as the changes themselves. Loads are
numbered in completion order, so a consumer that checkpoints the last load number also picks up late-arriving batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardmart.operators.grouping import last_row_per_group
from cardmart.operators.periods import period_start
from cardmart.operators.skew import find_skewed_keys, salted_join
from cardmart.plans.loading.dimensions import build_version_lookup
from cardmart.plans.loading.steps import overwrite_rows
from cardmart.plans.loading.warehouse import Warehouse
from cardmart.schema import (
    CARD_DIRECTORY,
    CARDS,
    DIMENSION_CHANGES,
    DIMENSION_TABLES,
    DIMENSIONS,
    PARENTS,
    PERSONAL_FIELDS,
    STAGED,
    TERMINAL_FIELDS,
    VALIDITY_COLUMNS,
    Dimension,
    Table,
)
from cardmart.session import run_concurrently
from cardmart.sources.frames import union_all
from cardmart.sources.periods import WarehouseFolder
from cardmart.sources.scratch import new_scratch_path, pinned
from cardmart.sources.store import Snapshot, TableStore
from cardmart.sources.tables import open_tables

_VALUE_COLUMNS = (
    *TERMINAL_FIELDS,
    *PERSONAL_FIELDS,
    "valid_to",
    *VALIDITY_COLUMNS,
    "create_dt",
    "update_dt",
)


def changed_rows(warehouse: WarehouseFolder, after: int = 0) -> DataFrame:
    """Return the dimension rows inserted or updated by loads whose `load_no` is greater than `after`.

    Each row has its `table_name`, its `change` type and its column values after that load; columns of other tables are
    null. Surrogate keys are scoped to the row's `period_start`. Only the partitions of those loads are read.
    """
    return union_all(
        _read_period_changes(period.snapshot(), after)
        for period in warehouse.periods() or [warehouse.current()]
    )


def get_changes_by_natural_key(warehouse: WarehouseFolder, after: int = 0) -> DataFrame:
    """Return `changed_rows` with entities and parents by natural key and version number, for consumers with their own keys."""
    return union_all(
        _resolve_natural_keys(period.snapshot(), after)
        for period in warehouse.periods() or [warehouse.current()]
    )


def sync_dimension_replica(warehouse: WarehouseFolder, replica: TableStore) -> None:
    """Atomically sync a downstream replica of the current period's nine dimension tables.

    Only rows changed since the last sync are read. A full refresh runs on the first sync and after any change made
    outside a load: a rollover, a repair or a withdrawal.
    """
    period = warehouse.current()
    source = period.snapshot()
    last_checkpoint = replica.snapshot().notes
    lineage = [period.root, period.branch, source.notes.get("mended_after")]
    checkpoint = {"lineage": lineage, "load_no": source.notes.get("last_load", 0)}
    if last_checkpoint == checkpoint:
        return

    def sync_table(table: Table) -> None:
        replica_table = Table(
            table.name, table.columns, shard_key=next(iter(table.columns))
        )
        if last_checkpoint.get("lineage") == lineage:
            updates = _filter_by_tables(
                _read_period_changes(source, last_checkpoint["load_no"]), table
            ).select("load_no", *table.columns)
            overwrite_rows(
                txn,
                replica_table,
                pinned(
                    last_row_per_group(updates, [replica_table.shard_key], ["load_no"])
                ),
            )
        else:
            txn.shards.pop(table.name, None)
            txn.shard_of(replica_table, source.read(table).count())
            txn.replace(replica_table, source.read(table))

    with replica.transaction() as txn:
        run_concurrently(
            replica.spark, *(partial(sync_table, table) for table in DIMENSION_TABLES)
        )
        txn.notes.update(checkpoint)


def dimension_change_feed(
    spark: SparkSession, location: str, output: str | None = None, after: int = 0
) -> DataFrame:
    """Load the staged batches and return the dimension rows that each one inserted or updated."""
    source = open_tables(spark, location)
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    warehouse.adopt(source)
    warehouse.take_over(dimension.history for dimension in DIMENSIONS)
    warehouse.load_pending(source.read(STAGED))
    return get_changes_by_natural_key(warehouse, after).drop("load_no")


def _read_period_changes(tables: Snapshot, after: int) -> DataFrame:
    changes = tables.read(DIMENSION_CHANGES).where(col("load_no") > after)
    return changes.withColumn("period_start", period_start(tables.notes))


def _filter_by_tables(changes: DataFrame, *tables: Table) -> DataFrame:
    return changes.where(col("table_name").isin([table.name for table in tables]))


def _resolve_natural_keys(tables: Snapshot, after: int) -> DataFrame:
    def build_case_expr(column_by_table: dict[Table, str]) -> str:
        return f"CASE table_name {' '.join(f'WHEN {table.name!r} THEN {name}' for table, name in column_by_table.items())} END"

    changes = _read_period_changes(tables, after)
    entity_keys = {CARD_DIRECTORY: "card_num"} | {
        dimension.latest: dimension.natural_key for dimension in DIMENSIONS
    }
    parent_keys = {
        child.latest: parent.natural_key for child, parent in PARENTS.items()
    }
    versions = run_concurrently(
        tables.spark,
        *(
            partial(_resolve_version_changes, tables, changes, dimension)
            for dimension in DIMENSIONS
        ),
    )
    return union_all(
        [
            _select_change_columns(
                _filter_by_tables(changes, *entity_keys),
                build_case_expr(entity_keys),
                "0",
                build_case_expr(parent_keys),
            ),
            *versions,
        ]
    )


def _resolve_version_changes(
    tables: Snapshot, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    versions = _filter_by_tables(changes, dimension.history)

    def join_lookup(df: DataFrame, join_key: str, lookup: DataFrame) -> DataFrame:
        df = df.drop(*(name for name in lookup.columns if name != join_key))
        return salted_join(
            df,
            lookup,
            find_skewed_keys(versions, join_key),
            "left",
            spread_by=[dimension.key],
        )

    resolved = versions.join(
        build_version_lookup(tables, dimension, "version_no").drop(dimension.entity),
        dimension.key,
    )
    if dimension is CARDS:
        resolved = join_lookup(
            resolved, "card_dir_key", tables.read(CARD_DIRECTORY).drop("load_ts")
        )
    if parent := PARENTS.get(dimension):
        resolved = join_lookup(
            resolved, parent.key, build_version_lookup(tables, parent, "parent_no")
        )
        return _select_change_columns(
            resolved, dimension.natural_key, "version_no", parent.entity, "parent_no"
        )
    return _select_change_columns(resolved, dimension.natural_key, "version_no")


def _select_change_columns(
    df: DataFrame,
    entity: str,
    version_no: str,
    parent: str = "NULL",
    parent_version_no: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        "load_no",
        "load_ts",
        "table_name",
        f"{entity} AS entity",
        f"bigint({version_no}) AS version_no",
        "period_start",
        "change",
        f"string({parent}) AS parent",
        f"bigint({parent_version_no}) AS parent_version_no",
        *_VALUE_COLUMNS,
    )
