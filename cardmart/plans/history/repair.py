"""Repair integrity issues left in the history tables by earlier loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from cardmart.functions.clock import timestamp
from cardmart.operators.keys import assign_surrogate_keys
from cardmart.operators.periods import with_expiry_band
from cardmart.operators.skew import find_skewed_keys, salted_join
from cardmart.operators.snowflake import Snowflake
from cardmart.operators.timeline import key_min
from cardmart.operators.versions import version_chains, with_version_no
from cardmart.plans.loading.dimensions import build_version_lookup
from cardmart.plans.loading.warehouse import Warehouse
from cardmart.schema import DIMENSIONS, HISTORY_MODEL, PARENTS, Dimension
from cardmart.sources.frames import union_all
from cardmart.sources.scratch import new_scratch_path, spilled
from cardmart.sources.store import TableStore, Transaction
from cardmart.sources.tables import Tables, open_tables


def day_after_last_version(tables: Tables) -> datetime | None:
    """Return a load timestamp one day after the latest `start_dt`, or None if there are no versions."""
    start_dates = union_all(
        tables.read(dimension.history).select("start_dt") for dimension in DIMENSIONS
    )
    max_start_dt = start_dates.agg(F.max("start_dt")).first()[0]
    return max_start_dt and max_start_dt + timedelta(days=1)


def repair_history(period_store: TableStore, repair_ts: datetime | None = None) -> None:
    """Atomically repair a period's four history tables. Tables needing no change are not rewritten.

    Each version's `end_dt` is set to the next version's `start_dt`. Open accounts that reference a closed client
    version are then closed at `repair_ts` and given a new version referencing the client's open one, provided it
    exists. Cards are relinked to accounts likewise. Existing keys, attributes and foreign keys are unchanged, so facts
    resolve as before.
    """
    with period_store.transaction() as txn:
        repair_ts = repair_ts or day_after_last_version(txn)
        for dimension in DIMENSIONS:
            chains = (
                version_chains(txn.read(dimension.history), dimension)
                .with_next(["start_dt"])
                .rows()
            )
            has_end_dt_mismatch = expr(
                "next1 IS NOT NULL AND NOT end_dt <=> next1.start_dt"
            )
            versions = chains.withColumns(
                {
                    "changed": has_end_dt_mismatch,
                    "end_dt": coalesce("next1.start_dt", "end_dt"),
                }
            )
            versions = spilled(versions.drop("next1"))
            if dimension in PARENTS:
                versions = _relink_to_current_parents(
                    txn, versions, dimension, repair_ts
                )
            if not versions.where("changed").isEmpty():
                txn.replace(
                    dimension.history, with_expiry_band(versions, dimension, txn.notes)
                )
                txn.notes["mended_after"] = txn.version


def history_repair(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    repair_ts: datetime | None = None,
) -> DataFrame:
    """Repair a copy of the history tables and return every version with the action taken."""
    source = open_tables(spark, location)
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    warehouse.adopt(
        source, [table for table in HISTORY_MODEL if table.name in source.table_names()]
    )
    repair_history(warehouse.current(), repair_ts)
    tables = warehouse.current().snapshot()

    def build_repair_report(dimension: Dimension) -> DataFrame:
        original_versions = source.read(dimension.history).select(
            dimension.key, struct("end_dt").alias("before")
        )
        versions = with_version_no(tables.read(dimension.history), dimension).join(
            original_versions, dimension.key, "left"
        )
        if parent := PARENTS.get(dimension):
            parent_lookup = build_version_lookup(tables, parent, "parent_version_no")
            versions = Snowflake(tables).follow(
                versions, dimension, parent_lookup, parent.key, "left"
            )
        return versions.selectExpr(
            f"'{dimension.name}' AS dimension",
            f"string({dimension.entity}) AS entity",
            "version_no",
            f"{dimension.key} AS version_key",
            "IF(before IS NULL, 'added', IF(end_dt <=> before.end_dt, 'kept', 'redated')) AS action",
            "parent_version_no" if parent else "bigint(NULL) AS parent_version_no",
            "start_dt",
            "end_dt",
        )

    return union_all(map(build_repair_report, DIMENSIONS))


def _relink_to_current_parents(
    txn: Transaction, versions: DataFrame, dimension: Dimension, repair_ts: datetime
) -> DataFrame:
    """Close open versions that reference a superseded parent and add relinked ones. Parents must be repaired first."""
    parent = PARENTS[dimension]
    surrogate_key = dimension.key
    open_version_key = key_min(when(col("end_dt").isNull(), col(parent.key)))
    parent_versions = (
        version_chains(txn.read(parent.history), parent)
        .with_running(current=open_version_key)
        .rows()
    )
    superseded_parents = parent_versions.where(
        col("current") != col(parent.key)
    ).select(parent.key, "current")
    is_open = col("end_dt").isNull()
    versions = spilled(
        salted_join(
            versions,
            superseded_parents,
            find_skewed_keys(versions, parent.key),
            "left",
            also=is_open,
            spread_by=[surrogate_key],
        )
    )

    stale_versions = versions.where("current IS NOT NULL").withColumns(
        {"changed": lit(True), "load_ts": timestamp(repair_ts)}
    )
    last_key = txn.notes["last_keys"].get(surrogate_key, 0)
    stale_count = stale_versions.count()
    txn.notes["last_keys"][surrogate_key] = last_key + stale_count
    new_versions = assign_surrogate_keys(
        stale_versions,
        surrogate_key,
        [dimension.entity],
        last_key,
        {repair_ts: stale_count},
    )
    return union_all(
        [
            versions.where("current IS NULL"),
            stale_versions.withColumn("end_dt", col("load_ts")),
            new_versions.withColumns(
                {parent.key: col("current"), "start_dt": col("load_ts")}
            ),
        ]
    )
