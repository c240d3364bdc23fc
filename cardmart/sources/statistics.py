"""Supply the optimizer with statistics maintained during loads, so that publishing a table does not rescan it.

`ANALYZE TABLE` scans the whole month to account for one new nightly batch. The load has already merged that batch into
the stored statistics, which cover everything `ANALYZE` would compute.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Row, SparkSession

from cardmart.schema import COLUMN_STATISTICS, TIMESTAMP, Table
from cardmart.sources.store import Snapshot

# Commit metadata key that lists, per table, the folders covered by its stored statistics.
ANALYSED = "analysed"

# The catalog statistics format version that stores dates and timestamps as readable strings.
_CATALOG_FORMAT = 2


def current_statistics(tables: Snapshot) -> dict[str, list[Row]]:
    """Return the per-column statistics of each table that has not changed since they were stored."""
    unchanged_tables = {
        name
        for name, folders in tables.notes.get(ANALYSED, {}).items()
        if folders == tables.folders_of(name)
    }
    stats_by_table = defaultdict(list)
    for row in (
        tables.read(COLUMN_STATISTICS).drop("sketch").collect()
        if unchanged_tables
        else ()
    ):
        stats_by_table[row.table_name].append(row)
    return {name: stats_by_table[name] for name in unchanged_tables}


def set_statistics(
    spark: SparkSession, name: str, table: Table, column_stats: Sequence[Row]
) -> None:
    """Apply stored statistics to the catalog table `name`. The table's files are listed but not opened.

    Spark SQL has no statement for setting statistics, so this calls the catalog API that `ANALYZE TABLE` uses.
    """
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
    session_state = spark._jsparkSession.sessionState()
    catalog = session_state.catalog()
    identifier = session_state.sqlParser().parseTableIdentifier(name)
    statistics = {
        "sizeInBytes": int(
            str(catalog.getTableMetadata(identifier).stats().get().sizeInBytes())
        ),
        "rowCount": column_stats[0].row_count,
        "colStats": {
            row.column_name: _to_catalog_column_stats(
                row, table.stored_columns[row.column_name]
            )
            for row in column_stats
        },
    }
    catalog.alterTableStats(
        identifier,
        spark._jvm.scala.Option.apply(_to_catalog_statistics(spark, statistics)),
    )


def _to_catalog_column_stats(stats: Row, data_type: str) -> dict[str, Any]:
    non_null_count = stats.row_count - stats.null_count

    def format_bound(value: str | None) -> str | None:
        return (
            f"{value}.0"
            if value and data_type == TIMESTAMP and "." not in value
            else value
        )

    return {
        "distinctCount": min(stats.distinct_estimate, non_null_count),
        "nullCount": stats.null_count,
        "min": format_bound(stats.min_value),
        "max": format_bound(stats.max_value),
        "avgLen": (
            None
            if stats.total_length is None
            else -(-stats.total_length // non_null_count)
        ),
        "maxLen": stats.max_length,
        "version": _CATALOG_FORMAT,
    }


def _to_catalog_statistics(spark: SparkSession, statistics: dict[str, Any]) -> Any:
    """Convert statistics to a JVM `CatalogStatistics` via JSON, because Py4J cannot pass Scala `BigInt` values."""
    jackson = spark._jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper().registerModule(
        jackson.module.scala.DefaultScalaModule()
    )
    mapper.enable(jackson.databind.DeserializationFeature.USE_LONG_FOR_INTS)
    target_class = spark._jvm.java.lang.Class.forName(
        "org.apache.spark.sql.catalyst.catalog.CatalogStatistics"
    )
    return mapper.readValue(json.dumps(statistics), target_class)
