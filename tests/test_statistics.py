"""Tests that statistics and profiles are updated incrementally, without rescanning existing rows."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import count_distinct

from cardmart.operators.statistics import summarise_columns
from cardmart.plans.maintenance.metadata import (
    log_operation,
    refresh_profiles,
    refresh_statistics,
)
from cardmart.plans.maintenance.vacuum import compact
from cardmart.schema import CLIENTS, FACT, NATURAL_FACT, TABLE_PROFILE
from cardmart.sources.catalog import CatalogPublisher, Version, quote_identifier
from cardmart.sources.periods import WarehouseFolder
from cardmart.sources.statistics import current_statistics
from cardmart.sources.store import conform_to_schema
from tests.small_bank import client, fact, march_timestamp
from tests.support import make_table_df, settings, values

TABLES = (FACT, CLIENTS.history, NATURAL_FACT)

# Compared as strings, 9 would sort after 10 and -5 before -70. The first timestamp does not exist in the session time zone.
NIGHTLY_BATCHES = (
    [
        fact("1", "09 02:30", card=9, terminal=-5, amt="9.50"),
        fact("22", "18", card=9, terminal=-5, amt=None),
    ],
    [fact("4444", "19 10:00:00.25", card=10, terminal=-70, amt="100.01", result=None)],
    [fact("5", "10", card=2**40, amt=None, kind=None)],
)
CLIENT_VERSIONS = [
    client(1, phone=None, date_of_birth=date(1900, 1, 1)),
    client(2, phone=None, end="02"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return WarehouseFolder(spark, str(tmp_path))


@pytest.fixture
def publication(spark):
    return CatalogPublisher(spark, f"bank_{uuid4().hex[:8]}")


def add(warehouse, table, rows, analysed=TABLES):
    with warehouse.current().transaction() as txn:
        txn.append(table, make_table_df(warehouse.spark, table, rows))
        if analysed:
            refresh_statistics(txn, analysed)


def list_fact_files(warehouse) -> list[Path]:
    return sorted(Path(warehouse.current().root, FACT.name).rglob("*.parquet"))


def corrupt_fact_files(warehouse) -> None:
    """Overwrite the test warehouse's fact files with zeros so that any scan of them fails."""
    for file in list_fact_files(warehouse):
        file.write_bytes(bytes(file.stat().st_size))


def describe_column_stats(spark, table_name, column) -> dict:
    """Return DESCRIBE EXTENDED column statistics, keeping lengths only for string columns with non-null values."""
    stats = dict(
        map(tuple, spark.sql(f"DESCRIBE EXTENDED {table_name} {column}").collect())
    )
    has_string_values = (
        stats["data_type"] == "string" and stats["distinct_count"] != "0"
    )
    if stats["data_type"] == "timestamp_ntz" and stats["min"] != "NULL":
        stats |= {
            bound: datetime.fromisoformat(stats[bound]) for bound in ("min", "max")
        }
    return {
        key: value
        for key, value in stats.items()
        if has_string_values or not key.endswith("_col_len")
    }


def test_merged_statistics_match_analyze_table(spark, warehouse, publication, capsys):
    add(warehouse, CLIENTS.history, CLIENT_VERSIONS, analysed=())
    for batch in NIGHTLY_BATCHES:
        add(warehouse, FACT, batch)
    warehouse.publish(publication.database)
    assert publication.planned_rows([table.name for table in TABLES]) == [4, 2, 0]
    with settings(spark, {"spark.sql.cbo.enabled": True}):
        facts_df = spark.table(quote_identifier(publication.database, FACT.name))
        facts_df.where(facts_df.amt > Decimal("100.01")).explain("cost")
    assert "rowCount=0" in capsys.readouterr().out

    for table in TABLES:
        table_name = quote_identifier(
            publication.backstage,
            Version.in_place(warehouse.current().snapshot(), table).name,
        )
        merged_stats = [
            describe_column_stats(spark, table_name, column)
            for column in table.stored_columns
        ]
        table_stats = (
            spark.sql(f"DESCRIBE EXTENDED {table_name}")
            .where("col_name = 'Statistics'")
            .collect()
        )
        spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")
        # ANALYZE's distinct count estimates are too imprecise to compare against, so use exact counts.
        distinct_counts = (
            spark.table(table_name)
            .agg(*map(count_distinct, table.stored_columns))
            .first()
        )
        for actual, column, count in zip(
            merged_stats, table.stored_columns, distinct_counts, strict=True
        ):
            assert actual == describe_column_stats(spark, table_name, column) | {
                "distinct_count": str(count)
            }
        assert (
            table_stats
            == spark.sql(f"DESCRIBE EXTENDED {table_name}")
            .where("col_name = 'Statistics'")
            .collect()
        )


def test_fact_summary_excludes_columns_of_other_tables(spark, capsys):
    rows_by_table = dict(zip(TABLES, (NIGHTLY_BATCHES[0], CLIENT_VERSIONS, [])))
    summary_df = summarise_columns(
        {
            table: conform_to_schema(
                make_table_df(spark, table, rows_by_table[table]), table
            )
            for table in TABLES
        }
    )
    with settings(spark, {"spark.sql.debug.maxToStringFields": 1_000}):
        summary_df.explain()
    sketch_counts = [
        line.count("partial_hll_sketch_agg")
        for line in capsys.readouterr().out.splitlines()
    ]
    assert len(FACT.stored_columns) in sketch_counts
    expected = sorted(
        (table.name, column, len(rows_by_table[table]))
        for table in TABLES
        for column in table.stored_columns
    )
    assert values(summary_df, "table_name", "column_name", "row_count") == expected


def test_publishing_load_does_not_read_existing_fact_files(warehouse, publication):
    add(warehouse, FACT, NIGHTLY_BATCHES[0])
    warehouse.publish(publication.database)
    corrupt_fact_files(warehouse)
    add(warehouse, FACT, NIGHTLY_BATCHES[1])
    assert publication.planned_rows([FACT.name]) == [3]


def test_table_with_stale_statistics_is_rescanned(warehouse, publication):
    add(warehouse, FACT, NIGHTLY_BATCHES[0])
    add(warehouse, FACT, NIGHTLY_BATCHES[1], analysed=())
    assert FACT.name not in current_statistics(warehouse.current().snapshot())
    warehouse.publish(publication.database)
    assert publication.planned_rows([FACT.name]) == [3]


def test_compaction_preserves_statistics(warehouse):
    for _ in range(2):
        add(warehouse, FACT, NIGHTLY_BATCHES[1])
    compact(warehouse.current())
    snapshot = warehouse.current().snapshot()
    assert len(snapshot.folders_of(FACT.name)) == 1
    assert {stats.row_count for stats in current_statistics(snapshot)[FACT.name]} == {2}


def test_profile_refresh_reads_only_new_folders(spark, warehouse):
    def write_and_profile(rows, load_day, overwrite=False):
        with warehouse.current().transaction() as txn:
            (txn.replace if overwrite else txn.append)(
                FACT, make_table_df(spark, FACT, rows)
            )
            refresh_profiles(
                txn, txn, log_operation(txn, "ANALYZE", march_timestamp(load_day))
            )
        (profile,) = warehouse.current().read(TABLE_PROFILE).collect()
        assert profile.date_last_operation == march_timestamp(load_day)
        assert overwrite or profile.size_t == sum(
            file.stat().st_size for file in list_fact_files(warehouse)
        )
        corrupt_fact_files(warehouse)
        return profile.count_rows, profile.part_distribution

    def make_facts(count):
        return [fact(str(n), "18") for n in range(count)]

    assert write_and_profile([], "20") == (0, None)
    assert write_and_profile(make_facts(3), "21") == (3, None)
    assert write_and_profile([], "22") == (3, None)
    assert write_and_profile(make_facts(2), "23") == (5, "3 : 2")
    assert write_and_profile(make_facts(1), "24") == (6, "3 : 2")
    assert write_and_profile(make_facts(4), "25", overwrite=True) == (4, None)
