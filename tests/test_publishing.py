"""Tests for publishing warehouse tables to the SQL catalog."""

import re
from uuid import uuid4

import pytest
from cardmart.plans.maintenance.vacuum import compact
from cardmart.schema import FACT, NATURAL_FACT, TERMINALS
from cardmart.sources.catalog import CatalogPublisher
from cardmart.sources.tables import open_tables
from tests.small_bank import make_bank_tables, fact, make_minimal_warehouse, staged
from tests.support import values, write_tables

TRACKED_TABLES = (FACT, NATURAL_FACT, TERMINALS.history, TERMINALS.counters)
STORED_FACTS = (
    fact("1", "18"),
    fact("2", "19 10:00"),
    fact("hop", "19 10:30", terminal=2),
)


@pytest.fixture
def database():
    return f"bank_{uuid4().hex[:8]}"


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = make_minimal_warehouse(spark, tmp_path / "a warehouse")
    warehouse.adopt(
        open_tables(
            spark, write_tables(tmp_path / "tables", **make_bank_tables(*STORED_FACTS))
        )
    )
    return warehouse


@pytest.fixture
def prepared(monkeypatch):
    """Record the names of tables registered and analyzed after this fixture is set up."""
    names, prepare = [], CatalogPublisher._prepare
    monkeypatch.setattr(
        CatalogPublisher,
        "_prepare",
        lambda self, version: names.append(version.table.name)
        or prepare(self, version),
    )
    return names


def simulate_crash(*_):
    raise RuntimeError("power cut")


def test_publish_rejects_name_conflict_and_preserves_existing_view(
    spark, tmp_path, database
):
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(f"CREATE VIEW {database}.report AS SELECT 1 AS mine")
    warehouse = make_minimal_warehouse(spark, tmp_path)
    with pytest.raises(ValueError, match="other tables named report"):
        warehouse.publish(database)
    warehouse.refresh_names()
    assert spark.table(f"{database}.report").columns == ["mine"]
