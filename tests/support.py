"""Helpers for building small tables and comparing results. All names, numbers and addresses are synthetic."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cardmart import schema
from cardmart.domain import PAYMENT, SUCCESS
from cardmart.operators.skew import SLICE_ROWS_SETTING
from cardmart.plans.history.overwrite_model import SUBJECTS
from cardmart.sources.frames import literal_frame

OVERWRITE_TABLES = tuple(
    schema.Table(f"overwrite_{subject.name}", subject.table.columns)
    for subject in SUBJECTS
)
STORED_TABLES = (*schema.HISTORY_MODEL, *OVERWRITE_TABLES)
FEEDS = (schema.STAGED, schema.CORRECTIONS, schema.FEED_LINES)
INPUT_TABLES = (*STORED_TABLES, *FEEDS, schema.FRAUD_LABELS, schema.TABLE_OPERATIONS)
HEADER = ",".join(schema.FEED_COLUMNS)

# Settings that force tiny tables through the large-table code paths: sliced timelines and salted shuffle joins.
LARGE_SCALE_CONF = {
    SLICE_ROWS_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    schema.TIMESTAMP: pa.timestamp("us"),
    schema.AMOUNT: pa.decimal128(18, 2),
}

at = datetime.fromisoformat


def make_feed_row(
    trans_id: str | None,
    event_time: str | None,
    load_ts: str = "2025-03-21 02:00",
    **changes,
) -> dict:
    """Build a staged row with valid defaults, overridden by `changes`."""
    return {
        "trans_id": trans_id,
        "trans_date": event_time and at(event_time),
        "card_num": "card-1",
        "account_num": "account-1",
        "valid_to": date(2030, 1, 1),
        "client": "c1",
        "last_name": "Тестов",
        "first_name": "Тест",
        "patronymic": "Тестович",
        "date_of_birth": date(1980, 5, 17),
        "passport_num": "0000000001",
        "passport_valid_to": date(2031, 1, 1),
        "phone": "+70000000001",
        "oper_type": PAYMENT,
        "amt": Decimal("100.00"),
        "oper_result": SUCCESS,
        "terminal": "T1",
        "terminal_type": "POS",
        "terminal_city": "Альфа",
        "terminal_address": 'ул. Пробная, д. 1, ТЦ "Тест"',
        "load_ts": at(load_ts),
    } | changes


def to_csv_line(row: Mapping) -> str:
    """Serialize a staged row in the source system's CSV format, which swaps day and month in timestamps."""

    def format_field(value) -> str:
        if isinstance(value, datetime):
            return value.strftime(
                "%Y-%d-%m %H:%M:%S.%f" if value.microsecond else "%Y-%d-%m %H:%M:%S"
            )
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if value == "" or "," in text or '"' in text
            else text
        )

    return ",".join(format_field(row[name]) for name in schema.FEED_COLUMNS)


def make_table_df(
    spark: SparkSession, table: schema.Table, rows: Iterable[Mapping]
) -> DataFrame:
    return literal_frame(
        spark,
        [[row.get(name) for name in table.columns] for row in rows],
        table.columns,
    )


def write_csv(path: Path, *rows: Mapping | str) -> None:
    """Write a CSV feed file from staged rows and raw lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(
            [
                HEADER,
                *(row if isinstance(row, str) else to_csv_line(row) for row in rows),
                "",
            ]
        ),
        "utf-8",
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        excluded_column = "load_ts" if table in STORED_TABLES else None
        arrow_schema = pa.schema(
            {
                name: _ARROW_TYPES[type_]
                for name, type_ in table.columns.items()
                if name != excluded_column
            }
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(table.name, []), arrow_schema),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def run_sql(location: str | Path, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{location}/{table.name}.parquet'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(actual: Sequence[Mapping], expected: Sequence[Mapping]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation error."""

    def get_exact_fields(row: Mapping) -> tuple:
        return tuple(
            (name, value)
            for name, value in sorted(row.items())
            if not isinstance(value, float)
        )

    def get_float_fields(rows: Sequence[Mapping]) -> dict:
        return {
            (get_exact_fields(row), name): value
            for row in rows
            for name, value in row.items()
            if isinstance(value, float)
        }

    actual_counts = Counter(map(get_exact_fields, actual))
    expected_counts = Counter(map(get_exact_fields, expected))
    assert (
        list(expected_counts - actual_counts)[:3],
        list(actual_counts - expected_counts)[:3],
    ) == ([], []), "missing rows, unexpected rows"
    assert get_float_fields(actual) == pytest.approx(
        get_float_fields(expected), rel=1e-9, abs=1e-15
    )


def assert_matches_sql(result_df: DataFrame, location: str | Path, sql: str) -> None:
    expected = run_sql(location, sql)
    assert expected, "the data do not exercise this job"
    assert_same_rows(collect_dicts(result_df), expected)


def roc_auc(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    counts = Counter(scores_and_labels)
    u_statistic = negatives = positives = 0
    for score in sorted({score for score, _ in counts}):
        u_statistic += counts[score, True] * (negatives + counts[score, False] / 2)
        negatives += counts[score, False]
        positives += counts[score, True]
    return u_statistic / (positives * negatives)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
