"""Schemas for the feed and its constraints, the seventeen warehouse tables and the four dimensions."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class Field:
    """A feed column. `limit` is the maximum string length, in code points."""

    name: str
    type: str
    limit: int | None = None
    required: bool = True


# The twenty fields of a feed record, in file order.
FEED_FIELDS = (
    Field("trans_id", "string", 9),
    Field("trans_date", TIMESTAMP),
    Field("card_num", "string", 20),
    Field("account_num", "string", 20),
    Field("valid_to", "date"),
    Field("client", "string", 7),
    Field("last_name", "string", 30),
    Field("first_name", "string", 30),
    Field("patronymic", "string", 30),
    Field("date_of_birth", "date"),
    Field("passport_num", "string", 10),
    Field("passport_valid_to", "date"),
    Field("phone", "string", 15, required=False),
    Field("oper_type", "string", 20, required=False),
    Field("amt", AMOUNT, required=False),
    Field("oper_result", "string", 20, required=False),
    Field("terminal", "string", 8),
    Field("terminal_type", "string", 3),
    Field("terminal_city", "string", 30),
    Field("terminal_address", "string", 60),
)
FEED_TYPES = {field.name: field.type for field in FEED_FIELDS}
FEED_COLUMNS = tuple(FEED_TYPES)

NAME_FIELDS = ("last_name", "first_name", "patronymic")
PERSONAL_FIELDS = (
    *NAME_FIELDS,
    "date_of_birth",
    "passport_num",
    "passport_valid_to",
    "phone",
)
TERMINAL_FIELDS = ("terminal_type", "terminal_city", "terminal_address")
OPERATION_FIELDS = ("oper_type", "amt", "oper_result")

# Columns (feed and warehouse names) with too many distinct values in a large batch for dictionary encoding.
HIGH_CARDINALITY_COLUMNS = (
    *(
        "trans_id",
        "amt",
        "card_num",
        "account_num",
        "client",
        "client_id",
        "passport_num",
        "phone",
        *NAME_FIELDS,
    ),
    *("terminal", "terminal_id", "terminal_address"),
)

# Transactions on the same card can share a timestamp, so trans_id is the tie-breaker.
TIME_ORDER = ("trans_date", "trans_id")


def feed_types(*names: str) -> dict[str, str]:
    """Return the declared types of the given feed columns."""
    return {name: FEED_TYPES[name] for name in names}


def ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Partition:
    """A partition column of a stored table.

    `default` is the SQL expression that populates the column when it is missing. If `many_values` is set, rows are
    repartitioned before the write, so that each task does not write a small file to every partition.
    """

    name: str
    type: str
    default: str = "NULL"
    many_values: bool = False


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and partition layout of a stored table.

    A mutable table is first sharded by the hash of its `shard_key`, so that an update rewrites only one shard.
    Rows matching the `closed_when` SQL predicate are immutable and go to append-only partitions instead.
    A table with a `bucket_key` uses Spark bucketing.
    """

    name: str
    columns: Mapping[str, str]
    partitions: tuple[Partition, ...] = ()
    shard_key: str | None = None
    closed_when: str = "false"
    bucket_key: str | None = None

    @property
    def partition_names(self) -> list[str]:
        return [partition.name for partition in self.partitions]

    @property
    def stored_columns(self) -> dict[str, str]:
        """The read schema: data columns followed by partition columns."""
        return {
            **self.columns,
            **{partition.name: partition.type for partition in self.partitions},
        }

    @property
    def slots(self) -> dict[str, tuple[str, str]]:
        """Column names and types keyed by aliases like `string_2`, which keep a union of different schemas narrow."""
        type_counts, slots = Counter(), {}
        for name, data_type in self.stored_columns.items():
            type_counts[data_type] += 1
            slots[f"{data_type.partition('(')[0]}_{type_counts[data_type]}"] = (
                name,
                data_type,
            )
        return slots


BY_BATCH = Partition("load_ts", TIMESTAMP)
BY_TRANS_DAY = Partition(
    "trans_day", "date", "CAST(trans_date AS date)", many_values=True
)
BY_FRAUD_DAY = Partition(
    "fraud_day", "date", "CAST(fraud_dt AS date)", many_values=True
)
BY_FRAUD_CODE = Partition("fraud_code", "string")
BY_EXPIRY_BAND = Partition("expiry_band", "string", "'other'")

VALIDITY_COLUMNS = {"start_dt": TIMESTAMP, "end_dt": TIMESTAMP}
_AUDIT_COLUMNS = {"create_dt": TIMESTAMP, "update_dt": TIMESTAMP}
_COUNTER_COLUMNS = {
    "quality_update": "bigint",
    "quality_insert": "bigint",
    "dt_update": TIMESTAMP,
    "load_ts": TIMESTAMP,
}
LINE_POSITION = {"file_name": "string", "line_no": "bigint"}
CARDHOLDER_COLUMNS = {"passport": "string", "fio": "string", "phone": "string"}

# Change types that a load can apply to a dimension row.
INSERTED = "inserted"
CLOSED = "closed"
UPDATED = "updated"

# Name prefixes of the tables that get profiles and statistics.
PROFILED_PREFIXES = ("dim_", "fact_")


def _history(name: str, columns: Mapping[str, str], *partitions: Partition) -> Table:
    """Define an SCD2 table whose open versions are sharded by entity key."""
    return Table(
        name,
        {**columns, **VALIDITY_COLUMNS},
        partitions,
        list(columns)[1],
        closed_when="end_dt IS NOT NULL",
    )


def _scd1_table(name: str, columns: Mapping[str, str], *partitions: Partition) -> Table:
    """Define an SCD1 table with one row per entity, sharded by natural key."""
    return Table(name, {**columns, **_AUDIT_COLUMNS}, partitions, list(columns)[0])


# Inputs.
FEED_LINES = Table(
    "feed_lines", {**LINE_POSITION, "line": "string", "load_ts": TIMESTAMP}
)
STAGED = Table("stg_data", {**FEED_TYPES, "load_ts": TIMESTAMP})
CORRECTIONS = Table(
    "stg_corrections",
    {
        "correction_id": "bigint",
        "source_load_ts": TIMESTAMP,
        "source_trans_id": "string",
        **STAGED.columns,
    },
)
FRAUD_LABELS = Table("fraud_labels", {"trans_id": "string", "is_fraud": "int"})
TABLE_OPERATIONS = Table(
    "table_operations",
    {
        "objid": "bigint",
        "schemaname": "string",
        "objname": "string",
        "usename": "string",
        "actionname": "string",
        "subtype": "string",
        "statime": TIMESTAMP,
    },
)

# History (SCD2) model: facts reference versions of their card and terminal. In the insert-only tables, load_ts
# identifies the batch that loaded a row; it is null for rows adopted from another system.
FACT = Table(
    "fact_transactions",
    {
        **feed_types("trans_id", "trans_date"),
        "card_key": "bigint",
        **feed_types(*OPERATION_FIELDS),
        "terminal_key": "bigint",
        "load_ts": TIMESTAMP,
    },
    (BY_TRANS_DAY,),
)
TERMINALS_HIST = _history(
    "dim_terminals_hist",
    {"terminal_key": "bigint", "terminal_id": "string", **feed_types(*TERMINAL_FIELDS)},
)
CARD_DIRECTORY = Table(
    "dim_cards_directory",
    {"card_dir_key": "bigint", "card_num": "string", "load_ts": TIMESTAMP},
)
CARDS_HIST = _history(
    "dim_cards_hist",
    {"card_key": "bigint", "card_dir_key": "bigint", "account_key": "bigint"},
)
ACCOUNTS_HIST = _history(
    "dim_accounts_hist",
    {
        "account_key": "bigint",
        **feed_types("account_num", "valid_to"),
        "client_key": "bigint",
    },
    BY_EXPIRY_BAND,
)
CLIENTS_HIST = _history(
    "dim_clients_hist",
    {"client_key": "bigint", "client_id": "string", **feed_types(*PERSONAL_FIELDS)},
    BY_EXPIRY_BAND,
)
HISTORY_MODEL = (
    FACT,
    TERMINALS_HIST,
    CARD_DIRECTORY,
    CARDS_HIST,
    ACCOUNTS_HIST,
    CLIENTS_HIST,
)

# Overwrite (SCD1) model: one row per entity, and facts with natural keys.
NATURAL_FACT = Table(
    "fact_transactions_for_scd1",
    {
        **feed_types(
            "trans_id", "trans_date", "card_num", *OPERATION_FIELDS, "terminal"
        ),
        "load_ts": TIMESTAMP,
    },
    (BY_TRANS_DAY,),
)
TERMINALS_LATEST = _scd1_table(
    "dim_terminals", {"terminal_id": "string", **feed_types(*TERMINAL_FIELDS)}
)
CARDS_LATEST = _scd1_table("dim_cards", feed_types("card_num", "account_num"))
ACCOUNTS_LATEST = _scd1_table(
    "dim_accounts",
    {**feed_types("account_num", "valid_to"), "client_id": "string"},
    BY_EXPIRY_BAND,
)
CLIENTS_LATEST = _scd1_table(
    "dim_clients",
    {"client_id": "string", **feed_types(*PERSONAL_FIELDS)},
    BY_EXPIRY_BAND,
)
OVERWRITE_MODEL = (
    NATURAL_FACT,
    TERMINALS_LATEST,
    CARDS_LATEST,
    ACCOUNTS_LATEST,
    CLIENTS_LATEST,
)

# The fraud report. The first six columns are user-facing; the rest trace an alert to its source.
REPORT = Table(
    "report",
    {
        "fraud_dt": TIMESTAMP,
        **CARDHOLDER_COLUMNS,
        "fraud_type": "string",
        "report_dt": TIMESTAMP,
        "trans_id": "string",
        "card_dir_key": "bigint",
        "client_id": "string",
        "amt": AMOUNT,
    },
    (BY_FRAUD_DAY, BY_FRAUD_CODE),
)
VIEW_REPORT = Table(
    "view_report",
    {
        name: REPORT.stored_columns[name]
        for name in (
            "trans_id",
            "fraud_code",
            "fraud_dt",
            *CARDHOLDER_COLUMNS,
            "fraud_type",
            "report_dt",
        )
    },
)
TABLE_PROFILE = Table(
    "meta_table",
    {
        "table_name": "string",
        "schemaname": "string",
        "table_id": "bigint",
        "usename": "string",
        "part_distribution": "string",
        "last_vacuum": TIMESTAMP,
        "size_t": "bigint",
        "count_rows": "bigint",
        "operation": "string",
        "type_operation": "string",
        "date_last_operation": TIMESTAMP,
    },
)

# One row per column of each dimension and fact table. String columns get length statistics; all others get min/max.
COLUMN_STATISTICS = Table(
    "meta_columns",
    {
        "table_name": "string",
        "column_name": "string",
        "row_count": "bigint",
        "null_count": "bigint",
        "max_length": "int",
        "distinct_estimate": "bigint",
        "total_length": "bigint",
        "min_value": "string",
        "max_value": "string",
        "sketch": "binary",
    },
)


@dataclass(frozen=True)
class Dimension:
    """An entity's SCD2 table, SCD1 table and change counter table.

    The SCD2 table starts with the surrogate key and the entity key, and ends with the validity interval.
    The SCD1 table starts with the natural key and ends with the audit timestamps. The columns in between are
    the tracked attributes. In the counter table, `load_ts` identifies the batch and `dt_update` records when it
    was applied.
    """

    name: str
    history: Table
    latest: Table
    counters: Table
    expiry: str | None = None

    @property
    def key(self) -> str:
        return list(self.history.columns)[0]

    @property
    def entity(self) -> str:
        return list(self.history.columns)[1]

    @property
    def tracked(self) -> list[str]:
        return list(self.history.columns)[2:-2]

    @property
    def natural_key(self) -> str:
        return list(self.latest.columns)[0]

    @property
    def overwritten(self) -> list[str]:
        return list(self.latest.columns)[1:-2]


TERMINALS = Dimension(
    "terminals",
    TERMINALS_HIST,
    TERMINALS_LATEST,
    Table("meta_terminals", _COUNTER_COLUMNS),
)
CLIENTS = Dimension(
    "clients",
    CLIENTS_HIST,
    CLIENTS_LATEST,
    Table("meta_clients", _COUNTER_COLUMNS),
    "passport_valid_to",
)
ACCOUNTS = Dimension(
    "accounts",
    ACCOUNTS_HIST,
    ACCOUNTS_LATEST,
    Table("meta_accounts", _COUNTER_COLUMNS),
    "valid_to",
)
CARDS = Dimension(
    "cards", CARDS_HIST, CARDS_LATEST, Table("meta_cards", _COUNTER_COLUMNS)
)
DIMENSIONS = (TERMINALS, CLIENTS, ACCOUNTS, CARDS)
PARENTS = {ACCOUNTS: CLIENTS, CARDS: ACCOUNTS}

WAREHOUSE_TABLES = (
    *HISTORY_MODEL,
    *OVERWRITE_MODEL,
    REPORT,
    TABLE_PROFILE,
    *(dimension.counters for dimension in DIMENSIONS),
)

# Change log: the post-image of every dimension row that a load inserted or modified.
DIMENSION_TABLES = tuple(
    table for table in WAREHOUSE_TABLES if table.name.startswith("dim_")
)
DIMENSION_CHANGES = Table(
    "dimension_changes",
    {"load_ts": TIMESTAMP, "table_name": "string", "change": "string"}
    | {
        name: data_type
        for table in DIMENSION_TABLES
        for name, data_type in table.columns.items()
    },
    (Partition("load_no", "bigint", many_values=True),),
)

# Rejected feed rows with all their columns, plus a comma-separated list of violations.
QUARANTINE = Table("quarantine", {**STAGED.columns, "violations": "string"})
