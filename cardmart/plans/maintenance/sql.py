"""DuckDB SQL equivalents of the maintenance jobs."""

from cardmart.plans.loading.sql import PERIOD_FACTS, SCREENINGS, WHOLE_LOAD
from cardmart.plans.sql import EARLIEST_DAY, ENRICHED_FACTS_CTES, RECORD_COLUMNS

_TABLES = [
    "fact_transactions",
    "dim_terminals_hist",
    "dim_cards_directory",
    "dim_cards_hist",
    "dim_accounts_hist",
    "dim_clients_hist",
]
_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS objname, count(*) AS count_rows FROM {name}"
    for name in _TABLES
)

TRANSACTION_FLAT_EXPORT = f"""
WITH {ENRICHED_FACTS_CTES}
SELECT {RECORD_COLUMNS}
FROM (SELECT *, client_id AS client, terminal_id AS terminal FROM linked)
LEFT JOIN dim_cards_directory USING (card_dir_key)
"""

EXPIRY_BAND_LAYOUT = f"""
WITH versions AS (
    SELECT *, start_dt = min(start_dt) OVER (PARTITION BY dimension) AS initial FROM (
        SELECT 'accounts' AS dimension, valid_to AS expiry, start_dt, end_dt FROM dim_accounts_hist
        UNION ALL SELECT 'clients', passport_valid_to, start_dt, end_dt FROM dim_clients_hist
    )
),
bounded AS (
    SELECT *, min(expiry) FILTER (initial) OVER d AS low, max(expiry) FILTER (initial) OVER d AS high,
        {EARLIEST_DAY} + INTERVAL 1 MONTH AS split
    FROM versions WINDOW d AS (PARTITION BY dimension)
)
SELECT dimension,
    CASE WHEN low <= expiry AND expiry < split THEN 'due' WHEN split <= expiry AND expiry <= high THEN 'later'
        ELSE 'other' END AS band,
    count(*) AS versions, count(*) FILTER (end_dt IS NULL) AS open_versions,
    min(expiry) AS min_expiry, max(expiry) AS max_expiry
FROM bounded GROUP BY ALL
"""

# The table profile without size_t and part_distribution, which depend on the physical layout.
TABLE_ROWS_AND_LAST_OPERATIONS = f"""
WITH counts AS ({_COUNTS}),
latest AS (
    SELECT *, max(statime) FILTER (actionname = 'VACUUM') OVER (PARTITION BY objname) AS last_vacuum
    FROM table_operations WHERE schemaname = 'dwh'
    QUALIFY row_number() OVER (
        PARTITION BY objname ORDER BY statime DESC, actionname, subtype NULLS LAST, usename NULLS LAST, objid) = 1
)
SELECT objname AS table_name, 'dwh' AS schemaname, objid AS table_id, usename, last_vacuum, count_rows,
    actionname AS operation, subtype AS type_operation, statime AS date_last_operation
FROM counts LEFT JOIN latest USING (objname)
"""

_ENTITIES = {
    "terminals": "terminal_id",
    "clients": "client_id",
    "accounts": "account_num",
    "cards": "card_num",
}


def _cumulative_count_sql(
    relation: str, ts_col: str = "load_ts", counted: str = "*"
) -> str:
    """Build a subquery counting `relation` rows in batch `b`'s period as of `b`. Null timestamps mean preexisting."""
    predicate = f"r.period = b.period AND coalesce(r.{ts_col} <= b.load_ts, true)"
    return f"(SELECT count({counted}) FROM {relation} r WHERE {predicate})"


def _cumulative_versions_sql(dim: str) -> str:
    return f"(SELECT count(*) FROM {dim}_old WHERE b.period = 0) + {_cumulative_count_sql(f'{dim}_new', 'start_dt')}"


# Row count of each published table or view after batch `b`.
_ROW_COUNTS_BY_TABLE = {
    "fact_transactions": _cumulative_count_sql("period_facts"),
    "fact_transactions_for_scd1": _cumulative_count_sql("loaded"),
    "dim_cards_directory": _cumulative_count_sql("directory", "added_ts"),
    **{f"dim_{name}_hist": _cumulative_versions_sql(name) for name in _ENTITIES},
    **{
        f"dim_{name}": _cumulative_count_sql("loaded", counted=f"DISTINCT {key_col}")
        for name, key_col in _ENTITIES.items()
    },
    **{f"meta_{name}": _cumulative_count_sql("batches") for name in _ENTITIES},
    "meta_table": "11",
    "report": """(
        SELECT count(*) FROM screenings s WHERE s.period = b.period AND s.night = (
            SELECT max(night) FROM days d
            WHERE d.period = s.period AND d.latest_day = s.latest_day AND night <= b.load_ts))""",
    "view_report": "(SELECT count(*) FROM screenings WHERE night = b.load_ts)",
}
_ROW_COUNTS_PER_BATCH = " UNION ALL ".join(
    f"SELECT load_ts, '{name}' AS table_name, ({count_sql})::bigint AS row_count FROM batches b"
    for name, count_sql in _ROW_COUNTS_BY_TABLE.items()
)
_PUBLISHED = f"""
{WHOLE_LOAD}, {PERIOD_FACTS}, {SCREENINGS},
days AS (SELECT DISTINCT period, latest_day, night FROM seen),
published AS MATERIALIZED ({_ROW_COUNTS_PER_BATCH})"""

WAREHOUSE_SQL_PUBLISH = f"""
WITH {_PUBLISHED} SELECT *, if(table_name SIMILAR TO '(dim|fact)_.*', row_count, NULL) AS stats_rows FROM published
"""

_FACT_METRICS = """count(trans_id) AS facts, max(trans_date)::date AS latest_day,
    count(*) FILTER (client_id IS NOT NULL AND terminal_version_no IS NOT NULL) AS linked_facts"""

SQL_READS_DURING_LOAD = f"""
WITH {_PUBLISHED},
completed AS MATERIALIZED (
    FROM (SELECT b.load_ts, {_FACT_METRICS} FROM batches b LEFT JOIN seen ON night = b.load_ts GROUP BY b.load_ts)
    JOIN (
        SELECT load_ts, sum(row_count) FILTER (table_name = 'fact_transactions_for_scd1')::bigint AS natural_facts,
            sum(row_count) FILTER (table_name SIMILAR TO 'dim_.*_hist')::bigint AS versions,
            sum(row_count) FILTER (table_name SIMILAR TO 'dim_[a-z]*')::bigint AS entities,
            sum(row_count) FILTER (table_name SIMILAR TO 'meta_.*s')::bigint AS counter_rows,
            sum(row_count) FILTER (table_name = 'view_report')::bigint AS view_alerts
        FROM published GROUP BY load_ts
    ) USING (load_ts)
),
states AS (
    SELECT * EXCLUDE (load_ts), row_number() OVER (ORDER BY load_ts) AS place FROM completed
    UNION ALL BY NAME
    SELECT {_FACT_METRICS}, 0 AS natural_facts, 0 AS entities, 0 AS counter_rows, 0 AS view_alerts, 0 AS place,
        {" + ".join(f"(SELECT count(*) FROM dim_{name}_hist)" for name in _ENTITIES)} AS versions
    FROM period_facts WHERE load_ts IS NULL
)
SELECT *, 'completed' AS stage FROM completed
UNION ALL BY NAME
SELECT load_ts, s.* EXCLUDE (place), 'stopped' AS stage
FROM (SELECT *, row_number() OVER (ORDER BY load_ts) AS place FROM batches) b JOIN states s ON s.place = b.place - 1
WHERE opened OR b.place = 2
"""
