"""Column expressions for transactions and cardholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    lit,
    when,
)

from cardmart.domain import DECLINE, FRAUD_TYPES, SUCCESS
from cardmart.schema import TOTAL


def declined(result_column: str = "oper_result") -> Column:
    """Return whether the result exactly matches `DECLINE`, or null for a null result."""
    return col(result_column) == DECLINE


def is_successful(result_column: str = "oper_result") -> Column:
    """Return whether the result exactly matches `SUCCESS`, or null for a null result."""
    return col(result_column) == SUCCESS


def total(amount: str | Column = "amt", where: Column | None = None) -> Column:
    """Return the exact sum of `amount` over rows matching `where`, or 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(
        F.sum(amount if where is None else when(where, amount)), lit(0)
    ).cast(TOTAL)


def sum_columns(*names: str) -> list[Column]:
    """Return aggregates that sum partial counts or totals, preserving the column names."""
    return [F.sum(name).alias(name) for name in names]


def volume_measures() -> list[Column]:
    """Return aggregates for transaction count, decline count and turnover of successful transactions."""
    return [
        count("*").alias("transactions"),
        count_if(declined()).alias("declines"),
        total(where=is_successful()).alias("turnover"),
    ]


def time_range_measures(ts_column: str = "trans_date") -> list[Column]:
    """Return aggregates for the earliest and latest timestamps, as `first_dt` and `last_dt`."""
    return [F.min(ts_column).alias("first_dt"), F.max(ts_column).alias("last_dt")]


def full_name() -> Column:
    """Concatenate last name, first name and patronymic with spaces. Return null if any of them is null."""
    return concat("last_name", lit(" "), "first_name", lit(" "), "patronymic")


def cardholder_columns() -> list[Column]:
    """Return the client columns included in an alert: `passport`, `fio` (the full name) and `phone`."""
    return [
        col("passport_num").alias("passport"),
        full_name().alias("fio"),
        col("phone"),
    ]


def fraud_type() -> Column:
    """Map `fraud_code` to its report label."""
    labels = create_map(
        *(
            lit(text)
            for code_and_label in FRAUD_TYPES.items()
            for text in code_and_label
        )
    )
    return labels[col("fraud_code")]
