"""Column expressions that validate the feed's constraints.

Violation codes have the form `kind:column`, where kind is `null`, `length` or `domain`. As with SQL check
constraints, nulls pass the length and domain rules. Values are not trimmed or case-folded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardmart.domain import OPERATION_RESULTS, OPERATION_TYPES, PHONE_PREFIX
from cardmart.schema import FEED_FIELDS

VIOLATION_KINDS = ("null", "length", "domain")

# Counting characters scans the whole string, so only do it when the byte length exceeds the limit.
_TOO_LONG_SQL = "(octet_length({0.name}) > {0.limit} AND length({0.name}) > {0.limit})"

# Maps each violation code to the SQL predicate that detects it.
VIOLATIONS = {
    **{
        f"null:{field.name}": f"{field.name} IS NULL"
        for field in FEED_FIELDS
        if field.required
    },
    **{
        f"length:{field.name}": _TOO_LONG_SQL.format(field)
        for field in FEED_FIELDS
        if field.limit
    },
    "domain:oper_type": f"oper_type NOT IN {OPERATION_TYPES}",
    "domain:oper_result": f"oper_result NOT IN {OPERATION_RESULTS}",
    "domain:amt": "amt <= 0",
    "domain:phone": f"NOT startswith(phone, '{PHONE_PREFIX}')",
}


def violates(*kinds: str) -> Column:
    """Return whether a row violates any rule of the given kinds. The result is never null."""
    conditions = [
        condition
        for code, condition in VIOLATIONS.items()
        if code.split(":")[0] in kinds
    ]
    return expr(f"({' OR '.join(conditions)}) <=> true")


def is_valid() -> Column:
    """Return whether a row passes all validation rules."""
    return ~violates(*VIOLATION_KINDS)


def violations() -> Column:
    """Return a row's violation codes, sorted and comma-separated, or an empty string for a valid row."""
    codes = ", ".join(
        f"IF({VIOLATIONS[code]}, '{code}', NULL)" for code in sorted(VIOLATIONS)
    )
    return expr(f"array_join(array_compact(array({codes})), ',')")
