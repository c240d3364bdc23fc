"""Column expressions that derive labels from named conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or `default` if none is true.

    The CASE expressions are nested so the optimizer can prune all later conditions when filtering on one label.
    """
    label = lit(default)
    for name, condition in reversed(conditions.items()):
        label = when(condition, name).otherwise(label)
    return label
