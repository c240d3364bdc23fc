"""Warehouse periods: the month that a set of tables covers, and its expiry bands."""

import calendar
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from cardmart.functions.clock import start_of_day, timestamp
from cardmart.functions.labels import first_matching_label
from cardmart.schema import Dimension

DUE, LATER, OTHER = "due", "later", "other"
EXPIRY_COLUMNS = ("valid_to", "passport_valid_to")


def month_after(day: date) -> date:
    """Return the same day of the next month, clamped to that month's last day."""
    year = day.year + day.month // 12
    month = day.month % 12 + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def expiry_bounds(expiry: str) -> Column:
    """Aggregate an expiry column into a `[min, max]` array, aliased to the column's name."""
    return array(F.min(expiry), F.max(expiry)).alias(expiry)


@dataclass(frozen=True)
class Period:
    """One calendar month from `start`. `bounds` holds the range of each expiry column when the period opened."""

    start: date
    bounds: Mapping[str, tuple[date, date]] = field(default_factory=dict)

    @classmethod
    def opening(cls, start: date, summary: Row | Mapping[str, Any]) -> "Period":
        """Create a period from the `expiry_bounds` aggregates in `summary`."""
        bounded_columns = [
            name for name in EXPIRY_COLUMNS if name in summary and summary[name][0]
        ]
        return cls(start, {name: tuple(summary[name]) for name in bounded_columns})

    @classmethod
    def from_notes(cls, notes: Mapping[str, Any]) -> "Period | None":
        """Deserialize the period from table metadata, or return None if none is recorded."""
        if not (serialized := notes.get("period")):
            return None
        bounds = {
            name: tuple(map(date.fromisoformat, days))
            for name, days in serialized["bounds"].items()
        }
        return cls(date.fromisoformat(serialized["start"]), bounds)

    def to_notes(self) -> dict[str, Any]:
        bounds = {
            name: [day.isoformat() for day in days]
            for name, days in self.bounds.items()
        }
        return {
            "period": {
                "start": self.start.isoformat(),
                "end": self.end.isoformat(),
                "bounds": bounds,
            }
        }

    @property
    def end(self) -> date:
        """The exclusive end date of the period."""
        return month_after(self.start)

    def holds(self, event_time: Column) -> Column:
        return (event_time >= timestamp(start_of_day(self.start))) & (
            event_time < timestamp(start_of_day(self.end))
        )


def period_start(notes: Mapping[str, Any]) -> Column:
    """Return the start of the period in `notes` as a date literal, or null if there is no period."""
    period = Period.from_notes(notes)
    return lit(period and period.start).cast("date")


def with_expiry_band(
    df: DataFrame, dimension: Dimension, notes: Mapping[str, Any]
) -> DataFrame:
    """Add `expiry_band` to a dimension's rows, based on the period in `notes`.

    Within the period's bounds, the band is `due` for rows that expire before the period ends and `later` for the
    rest. Outside the bounds it is `other`. If there is no period or no bounds, the column is dropped.
    """
    period = Period.from_notes(notes)
    if period is None or dimension.expiry not in period.bounds:
        return df.drop("expiry_band")
    (low, high), expiry_date = period.bounds[dimension.expiry], col(dimension.expiry)
    bands = {
        DUE: (expiry_date >= low) & (expiry_date < period.end),
        LATER: expiry_date.between(period.end, high),
    }
    return df.withColumn("expiry_band", first_matching_label(bands, OTHER))
