"""Cash demand forecasting."""

import math
from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from cardmart.domain import WITHDRAWAL
from cardmart.functions.banking import is_successful, total
from cardmart.operators.snowflake import Snowflake
from cardmart.plans.models.features import TEST_DAYS, first_test_day
from cardmart.schema import TOTAL
from cardmart.sources.frames import empty_frame
from cardmart.sources.scratch import pinned

# Age at which a day's weight is halved. Weights never reach zero, so the full history contributes.
HALF_LIFE_DAYS = 28


def age_weight(age_days: int | Column) -> int | Column:
    """Return the time-decay weight for `age_days`, rounded up to an integer to keep sums exact."""
    weight = 100 * HALF_LIFE_DAYS / (HALF_LIFE_DAYS + age_days)
    return ceil(weight).cast("int") if isinstance(weight, Column) else math.ceil(weight)


def weekday_share(
    daily_totals: Mapping[date, float], forecast_day: date, as_of: date
) -> float:
    """Return the weighted mean demand on `forecast_day`'s weekday divided by the weighted total before `as_of`."""
    weights = {day: age_weight((as_of - day).days) for day in daily_totals}
    weighted_total = sum(daily_totals[day] * weights[day] for day in daily_totals)
    reference_days = [
        day for day in daily_totals if day.weekday() == forecast_day.weekday()
    ] or list(daily_totals)
    return (
        fmean(
            map(daily_totals.get, reference_days),
            list(map(weights.get, reference_days)),
        )
        / weighted_total
        if weighted_total
        else 0.0
    )


def cash_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast each city's daily withdrawals for the latest week from all prior days, alongside the actuals.

    Daily demand per city is noisy, so only the level is estimated per city. Weekly seasonality is pooled across cities.
    """
    warehouse = Snowflake.open(spark, location)
    test_start = first_test_day(warehouse)
    if test_start is None:
        return empty_frame(
            spark,
            {
                "terminal_city": "string",
                "trans_day": "date",
                "actual": TOTAL,
                "forecast": "double",
            },
        )

    withdrawals = warehouse.fact.where(
        (col("oper_type") == WITHDRAWAL) & is_successful()
    )
    terminal_demand = withdrawals.groupBy("terminal_key", "trans_day").agg(
        total().alias("amt")
    )
    city_demand = pinned(
        warehouse.with_terminal(terminal_demand)
        .groupBy("terminal_city", "trans_day")
        .agg(total().alias("amt"))
    )

    day_col = col("trans_day")
    is_training = day_col < test_start
    daily_totals = {
        test_start - timedelta(age_days): 0.0
        for age_days in range(1, (test_start - warehouse.day_range[0]).days + 1)
    }
    daily_totals |= {
        day: float(amount)
        for day, amount in city_demand.where(is_training)
        .groupBy(day_col)
        .agg(total())
        .collect()
    }
    level = F.sum(
        when(is_training, col("amt") * age_weight(datediff(lit(test_start), day_col)))
    )

    daily_forecasts = [
        struct(
            lit(test_day).alias("trans_day"),
            total(where=day_col == test_day).alias("actual"),
            greatest(
                level * weekday_share(daily_totals, test_day, test_start), lit(0.0)
            ).alias("forecast"),
        )
        for test_day in (test_start + timedelta(offset) for offset in range(TEST_DAYS))
    ]
    city_forecasts = city_demand.groupBy("terminal_city").agg(
        F.min(day_col).alias("since"), array(*daily_forecasts).alias("week")
    )
    return city_forecasts.where(col("since") < test_start).select(
        "terminal_city", inline("week")
    )
