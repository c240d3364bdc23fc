"""Minimum covariance determinant (MCD) estimates for any number of groups at once, in built-in functions only.

The MCD of a group is the mean and covariance of the share of its vectors whose covariance has the least determinant.
It is found by concentration steps (Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance
Determinant Estimator", 1999): keep the vectors nearest to the estimate, estimate again, and the determinant falls.
Two starts are followed, the plain mean and covariance and a ball around the medians, and the better end is reweighted.

A step is one pass over all vectors. Each task sums the moments of its own by group and narrow band of distance, so a
group of any size costs a few hundred short rows per task. The nearest bands are then added up, the last in part.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    struct,
    transform,
    zip_with,
)

from cardmart.operators.skew import SkewedKeys, find_skewed_keys, salted_join
from cardmart.sources.frames import can_broadcast
from cardmart.sources.scratch import spilled

# A band spans about 3% of squared distance. All vectors nearer or farther than these bounds share one.
_BANDS_PER_LOG = 32
_NEAREST = 0.25
_FARTHEST = 64.0

# The share of a normal distribution that reweighting keeps.
_REWEIGHTED_SHARE = 0.975

# How many narrow rows an estimate counts as when it is broadcast.
ROWS_PER_ESTIMATE = 32

# Gauss-Jordan elimination of `scatter` in place, which needs no pivoting as the matrix is positive definite.
_INVERT_SCATTER_SQL = """
aggregate(sequence(0, size(scatter) - 1), struct(scatter AS precision, 0D AS log_determinant), (done, k) -> struct(
    transform(done.precision, (line, i) -> transform(line, (value, j) -> CASE
        WHEN i = k THEN IF(j = k, 1, value) / done.precision[k][k]
        WHEN j = k THEN -value / done.precision[k][k]
        ELSE value - line[k] * done.precision[k][j] / done.precision[k][k] END)) AS precision,
    done.log_determinant + ln(done.precision[k][k]) AS log_determinant))"""


def fit_mcd(
    vectors: DataFrame,
    resolutions: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
    reweight: bool = True,
) -> DataFrame:
    """Per `group` of finite `vector`s: the robust `centre`, and the `precision` and `log_determinant` of its scatter.

    `support` is the share of a group that its estimate rests on. Each coordinate has a resolution, a difference too
    small to matter, whose square is added to its variance. That keeps a coordinate usable in which most vectors agree
    exactly (Boudt et al., "The Minimum Regularized Covariance Determinant Estimator", 2020). Steps are taken until none
    lowers a log determinant by more than `tolerance`. `vectors` are read once per step.
    """
    size = len(resolutions)
    estimates = spilled(_initial_estimates(vectors, resolutions))
    count = estimates.count()
    heavy = (
        None
        if can_broadcast(vectors.sparkSession, count * ROWS_PER_ESTIMATE)
        else find_skewed_keys(vectors, "group")
    )
    while not (moving := estimates.where(col("gain") > tolerance)).isEmpty():
        stepped = _concentration_step(
            with_distance(vectors, moving, count, heavy), resolutions, support
        )
        estimates = spilled(
            estimates.where(col("gain") <= tolerance).unionByName(stepped)
        )

    best = F.min(struct("log_determinant", "start", "centre", "precision"))
    raw = (
        estimates.groupBy("group")
        .agg(best.alias("best"))
        .select("group", "best.*")
        .drop("start")
    )
    if not reweight:
        return raw
    cutoff = chi_square_quantile(_REWEIGHTED_SHARE, size)
    regular = with_distance(vectors, raw, count, heavy).where(
        col("squared_distance") <= cutoff
    )
    return _estimate_from_moments(
        regular.groupBy("group").agg(*_moments(size)), resolutions, _REWEIGHTED_SHARE
    )


def with_distance(
    rows: DataFrame, estimates: DataFrame, count: int, heavy: SkewedKeys | None = None
) -> DataFrame:
    """Join at most `count` `estimates` by `group`. Adds each `vector`'s `offset` and Mahalanobis `squared_distance`."""
    offset = zip_with("vector", "centre", lambda value, centre: value - centre)
    measured = join_groups(
        rows, estimates, count * ROWS_PER_ESTIMATE, heavy=heavy
    ).withColumn("offset", offset)
    pulls = transform("precision", lambda line: dot(line, col("offset")))
    return measured.withColumn("squared_distance", dot(pulls, col("offset")))


def join_groups(
    rows: DataFrame,
    table: DataFrame,
    table_rows: int,
    how: str = "inner",
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Join a table of at most so many narrow rows by `group`: broadcast if few, else with large groups salted."""
    if can_broadcast(rows.sparkSession, table_rows):
        return rows.join(broadcast(table), "group", how)
    return salted_join(
        rows,
        table,
        heavy or find_skewed_keys(rows, "group"),
        how,
        spread_by=rows.columns,
    )


def dot(left: Column, right: Column) -> Column:
    """The inner product of two arrays."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b),
        lit(0.0),
        lambda total, term: total + term,
    )


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chi-square distribution function, by the series of the incomplete gamma function."""
    shapes = (degrees / 2 + step for step in range(1000))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    """The squared distance within which that share of a normal distribution lies."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def consistency_factor(share: float, degrees: int) -> float:
    """By how much the covariance of the innermost share of a normal distribution falls short of the whole."""
    return share / chi_square_cdf(chi_square_quantile(share, degrees), degrees + 2)


def _initial_estimates(vectors: DataFrame, resolutions: Sequence[float]) -> DataFrame:
    """Two estimates per group. Quartiles are exact on a grid of a tenth of the resolution, which bounds their state."""
    size = len(resolutions)
    axes = list(enumerate(resolutions))
    quartiles = (
        expr(
            f"percentile(rint(vector[{i}] / {step / 10}D) * {step / 10}D, array(0.25, 0.5, 0.75)) AS quartiles{i}"
        )
        for i, step in axes
    )
    summary = vectors.groupBy("group").agg(*_moments(size), *quartiles)
    # The quartiles of a normal distribution lie 1.349 standard deviations apart.
    variances = [
        f"pow((quartiles{i}[2] - quartiles{i}[0]) / 1.349D, 2) + {step**2}D"
        for i, step in axes
    ]
    ball = _array_sql(f"quartiles{i}[1]" for i, _ in axes), _matrix_sql(
        size, lambda i, j: variances[i] if i == j else "0D"
    )
    starts = (
        f"struct({number} AS start, {centre} AS centre, {scatter} AS scatter)"
        for number, (centre, scatter) in enumerate(
            [ball, _mean_and_scatter(resolutions, 1.0)]
        )
    )
    # A start rests on no subset yet, so any step improves on it.
    unknown = {"log_determinant": lit(math.inf), "gain": lit(math.inf)}
    return _invert_scatter(
        summary.selectExpr("group", f"inline({_array_sql(starts)})")
    ).withColumns(unknown)


def _concentration_step(
    measured: DataFrame, resolutions: Sequence[float], support: float
) -> DataFrame:
    """Each estimate made anew from its nearest vectors, with the `gain` in its log determinant."""
    size = len(resolutions)
    estimate = ["group", "start", "before"]
    clamped = least(greatest("squared_distance", lit(_NEAREST)), lit(_FARTHEST))
    banded = measured.withColumns(
        {"band": floor(ln(clamped) * _BANDS_PER_LOG), "before": col("log_determinant")}
    )
    bands = banded.groupBy(*estimate, "band").agg(*_moments(size))

    whole = Window.partitionBy(*estimate)
    nearer = F.sum("n").over(whole.orderBy("band")) - col("n")
    weight = least(
        (ceil(F.sum("n").over(whole) * support) - nearer) / col("n"), lit(1.0)
    )
    nearest = bands.withColumn("weight", weight).where("weight > 0").groupBy(*estimate)
    totals = nearest.agg(
        *(expr(f"sum(weight * {name}) AS {name}") for name in _moment_terms(size))
    )
    stepped = _estimate_from_moments(totals, resolutions, support)
    return stepped.withColumn("gain", col("before") - col("log_determinant")).drop(
        "before"
    )


def _moment_terms(size: int) -> dict[str, str]:
    """What is summed for a mean and a covariance, by name."""
    pairs = combinations_with_replacement(range(size), 2)
    firsts = {f"sum{i}": f"vector[{i}]" for i in range(size)}
    return {
        "n": "1D",
        **firsts,
        **{f"sum{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs},
    }


def _moments(size: int) -> list[Column]:
    return [
        expr(f"sum({product}) AS {name}")
        for name, product in _moment_terms(size).items()
    ]


def _mean_and_scatter(resolutions: Sequence[float], factor: float) -> tuple[str, str]:
    def covariance(i: int, j: int) -> str:
        ridge = resolutions[i] ** 2 if i == j else 0.0
        return f"{factor}D * (sum{min(i, j)}_{max(i, j)} - sum{i} * sum{j} / n) / n + {ridge}D"

    return _array_sql(f"sum{i} / n" for i in range(len(resolutions))), _matrix_sql(
        len(resolutions), covariance
    )


def _estimate_from_moments(
    moments: DataFrame, resolutions: Sequence[float], share: float
) -> DataFrame:
    """Turn the moments of the innermost `share` of each group into its estimate."""
    centre, scatter = _mean_and_scatter(
        resolutions, consistency_factor(share, len(resolutions))
    )
    keys = [
        name for name in moments.columns if name not in _moment_terms(len(resolutions))
    ]
    return _invert_scatter(
        moments.selectExpr(*keys, f"{centre} AS centre", f"{scatter} AS scatter")
    )


def _invert_scatter(estimates: DataFrame) -> DataFrame:
    return estimates.selectExpr("*", f"inline(array({_INVERT_SCATTER_SQL}))").drop(
        "scatter"
    )


def _array_sql(values: Iterable[str]) -> str:
    return f"array({', '.join(values)})"


def _matrix_sql(size: int, entry: Callable[[int, int], str]) -> str:
    return _array_sql(_array_sql(entry(i, j) for j in range(size)) for i in range(size))
