"""Sufficient statistics of the feature matrix.

A linear model needs only the row count and the column means and covariances. Spark aggregates
these in a single pass over any number of rows, and datasets are merged by adding their statistics.
The statistics are centred, which avoids precision loss when a mean is large and its variance small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotwise.operators.features import FEATURES, LABEL

COLUMNS = (*FEATURES, LABEL)
_N_COLUMNS = len(COLUMNS)
_RATE_INDEX = COLUMNS.index("parking_rate")
_ROUNDING_TOLERANCE = 1e-11

# Group by the low-cardinality features (56 combinations in total), so Spark only has to update a
# third as many aggregates per row.
_GROUP_COLUMNS = (
    "day_of_week",
    "is_weekend",
    "is_holiday",
    "is_traffic",
    "has_nearby_event",
)
_SUMMED_INDICES = [
    index for index, name in enumerate(COLUMNS) if name not in _GROUP_COLUMNS
]
_INDEX_PAIRS = list(combinations_with_replacement(_SUMMED_INDICES, 2))
# Maps (has_label, has_price) to the `Summary` field that a row belongs to.
_SUBSET_NAMES = {
    (True, True): "priced",
    (True, False): "unpriced",
    (False, True): "unlabelled",
}


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, means, scatter matrix and min/max of `COLUMNS`. Defaults to an empty dataset."""

    n: int = 0
    mean: np.ndarray = field(default_factory=lambda: np.zeros(_N_COLUMNS))
    scatter: np.ndarray = field(
        default_factory=lambda: np.zeros((_N_COLUMNS, _N_COLUMNS))
    )
    low: np.ndarray = field(default_factory=lambda: np.zeros(_N_COLUMNS))
    high: np.ndarray = field(default_factory=lambda: np.zeros(_N_COLUMNS))

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two datasets (Chan, Golub and LeVeque 1979)."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.n

    def is_close(self, other: Moments) -> bool:
        """Return whether the moments match, allowing for rounding error from summation order."""
        if self.n != other.n or not self.n:
            return self.n == other.n
        stddev = np.sqrt(self.covariance.diagonal())
        mean_tolerance = _ROUNDING_TOLERANCE * (stddev + np.abs(self.mean))
        cov_tolerance = np.outer(mean_tolerance, stddev + mean_tolerance)
        return bool(
            (np.abs(self.mean - other.mean) <= mean_tolerance).all()
            and (
                np.abs(self.covariance - other.covariance)
                <= cov_tolerance + cov_tolerance.T
            ).all()
        )

    def correlation(self, x: str, y: str) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        i, j = COLUMNS.index(x), COLUMNS.index(y)
        denom_sq = self.scatter[i, i] * self.scatter[j, j]
        return (
            float(np.clip(self.scatter[i, j] / np.sqrt(denom_sq), -1, 1))
            if denom_sq > 0
            else None
        )

    def with_rate(self, rate: float) -> Moments:
        """Return the moments with `rate` imputed. Assumes that every row had a null price."""
        is_rate = np.arange(_N_COLUMNS) == _RATE_INDEX
        imputed = {
            name: np.where(is_rate, rate, getattr(self, name))
            for name in ("mean", "low", "high")
        }
        return replace(self, **imputed)


@dataclass(frozen=True, eq=False)
class Summary:
    """Moments of enriched observations, before missing prices are imputed.

    Rows with a null price are tracked separately so that mean imputation can be deferred. The mean
    then needs no extra pass, and late-arriving rows can still update it. `unlabelled` rows have a
    price but no label, and contribute only to that mean.
    """

    priced: Moments = Moments()
    unpriced: Moments = Moments()
    unlabelled: Moments = Moments()

    def __add__(self, other: Summary) -> Summary:
        return Summary(
            self.priced + other.priced,
            self.unpriced + other.unpriced,
            self.unlabelled + other.unlabelled,
        )

    @property
    def mean_rate(self) -> float | None:
        all_priced = self.priced + self.unlabelled
        return float(all_priced.mean[_RATE_INDEX]) if all_priced.n else None

    def filled(self, rate: float | None = None) -> Moments:
        """Return the feature matrix moments, imputing null prices with `rate` or `mean_rate`."""
        rate = self.mean_rate if rate is None else rate
        return (
            Moments() if rate is None else self.priced + self.unpriced.with_rate(rate)
        )


@dataclass(frozen=True, eq=False)
class DailySummary:
    """One day's training statistics and the `rate` used to impute its missing prices.

    `is_streamed` is true if all rows came from the stream, in which case the stream may add more.
    """

    summary: Summary = Summary()
    rate: float | None = None
    is_streamed: bool = False

    @property
    def moments(self) -> Moments:
        return self.summary.filled(self.rate)


def summarise_days(enriched_df: DataFrame) -> dict[date, DailySummary]:
    """Summarise a feature matrix by day, using its overall mean price as the imputation rate."""
    summaries = compute_summaries_by(enriched_df, F.expr("date(observed_at)"))
    return apply_shared_rate(
        {day: DailySummary(summary) for day, summary in summaries.items()}
    )


def apply_shared_rate(days: Mapping[date, DailySummary]) -> dict[date, DailySummary]:
    rate = sum((daily.summary for daily in days.values()), Summary()).mean_rate
    return {day: replace(daily, rate=rate) for day, daily in days.items()}


def total(days: Mapping[date, DailySummary]) -> Moments:
    return sum((days[day].moments for day in sorted(days)), Moments())


def compute_summary(enriched_df: DataFrame) -> Summary:
    return compute_summaries_by(enriched_df, F.lit(0)).get(0, Summary())


def compute_summaries_by(
    enriched_df: DataFrame, key: Column
) -> dict[Hashable, Summary]:
    """Compute a summary per value of `key` in one pass. `key` must be low-cardinality, e.g. weeks.

    Features missing from `enriched_df` are treated as constant.
    """
    flag_exprs = (
        f"{LABEL} IS NOT NULL AS has_label",
        "parking_rate IS NOT NULL AS has_price",
    )
    value_exprs = dict.fromkeys(COLUMNS, "0D")
    value_exprs |= {
        name: f"coalesce(double({name}), 0)"
        for name in COLUMNS
        if name in enriched_df.columns
    }
    numeric_df = enriched_df.withColumn("key", key).selectExpr(
        "key", *flag_exprs, *(f"{expr} AS {name}" for name, expr in value_exprs.items())
    )
    aggregates = {
        function: [
            name if name in _GROUP_COLUMNS else f"{function}({name})"
            for name in COLUMNS
        ]
        for function in ("avg", "min", "max")
    }
    aggregates["covariances"] = [
        f"var_pop({COLUMNS[i]})" if i == j else f"covar_pop({COLUMNS[i]}, {COLUMNS[j]})"
        for i, j in _INDEX_PAIRS
    ]
    group_stats_df = numeric_df.groupBy(
        "key", "has_label", "has_price", *_GROUP_COLUMNS
    ).agg(
        F.expr("count(*) AS n"),
        *(
            F.expr(f"array({', '.join(exprs)}) AS {name}")
            for name, exprs in aggregates.items()
        ),
    )
    summaries = defaultdict(Summary)
    for group in group_stats_df.collect():
        if name := _SUBSET_NAMES.get((group.has_label, group.has_price)):
            summaries[group.key] += Summary(**{name: _moments_from_group(group)})
    return {value: summaries[value] for value in sorted(summaries)}


def compute_matrix_moments_by(
    enriched_df: DataFrame, key: Column
) -> dict[Hashable, Moments]:
    """Compute feature matrix moments per `key`, imputing null prices with the overall mean."""
    return impute_with_pooled_rate(compute_summaries_by(enriched_df, key))


def impute_with_pooled_rate(
    summaries: dict[Hashable, Summary],
) -> dict[Hashable, Moments]:
    rate = sum(summaries.values(), Summary()).mean_rate
    imputed = {key: summary.filled(rate) for key, summary in summaries.items()}
    return {key: moments for key, moments in imputed.items() if moments.n}


def _moments_from_group(group: Row) -> Moments:
    """Build a group's moments, using min/max so rounding can't give a constant column variance."""
    low = np.array(group.min)
    high = np.array(group.max)
    mean = np.clip(group.avg, low, high)
    scatter = np.zeros((_N_COLUMNS, _N_COLUMNS))
    for (i, j), covariance in zip(_INDEX_PAIRS, group.covariances):
        if low[i] < high[i] and low[j] < high[j]:
            scatter[i, j] = scatter[j, i] = group.n * covariance
    return Moments(group.n, mean, scatter, low, high)
