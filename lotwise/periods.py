"""Half-open local time intervals, and the training, holdout and update periods for model jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.times import local_time_sql

HISTORY_START = date(2025, 1, 1)
HOLDOUT_DURATION = timedelta(days=3)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())


@dataclass(frozen=True, order=True)
class Period:
    """The local time interval [start, end). Omitting a bound leaves that side unbounded."""

    start: datetime = datetime.min
    end: datetime = datetime.max

    def holds(self, column: str) -> Column:
        """Return a predicate for whether `column` is within the period. Nulls never match."""
        return F.expr(self.condition(column))

    def condition(self, column: str) -> str:
        return f"{column} >= {local_time_sql(self.start)} AND {column} < {local_time_sql(self.end)}"

    def padded(self, before: timedelta, after: timedelta) -> Period:
        return Period(
            self.start - min(before, self.start - datetime.min),
            self.end + min(after, datetime.max - self.end),
        )

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"


@dataclass(frozen=True)
class PeriodSet:
    """A union of periods, such as those affected by a batch with late-arriving rows."""

    parts: tuple[Period, ...]

    @classmethod
    def of(cls, periods: Iterable[Period]) -> PeriodSet:
        """Build a set by sorting the periods and merging adjacent or overlapping ones."""
        merged = []
        for period in sorted(periods):
            if merged and period.start <= merged[-1].end:
                merged[-1] = Period(merged[-1].start, max(merged[-1].end, period.end))
            else:
                merged.append(period)
        return cls(tuple(merged))

    def holds(self, column: str) -> Column:
        return F.expr(
            " OR ".join(period.condition(column) for period in self.parts) or "false"
        )

    def padded(self, before: timedelta, after: timedelta) -> PeriodSet:
        return PeriodSet.of(period.padded(before, after) for period in self.parts)


def get_distinct_days(df: DataFrame, time_expr: str) -> list[Period]:
    """Return a one-day period for each distinct date of the SQL expression `time_expr`.

    The collected result is bounded by the number of calendar days, not the row count.
    """
    (dates,) = df.selectExpr(f"collect_set(date({time_expr}))").first()
    return [
        Period(start_of_day(day), start_of_day(day)).padded(timedelta(0), DAY)
        for day in sorted(dates)
    ]


def training_period(run_date: date, first_day: date = HISTORY_START) -> Period:
    """Return the period from `first_day` to the start of the holdout period."""
    return Period(start_of_day(first_day), start_of_day(run_date) - HOLDOUT_DURATION)


def holdout_period(test_date: date) -> Period:
    """Return the three days before `test_date`, starting where its training period ends."""
    return Period(start_of_day(test_date) - HOLDOUT_DURATION, start_of_day(test_date))


def resolve_update_period(
    logical_date: date, first_day: date | None = None, last_day: date | None = None
) -> Period:
    """Return the period from `first_day` to `last_day` inclusive.

    Defaults to the week before `logical_date` unless both days are given.
    """
    if first_day is None or last_day is None:
        return Period(start_of_day(logical_date) - WEEK, start_of_day(logical_date))
    if last_day < first_day:
        raise ValueError(f"the last day {last_day} is before the first day {first_day}")
    return Period(start_of_day(first_day), start_of_day(last_day) + DAY)
