"""Helpers for local wall-clock timestamps.

All timestamps in the library are TIMESTAMP_NTZ values in local time. Spark's `date_trunc`,
`date_format` and Python datetime literals depend on the session time zone, so these helpers
avoid them and return the same result in every session.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "+08:00"
EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
WEEKEND_START_SECOND = 5 * SECONDS_PER_DAY
_FIRST_MONDAY = datetime.min

# ISO 8601, with or without separators.
_ISO_8601_PATTERN = (
    r"^(\d{4})-?(?:(\d\d)-?(\d\d)|(\d{3})|W(\d\d)-?([1-7]))"
    r"(?:[T ]([01]\d|2[0-3]|24(?![:.,0]*[1-9]))(?::?([0-5]\d)(?::?([0-5]\d))?)?(?:[.,](\d+))?)?"
    r"(Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)?\z"
)
_ISO_GROUP_NAMES = (
    "year month day ordinal week weekday hour minute second fraction zone".split()
)


def local_time_sql(timestamp: datetime) -> str:
    """Return a SQL TIMESTAMP_NTZ literal for a local time."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def interval_sql(duration: timedelta) -> str:
    """Return a SQL INTERVAL literal for a duration."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def time_bucket_sql(
    timestamp_sql: str, width: timedelta, origin: datetime = EPOCH
) -> str:
    """Return SQL for the bucket index of `timestamp_sql`, using buckets of `width` from `origin`."""
    return f"floor(bigint({timestamp_sql} - {local_time_sql(origin)}) / {width.total_seconds()}D)"


def parse_local_time(text: str, zone: str = LOCAL_ZONE) -> Column:
    """Parse an ISO 8601 string as local time, converting any UTC offset. Null if malformed."""
    groups = (
        f"nullif(regexp_extract(trim({text}), r'{_ISO_8601_PATTERN}', {index}), '') AS {name}"
        for index, name in enumerate(_ISO_GROUP_NAMES, 1)
    )
    year_start = "make_date(t.year, 1, 1)"
    ordinal_date = f"date_add({year_start}, int(t.ordinal) - 1)"
    first_monday = f"date_sub(next_day(date_add({year_start}, 3), 'MO'), 7)"
    week_date = f"date_add({first_monday}, 7 * int(t.week) + int(t.weekday) - 8)"
    parsed_date = f"""CASE WHEN year({ordinal_date}) = t.year THEN {ordinal_date}
                   WHEN weekofyear({week_date}) = t.week THEN {week_date}
                   ELSE try_cast(t.year || '-' || t.month || '-' || t.day AS date) END"""
    fraction_unit = (
        "CASE WHEN t.minute IS NULL THEN 3600 WHEN t.second IS NULL THEN 60 ELSE 1 END"
    )
    seconds = f"""3600 * zeroifnull(int(t.hour)) + 60 * zeroifnull(int(t.minute))
        + zeroifnull(int(t.second))
        + {fraction_unit} * zeroifnull(cast('0.' || left(t.fraction, 6) AS decimal(6, 6)))"""
    timestamp = (
        f"cast({parsed_date} AS timestamp_ntz) + cast({seconds} AS interval second)"
    )
    local_timestamp = (
        f"convert_timezone(coalesce(t.zone, '{zone}'), '{zone}', {timestamp})"
    )
    return F.expr(
        f"transform(array(struct({', '.join(groups)})), t -> {local_timestamp})[0]"
    )


def second_of_day(column: str) -> Column:
    return F.expr(f"int({column} - cast(date({column}) AS timestamp_ntz))")


def second_of_week(column: str) -> Column:
    """Return seconds since Monday 00:00, giving weekday and time of day in one calendar conversion."""
    return F.expr(
        f"int(pmod(bigint({column} - {local_time_sql(_FIRST_MONDAY)}), {7 * SECONDS_PER_DAY}))"
    )


def whole_second(column: str) -> Column:
    return _at_second_of_day(column, second_of_day(column))


def hour_start(column: str) -> Column:
    return _at_second_of_day(column, F.hour(column) * 3600)


def _at_second_of_day(column: str, seconds: Column) -> Column:
    day_start = F.expr(f"cast(date({column}) AS timestamp_ntz)")
    return day_start + seconds.cast("interval second")


def week_start(column: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.expr(f"date_sub(date({column}), weekday({column}))")


def clock_text(column: str) -> Column:
    """Format the time of day as HH:mm:ss."""
    return F.expr(f"left(substring_index(string({column}), ' ', -1), 8)")


def is_weekend(column: str) -> Column:
    return F.expr(f"weekday({column}) >= 5")
