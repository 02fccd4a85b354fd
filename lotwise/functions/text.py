"""Parse loosely formatted feed strings into typed values. Malformed input yields null, not an error.

Arguments are column names or other SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept 'NaN', 'Infinity' and '12d'.
_NUMERIC_LITERAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_NUMBER_PATTERN = rf"^ *{_NUMERIC_LITERAL_PATTERN} *\z"
_LEADING_NUMBER_PATTERN = rf"^\s*{_NUMERIC_LITERAL_PATTERN}(?!\S)"
_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d *\z"
# The start or end time of a tariff band, such as '07.00 AM' or '7:00 pm'.
_CLOCK_TIME_PATTERN = r"^(?:0?[1-9]|1[0-2])[.:][0-5]?\d +[AaPp][Mm]\z"
# Traffic message format: '(day/month)HH:MM description'.
_TRAFFIC_MESSAGE_PATTERN = r"^\((\d+)/(\d+)\)(\d\d):(\d\d) ([^\n]+)"


def number(text: str) -> Column:
    """Parse a string as a finite double."""
    return F.expr(_parse_number_sql(text))


def parse_nonzero_number(text: str) -> Column:
    """Parse a number and map 0 to null, for feeds that use 0 as a missing-value sentinel."""
    return F.expr(f"nullifzero({_parse_number_sql(text)})")


def parse_integer(text: str, otherwise: int | None = None) -> Column:
    """Parse a number as a bigint, truncating toward zero. Integer strings keep full precision."""
    truncated = (
        f"coalesce(try_cast({text} AS bigint), try_cast(double({text}) AS bigint))"
    )
    value = f"if({text} RLIKE r'{_NUMBER_PATTERN}', {truncated}, NULL)"
    return F.expr(value if otherwise is None else f"coalesce({value}, {otherwise})")


def parse_price(text: str) -> Column:
    """Parse a price such as '$1.20'. A blank amount is 0, since feeds omit it for free parking."""
    amount = f"replace({text}, '$')"
    return F.expr(f"if(trim({amount}) = '', 0, {_parse_number_sql(amount)})")


def blank_to_null(text: str) -> Column:
    return F.expr(f"nullif({text}, '')")


def parse_date(text: str) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return F.expr(f"try_cast(regexp_substr({text}, r'{_DATE_PATTERN}') AS date)")


def parse_clock_seconds(text: str) -> Column:
    """Parse a 12-hour time string into seconds since midnight."""
    time_part = f"replace(substring_index({text}, ' ', 1), '.', ':')"
    hour, minute = (
        f"try_cast(substring_index({time_part}, ':', {index}) AS int)"
        for index in (1, -1)
    )
    pm_offset = f"if(substr({text}, -2, 1) IN ('P', 'p'), 12, 0)"
    seconds = f"({hour} % 12 + {pm_offset}) * 3600 + {minute} * 60"
    return F.expr(f"if({text} RLIKE r'{_CLOCK_TIME_PATTERN}', {seconds}, NULL)")


def parse_billing_minutes(text: str) -> Column:
    """Parse a billing unit's first token as minutes, so '30 mins' is 30 and '30mins' is null."""
    return F.expr(_parse_number_sql(text, _LEADING_NUMBER_PATTERN))


def hourly_rate(rate: str, minutes: str) -> Column:
    """Convert a price per billing unit to a price per hour, or null if `minutes` is zero."""
    return F.expr(f"try_divide({rate} * 60, {minutes})")


def parse_message_time(message: str, year: str) -> Column:
    """Parse the incident start time from a traffic message, using `year` since messages omit it."""
    day, month, hour, minute = (
        f"try_cast({_extract_message_group_sql(message, group)} AS int)"
        for group in (1, 2, 3, 4)
    )
    return F.expr(
        f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, 0)"
    )


def parse_message_description(message: str) -> Column:
    """Extract the rest of the line after a message's timestamp, falling back to the full message."""
    return F.expr(f"coalesce({_extract_message_group_sql(message, 5)}, {message})")


def _parse_number_sql(text: str, pattern: str = _NUMBER_PATTERN) -> str:
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return f"nanvl(double(regexp_substr({text}, r'{pattern}')) % double('inf'), NULL)"


def _extract_message_group_sql(message: str, group: int) -> str:
    return (
        f"nullif(regexp_extract({message}, r'{_TRAFFIC_MESSAGE_PATTERN}', {group}), '')"
    )
