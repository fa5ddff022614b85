"""Wall-clock timestamp expressions, independent of the session time zone and daylight saving."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    convert_timezone,
    lit,
    ltrim,
    rpad,
    substr,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
_TIME_PATTERN = r"(?: \d\d?+:\d\d(?::\d\d)?+)?+"
_YEAR_FIRST_PATTERN = rf"\A *+{_YEAR_PATTERN}-\d\d-\d\d{_TIME_PATTERN} *+\z"
_DAY_FIRST_PATTERN = rf"\A *+\d\d?+\.\d\d?+\.{_YEAR_PATTERN}{_TIME_PATTERN} *+\z"
_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse ``d.M.yyyy`` with optional ``H:mm`` or ``H:mm:ss`` as a timestamp; null if invalid."""
    day = ltrim(substring_index(text, ".", 1))
    month = substring_index(substring_index(text, ".", 2), ".", -1)
    year_and_time = substring_index(text, ".", -1)
    date = concat_ws("-", substring(year_and_time, 1, 4), month, day)
    reordered = concat(date, substr(year_and_time, lit(5)))
    return when(text.rlike(_DAY_FIRST_PATTERN), reordered.try_cast("timestamp_ntz"))


def read_time(text: Column) -> Column:
    """Parse like :func:`parse_day_first_timestamp`, but also accept ``yyyy-MM-dd`` dates."""
    year_first = when(text.rlike(_YEAR_FIRST_PATTERN), text.try_cast("timestamp_ntz"))
    return year_first.otherwise(parse_day_first_timestamp(text))


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, appending six-digit microseconds only if non-zero."""
    text = timestamp.cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def parse_canonical_timestamp(text: Column) -> Column:
    """Parse a timestamp in exactly the :func:`format_timestamp` format; null if invalid."""
    pattern = rf"\A{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.(?!000000)\d{{6}})?\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)


def instant_to_local_time(instant: Column, time_zone: str) -> Column:
    """Convert an instant to a local timestamp in ``time_zone``."""
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def local_time_to_instant(timestamp: Column, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to an instant."""
    return concat(timestamp.cast("string"), lit(f" {time_zone}")).cast("timestamp_ltz")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(timestamp.cast("date"), "month")


def month_index(date: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date) * 12 + F.month(date)


def age_in_years(as_of_date: Column, birth_date: Column) -> Column:
    """Return the difference in calendar years, regardless of whether the birthday has passed."""
    return year(as_of_date) - year(birth_date)
