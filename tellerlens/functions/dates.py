"""Date arithmetic in UTC."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400
_DAYS_PER_YEAR = 365


def today() -> date:
    """Return the current UTC date, the default run date for all jobs."""
    return datetime.now(timezone.utc).date()


def month_start(day: date, month_offset: int = 0) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month, as a date."""
    return trunc(utc_date(instant), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("long") * _SECONDS_PER_DAY)


def age_in_years(birth_date: Column | str, run_date: date) -> Column:
    """Return the age in whole 365-day years (no leap-day adjustment), negative for future dates."""
    return floor(datediff(lit(run_date), birth_date) / _DAYS_PER_YEAR)


def plausible_age(
    birth_date: Column | str, run_date: date, min_age: int = 18, max_age: int = 100
) -> Column:
    """Return the age, or null if it is outside the inclusive range `min_age` to `max_age`."""
    age = age_in_years(birth_date, run_date)
    return when(age.between(min_age, max_age), age)
