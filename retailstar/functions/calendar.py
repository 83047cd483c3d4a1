"""Calendar parts of a timestamp, always in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant at the start of the UTC hour."""
    return F.timestamp_micros(F.floor(_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def iso_weekday(date: Column) -> Column:
    """Weekday of a date, 1 = Monday to 7 = Sunday."""
    return (F.pmod(F.dayofweek(date) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")
