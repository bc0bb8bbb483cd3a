"""UTC date and time helpers that use epoch arithmetic to stay independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def instant(value: datetime | None) -> Column:
    """Return a timestamp literal that keeps its type when it is null."""
    return F.lit(value).cast("timestamp")


def utc_hour(time: Column | str) -> Column:
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(time) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(time), "month")


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / (_SECONDS_PER_HOUR * 1_000_000)
