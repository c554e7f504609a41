"""Date keys, calendar attributes and UTC dates, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    dayname,
    dayofmonth,
    expr,
    floor,
    month,
    monthname,
    quarter,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

from starloom.functions.casts import try_parse

MINUTE, HOUR, DAY = 60, 3_600, 86_400


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return (
        year(date_col).cast("bigint") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )


def date_from_key(key_col: str) -> Column:
    """Convert a YYYYMMDD key to a date, or null if it is not a valid date."""
    date_parts = f"{key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100"
    return try_parse(expr(f"format_string('%04d-%02d-%02d', {date_parts})"), "date")


def month_name(date_col: Column | str, full: bool = False) -> Column:
    """Return the English month name: ``Mar``, or ``March`` if ``full`` is set."""
    return date_format(date_col, "MMMM") if full else monthname(date_col)


def calendar_columns(date_col: str, full_month_name: bool = False) -> list[Column]:
    """Derive the date dimension columns from a date column."""
    return [
        date_key(date_col).alias("date_sk"),
        col(date_col).alias("full_date"),
        dayname(date_col).alias("day_of_week"),
        month_name(date_col, full_month_name).alias("month_name"),
        quarter(date_col).alias("quarter"),
        year(date_col).alias("year"),
    ]


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(periods_since_epoch(timestamp, HOUR) * HOUR)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded toward negative infinity."""
    return floor((unix_micros(end) - unix_micros(start)) / 1_000_000)
