"""Timestamp parsing and calendar expressions.

Everything stays `timestamp_ntz`: values carry no zone, so no session time
zone can shift a day or an hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import _col, sql_strip, strip

# Accepted timestamp text: a date, optionally followed by a time after a space
# or a 'T'. Anything else (day-first dates, junk, fractional seconds) is NULL.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_timestamp(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' ('T' allowed for the space) or 'YYYY-MM-DD'
    into `timestamp_ntz`; outer white space is ignored, and text that does not
    name a real instant ('2022-02-30', '0000-00-00 00:00:00') becomes NULL.

    `try_cast` never raises under ANSI mode, unlike `to_timestamp`.
    """
    s = strip(c)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def truncate_to_date(c: Column | str) -> Column:
    """Calendar date of a timestamp, with no zone shift."""
    return _col(c).cast("date")


def date_key(c: Column | str) -> Column:
    """Integer YYYYMMDD of a date or timestamp; NULL stays NULL."""
    d = truncate_to_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(c: Column | str) -> Column:
    """Monday = 1 to Sunday = 7 (`F.dayofweek` would start on Sunday)."""
    return (F.weekday(truncate_to_date(c)) + 1).cast("int")


def month_label(c: Column | str) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(truncate_to_date(c), "yyyy-MM")


def full_month_name(c: Column | str) -> Column:
    """Full English month name ('January'); `F.monthname` abbreviates."""
    return F.date_format(truncate_to_date(c), "MMMM")


def full_day_name(c: Column | str) -> Column:
    """Full English weekday name ('Sunday'); `F.dayname` abbreviates."""
    return F.date_format(truncate_to_date(c), "EEEE")


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """The calendar attributes of a date, in date-dimension order."""
    d = truncate_to_date(d)
    weekday = iso_weekday(d)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "day_of_month": F.dayofmonth(d).cast("int"),
        "month_number": F.month(d).cast("int"),
        "month_name": full_month_name(d),
        "quarter_number": F.quarter(d).cast("int"),
        "year_number": F.year(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "day_of_week_number": weekday,
        "day_of_week_name": full_day_name(d),
        "is_weekend": weekday.isin(6, 7),
    }


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in seconds as a double; zone-free for `timestamp_ntz`."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / 1e6


def sql_parse_timestamp(expr: str) -> str:
    """DuckDB spelling of `parse_timestamp`."""
    s = sql_strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{TIMESTAMP_PATTERN[1:-1]}') "
        f"THEN TRY_CAST(replace({s}, 'T', ' ') AS TIMESTAMP) END)"
    )


def sql_date_key(expr: str) -> str:
    return f"CAST(strftime(CAST({expr} AS DATE), '%Y%m%d') AS INTEGER)"
