"""Arithmetic on dates and timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `timestampdiff`, `date_format` and `lit(datetime)` convert through a time zone and
shift timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_literal(moment: datetime) -> Column:
    """Return `moment` as a `timestamp_ntz` literal."""
    return F.expr(_timestamp_to_sql(moment))


def timestamp_array(timestamps: Iterable[datetime]) -> Column:
    """Return the distinct `timestamps` as a sorted `timestamp_ntz` array."""
    return F.expr(
        f"CAST(array({', '.join(map(_timestamp_to_sql, sorted(set(timestamps))))}) AS array<timestamp_ntz>)"
    )


def date_array(dates: Iterable[date]) -> Column:
    """Return the distinct `dates` as a sorted date array."""
    return timestamp_array(datetime.combine(day, time.min) for day in dates).cast(
        "array<date>"
    )


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`; negative if `end` is earlier."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from `start` to `end`, rounded half away from zero to two decimal places."""
    return F.round(seconds_between(start, end) / SECONDS_PER_HOUR, 2).cast(
        "decimal(18,2)"
    )


def days_between(start: Column, end: Column) -> Column:
    """Return the 24-hour days from `start` to `end`, rounded half away from zero to one decimal place."""
    return F.round(seconds_between(start, end) / SECONDS_PER_DAY, 1).cast(
        "decimal(18,1)"
    )


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def week_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(moment.cast("date"), "week")


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(moment.cast("date"), "month")


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive; empty if `end` is earlier or either is null."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array())


def month_range(start: Column, end: Column) -> Column:
    """Return the months from `start` to `end` inclusive, both being month starts; empty if `end` is earlier."""
    offsets = F.sequence(
        F.lit(0), (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    )
    months = F.transform(offsets, lambda offset: F.add_months(start, offset))
    return F.when(start <= end, months).otherwise(F.array())


def is_effective_at(moment: Column) -> Column:
    """Return whether `moment` is in the interval [`load_date`, `load_end_date`). A null end date is open-ended."""
    end = F.col("load_end_date")
    return (F.col("load_date") <= moment) & (end.isNull() | (end > moment))


def _timestamp_to_sql(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{moment.isoformat()}'"
