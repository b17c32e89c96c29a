"""Calendar parts of UTC instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def parse_instant(column: str | Column) -> Column:
    """ISO text such as ``2016-08-07T04:17:00.960402Z`` as a timestamp; invalid gives NULL."""
    return _col(column).try_cast("timestamp")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def month_index(date: str | Column) -> Column:
    """Months since year 0 of a date, for whole-month differences."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d)


def whole_years(birth: str | Column, on: str | Column) -> Column:
    """Whole years from ``birth`` to ``on``; the birthday counts on its day."""
    b, d = _col(birth), _col(on)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
