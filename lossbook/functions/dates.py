"""Calendar expressions that are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossbook.functions.values import ColumnOrName, column, integer_divide

# Length of each reporting period in months.
MONTH, QUARTER, YEAR = 1, 3, 12

_SECONDS_PER_DAY = 86_400


def period_index(day: ColumnOrName | date, months: int = MONTH) -> Column:
    """Return a sequential index for the date's calendar period, so periods can be subtracted and enumerated."""
    day = F.lit(day) if isinstance(day, date) else day
    return integer_divide(F.year(day) * 12 + F.month(day) - 1, months).cast("int")


def period_start(index: ColumnOrName, months: int = MONTH) -> Column:
    """Return the first day of the period with the given :func:`period_index`."""
    month_index = column(index) * months
    return F.make_date(
        integer_divide(month_index, 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def period_end(index: ColumnOrName, months: int = MONTH) -> Column:
    """Return the last day of the period with the given :func:`period_index`."""
    return F.date_sub(period_start(column(index) + 1, months), 1)


def days_until(end: date, start: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to a fixed ``end`` date; negative if ``start`` is later."""
    return F.datediff(F.lit(end), start)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def instant(value: date | datetime) -> Column:
    """Return a timestamp literal. Dates are treated as midnight, and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=value.tzinfo or timezone.utc).isoformat()).cast(
        "timestamp"
    )
