"""Local wall-clock time and calendar fields of UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterhour.session import LOCAL_ZONE


def local_time(ts="ts", zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` as ``timestamp_ntz``.

    Local time is not a key: in autumn four quarter hours occur twice and in
    spring four do not occur, so the UTC instant stays beside it.  The shifted
    instant is read as wall time in the session zone, which
    :func:`~quarterhour.session.configure` pins to UTC; this is several times
    faster than ``convert_timezone`` and gives the same result.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.from_utc_timestamp(c, zone).cast("timestamp_ntz")


MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def calendar_fields(local="local_time") -> list[Column]:
    """``year, month, month_name, month_year, month_year_sort, day, hour`` of a local time."""
    c = F.col(local) if isinstance(local, str) else local
    year = F.year(c)
    month = F.month(c)
    # Looking the texts up takes a fraction of the time of formatting every row's date.
    names = F.array(*[F.lit(name) for name in MONTH_NAMES])
    numbers = F.array(*[F.lit(f"{number:02d}-") for number in range(1, 13)])
    month_year = F.when(year.between(1000, 9999), F.concat(F.element_at(numbers, month), year.cast("string")))
    return [
        year.alias("year"),
        month.alias("month"),
        F.when(month.isNotNull(), F.element_at(names, month)).alias("month_name"),
        month_year.otherwise(F.date_format(c, "MM-yyyy")).alias("month_year"),
        (year * 100 + month).alias("month_year_sort"),
        F.dayofmonth(c).alias("day"),
        F.hour(c).alias("hour"),
    ]


def local_date(ts="ts", zone: str = LOCAL_ZONE) -> Column:
    """The local calendar date of a UTC instant."""
    return F.to_date(local_time(ts, zone))


def month_index(year="year", month="month") -> Column:
    """Months since year 0, so that December and the next January are adjacent."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m
