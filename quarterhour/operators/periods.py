"""Restriction of finished measures to chosen local years and months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_period(df: DataFrame, when: str, years: Sequence[int], month_years: Sequence[str] = ()) -> DataFrame:
    """The rows whose local date or time ``when`` is in ``years`` and, if any are given, in ``month_years``.

    ``month_years`` are texts like ``01-2025``.  Apply it after windows and changes over
    time, so that the first days and months of a period keep their history.
    """
    chosen = F.year(when).isin(list(years))
    if month_years:
        chosen = chosen & F.date_format(when, "MM-yyyy").isin(list(month_years))
    return df.where(chosen)
