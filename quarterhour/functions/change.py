"""Relative changes between consecutive periods and their joint direction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_change(x: Column, prev: Column) -> Column:
    """``100 * (x - prev) / abs(prev)``; null when ``prev`` is null or zero."""
    return F.when(prev != 0, F.lit(100.0) * (x - prev) / F.abs(prev))


def movement_label(a: Column, b: Column) -> Column:
    """``same``, ``inverse`` or ``flat`` by the product of the signs of two changes."""
    s = F.signum(a) * F.signum(b)
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("string"))
            .when(s > 0, F.lit("same"))
            .when(s < 0, F.lit("inverse"))
            .otherwise(F.lit("flat")))


def round_half_even(x, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals, treating values within 1e-12 of a tie as ties.

    Figures such as fences and means are computed in floating point, so a value
    that is exactly ``x.xx5`` in decimal may arrive as ``x.xx4999...``; rounding
    to 12 decimals first removes that noise before the half-even rule applies.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.bround(F.bround(c, 12), digits)
