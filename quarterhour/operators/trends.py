"""Trends over monthly and daily figures: changes, swings, extremes, recurrence, forecasts.

These operators run on small per-key tables (one row per key and month or day),
so windows partitioned by key hold at most a few thousand rows each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterhour.functions.calendar import month_index
from quarterhour.functions.change import movement_label, relative_change


def month_over_month(df: DataFrame, keys: Sequence[str], value: str,
                     out: str = "change_pct") -> DataFrame:
    """Percent change from the immediately preceding calendar month, across year ends.

    Null when that month has no row, or its value is zero or null, or the value is null.
    """
    idx = month_index()
    w = Window.partitionBy(*keys).orderBy(idx)
    prev = F.lag(F.col(value)).over(w)
    prev_idx = F.lag(idx).over(w)
    adjacent = prev_idx == idx - 1
    return df.withColumn(out, F.when(adjacent, relative_change(F.col(value), prev)))


def co_movement(df: DataFrame, keys: Sequence[str], a: str, b: str,
                a_out: str, b_out: str) -> DataFrame:
    """Month-over-month changes of ``a`` and ``b`` and whether they moved the same way."""
    d = month_over_month(month_over_month(df, keys, a, a_out), keys, b, b_out)
    return d.withColumn("movement", movement_label(F.col(a_out), F.col(b_out)))


def largest_swings(changes: DataFrame, keys: Sequence[str], change: str = "change_pct",
                   k: int = 1) -> DataFrame:
    """The ``k`` largest absolute changes per key; ties go to the earlier month."""
    w = Window.partitionBy(*keys).orderBy(F.abs(F.col(change)).desc(), F.col("year"), F.col("month"))
    return (changes.where(F.col(change).isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def extreme_months(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Highest and lowest month per key, per local year and over all years.

    Ties go to the earliest month.  Returns ``keys, period, extreme, year, month,
    value``; ``period`` is the year as text or ``all``.
    """
    rows = df.where(F.col(value).isNotNull())
    idx = month_index()
    hi = F.max(F.struct(F.col(value), -idx, F.col("year"), F.col("month"))).alias("_hi")
    lo = F.min(F.struct(F.col(value), idx, F.col("year"), F.col("month"))).alias("_lo")
    per_year = rows.groupBy(*keys, F.col("year").cast("string").alias("period")).agg(hi, lo)
    overall = rows.groupBy(*keys).agg(hi, lo).withColumn("period", F.lit("all"))
    both = per_year.unionByName(overall)
    out = []
    for label, c in (("highest", "_hi"), ("lowest", "_lo")):
        out.append(both.select(*keys, "period", F.lit(label).alias("extreme"),
                               F.col(f"{c}.year").alias("year"), F.col(f"{c}.month").alias("month"),
                               F.col(f"{c}.{value}").alias(value)))
    return out[0].unionByName(out[1])


def compare_years(df: DataFrame, keys: Sequence[str], value: str, years: Sequence[int],
                  prefix: str) -> DataFrame:
    """One row per key and calendar month, one column per year (``<prefix><year>``)."""
    wide = df.groupBy(*keys, "month").pivot("year", list(years)).agg(F.first(value))
    return wide.select(*keys, "month",
                       *[F.col(str(y)).alias(f"{prefix}{y}") for y in years])


def recurring_above(monthly: DataFrame, keys: Sequence[str], value: str,
                    threshold: float = 100.0, min_years: int = 2) -> DataFrame:
    """Calendar months above ``threshold`` in every complete year of a key.

    A complete year has a row for all 12 months; a key needs ``min_years`` of them.
    Returns ``keys, month, complete_years``.
    """
    years = monthly.groupBy(*keys, "year").agg(F.count_distinct("month").alias("_m"))
    complete = years.where(F.col("_m") == 12).select(*keys, "year")
    counts = complete.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("complete_years"))
    in_complete = monthly.join(complete, [*keys, "year"], "left_semi")
    ok = in_complete.groupBy(*keys, "month").agg(
        F.bool_and(F.coalesce(F.col(value) > threshold, F.lit(False))).alias("_all"),
        F.count(F.lit(1)).alias("_n"))
    out = ok.join(counts, list(keys)).where(
        F.col("_all") & (F.col("complete_years") >= min_years) & (F.col("_n") == F.col("complete_years")))
    return out.select(*keys, "month", "complete_years")


def rolling_mean(daily: DataFrame, keys: Sequence[str], cols: Sequence[str], days: int = 7,
                 prefix: str = "rolling_") -> DataFrame:
    """Mean over the dates from ``date - (days - 1)`` to ``date`` that have rows."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    for c in cols:
        daily = daily.withColumn(f"{prefix}{c}", F.avg(c).over(w))
    return daily


def drift_forecast(rolling: DataFrame, keys: Sequence[str], cols: dict[str, str],
                   horizon: int = 14) -> DataFrame:
    """Last value plus ``h`` times the least-squares slope over the full history.

    ``cols`` maps input columns to output columns.  The slope is zero with a single
    row.  Returns ``keys, h, date`` and the output columns, ``h`` from 1 to ``horizon``.
    """
    day = F.unix_date("date").cast("double")
    aggs = [F.max("date").alias("_last_date")]
    for c in cols:
        aggs += [F.coalesce(F.regr_slope(F.col(c), day), F.lit(0.0)).alias(f"_slope_{c}"),
                 F.max_by(F.col(c), F.col("date")).alias(f"_last_{c}")]
    fit = rolling.groupBy(*keys).agg(*aggs)
    fit = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return fit.select(*keys, "h", F.date_add("_last_date", F.col("h")).alias("date"),
                      *[(F.col(f"_last_{c}") + F.col("h") * F.col(f"_slope_{c}")).alias(o)
                        for c, o in cols.items()])


def backtest_drift(rolling: DataFrame, keys: Sequence[str], cols: Sequence[str], horizon: int = 14) -> DataFrame:
    """Errors of :func:`drift_forecast` had it run on the last date of every past month.

    Each forecast knows only the rows up to its date and counts when the forecast date has a
    row.  Returns ``keys, h, forecasts`` and, per column, the mean absolute errors
    ``mae_<col>`` and ``naive_mae_<col>``, the latter of repeating the last value.
    ``rolling`` is read twice.
    """
    day = F.unix_date("date").cast("double")
    so_far = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    month = Window.partitionBy(*keys, F.trunc("date", "month"))
    known = rolling.select(
        *keys, "date", *[F.col(c).alias(f"_last_{c}") for c in cols],
        *[F.coalesce(F.regr_slope(F.col(c), day).over(so_far), F.lit(0.0)).alias(f"_slope_{c}") for c in cols],
        F.max("date").over(month).alias("_month_end"))
    made = (known.where(F.col("date") == F.col("_month_end"))
            .withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .withColumn("date", F.date_add("date", F.col("h"))))
    errors = []
    for c in cols:
        missed = F.col(c) - F.col(f"_last_{c}")
        errors += [F.avg(F.abs(missed - F.col("h") * F.col(f"_slope_{c}"))).alias(f"mae_{c}"),
                   F.avg(F.abs(missed)).alias(f"naive_mae_{c}")]
    return made.join(rolling.select(*keys, "date", *cols), [*keys, "date"]).groupBy(*keys, "h").agg(
        F.count(F.lit(1)).alias("forecasts"), *errors)
