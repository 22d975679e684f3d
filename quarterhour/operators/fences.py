"""Quartiles and outlier fences per series.

The exact quartiles are linearly interpolated between order statistics at position
``p * (n - 1)``, over every deduplicated value of the series.  They are selected in two
passes: approximate quantiles, whose rank error is bounded, enclose each wanted position in
a narrow range of values; then all other values are only counted, by the gap between the
ranges they fall into, and the few values inside the ranges are ranked.  Both aggregates
combine where the rows lie, so no task ever holds a long series' values.  The approximate
variant stops after one pass, with a rank error of at most ``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FENCE_MULTIPLIER = 3.0

#: Accuracy of the approximate quantiles that enclose the exact ones: about 8 of so many values are ranked.
RANGE_ACCURACY = 10_000


def _fences(q1: Column, q3: Column, k: float) -> list[Column]:
    iqr = q3 - q1
    return [q1.alias("q1"), q3.alias("q3"),
            (q1 - F.lit(k) * iqr).alias("lower_fence"),
            (q3 + F.lit(k) * iqr).alias("upper_fence")]


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float],
                    few_keys: bool = False) -> DataFrame:
    """``keys`` and ``_q``, the array of exact quantiles of the non-null values at ``shares``.

    ``few_keys`` tells that the keys are few enough to be broadcast.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    # The sketch may be off by n / accuracy ranks; twice that on each side holds both neighbours.
    margin = 2 / RANGE_ACCURACY
    borders = [F.lit(min(max(p + side, 0.0), 1.0)) for p in shares for side in (-margin, margin)]
    ranges = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(
        "_v", F.array(*borders), F.lit(RANGE_ACCURACY)).alias("_b"))
    inside = reduce(or_, [F.col("_v").between(F.col("_b")[i], F.col("_b")[i + 1]) for i in range(0, len(borders), 2)])
    gap = reduce(add, [(F.col("_v") > F.col("_b")[i]).cast("int") for i in range(len(borders))])
    # Values inside a range stand for themselves, the others of a gap are counted together.
    counted = rows.join(F.broadcast(ranges) if few_keys else ranges, list(keys)).groupBy(
        *keys, F.when(inside, F.col("_v")).alias("_in"), F.when(~inside, gap).alias("_gap")).agg(
        F.min("_v").alias("_least"), F.max("_v").alias("_most"), F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_least"))
    ranked = counted.withColumn("_upto", upto)

    def at(p: float, step: int) -> Column:
        # Beside a range, the wanted value can also be the nearest one of a gap.
        rank = F.least(F.floor(p * (F.col("_n") - 1)) + step, F.col("_n") - 1)
        known = (F.when((rank == F.col("_upto") - F.col("_c")) | F.col("_in").isNotNull(), F.col("_least"))
                 .when(rank == F.col("_upto") - 1, F.col("_most")))
        return F.min(F.when(F.col("_upto") > rank, F.struct("_least", known.alias("value"))))

    found = ranked.groupBy(*keys).agg(F.first("_n").alias("_n"), *[
        at(p, step).alias(f"_{i}_{step}") for i, p in enumerate(shares) for step in (0, 1)])

    def quantile(i: int, p: float) -> Column:
        low, high = (F.coalesce(F.col(f"_{i}_{step}.value"), F.raise_error(F.lit("a quantile lies outside its range"))
                                .cast("double")) for step in (0, 1))
        position = p * (F.col("_n") - 1)
        part = position - F.floor(position)
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    return found.select(*keys, F.array(*[quantile(i, p) for i, p in enumerate(shares)]).alias("_q"))


def iqr_fences(df: DataFrame, keys: Sequence[str], value: str = "value",
               k: float = FENCE_MULTIPLIER, few_keys: bool = False) -> DataFrame:
    """Exact ``q1, q3`` and fences ``q1 - k*IQR``, ``q3 + k*IQR`` per key, over non-null values."""
    q = exact_quantiles(df, keys, value, (0.25, 0.75), few_keys)
    return q.select(*keys, *_fences(F.col("_q")[0], F.col("_q")[1], k))


def approx_iqr_fences(df: DataFrame, keys: Sequence[str], value: str = "value",
                      k: float = FENCE_MULTIPLIER, accuracy: int = 10_000) -> DataFrame:
    """Fences from approximate quartiles: each is an actual value within rank ``n / accuracy``."""
    q = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(F.col(value), F.array(F.lit(0.25), F.lit(0.75)),
                            F.lit(accuracy)).alias("_q"))
    return q.select(*keys, *_fences(F.col("_q")[0], F.col("_q")[1], k))


def outlier_flag(value: Column, lower: Column, upper: Column) -> Column:
    """True for a positive value strictly outside the fences; non-positive values never."""
    return F.coalesce((value > 0) & ((value < lower) | (value > upper)), F.lit(False))
