"""Profiles of raw series: counts, duplicate instants, inferred type and statistics.

Profiles describe raw rows before any cleaning, repeats included.  All figures of
a series come from one grouped aggregate; the distinct count of instants is
planned by Spark as a two-level aggregate (series and instant first), so a hot
series is spread over tasks by its instants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhour.functions.change import round_half_even
from quarterhour.functions.parsing import dtype_of_kinds, value_dtype


def _rounded(c: Column) -> Column:
    return round_half_even(c)


def profile(parsed: DataFrame, keys: Sequence[str], value: str, text: str,
            names: dict[str, str], extra: dict[str, Column] | None = None, kind: str | None = None) -> DataFrame:
    """One row per key over raw rows.

    ``names`` maps the generic figure names (``null_time``, ``null_value``,
    ``duplicate_time``, ``dtype``, ``min``, ``max``, ``mean``, ``std``) to output
    column names.  ``text`` is the raw value text used to infer the type; when only its
    ``text_kind`` was kept, ``kind`` names that column.  ``extra`` adds named aggregates.
    """
    extra = extra or {}
    v = F.col(value)
    g = parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("ts").isNull()).alias(names["null_time"]),
        F.count_if(v.isNull()).alias(names["null_value"]),
        F.count_distinct("ts").alias("_distinct_ts"),
        (dtype_of_kinds(kind) if kind else value_dtype(text)).alias(names["dtype"]),
        _rounded(F.min(v)).alias(names["min"]),
        _rounded(F.max(v)).alias(names["max"]),
        _rounded(F.avg(v)).alias(names["mean"]),
        _rounded(F.stddev_samp(v)).alias(names["std"]),
        *[c.alias(n) for n, c in extra.items()])
    any_null = (F.col(names["null_time"]) > 0).cast("long")
    g = g.withColumn(names["duplicate_time"],
                     F.col("row_count") - F.col("_distinct_ts") - any_null)
    return g.select(*keys, "row_count", names["null_time"], names["null_value"],
                    names["duplicate_time"], names["dtype"], names["min"], names["max"],
                    names["mean"], names["std"], *extra)


def approx_profile(parsed: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact counts and an approximate (HyperLogLog++) distinct count of instants."""
    g = parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("ts").isNull()).alias("null_start_time"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.approx_count_distinct("ts", rsd).alias("approx_distinct_start_time"))
    dup = (F.col("row_count") - F.col("approx_distinct_start_time")
           - (F.col("null_start_time") > 0).cast("long"))
    return g.withColumn("approx_duplicate_start_time", F.greatest(dup, F.lit(0).cast("long")))
