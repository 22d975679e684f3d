"""Keep-last deduplication of revised readings.

Extracts overlap and revise each other.  The surviving reading of an instant is the
last to arrive, where arrival order is the file name, then the line in the file.
The rule is written as a grouped ``max`` of an ``(source_file, line_no, ...)``
struct: a declarative aggregate with map-side partial aggregation, so an instant
delivered a thousand times costs a thousand small comparisons and never a sort of
a whole series, and a hot key is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("source_file", "line_no")


def keep_last(df: DataFrame, keys: Sequence[str], carry: Sequence[str] = ("value",),
              order: Sequence[str] = ARRIVAL_ORDER, ts: str = "ts",
              extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys + ts``: the row latest in ``order``, carrying ``carry`` columns.

    Null ``ts`` values form one group per key, as the rows of an extract without a
    usable time do.  Rows equal in ``order`` are copies, so ties cannot disagree.
    ``extra_keys`` are functions of ``ts`` (such as a time chunk) kept in the output.
    """
    latest = F.max(F.struct(*[F.col(c) for c in (*order, *carry)])).alias("_latest")
    out = df.groupBy(*keys, *extra_keys, ts).agg(latest)
    return out.select(*keys, *extra_keys, ts,
                      *[F.col(f"_latest.{c}").alias(c) for c in (*carry, *order)])


def keep_last_with_audit(df: DataFrame, keys: Sequence[str], value: str = "value",
                         order: Sequence[str] = ARRIVAL_ORDER, ts: str = "ts",
                         extra_keys: Sequence[str] = ()) -> DataFrame:
    """:func:`keep_last` plus per-instant ``_versions`` and ``_mismatch`` in the same aggregate.

    ``_mismatch`` is true when the group's non-null values are not all equal.
    """
    out = df.groupBy(*keys, *extra_keys, ts).agg(
        F.max(F.struct(*[F.col(c) for c in (*order, value)])).alias("_latest"),
        F.count(F.lit(1)).alias("_versions"),
        (F.min(value) != F.max(value)).alias("_mismatch"),
    )
    return out.select(*keys, *extra_keys, ts,
                      F.col(f"_latest.{value}").alias(value),
                      *[F.col(f"_latest.{c}").alias(c) for c in order],
                      F.col("_versions"), F.coalesce(F.col("_mismatch"), F.lit(False)).alias("_mismatch"))


def file_places(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, source_file, _place``: the place of each file among those of its series, in arrival order."""
    by_name = Window.partitionBy(*keys).orderBy("source_file")
    return df.select(*keys, "source_file").distinct().withColumn("_place", F.row_number().over(by_name).cast("long"))


def keep_last_by_place(df: DataFrame, places: DataFrame, keys: Sequence[str], value: str = "value",
                       ts: str = "ts", counted: bool = True) -> DataFrame:
    """The rows of :func:`keep_last_with_audit` without their file and line, for large tables.

    ``places`` are the :func:`file_places` of ``df``.  With numbers alone in the aggregate, Spark
    hashes the rows; file names would make it sort them, before and after the shuffle.  Without
    ``counted``, ``_versions`` and ``_mismatch`` are left out, which takes less memory for each instant.
    """
    # Up to 2 ** 40 lines a file.
    arrival = F.coalesce("_place", F.lit(0)) * F.lit(1 << 40) + F.coalesce(F.col("line_no") + 1, F.lit(0))
    rows = df.join(places, [*keys, "source_file"], "left").select(*keys, ts, value, arrival.alias("_arrival"))
    counts = [F.count(F.lit(1)).alias("_versions"),
              F.coalesce(F.min(value) != F.max(value), F.lit(False)).alias("_mismatch")] if counted else []
    out = rows.groupBy(*keys, ts).agg(F.max_by(value, "_arrival").alias("_latest"), *counts)
    return out.withColumnRenamed("_latest", value)
