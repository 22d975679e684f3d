"""Intervals of two tables that share time, without comparing all pairs of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000

#: Bin widths: an hour and its fourfolds, up to about 30 years.
WIDTHS = [HOUR_MICROS * 4**level for level in range(10)]


def _in_bins(df: DataFrame, start: Column, end: Column, from_own: int, only_own: bool) -> DataFrame:
    """``df`` with one row for each of its bins ``_level, _bin``.

    An interval's own level is the first whose bins are as long as it, so it meets at most two bins
    there and on any higher level.  ``from_own`` 1 leaves its own level out.
    """
    own = F.lit(len(WIDTHS) - 1)
    for level in reversed(range(len(WIDTHS) - 1)):
        own = F.when(end - start <= WIDTHS[level], level).otherwise(own)
    levels = F.array(own) if only_own else F.filter(
        F.sequence(F.lit(0), F.lit(len(WIDTHS) - 1)), lambda level: level >= own + from_own)
    widths = F.array(*[F.lit(w) for w in WIDTHS])
    return (df.withColumn("_level", F.explode(levels)).withColumn("_width", widths[F.col("_level")])
            .withColumn("_bin", F.explode(F.sequence(F.floor(start / F.col("_width")), F.floor((end - 1) / F.col("_width"))))))


def overlapping(left: DataFrame, right: DataFrame, keys: Sequence[str],
                left_span: tuple[str, str], right_span: tuple[str, str]) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows of equal ``keys`` whose spans share time, each pair once.

    A span is a pair of timestamp columns, the end not included; column names other than ``keys`` must
    differ.  Adds ``overlap_start`` and ``overlap_end``.  The longer interval of a pair waits in its own
    bins and the shorter one visits that level, so neither is cut into slots, however long it is.
    """
    (a, b), (c, d) = ([F.unix_micros(x) for x in span] for span in (left_span, right_span))
    shared = (a < d) & (c < b)
    # Both are in the bin that holds the first shared instant, and there the pair counts.
    here = F.floor(F.greatest(a, c) / F.col("_width")) == F.col("_bin")
    on = [*keys, "_level", "_width", "_bin"]
    longer = _in_bins(left, a, b, 0, True).join(_in_bins(right, c, d, 0, False), on)
    shorter = _in_bins(left, a, b, 1, False).join(_in_bins(right, c, d, 0, True), on)
    pairs = longer.where(shared & here).unionByName(shorter.where(shared & here)).drop("_level", "_width", "_bin")
    return pairs.withColumns({"overlap_start": F.greatest(left_span[0], right_span[0]),
                              "overlap_end": F.least(left_span[1], right_span[1])})
