"""Fixed-step time grids, generated chunk by chunk.

A grid runs from a series' first usable instant to its last, every ``step``.  One
stray but valid date can stretch a range to millions of slots, so ranges are first
split into chunks (cheap, one row per chunk), spread over tasks, and only then
exploded into slots.  Slot ``k`` of a grid anchored at ``first`` is the instant
``first + k * step``; positions are arithmetic, never counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhour.operators.chunks import CHUNK, CHUNK_MICROS

QUARTER_HOUR = 15 * 60 * 1_000_000
HOUR = 60 * 60 * 1_000_000


def explode_slots(ranges: DataFrame, keys: Sequence[str], first_us: str, k_start: str,
                  k_end: str, step_us: int = QUARTER_HOUR,
                  chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """One row per slot index ``_k`` in ``[k_start, k_end]`` of each range row.

    ``first_us`` is the grid anchor in epoch microseconds.  Adds ``_k``, ``ts`` and
    the chunk column; keeps the other columns of ``ranges``.  Empty ranges give no rows.
    """
    first = F.col(first_us)
    step = F.lit(step_us)
    chunk = F.lit(chunk_micros)
    r = ranges.where(F.col(k_end) >= F.col(k_start))
    c0 = F.floor((first + F.col(k_start) * step) / chunk)
    c1 = F.floor((first + F.col(k_end) * step) / chunk)
    r = r.withColumn(CHUNK, F.explode(F.sequence(c0, c1)))
    lo = F.greatest(F.col(k_start), F.ceil((F.col(CHUNK) * chunk - first) / step))
    hi = F.least(F.col(k_end), F.floor(((F.col(CHUNK) + 1) * chunk - 1 - first) / step))
    r = (r.repartition(*keys, CHUNK)
          .withColumn("_slot_lo", lo.cast("long")).withColumn("_slot_hi", hi.cast("long"))
          .where(F.col("_slot_hi") >= F.col("_slot_lo"))
          .withColumn("_k", F.explode(F.sequence(F.col("_slot_lo"), F.col("_slot_hi"))))
          .drop("_slot_lo", "_slot_hi"))
    return r.withColumn("ts", slot_time(first, F.col("_k"), step_us))


def slot_time(first_us: Column, k: Column, step_us: int = QUARTER_HOUR) -> Column:
    """The instant of slot ``k`` of a grid anchored at ``first_us``."""
    return F.timestamp_micros(first_us + k * F.lit(step_us))


def series_grid(rows: DataFrame, keys: Sequence[str], ts: str = "ts",
                step_us: int = QUARTER_HOUR, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Every slot from each series' first to its last ``ts``, anchored at the first.

    Returns ``keys, ts, _k`` (slot index).  Series without rows give none.
    """
    span = rows.where(F.col(ts).isNotNull()).groupBy(*keys).agg(
        F.unix_micros(F.min(ts)).alias("_first_us"), F.unix_micros(F.max(ts)).alias("_last_us"))
    span = (span.withColumn("_k0", F.lit(0).cast("long"))
                .withColumn("_kn", F.floor((F.col("_last_us") - F.col("_first_us")) / F.lit(step_us))
                            .cast("long")))
    slots = explode_slots(span, keys, "_first_us", "_k0", "_kn", step_us, chunk_micros)
    return slots.select(*keys, "ts", "_k")
