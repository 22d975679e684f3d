"""Ordered scans over long series, split into time chunks.

Interpolation needs, for every row, the nearest valid row before and after it, and
row positions need a running count.  A window partitioned by series alone would
put a whole series - possibly a third of all rows - into one task.  Instead every
series is cut into chunks of time (32 UTC days by default) and scanned in two levels:

1. a window per ``(series, chunk)`` finds local anchors;
2. a one-row-per-chunk summary, scanned per series, carries the anchors of neighbouring
   chunks across chunk borders, even over chunks without any valid value;
3. the summary is joined back on ``(series, chunk)``.

Chunks are a monotone function of time, so chunk order is time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000

#: Long enough that the summary stays far smaller than the rows, short enough for one task.
CHUNK_MICROS = 32 * DAY_MICROS
CHUNK = "_chunk"


def chunk_of(ts: Column, chunk_micros: int = CHUNK_MICROS) -> Column:
    """Chunk number of a timestamp: whole ``chunk_micros`` periods since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(chunk_micros))


def with_chunk(df: DataFrame, ts: str = "ts", chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    return df.withColumn(CHUNK, chunk_of(F.col(ts), chunk_micros))


def nearest_anchors(df: DataFrame, keys: Sequence[str], order: str, payload: Column, position: str) -> DataFrame:
    """Add the nearest anchor before and after each row, across chunks.

    ``payload`` is null for rows that are not anchors, and ``position`` names a numeric position
    column that grows with ``order``.  Adds the structs ``_prev`` and ``_next``, each ``(p, v)``
    with the anchor's position and payload, or null; a row is never its own anchor.  ``df`` must
    carry the chunk column.
    """
    part = [*keys, CHUNK]
    w_up = Window.partitionBy(*part).orderBy(F.col(order).asc())
    df = df.withColumn("_a", F.when(payload.isNotNull(), F.struct(F.col(position).alias("p"), payload.alias("v"))))
    df = (df.withColumn("_prev_l", F.last("_a", ignorenulls=True).over(
              w_up.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_next_l", F.expr("lead(_a) IGNORE NULLS").over(w_up)))
    summary = df.groupBy(*part).agg(F.min("_a").alias("_fa"), F.max("_a").alias("_la"))
    out = df.join(carried_anchors(summary, keys).drop("_fa", "_la"), on=part, how="inner")
    out = (out.withColumn("_prev", F.coalesce("_prev_l", "_prev_c"))
              .withColumn("_next", F.coalesce("_next_l", "_next_c")))
    return out.drop("_a", "_prev_l", "_next_l", "_prev_c", "_next_c")


def carried_anchors(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``summary``, one row per chunk, with the last anchor of earlier chunks and the first of later ones.

    ``_fa`` and ``_la`` are a chunk's first and last anchor, null without any; adds ``_prev_c`` and ``_next_c``.
    """
    before = Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (summary.withColumn("_prev_c", F.last("_la", ignorenulls=True).over(before))
            .withColumn("_next_c", F.last("_fa", ignorenulls=True).over(after)))


def linear_between(pos: Column, prev: Column, nxt: Column) -> Column:
    """Linear interpolation at ``pos`` between anchor structs ``(p, v)``; ends take the nearest."""
    p0, v0 = prev.getField("p"), prev.getField("v")
    p1, v1 = nxt.getField("p"), nxt.getField("v")
    return (F.when(prev.isNotNull() & nxt.isNotNull(),
                   F.when(p1 == p0, v0).otherwise(v0 + (v1 - v0) * (pos - p0) / (p1 - p0)))
            .when(prev.isNotNull(), v0)
            .when(nxt.isNotNull(), v1))
