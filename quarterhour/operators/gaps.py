"""Gaps within each extract file and late lines in it.

A file's slots run from its least to its greatest parsed instant every ``step``.
A slot is hit when some row of the file has exactly that instant, whatever its
value.  Gaps between files are not this module's business.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterhour.operators.grid import QUARTER_HOUR, explode_slots

FILE_KEYS = ("point_id", "source_file")


def file_spans(parsed: DataFrame, keys: Sequence[str] = FILE_KEYS) -> DataFrame:
    """Per file: raw ``rows``, least and greatest instant, and the number of slots."""
    return parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.unix_micros(F.min("ts")).alias("_lo"), F.unix_micros(F.max("ts")).alias("_hi"))


def file_gap_report(parsed: DataFrame, keys: Sequence[str] = FILE_KEYS,
                    step_us: int = QUARTER_HOUR) -> DataFrame:
    """``keys, rows, expected_rows, missing_intervals`` per file.

    Distinct instants of each file are found with a grouped aggregate on ``(file,
    instant)``; joining them to the per-file spans (one row per file) then counts
    the slots they hit.
    """
    spans = file_spans(parsed, keys)
    step = F.lit(step_us)
    expected = F.when(F.col("_lo").isNotNull(),
                      F.floor((F.col("_hi") - F.col("_lo")) / step) + 1).otherwise(0).cast("long")
    spans = spans.withColumn("expected_rows", expected)
    hits = parsed.where(F.col("ts").isNotNull()).select(*keys, "ts").distinct()
    on_slot = hits.join(spans.select(*keys, "_lo"), list(keys)).where(
        (F.unix_micros("ts") - F.col("_lo")) % step == 0)
    hit_counts = on_slot.groupBy(*keys).agg(F.count(F.lit(1)).alias("_hits"))
    out = spans.join(hit_counts, list(keys), "left")
    return out.select(*keys, "rows", "expected_rows",
                      (F.col("expected_rows") - F.coalesce(F.col("_hits"), F.lit(0))).cast("long")
                      .alias("missing_intervals"))


def file_missing_slots(parsed: DataFrame, keys: Sequence[str] = FILE_KEYS,
                       step_us: int = QUARTER_HOUR) -> DataFrame:
    """One row per slot of a file's own range that no row of the file hits."""
    spans = file_spans(parsed, keys).where(F.col("_lo").isNotNull())
    spans = spans.select(*keys, "_lo", F.lit(0).cast("long").alias("_k0"),
                         F.floor((F.col("_hi") - F.col("_lo")) / F.lit(step_us)).cast("long")
                         .alias("_kn"))
    slots = explode_slots(spans, keys, "_lo", "_k0", "_kn", step_us).select(*keys, "ts")
    hits = parsed.where(F.col("ts").isNotNull()).select(*keys, "ts")
    return slots.join(hits, [*keys, "ts"], "left_anti")


LINE_CHUNK = 4096


def late_lines(parsed: DataFrame, keys: Sequence[str] = FILE_KEYS, line: str = "line_no",
               line_chunk: int = LINE_CHUNK) -> DataFrame:
    """Per file: lines whose instant is before the latest instant of any earlier line.

    The running maximum over earlier lines is computed per block of ``line_chunk``
    lines and carried across blocks through a one-row-per-block summary, so one
    long file never lands in a single task.  Returns ``keys, late_rows,
    max_lateness_minutes``.
    """
    p = parsed.withColumn("_blk", F.floor(F.col(line) / F.lit(line_chunk)))
    part = [*keys, "_blk"]
    w = Window.partitionBy(*part).orderBy(F.col(line)).rangeBetween(Window.unboundedPreceding, -1)
    p = p.withColumn("_before", F.max("ts").over(w))
    blocks = p.groupBy(*part).agg(F.max("ts").alias("_blk_max"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prev_blocks", F.max("_blk_max").over(wb)).drop("_blk_max")
    p = p.join(blocks, part)
    latest_before = F.greatest(F.col("_before"), F.col("_prev_blocks"))
    late = F.col("ts").isNotNull() & (F.col("ts") < latest_before)
    minutes = F.floor((F.unix_micros(latest_before) - F.unix_micros("ts")) / F.lit(60_000_000))
    return p.groupBy(*keys).agg(
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, minutes)).cast("long").alias("max_lateness_minutes"))
