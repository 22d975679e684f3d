"""Runs of flagged slots, and how many neighbouring series were flagged meanwhile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterhour.operators.grid import QUARTER_HOUR
from quarterhour.session import cut_lineage


def flagged_episodes(flagged: DataFrame, key: str, area: str, step_us: int = QUARTER_HOUR) -> DataFrame:
    """One row per maximal run of ``flagged`` slots (``key, area, ts, value``) that are ``step_us`` apart.

    ``other_points`` counts the other keys of the same area with a flagged slot from the
    run's first to its last slot.  A key flagged in that time has exactly one slot there whose
    previous flagged slot lies before the run, so counting these slots counts every key
    once.  They are summed per instant first, and equal runs are counted once: the keys
    that one event hits never meet in pairs.  Keys without an area have no others.
    """
    us = F.unix_micros("ts")
    order = Window.partitionBy(key).orderBy("ts")
    slots = cut_lineage(flagged.select(
        key, area, "value", us.alias("at"), F.lag(us).over(order).alias("before"),
        (us - F.row_number().over(order).cast("long") * F.lit(step_us)).alias("_run")))
    runs = slots.groupBy(key, area, "_run").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("slots"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))

    # A slot flagged longer ago than the longest run precedes every run, whenever it was.
    longest = runs.agg(F.max(F.col("end") - F.col("start"))).first()[0] or 0
    recent = F.when(F.col("at") - F.col("before") <= longest, F.col("before"))

    def step_of(at: Column) -> Column:
        return F.floor(at / F.lit(step_us))

    marks = (slots.groupBy(area, "at", recent.alias("before")).agg(F.count(F.lit(1)).alias("keys"))
             .withColumn("_step", step_of(F.col("at"))))
    spans = runs.select(area, "start", "end").distinct().withColumn(
        "_step", F.explode(F.sequence(step_of(F.col("start")), step_of(F.col("end")))))
    inside = (F.col("at").between(F.col("start"), F.col("end"))
              & (F.col("before").isNull() | (F.col("before") < F.col("start"))))
    hit = spans.join(marks, [area, "_step"]).where(inside).groupBy(area, "start", "end").agg(
        (F.sum("keys") - 1).alias("other_points"))
    return runs.join(hit, [area, "start", "end"], "left").select(
        key, F.timestamp_micros("start").alias("start_ts"), F.timestamp_micros("end").alias("end_ts"),
        "slots", "min_value", "max_value", F.coalesce("other_points", F.lit(0)).alias("other_points"))
