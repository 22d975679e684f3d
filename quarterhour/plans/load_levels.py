"""Typical and peak load of any period, answered from stored daily summaries.

A point's day is summed up by its number of slots, its greatest value and a quantile sketch.
Sketches of any days merge into one of the same accuracy, so a period of years costs one small
row per point and day, and the series itself is not read again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour.functions.calendar import local_date
from quarterhour.plans.metered import clean_run
from quarterhour.session import scratch_path

#: Size of the sketches.  A quantile is then off by about 0.1 % of the ranks, and all but never by
#: 1 %; a day of fewer values than this is kept whole.
SKETCH_SIZE = 2000


def daily_summaries(series: DataFrame) -> DataFrame:
    """``point_id, date, slots, max_value, sketch`` per local day of a clean series (``point_id, ts, value``)."""
    return series.where(F.col("value").isNotNull()).groupBy("point_id", local_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("slots"), F.max("value").alias("max_value"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write daily summaries by year, sorted so that a period or a point is found in few row groups."""
    (summaries.withColumn("year", F.year("date")).repartitionByRange("year", "date", "point_id")
     .sortWithinPartitions("year", "date", "point_id").write.partitionBy("year").parquet(path))


def load_levels(spark: SparkSession, path: str, from_date: datetime.date, to_date: datetime.date) -> DataFrame:
    """Slots, median, 95th percentile and greatest value of each point from ``from_date`` to ``to_date``.

    Both local dates are included.  ``path`` holds the summaries of :func:`store_summaries`, and nothing
    else is read.  Points without a value in the period are left out.
    """
    days = spark.read.parquet(path).where(
        F.col("year").between(from_date.year, to_date.year) & F.col("date").between(from_date, to_date))
    merged = days.groupBy("point_id").agg(F.sum("slots").alias("slots"), F.max("max_value").alias("max_value"),
                                          F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_sketch"))
    p50, p95 = (F.kll_sketch_get_quantile_double("_sketch", F.lit(p)) for p in (0.5, 0.95))
    return merged.select("point_id", "slots", p50.alias("p50"), p95.alias("p95"), "max_value")


def load_levels_for_period(spark: SparkSession, data_dir: str, from_date: datetime.date = datetime.date(2025, 1, 1),
                           to_date: datetime.date = datetime.date(2025, 12, 31)) -> DataFrame:
    """Store the daily summaries of the clean series, and answer one period from them."""
    path = scratch_path(spark, "daily-load-summaries")
    store_summaries(daily_summaries(clean_run(spark, data_dir).filled), path)
    return load_levels(spark, path, from_date, to_date)
