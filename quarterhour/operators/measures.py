"""Supply and demand measures over clean consumption and production series.

A site pairs one consumption point with one production point.  Pairing is an
inner match on the UTC instant, never on local time, so the repeated autumn hour
stays two distinct slots.  Values are average rates (MWh/h): self-sufficiency is
a ratio of sums of rates, ``100 * sum(production) / sum(consumption)``, and no
energy total is formed except where a rate is multiplied by its duration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhour.functions.calendar import calendar_fields, local_date, local_time
from quarterhour.session import LOCAL_ZONE, broadcast_if_small


def sites(points: DataFrame) -> DataFrame:
    """Sites with exactly one consumption and one production point.

    Returns ``site_id, area_id, consumption_point, production_point``.
    """
    return (points.groupBy("site_id").agg(
        F.any_value("area_id").alias("area_id"),
        F.count_if(F.col("kind") == "consumption").alias("_nc"),
        F.count_if(F.col("kind") == "production").alias("_np"),
        F.max(F.when(F.col("kind") == "consumption", F.col("point_id"))).alias("consumption_point"),
        F.max(F.when(F.col("kind") == "production", F.col("point_id"))).alias("production_point"))
        .where((F.col("_nc") == 1) & (F.col("_np") == 1))
        .drop("_nc", "_np"))


def point_roles(site_table: DataFrame) -> DataFrame:
    """One row per paired point: ``point_id, site_id, area_id, is_consumption``."""
    c = site_table.select(F.col("consumption_point").alias("point_id"), "site_id", "area_id",
                          F.lit(True).alias("is_consumption"))
    p = site_table.select(F.col("production_point").alias("point_id"), "site_id", "area_id",
                          F.lit(False).alias("is_consumption"))
    return c.unionByName(p)


def align(clean: DataFrame, site_table: DataFrame, broadcast_sites: bool = True,
          zone: str = LOCAL_ZONE) -> DataFrame:
    """Consumption and production of each site at every instant both points have.

    Written as one grouped aggregate on ``(site_id, ts)`` rather than a self-join:
    each instant's two rows meet in one shuffle, and an instant only one point
    has is dropped.  Returns ``site_id, area_id, ts, local_time, consumption,
    production`` (values possibly null).
    """
    roles = point_roles(site_table)
    tagged = clean.join(F.broadcast(roles) if broadcast_sites else roles, "point_id")
    g = tagged.groupBy("site_id", "ts").agg(
        F.any_value("area_id").alias("area_id"),
        F.count_if(F.col("is_consumption")).alias("_nc"),
        F.count_if(~F.col("is_consumption")).alias("_np"),
        F.max(F.when(F.col("is_consumption"), F.col("value"))).alias("consumption"),
        F.max(F.when(~F.col("is_consumption"), F.col("value"))).alias("production"))
    g = g.where((F.col("_nc") > 0) & (F.col("_np") > 0))
    return g.select("site_id", "area_id", "ts", local_time("ts", zone).alias("local_time"),
                    "consumption", "production")


def paired(aligned: DataFrame) -> DataFrame:
    """Aligned slots where both values are present, with local calendar fields."""
    return (aligned.where(F.col("consumption").isNotNull() & F.col("production").isNotNull())
            .select("*", *calendar_fields("local_time")))


def self_sufficiency(consumption: Column, production: Column) -> Column:
    """``100 * production / consumption``; null when consumption is zero or null."""
    return F.when(consumption != 0, F.lit(100.0) * production / consumption)


def headline(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average consumption, production and balance, and self-sufficiency, per ``keys``."""
    return pairs.groupBy(*keys).agg(
        F.avg("consumption").alias("avg_consumption"),
        F.avg("production").alias("avg_production"),
        F.avg(F.col("production") - F.col("consumption")).alias("avg_balance"),
        self_sufficiency(F.sum("consumption"), F.sum("production")).alias("self_sufficiency_pct"))


def balance(aligned: DataFrame) -> DataFrame:
    """Surplus or deficit and self-sufficiency of every aligned slot."""
    return aligned.select(
        "site_id", "ts", "consumption", "production",
        (F.col("production") - F.col("consumption")).alias("balance"),
        self_sufficiency(F.col("consumption"), F.col("production")).alias("self_sufficiency_pct"))


def monthly_self_sufficiency(pairs: DataFrame, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Self-sufficiency and average balance per key and local year and month."""
    return pairs.groupBy(*keys, "year", "month").agg(
        self_sufficiency(F.sum("consumption"), F.sum("production")).alias("self_sufficiency_pct"),
        F.avg(F.col("production") - F.col("consumption")).alias("avg_balance"))


def day_type(local: Column) -> Column:
    """``weekend`` on local Saturday and Sunday, else ``weekday``; holidays ignored."""
    return F.when(F.dayofweek(local).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def daily_means(pairs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Daily means of consumption, production and balance per site and local date."""
    return pairs.groupBy("site_id", F.to_date("local_time").alias("date")).agg(
        F.avg("consumption").alias("consumption"),
        F.avg("production").alias("production"),
        F.avg(F.col("production") - F.col("consumption")).alias("balance"))


def area_balance_by_slot(clean: DataFrame, points: DataFrame,
                         points_bound: int | None = None) -> DataFrame:
    """Sums of consumption and production rates of each area at every instant.

    ``points_bound`` is the number of points when known; the point table is then
    broadcast if it is small enough.
    """
    p = points.select("point_id", "area_id", (F.col("kind") == "consumption").alias("_c"))
    rows = clean.where(F.col("value").isNotNull()).join(broadcast_if_small(p, points_bound),
                                                        "point_id")
    g = rows.groupBy("area_id", "ts").agg(
        F.coalesce(F.sum(F.when(F.col("_c"), F.col("value"))), F.lit(0.0)).alias("total_consumption"),
        F.coalesce(F.sum(F.when(~F.col("_c"), F.col("value"))), F.lit(0.0)).alias("total_production"),
        F.count_if(F.col("_c")).alias("consumption_points"),
        F.count_if(~F.col("_c")).alias("production_points"))
    return g.select("area_id", "ts", "total_consumption", "total_production",
                    (F.col("total_production") - F.col("total_consumption")).alias("balance"),
                    "consumption_points", "production_points")


def daily_energy(clean: DataFrame, step_hours: float = 0.25, zone: str = LOCAL_ZONE) -> DataFrame:
    """Energy per point and local day: each rate held for one step."""
    rows = clean.where(F.col("value").isNotNull())
    return rows.groupBy("point_id", local_date("ts", zone).alias("date")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum(F.col("value") * F.lit(step_hours)).alias("energy_mwh"),
        F.max("value").alias("peak_mwh_h"))


def local_day_slot_counts(clean: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Slots and distinct local hours per point and local day, and whether the day is full.

    A local day's length comes from the UTC offsets at its two midnights, so a
    spring day has 92 quarter hours and an autumn day 100.
    """
    g = clean.groupBy("point_id", local_date("ts", zone).alias("date")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_distinct(F.hour(local_time("ts", zone))).alias("local_hours"))
    start = F.to_utc_timestamp(F.col("date").cast("timestamp"), zone)
    end = F.to_utc_timestamp(F.date_add(F.col("date"), 1).cast("timestamp"), zone)
    day_slots = (F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(900)
    return g.withColumn("full_day", F.col("slots") == day_slots.cast("long"))


def monthly_point_summary(clean: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Mean, lowest and highest rate, outliers and slots per point and local month."""
    lt = local_time("ts", zone)
    rows = clean.where(F.col("value").isNotNull())
    return rows.groupBy("point_id", F.year(lt).alias("year"), F.month(lt).alias("month")).agg(
        F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.count_if(F.col("is_outlier")).alias("outliers"),
        F.count(F.lit(1)).alias("slots"))
