"""Where figures rest on estimated readings, and where that matters most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterhour import tables
from quarterhour.functions.calendar import local_time
from quarterhour.operators.fences import iqr_fences
from quarterhour.operators.intervals import HOUR_MICROS, overlapping
from quarterhour.plans import duckdb_sql as S
from quarterhour.plans.costs import hourly_prices
from quarterhour.plans.metered import GAP_RUNS_SQL, clean_run, gap_runs, series_bound
from quarterhour.session import BROADCAST_ROW_LIMIT, broadcast_if_small


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``area_id, spike_start, spike_end, max_price_eur_mwh``: runs of hours priced above the area's fence."""
    prices = hourly_prices(spark, data_dir).where(F.unix_micros("hour") % HOUR_MICROS == 0)
    areas = tables.price_areas(spark, data_dir).count()
    fences = iqr_fences(prices, ["area_id"], "price", few_keys=areas <= BROADCAST_ROW_LIMIT)
    hour = F.floor(F.unix_micros("hour") / HOUR_MICROS)
    high = prices.join(broadcast_if_small(fences, areas), "area_id").where("price > upper_fence").withColumn(
        "_run", hour - F.row_number().over(Window.partitionBy("area_id").orderBy("hour")))
    return high.groupBy("area_id", "_run").agg(
        F.min("hour").alias("spike_start"), (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("spike_end"),
        F.max("price").alias("max_price_eur_mwh")).drop("_run")


def outages_in_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing slots that overlap a price spike of their area, with the minutes they share.

    The slots of an outage are filled by interpolation, so costs are least certain here.
    """
    points = tables.metering_points(spark, data_dir).select("point_id", "area_id")
    outages = gap_runs(spark, data_dir).join(broadcast_if_small(points, series_bound(spark, data_dir)), "point_id")
    outages = outages.withColumn("_end", F.col("gap_end") + F.expr("INTERVAL 15 MINUTES"))
    met = overlapping(outages, price_spikes(spark, data_dir), ["area_id"], ("gap_start", "_end"),
                      ("spike_start", "spike_end"))
    minutes = (F.unix_micros("overlap_end") - F.unix_micros("overlap_start")) / 60_000_000
    return met.select("point_id", "gap_start", "spike_start", "spike_end", minutes.alias("overlap_minutes"),
                      "max_price_eur_mwh")


def estimated_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each point's monthly energy comes from inserted and repaired slots instead of readings."""
    run = clean_run(spark, data_dir)
    read = run.repaired.select("point_id", "ts", F.col("_raw_value").alias("_read"))
    slots = run.filled.where(F.col("value").isNotNull()).select("point_id", "ts", "value").join(
        read, ["point_id", "ts"], "left")
    at = local_time("ts")
    inserted, repaired = F.col("_read").isNull(), F.coalesce(F.col("_read") <= 0, F.lit(False))
    return slots.groupBy("point_id", F.year(at).alias("year"), F.month(at).alias("month")).agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(inserted).alias("inserted_slots"),
        F.count_if(repaired).alias("repaired_slots"),
        (100 * F.sum(F.when(inserted | repaired, F.col("value")).otherwise(0.0)) / F.nullif(F.sum("value"), F.lit(0.0)))
        .alias("estimated_pct"))


# DuckDB statements of the same results, over views named after the input tables.

OUTAGES_IN_PRICE_SPIKES_SQL = S.with_ctes([*S.PRICE_CHAIN[:2], f"""gap_runs AS ({GAP_RUNS_SQL}),
known AS (SELECT * FROM prices_deduped WHERE price IS NOT NULL AND epoch_us(ts) % 3600000000 = 0),
high AS (
  SELECT area_id, ts, price, epoch_us(ts) // 3600000000 - row_number() OVER (PARTITION BY area_id ORDER BY ts) AS run
  FROM known JOIN (SELECT area_id, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
                   FROM known GROUP BY area_id) USING (area_id) WHERE price > q3 + 3 * (q3 - q1)),
spikes AS (
  SELECT area_id, min(ts) AS spike_start, max(ts) + INTERVAL 1 HOUR AS spike_end, max(price) AS max_price_eur_mwh
  FROM high GROUP BY area_id, run)"""], """
SELECT g.point_id, g.gap_start, s.spike_start, s.spike_end,
       date_diff('second', greatest(g.gap_start, s.spike_start),
                 least(g.gap_end + INTERVAL 15 MINUTES, s.spike_end)) / 60 AS overlap_minutes, s.max_price_eur_mwh
FROM gap_runs g JOIN metering_points USING (point_id)
JOIN spikes s ON s.area_id = metering_points.area_id AND g.gap_start < s.spike_end
  AND s.spike_start < g.gap_end + INTERVAL 15 MINUTES""")

ESTIMATED_SHARE_MONTHLY_SQL = S.with_ctes(S.CLEAN_CHAIN, """
SELECT c.point_id, c.year, c.month, count(*) AS slots, count(*) FILTER (u.ts IS NULL) AS inserted_slots,
       count(*) FILTER (u.value <= 0) AS repaired_slots,
       100 * coalesce(sum(c.value) FILTER (u.ts IS NULL OR u.value <= 0), 0) / sum(c.value) AS estimated_pct
FROM clean c LEFT JOIN usable u ON u.point_id = c.point_id AND u.ts = c.ts
WHERE c.value IS NOT NULL GROUP BY c.point_id, c.year, c.month""")
