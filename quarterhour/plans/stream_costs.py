"""What each site's hourly deficit costs, kept from two streams: readings and prices.

Either stream may run ahead of the other.  Each keeps the latest line of everything it has seen
and writes the hours that changed to a table of its own; the result joins the two tables, so a
price that comes late, or is revised, also prices hours reported long before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour import tables
from quarterhour.functions.parsing import is_on_quarter_hour
from quarterhour.functions.schemas import schema
from quarterhour.operators import measures as M
from quarterhour.plans import duckdb_sql as S
from quarterhour.plans.costs import SLOT_HOURS
from quarterhour.plans.streams import prices_path, readings_path, run_available, stream_root, table_stream
from quarterhour.session import broadcast_if_small, configure
from quarterhour.sources.raw import RAW_PRICES_SCHEMA, RAW_READINGS_SCHEMA, parse_prices, parse_readings
from quarterhour.streaming.sinks import UpsertTable

#: Quarter hours of an hour.
QUARTERS = range(4)

_DEFICIT_SCHEMA = schema("site_id bigint, hour_start timestamp, area_id bigint, slots bigint, deficit_mwh double")
_PRICE_SCHEMA = schema("area_id bigint, hour_start timestamp, price double")


def hourly_deficits(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Slots with both readings, and the energy lacking in them, per site and UTC hour.

    ``roles`` has ``point_id, site_id, area_id, is_consumption``.  State is one row per site and hour
    with the latest line of each of its eight quarter-hour readings, whatever the number of revisions.
    An hour left without slots has ``slots`` 0.
    """
    parsed = parse_readings(lines).where(is_on_quarter_hour(F.col("ts"))).join(roles, "point_id")
    quarter = F.minute("ts") / 15
    line = F.struct("source_file", "line_no", "value")

    def latest(consumption: bool, q: int) -> Column:
        return F.max(F.when((quarter == q) & (F.col("is_consumption") == consumption), line))

    def reading(kind: str, q: int) -> Column:
        value = F.col(f"{kind}{q}.value")
        return F.when(value > 0, value)

    hours = parsed.groupBy("site_id", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.max("area_id").alias("area_id"), *[latest(kind == "c", q).alias(f"{kind}{q}") for kind in "cp" for q in QUARTERS])
    lacking = F.array(*[reading("c", q) - reading("p", q) for q in QUARTERS])
    known = F.filter(lacking, lambda x: x.isNotNull())
    deficit = F.aggregate(known, F.lit(0.0), lambda total, x: total + F.greatest(x, F.lit(0.0)))
    return hours.select("site_id", "hour_start", "area_id", F.size(known).cast("long").alias("slots"),
                        (deficit * SLOT_HOURS).alias("deficit_mwh"))


def latest_prices(lines: DataFrame) -> DataFrame:
    """Running last price per area and hour; null when the last line has none."""
    parsed = parse_prices(lines).where(F.col("ts").isNotNull())
    last = F.max(F.struct("source_file", "line_no", "price"))["price"]
    return parsed.groupBy("area_id", F.col("ts").alias("hour_start")).agg(last.alias("price"))


def stream_deficit_cost(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each site's hourly supply deficit and its cost, from readings and prices that both arrive as streams.

    Sites with one consumption and one production point count.  An hour without a price has no cost.
    """
    configure(spark)
    points = tables.metering_points(spark, data_dir)
    roles = broadcast_if_small(M.point_roles(M.sites(points)), points.count())
    readings, prices = readings_path(data_dir), prices_path(data_dir)
    root = stream_root(spark, "deficit_cost", f"{readings} {prices}")
    hours = UpsertTable(f"{root}/hours", ["site_id", "hour_start"])
    priced = UpsertTable(f"{root}/prices", ["area_id", "hour_start"])
    run_available(hourly_deficits(table_stream(spark, readings, RAW_READINGS_SCHEMA, max_files_per_trigger), roles),
                  f"{root}/readings_progress", hours.write)
    run_available(latest_prices(table_stream(spark, prices, RAW_PRICES_SCHEMA, max_files_per_trigger)),
                  f"{root}/prices_progress", priced.write)
    return (hours.read(spark, _DEFICIT_SCHEMA).where("slots > 0")
            .join(priced.read(spark, _PRICE_SCHEMA), ["area_id", "hour_start"], "left")
            .select("site_id", "hour_start", "slots", "deficit_mwh", F.col("price").alias("price_eur_mwh"),
                    (F.col("deficit_mwh") * F.col("price")).alias("deficit_cost_eur")))


# DuckDB statement of the final result, over views named after the input tables.
STREAM_DEFICIT_COST_SQL = S.with_ctes([S.PARSED, """latest AS (
  SELECT point_id, ts, value FROM parsed WHERE epoch_us(ts) % 900000000 = 0
  QUALIFY row_number() OVER (PARTITION BY point_id, ts ORDER BY source_file DESC, line_no DESC) = 1)""",
                                       S.SITES, *S.PRICE_CHAIN[:2]], """,
hours AS (
  SELECT s.site_id, s.area_id, date_trunc('hour', c.ts) AS hour_start, count(*) AS slots,
         sum(greatest(c.value - p.value, 0)) / 4 AS deficit_mwh
  FROM sites s JOIN latest c ON c.point_id = s.c_point JOIN latest p ON p.point_id = s.p_point AND p.ts = c.ts
  WHERE c.value > 0 AND p.value > 0 GROUP BY ALL)
SELECT site_id, hour_start, slots, deficit_mwh, price AS price_eur_mwh, deficit_mwh * price AS deficit_cost_eur
FROM hours h LEFT JOIN prices_deduped d ON d.area_id = h.area_id AND d.ts = h.hour_start""")
