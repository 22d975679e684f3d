"""Jobs that measure supply and demand per site and area from the clean series.

Every job cleans the raw readings with the rules of the cleaning job, pairs each
site's consumption and production at common UTC instants and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour import tables
from quarterhour.operators import measures as M
from quarterhour.operators.periods import in_period
from quarterhour.operators.trends import (backtest_drift, co_movement, compare_years, drift_forecast,
                                           extreme_months, largest_swings as top_swings,
                                           month_over_month, recurring_above, rolling_mean)
from quarterhour.plans import duckdb_sql as S
from quarterhour.plans.clean import BROADCAST_SERIES_LIMIT
from quarterhour.plans.metered import clean_run
from quarterhour.plans.prices import COMPARED_YEARS, monthly_prices
from quarterhour.session import cut_lineage, store_rows


def _points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    points = tables.metering_points(spark, data_dir)
    return points, points.count()


def site_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """Sites with one consumption and one production point, and whether to broadcast them."""
    points, n = _points(spark, data_dir)
    return M.sites(points), n <= BROADCAST_SERIES_LIMIT


def aligned(spark: SparkSession, data_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """Consumption and production of each site, from all readings or only the ``parsed`` ones."""
    clean = clean_run(spark, data_dir, parsed=parsed).filled
    sites, small = site_table(spark, data_dir)
    return M.align(clean, sites, broadcast_sites=small)


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.paired(aligned(spark, data_dir))


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's clean consumption and production at every common instant."""
    return aligned(spark, data_dir).drop("area_id")


def supply_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus or deficit and self-sufficiency of every aligned slot."""
    return M.balance(aligned(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per site over the whole span."""
    return M.headline(pairs(spark, data_dir), ["site_id"])


def yearly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per site and local year."""
    return M.headline(pairs(spark, data_dir), ["site_id", "year"])


#: Default selection of the period filter: local years and ``MM-yyyy`` months.
DEFAULT_YEARS = (2025,)


def filter_period(spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_YEARS,
                  month_years: Sequence[str] = ()) -> DataFrame:
    """Headline figures per site over chosen local years and month-years only."""
    return M.headline(in_period(pairs(spark, data_dir), "local_time", years, month_years), ["site_id"])


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average consumption and production on weekdays and on weekends per site."""
    p = pairs(spark, data_dir).withColumn("day_type", M.day_type(F.col("local_time")))
    return p.groupBy("site_id", "day_type").agg(
        F.avg("consumption").alias("avg_consumption"), F.avg("production").alias("avg_production"))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average consumption and production per local hour of day and site."""
    return pairs(spark, data_dir).groupBy("site_id", "hour").agg(
        F.avg("consumption").alias("avg_consumption"), F.avg("production").alias("avg_production"))


def seasonal_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-sufficiency per calendar month, pooling all years, per site."""
    return pairs(spark, data_dir).groupBy("site_id", "month").agg(
        M.self_sufficiency(F.sum("consumption"), F.sum("production")).alias("self_sufficiency_pct"))


def monthly_ss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_self_sufficiency(pairs(spark, data_dir))


def monthly_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-sufficiency and average balance per site and local month."""
    return monthly_ss(spark, data_dir)


def area_monthly_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-sufficiency per bidding area and local month, pooling the area's sites."""
    return pairs(spark, data_dir).groupBy("area_id", "year", "month").agg(
        M.self_sufficiency(F.sum("consumption"), F.sum("production")).alias("self_sufficiency_pct"),
        F.count_distinct("site_id").alias("sites"), F.count(F.lit(1)).alias("slots"))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_means(pairs(spark, data_dir))


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling average of daily consumption and production per site."""
    d = daily(spark, data_dir).drop("balance")
    return rolling_mean(d, ["site_id"], ["consumption", "production"])


def rolling_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling average of the daily balance per site."""
    d = daily(spark, data_dir).select("site_id", "date", "balance")
    return rolling_mean(d, ["site_id"], ["balance"])


FORECAST_HORIZON_DAYS = 14


def forecast_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift forecast of the rolling consumption and production, 14 days ahead."""
    return drift_forecast(rolling_average(spark, data_dir), ["site_id"],
                          {"rolling_consumption": "forecast_consumption",
                           "rolling_production": "forecast_production"},
                          FORECAST_HORIZON_DAYS)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error of the drift forecast per site and days ahead, replayed at every past month end."""
    rolling = cut_lineage(rolling_average(spark, data_dir).select(
        "site_id", "date", F.col("rolling_consumption").alias("consumption"),
        F.col("rolling_production").alias("production")))
    return backtest_drift(rolling, ["site_id"], ["consumption", "production"], FORECAST_HORIZON_DAYS).select(
        "site_id", "h", "forecasts", "mae_consumption", "mae_production",
        "naive_mae_consumption", "naive_mae_production")


def month_over_month_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of monthly self-sufficiency from the previous calendar month."""
    m = monthly_ss(spark, data_dir).drop("avg_balance")
    return month_over_month(m, ["site_id"], "self_sufficiency_pct")


def largest_swings(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Each site's largest month-over-month swing in self-sufficiency."""
    ch = month_over_month_self_sufficiency(spark, data_dir)
    return top_swings(ch, ["site_id"], k=k).select(
        "site_id", F.col("rank").cast("int"), "year", "month", "change_pct")


def extreme_months_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest self-sufficiency month per site, per year and overall."""
    return extreme_months(monthly_ss(spark, data_dir), ["site_id"], "self_sufficiency_pct")


def compare_years_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar month's self-sufficiency side by side across years."""
    return compare_years(monthly_ss(spark, data_dir), ["site_id"], "self_sufficiency_pct",
                         COMPARED_YEARS, "ss_")


def recurring_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months with production above consumption in every complete year."""
    return recurring_above(monthly_ss(spark, data_dir), ["site_id"], "self_sufficiency_pct")


def _monthly_beside_price(p: DataFrame, price: DataFrame) -> DataFrame:
    monthly = M.monthly_self_sufficiency(p, ["site_id", "area_id"])
    return monthly.join(price, ["area_id", "year", "month"]).select(
        "site_id", "area_id", "year", "month", "self_sufficiency_pct", "avg_price_eur_mwh")


def join_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly self-sufficiency beside the monthly mean price of the site's area."""
    return _monthly_beside_price(pairs(spark, data_dir), monthly_prices(spark, data_dir))


def _price_changes(joined: DataFrame) -> DataFrame:
    return co_movement(joined, ["site_id"], "self_sufficiency_pct", "avg_price_eur_mwh",
                       "ss_change_pct", "price_change_pct")


def price_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether self-sufficiency and price moved the same way from the previous month."""
    j = _price_changes(join_monthly_price(spark, data_dir))
    return j.select("site_id", "year", "month", "ss_change_pct", "price_change_pct", "movement")


def monthly_ss_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly self-sufficiency against the area price, both changes and the co-movement."""
    j = _price_changes(join_monthly_price(spark, data_dir))
    return j.select("site_id", "area_id", "year", "month", "self_sufficiency_pct",
                    "avg_price_eur_mwh", "ss_change_pct", "price_change_pct", "movement")


def measures_for_period(spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_YEARS,
                        month_years: Sequence[str] = ()) -> DataFrame:
    """Rolling, monthly and price measures of chosen years and months, one row per site, measure and period.

    The choice comes last: the first day still averages the days before it, and the first
    month is still compared with the one before.
    """
    # The daily and the monthly figures both read the pairs.
    p = store_rows(pairs(spark, data_dir).select("site_id", "area_id", "local_time", "consumption", "production",
                                                 "year", "month"))
    columns = ["consumption", "production", "balance"]
    rolling = rolling_mean(M.daily_means(p), ["site_id"], columns).withColumnRenamed("date", "period")
    monthly = _price_changes(_monthly_beside_price(p, monthly_prices(spark, data_dir))).withColumn(
        "period", F.make_date("year", "month", F.lit(1)))

    def long(df: DataFrame, names: Sequence[str]) -> DataFrame:
        return in_period(df, "period", years, month_years).unpivot(
            ["site_id", "period"], list(names), "measure", "value")

    return long(rolling, [f"rolling_{c}" for c in columns]).unionByName(
        long(monthly, ["self_sufficiency_pct", "avg_price_eur_mwh", "ss_change_pct", "price_change_pct"])
    ).select("site_id", "measure", "period", "value")


def area_balance_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total consumption and production rate of each area at every instant."""
    points, n = _points(spark, data_dir)
    return M.area_balance_by_slot(clean_run(spark, data_dir).filled, points, n)


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per point and local day from the clean 15-minute rates."""
    return M.daily_energy(clean_run(spark, data_dir).filled)


def local_day_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean slots and local hours per point and local day."""
    return M.local_day_slot_counts(clean_run(spark, data_dir).filled)


def monthly_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean, lowest and highest rate, outliers and slots per point."""
    return M.monthly_point_summary(clean_run(spark, data_dir).filled)


# DuckDB statements of the same results, over views named after the input tables.

def _site_sql(body: str, extra: Sequence[str] = ()) -> str:
    return S.with_ctes([*S.SITE_CHAIN, *extra], body)


ALIGN_SERIES_SQL = _site_sql(
    "SELECT site_id, ts, local_time, consumption, production FROM aligned")

SUPPLY_BALANCE_SQL = _site_sql("""
SELECT site_id, ts, consumption, production, production - consumption AS balance,
       CASE WHEN consumption <> 0 THEN 100 * production / consumption END AS self_sufficiency_pct
FROM aligned""")

_HEADLINE = """avg(consumption) AS avg_consumption, avg(production) AS avg_production,
       avg(production - consumption) AS avg_balance,
       CASE WHEN sum(consumption) <> 0 THEN 100 * sum(production) / sum(consumption) END
         AS self_sufficiency_pct"""

KPI_SUMMARY_SQL = _site_sql(f"SELECT site_id, {_HEADLINE} FROM paired GROUP BY site_id")

YEARLY_KPI_SUMMARY_SQL = _site_sql(
    f"SELECT site_id, year, {_HEADLINE} FROM paired GROUP BY site_id, year")

FILTER_PERIOD_SQL = _site_sql(
    f"SELECT site_id, {_HEADLINE} FROM paired WHERE year IN (2025) GROUP BY site_id")

WEEKDAY_WEEKEND_PROFILE_SQL = _site_sql("""
SELECT site_id, CASE WHEN dayofweek(local_time) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       avg(consumption) AS avg_consumption, avg(production) AS avg_production
FROM paired GROUP BY ALL""")

HOURLY_PROFILE_SQL = _site_sql("""
SELECT site_id, hour(local_time)::INT AS hour, avg(consumption) AS avg_consumption,
       avg(production) AS avg_production
FROM paired GROUP BY ALL""")

SEASONAL_SELF_SUFFICIENCY_SQL = _site_sql("""
SELECT site_id, month,
       CASE WHEN sum(consumption) <> 0 THEN 100 * sum(production) / sum(consumption) END
         AS self_sufficiency_pct
FROM paired GROUP BY ALL""")

MONTHLY_SELF_SUFFICIENCY_SQL = _site_sql("SELECT * FROM monthly_ss", [S.MONTHLY_SS])

AREA_MONTHLY_SELF_SUFFICIENCY_SQL = _site_sql("""
SELECT area_id, year, month,
       CASE WHEN sum(consumption) <> 0 THEN 100 * sum(production) / sum(consumption) END
         AS self_sufficiency_pct,
       count(DISTINCT site_id) AS sites, count(*) AS slots
FROM paired GROUP BY ALL""")

_DAILY = """daily AS (
  SELECT site_id, local_time::DATE AS date, avg(consumption) AS consumption,
         avg(production) AS production, avg(production - consumption) AS balance
  FROM paired GROUP BY ALL)"""

ROLLING_AVERAGE_SQL = _site_sql("""
SELECT site_id, date, consumption, production,
       avg(consumption) OVER w AS rolling_consumption, avg(production) OVER w AS rolling_production
FROM daily
WINDOW w AS (PARTITION BY site_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)""",
                                [_DAILY])

_ROLLING = """rolling AS (
  SELECT site_id, date, avg(consumption) OVER w AS rolling_consumption,
         avg(production) OVER w AS rolling_production
  FROM daily
  WINDOW w AS (PARTITION BY site_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))"""

FORECAST_ROLLING_SQL = _site_sql("""
SELECT site_id, h::INT AS h, (last_date + h::INT) AS date,
       last_c + h * slope_c AS forecast_consumption, last_p + h * slope_p AS forecast_production
FROM (SELECT site_id, max(date) AS last_date,
             coalesce(nullif(regr_slope(rolling_consumption, date - DATE '1970-01-01'), 'nan'), 0) AS slope_c,
             coalesce(nullif(regr_slope(rolling_production, date - DATE '1970-01-01'), 'nan'), 0) AS slope_p,
             arg_max(rolling_consumption, date) AS last_c, arg_max(rolling_production, date) AS last_p
      FROM rolling GROUP BY site_id)
CROSS JOIN range(1, 15) AS t(h)""", [_DAILY, _ROLLING])

FORECAST_BACKTEST_SQL = _site_sql("""
SELECT c.site_id, h::INT AS h, count(*) AS forecasts,
       avg(abs(a.rolling_consumption - c.last_c - h * c.slope_c)) AS mae_consumption,
       avg(abs(a.rolling_production - c.last_p - h * c.slope_p)) AS mae_production,
       avg(abs(a.rolling_consumption - c.last_c)) AS naive_mae_consumption,
       avg(abs(a.rolling_production - c.last_p)) AS naive_mae_production
FROM (SELECT e.site_id, e.cut, arg_max(r.rolling_consumption, r.date) AS last_c,
             arg_max(r.rolling_production, r.date) AS last_p,
             coalesce(nullif(regr_slope(r.rolling_consumption, r.date - DATE '1970-01-01'), 'nan'), 0) AS slope_c,
             coalesce(nullif(regr_slope(r.rolling_production, r.date - DATE '1970-01-01'), 'nan'), 0) AS slope_p
      FROM (SELECT site_id, max(date) AS cut FROM rolling GROUP BY site_id, date_trunc('month', date)) e
      JOIN rolling r ON r.site_id = e.site_id AND r.date <= e.cut GROUP BY ALL) c
CROSS JOIN range(1, 15) AS t(h)
JOIN rolling a ON a.site_id = c.site_id AND a.date = c.cut + h::INT
GROUP BY c.site_id, h""", [_DAILY, _ROLLING])

ROLLING_BALANCE_SQL = _site_sql("""
SELECT site_id, date, balance, avg(balance) OVER (PARTITION BY site_id ORDER BY date
         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_balance
FROM daily""", [_DAILY])

_MOM_SS = """mom AS (
  SELECT m.site_id, m.year, m.month, m.self_sufficiency_pct,
         CASE WHEN p.self_sufficiency_pct <> 0 THEN 100 * (m.self_sufficiency_pct - p.self_sufficiency_pct)
              / abs(p.self_sufficiency_pct) END AS change_pct
  FROM monthly_ss m LEFT JOIN monthly_ss p
    ON p.site_id = m.site_id AND p.year * 12 + p.month = m.year * 12 + m.month - 1)"""

MONTH_OVER_MONTH_SELF_SUFFICIENCY_SQL = _site_sql("SELECT * FROM mom", [S.MONTHLY_SS, _MOM_SS])

LARGEST_SWINGS_SQL = _site_sql("""
SELECT site_id, rank::INT AS rank, year, month, change_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY abs(change_pct) DESC, year, month) AS rank
  FROM mom WHERE change_pct IS NOT NULL) WHERE rank <= 1""", [S.MONTHLY_SS, _MOM_SS])

EXTREME_MONTHS_SELF_SUFFICIENCY_SQL = _site_sql(
    "SELECT * FROM extremes",
    [S.MONTHLY_SS, S.extremes_cte("(SELECT site_id, year, month, self_sufficiency_pct FROM monthly_ss)",
                                  "site_id", "self_sufficiency_pct")])

COMPARE_YEARS_SQL = _site_sql("""
SELECT site_id, month,
       max(self_sufficiency_pct) FILTER (WHERE year = 2024) AS ss_2024,
       max(self_sufficiency_pct) FILTER (WHERE year = 2025) AS ss_2025,
       max(self_sufficiency_pct) FILTER (WHERE year = 2026) AS ss_2026
FROM monthly_ss GROUP BY site_id, month""", [S.MONTHLY_SS])

RECURRING_SURPLUS_SQL = _site_sql("""
SELECT m.site_id, m.month, c.n::INT AS complete_years
FROM monthly_ss m
JOIN (SELECT site_id, year FROM monthly_ss GROUP BY ALL HAVING count(DISTINCT month) = 12) y
  USING (site_id, year)
JOIN (SELECT site_id, count(*) AS n FROM (SELECT site_id, year FROM monthly_ss GROUP BY ALL
      HAVING count(DISTINCT month) = 12) GROUP BY site_id) c USING (site_id)
GROUP BY m.site_id, m.month, c.n
HAVING c.n >= 2 AND count(*) = c.n AND bool_and(coalesce(m.self_sufficiency_pct > 100, false))""",
                                  [S.MONTHLY_SS])

_JOINED = """joined AS (
  SELECT m.site_id, s.area_id, m.year, m.month, m.self_sufficiency_pct, p.avg_price_eur_mwh
  FROM monthly_ss m JOIN sites s USING (site_id)
  JOIN monthly_price p ON p.area_id = s.area_id AND p.year = m.year AND p.month = m.month),
co AS (
  SELECT j.*,
    CASE WHEN q.self_sufficiency_pct <> 0 THEN 100 * (j.self_sufficiency_pct - q.self_sufficiency_pct)
         / abs(q.self_sufficiency_pct) END AS ss_change_pct,
    CASE WHEN q.avg_price_eur_mwh <> 0 THEN 100 * (j.avg_price_eur_mwh - q.avg_price_eur_mwh)
         / abs(q.avg_price_eur_mwh) END AS price_change_pct
  FROM joined j LEFT JOIN joined q
    ON q.site_id = j.site_id AND q.year * 12 + q.month = j.year * 12 + j.month - 1),
labelled AS (
  SELECT *, CASE WHEN ss_change_pct IS NULL OR price_change_pct IS NULL THEN NULL
                 WHEN sign(ss_change_pct) * sign(price_change_pct) > 0 THEN 'same'
                 WHEN sign(ss_change_pct) * sign(price_change_pct) < 0 THEN 'inverse'
                 ELSE 'flat' END AS movement
  FROM co)"""

_PRICE_AND_SS = [S.MONTHLY_SS, *S.PRICE_CHAIN, _JOINED]

JOIN_MONTHLY_PRICE_SQL = _site_sql("SELECT * FROM joined", _PRICE_AND_SS)

PRICE_COMOVEMENT_SQL = _site_sql(
    "SELECT site_id, year, month, ss_change_pct, price_change_pct, movement FROM labelled",
    _PRICE_AND_SS)

MONTHLY_SS_VS_PRICE_SQL = _site_sql("""
SELECT site_id, area_id, year, month, self_sufficiency_pct, avg_price_eur_mwh, ss_change_pct,
       price_change_pct, movement FROM labelled""", _PRICE_AND_SS)

MEASURES_FOR_PERIOD_SQL = _site_sql("""
SELECT site_id, measure, period, value FROM (
  UNPIVOT (SELECT r.site_id, r.date AS period, r.rolling_consumption, r.rolling_production,
                  avg(d.balance) OVER (PARTITION BY r.site_id ORDER BY r.date
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_balance
           FROM rolling r JOIN daily d USING (site_id, date))
  ON rolling_consumption, rolling_production, rolling_balance INTO NAME measure VALUE value)
WHERE year(period) = 2025
UNION ALL
SELECT site_id, measure, period, value FROM (
  SELECT site_id, make_date(year, month, 1) AS period,
         unnest(['self_sufficiency_pct', 'avg_price_eur_mwh', 'ss_change_pct', 'price_change_pct']) AS measure,
         unnest([self_sufficiency_pct, avg_price_eur_mwh, ss_change_pct, price_change_pct]) AS value
  FROM labelled) WHERE year(period) = 2025""", [_DAILY, _ROLLING, *_PRICE_AND_SS])

AREA_BALANCE_BY_SLOT_SQL = S.with_ctes(S.CLEAN_CHAIN, """
SELECT m.area_id, c.ts,
       coalesce(sum(c.value) FILTER (WHERE m.kind = 'consumption'), 0) AS total_consumption,
       coalesce(sum(c.value) FILTER (WHERE m.kind = 'production'), 0) AS total_production,
       coalesce(sum(c.value) FILTER (WHERE m.kind = 'production'), 0)
         - coalesce(sum(c.value) FILTER (WHERE m.kind = 'consumption'), 0) AS balance,
       count(*) FILTER (WHERE m.kind = 'consumption') AS consumption_points,
       count(*) FILTER (WHERE m.kind = 'production') AS production_points
FROM clean c JOIN metering_points m USING (point_id)
WHERE c.value IS NOT NULL GROUP BY m.area_id, c.ts""")

DAILY_ENERGY_SQL = S.with_ctes(S.CLEAN_CHAIN, """
SELECT point_id, local_time::DATE AS date, count(*) AS slots, sum(value * 0.25) AS energy_mwh,
       max(value) AS peak_mwh_h
FROM clean WHERE value IS NOT NULL GROUP BY ALL""")

LOCAL_DAY_SLOT_COUNTS_SQL = S.with_ctes(S.CLEAN_CHAIN, """
SELECT point_id, date, slots, local_hours,
       slots = (epoch(timezone('Europe/Helsinki', (date + 1)::TIMESTAMP))
                - epoch(timezone('Europe/Helsinki', date::TIMESTAMP))) // 900 AS full_day
FROM (SELECT point_id, local_time::DATE AS date, count(*) AS slots,
             count(DISTINCT hour(local_time)) AS local_hours
      FROM clean GROUP BY ALL)""")

MONTHLY_POINT_SUMMARY_SQL = S.with_ctes(S.CLEAN_CHAIN, """
SELECT point_id, year, month, avg(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, count(*) FILTER (WHERE is_outlier) AS outliers, count(*) AS slots
FROM clean WHERE value IS NOT NULL GROUP BY ALL""")
