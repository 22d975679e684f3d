"""Jobs over raw hourly price extracts: monthly means, profiles, gaps and trends.

Prices are deduplicated (last arrival per area and hour wins) but never repaired:
zero and negative prices are real, and missing hours stay missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour import tables
from quarterhour.functions.calendar import local_time
from quarterhour.operators.dedupe import keep_last
from quarterhour.operators.gaps import file_gap_report, file_missing_slots
from quarterhour.operators.grid import HOUR
from quarterhour.operators.profile import profile
from quarterhour.operators.trends import compare_years, extreme_months, month_over_month
from quarterhour.plans import duckdb_sql as S
from quarterhour.plans.clean import monthly_mean_price
from quarterhour.plans.quality import fail_on_bad_times
from quarterhour.session import output_root
from quarterhour.sources.raw import RAW_PRICES_SCHEMA, parse_prices, typed_prices
from quarterhour.sources.sinks import write_table

KEYS = ("area_id",)
FILE_KEYS = ("area_id", "source_file")

#: The last extract reaches one hour into this local month; it holds no whole month.
SPILL_OVER_MONTHS = ((2026, 8),)

#: Local years set side by side in year comparisons.
COMPARED_YEARS = (2024, 2025, 2026)

PRICE_PROFILE_NAMES = {
    "null_time": "null_hour", "null_value": "null_price", "duplicate_time": "duplicate_hour",
    "dtype": "price_dtype", "min": "price_min", "max": "price_max", "mean": "price_mean",
    "std": "price_std"}


def parsed_prices(spark: SparkSession, data_dir: str, keep_text: bool = False) -> DataFrame:
    return parse_prices(tables.spot_prices(spark, data_dir), keep_text=keep_text)


def monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per area and local month, spill-over month excluded (lazy)."""
    return monthly_mean_price(parsed_prices(spark, data_dir), KEYS, SPILL_OVER_MONTHS)


def price_row_counts(parsed: DataFrame) -> DataFrame:
    """Raw and deduplicated row counts per area."""
    raw = parsed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("raw_rows"))
    dedup = keep_last(parsed, KEYS, carry=("price",)).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("deduplicated_rows"))
    return raw.join(dedup, list(KEYS), "left")


def clean_prices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean price per area, written sorted by area, year and month.

    Also writes the raw and deduplicated row counts per area beside it.
    """
    parsed = parsed_prices(spark, data_dir)
    out = monthly_mean_price(parsed, KEYS, SPILL_OVER_MONTHS)
    root = output_root(spark)
    write_table(out.repartitionByRange("area_id", "year", "month")
                .sortWithinPartitions("area_id", "year", "month"), f"{root}/monthly_price")
    write_table(price_row_counts(parsed), f"{root}/monthly_price_row_counts")
    return spark.read.parquet(f"{root}/monthly_price")


def price_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of each area's price cleaning, from raw lines to monthly means.

    ``raw_rows`` lines in, ``unparseable_hours`` of them without a usable hour,
    ``duplicate_hours_removed`` by keep-last (lines without a usable hour form one
    group), ``hours_kept`` usable hours after it, ``null_prices`` among them,
    ``months`` averaged and ``spill_over_hours_excluded`` in excluded months.
    """
    parsed = parsed_prices(spark, data_dir)
    raw = parsed.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("ts").isNull()).alias("unparseable_hours"))
    latest = keep_last(parsed, KEYS, carry=("price",))
    lt = local_time("ts")
    month = F.year(lt) * 100 + F.month(lt)
    excluded = F.coalesce(month.isin([y * 100 + m for (y, m) in SPILL_OVER_MONTHS]), F.lit(False))
    kept = latest.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_dedup"),
        F.count_if(F.col("ts").isNotNull()).alias("hours_kept"),
        F.count_if(F.col("ts").isNotNull() & F.col("price").isNull()).alias("null_prices"),
        F.count_distinct(F.when(F.col("ts").isNotNull() & ~excluded, month)).alias("months"),
        F.count_if(F.col("ts").isNotNull() & excluded).alias("spill_over_hours_excluded"))
    out = raw.join(kept, list(KEYS), "left")
    return out.select(*KEYS, "raw_rows", "unparseable_hours",
                      (F.col("raw_rows") - F.col("_dedup")).alias("duplicate_hours_removed"),
                      "hours_kept", "null_prices", "months", "spill_over_hours_excluded")


def dedupe_prices_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last arrival per area and hour; unusable hours form one group per area."""
    out = keep_last(parsed_prices(spark, data_dir), KEYS, carry=("price",))
    return out.select("area_id", "ts", "price", "source_file", "line_no")


def ingest_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price lines with a status; bad lines are quarantined with their text."""
    raw = spark.read.schema(RAW_PRICES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/spot_prices.parquet")
    typed = typed_prices(raw)
    root = output_root(spark)
    write_table(typed.where(F.col("status") != "ok"), f"{root}/prices_quarantine")
    write_table(typed.drop("hour", "price_text"), f"{root}/typed_prices")
    return spark.read.parquet(f"{root}/typed_prices")


def profile_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-row profile of each area's prices, with negative and zero counts."""
    return profile(parsed_prices(spark, data_dir, keep_text=True), KEYS, "price", "_value_text",
                   PRICE_PROFILE_NAMES,
                   {"negative_price_count": F.count_if(F.col("price") < 0),
                    "zero_price_count": F.count_if(F.col("price") == 0)})


def price_gap_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rows, expected hours and missing hours of each price extract file."""
    parsed = parsed_prices(spark, data_dir, keep_text=True)
    if strict:
        fail_on_bad_times(parsed)
    return file_gap_report(parsed, FILE_KEYS, HOUR)


def price_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours each price extract file leaves empty within its own range."""
    return file_missing_slots(parsed_prices(spark, data_dir), FILE_KEYS, HOUR)


def negative_price_hours_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, zero and priced hours and the cheapest price per area and local month."""
    latest = keep_last(parsed_prices(spark, data_dir), KEYS, carry=("price",)).where(
        F.col("ts").isNotNull())
    lt = local_time("ts")
    m = latest.select("area_id", F.year(lt).alias("year"), F.month(lt).alias("month"), "price")
    out = m.groupBy("area_id", "year", "month").agg(
        F.count("price").alias("priced_hours"),
        F.count_if(F.col("price") < 0).alias("negative_hours"),
        F.count_if(F.col("price") == 0).alias("zero_hours"),
        F.min("price").alias("min_price"))
    excluded = [y * 100 + mo for (y, mo) in SPILL_OVER_MONTHS]
    return out.where(~(F.col("year") * 100 + F.col("month")).isin(excluded))


def month_over_month_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of each area's monthly mean price from the previous month."""
    return month_over_month(monthly_prices(spark, data_dir), KEYS, "avg_price_eur_mwh")


def extreme_months_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least expensive month per area, per local year and overall."""
    return extreme_months(monthly_prices(spark, data_dir), KEYS, "avg_price_eur_mwh")


def compare_years_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar month's mean price side by side across years."""
    return compare_years(monthly_prices(spark, data_dir), KEYS, "avg_price_eur_mwh",
                         COMPARED_YEARS, "price_")


# DuckDB statements of the same results, over views named after the input tables.

CLEAN_PRICES_MONTHLY_SQL = S.with_ctes(S.PRICE_CHAIN, "SELECT * FROM monthly_price")

DEDUPE_PRICES_KEEP_LAST_SQL = S.with_ctes(S.PRICE_CHAIN[:2], "SELECT * FROM prices_deduped")

INGEST_RAW_PRICES_SQL = f"""
SELECT area_id, source_file, line_no, ts, price,
       CASE WHEN ts IS NULL THEN 'bad_time'
            WHEN txt IS NULL OR trim(txt) = '' THEN 'missing_value'
            WHEN price IS NULL THEN 'bad_value' ELSE 'ok' END AS status
FROM (SELECT area_id, source_file, line_no, {S.instant('hour')} AS ts,
             {S.decimal('price')} AS price, price AS txt FROM spot_prices)"""

PRICE_CLEANING_AUDIT_SQL = S.with_ctes(S.PRICE_CHAIN[:2], f"""
SELECT r.area_id, r.raw_rows, r.unparseable_hours, r.raw_rows - k.dedup AS duplicate_hours_removed,
       k.hours_kept, k.null_prices, k.months, k.spill_over_hours_excluded
FROM (SELECT area_id, count(*) AS raw_rows, count(*) FILTER (WHERE ts IS NULL) AS unparseable_hours
      FROM parsed_prices GROUP BY area_id) r
LEFT JOIN (
  SELECT area_id, count(*) AS dedup, count(ts) AS hours_kept,
         count(*) FILTER (WHERE ts IS NOT NULL AND price IS NULL) AS null_prices,
         count(DISTINCT CASE WHEN ts IS NOT NULL AND m <> 202608 THEN m END) AS months,
         count(*) FILTER (WHERE ts IS NOT NULL AND m = 202608) AS spill_over_hours_excluded
  FROM (SELECT *, year({S.local('ts')}) * 100 + month({S.local('ts')}) AS m FROM prices_deduped)
  GROUP BY area_id) k USING (area_id)""")

PROFILE_PRICE_SQL = S.with_ctes([S.PARSED_PRICES.replace(
    "AS price\n", "AS price, spot_prices.price AS txt\n")], f"""
SELECT area_id, count(*) AS row_count, count(*) FILTER (WHERE ts IS NULL) AS null_hour,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) - count(DISTINCT ts) - CASE WHEN count(*) FILTER (WHERE ts IS NULL) > 0 THEN 1 ELSE 0 END
         AS duplicate_hour,
       CASE WHEN bool_and(coalesce(regexp_full_match(trim(txt), '[+-]?[0-9]+'), false)) THEN 'int64'
            WHEN bool_and(txt IS NULL OR txt IN ('', 'NaN', 'n/a')
                          OR regexp_full_match(trim(txt), '{S.POINT_DECIMAL_RE}'))
              THEN 'float64' ELSE 'object' END AS price_dtype,
       {S.round2('min(price)')} AS price_min, {S.round2('max(price)')} AS price_max,
       {S.round2('avg(price)')} AS price_mean, {S.round2('stddev_samp(price)')} AS price_std,
       count(*) FILTER (WHERE price < 0) AS negative_price_count,
       count(*) FILTER (WHERE price = 0) AS zero_price_count
FROM parsed_prices GROUP BY area_id""")

PRICE_GAP_REPORT_SQL = S.with_ctes([S.PARSED_PRICES], """
SELECT s.area_id, s.source_file, s.rows,
       CASE WHEN s.lo IS NULL THEN 0 ELSE (s.hi - s.lo) // 3600000000 + 1 END AS expected_rows,
       CASE WHEN s.lo IS NULL THEN 0 ELSE (s.hi - s.lo) // 3600000000 + 1 END - coalesce(h.hits, 0)
         AS missing_intervals
FROM (SELECT area_id, source_file, count(*) AS rows, epoch_us(min(ts)) AS lo, epoch_us(max(ts)) AS hi
      FROM parsed_prices GROUP BY ALL) s
LEFT JOIN (SELECT d.area_id, d.source_file, count(*) AS hits
           FROM (SELECT DISTINCT area_id, source_file, ts FROM parsed_prices WHERE ts IS NOT NULL) d
           JOIN (SELECT area_id, source_file, epoch_us(min(ts)) AS lo FROM parsed_prices GROUP BY ALL) m
             USING (area_id, source_file)
           WHERE (epoch_us(d.ts) - m.lo) % 3600000000 = 0 GROUP BY ALL) h
USING (area_id, source_file)""")

PRICE_MISSING_HOURS_SQL = S.with_ctes([S.PARSED_PRICES], """
SELECT g.area_id, g.source_file, g.ts FROM (
  SELECT area_id, source_file, make_timestamp(lo + k * 3600000000) AS ts FROM (
    SELECT area_id, source_file, lo, unnest(generate_series(0, (hi - lo) // 3600000000)) AS k
    FROM (SELECT area_id, source_file, epoch_us(min(ts)) AS lo, epoch_us(max(ts)) AS hi
          FROM parsed_prices GROUP BY ALL HAVING min(ts) IS NOT NULL))) g
ANTI JOIN parsed_prices p ON p.area_id = g.area_id AND p.source_file = g.source_file AND p.ts = g.ts""")

NEGATIVE_PRICE_HOURS_MONTHLY_SQL = S.with_ctes(S.PRICE_CHAIN[:2], f"""
SELECT area_id, year(lt)::INT AS year, month(lt)::INT AS month, count(price) AS priced_hours,
       count(*) FILTER (WHERE price < 0) AS negative_hours,
       count(*) FILTER (WHERE price = 0) AS zero_hours, min(price) AS min_price
FROM (SELECT *, {S.local('ts')} AS lt FROM prices_deduped WHERE ts IS NOT NULL)
WHERE NOT (year(lt) = 2026 AND month(lt) = 8)
GROUP BY 1, 2, 3""")

MONTH_OVER_MONTH_PRICE_SQL = S.with_ctes(S.PRICE_CHAIN, """
SELECT m.*, CASE WHEN p.avg_price_eur_mwh <> 0
                 THEN 100 * (m.avg_price_eur_mwh - p.avg_price_eur_mwh) / abs(p.avg_price_eur_mwh) END
              AS change_pct
FROM monthly_price m LEFT JOIN monthly_price p
  ON p.area_id = m.area_id AND p.year * 12 + p.month = m.year * 12 + m.month - 1""")

EXTREME_MONTHS_PRICE_SQL = S.with_ctes([*S.PRICE_CHAIN, S.extremes_cte(
    "monthly_price", "area_id", "avg_price_eur_mwh")], "SELECT * FROM extremes")

COMPARE_YEARS_PRICE_SQL = S.with_ctes(S.PRICE_CHAIN, """
SELECT area_id, month,
       max(avg_price_eur_mwh) FILTER (WHERE year = 2024) AS price_2024,
       max(avg_price_eur_mwh) FILTER (WHERE year = 2025) AS price_2025,
       max(avg_price_eur_mwh) FILTER (WHERE year = 2026) AS price_2026
FROM monthly_price GROUP BY area_id, month""")
