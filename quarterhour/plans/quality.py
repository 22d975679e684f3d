"""Jobs that profile raw readings and check each extract file for gaps, changing no data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour import tables
from quarterhour.functions.parsing import text_kind
from quarterhour.operators.gaps import file_gap_report, file_missing_slots, late_lines
from quarterhour.operators.profile import approx_profile, profile
from quarterhour.plans import duckdb_sql as S
from quarterhour.session import cut_lineage, output_root
from quarterhour.sources.raw import parse_readings, typed_prices, typed_readings
from quarterhour.sources.sinks import write_table

SERIES_PROFILE_NAMES = {
    "null_time": "null_start_time", "null_value": "null_value",
    "duplicate_time": "duplicate_start_time", "dtype": "value_dtype", "min": "value_min",
    "max": "value_max", "mean": "value_mean", "std": "value_std"}


def parsed_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed raw reading lines with their time and value text kept."""
    return parse_readings(tables.meter_readings(spark, data_dir), keep_text=True)


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed raw reading lines with the kind of their value text, ``_kind``, instead of the text."""
    parsed = parsed_with_text(spark, data_dir)
    # A text that parsed is a numeral, and a whole one without a point: only the few others need the patterns.
    kind = (F.when(F.col("value").isNotNull(), F.when(F.col("_value_text").contains("."), 1).otherwise(2))
            .otherwise(text_kind("_value_text")))
    return parsed.withColumn("_kind", kind).drop("_time_text", "_value_text")


class StrictTimeError(ValueError):
    """Raised in strict mode when an extract holds a time that does not parse."""


def fail_on_bad_times(parsed: DataFrame, text: str = "_time_text") -> None:
    """Strict mode: raise if any row's time text does not parse."""
    bad = parsed.where(F.col("ts").isNull()).select("source_file", text).limit(5).collect()
    if bad:
        raise StrictTimeError(f"unparseable times, for example {[tuple(r) for r in bad]}")


def profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-row profile of every metered point."""
    return profile(parsed_with_text(spark, data_dir), ["point_id"], "value", "_value_text",
                   SERIES_PROFILE_NAMES)


def approx_profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-row profile with an approximate distinct count of instants."""
    return approx_profile(parsed_with_text(spark, data_dir), ["point_id"])


def gap_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rows, expected 15-minute slots and missing slots of each extract file."""
    parsed = parsed_with_text(spark, data_dir)
    if strict:
        fail_on_bad_times(parsed)
    return file_gap_report(parsed)


def missing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-minute slots each extract file leaves empty within its own range."""
    return file_missing_slots(parsed_with_text(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, lines that arrive after a line with a later time, and how late."""
    return late_lines(parsed_with_text(spark, data_dir))


def ingest_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading and price lines per extract file and validation status.

    ``kind`` is ``reading`` or ``price``; ``status`` is that of typed ingestion
    (``ok``, ``bad_time``, ``missing_value`` or ``bad_value``).
    """
    readings = typed_readings(tables.meter_readings(spark, data_dir)).select(
        F.lit("reading").alias("kind"), "source_file", "status")
    price_lines = typed_prices(tables.spot_prices(spark, data_dir)).select(
        F.lit("price").alias("kind"), "source_file", "status")
    return readings.unionByName(price_lines).groupBy("kind", "source_file", "status").agg(
        F.count(F.lit(1)).alias("lines"))


def quality_report(spark: SparkSession, data_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """Profile of each point's raw readings beside the totals of its per-file gap check (lazy).

    ``parsed`` is the result of :func:`typed_lines` when already at hand.
    """
    parsed = parsed if parsed is not None else typed_lines(spark, data_dir)
    prof = profile(parsed, ["point_id"], "value", "_value_text", SERIES_PROFILE_NAMES, kind="_kind")
    gaps = file_gap_report(parsed).groupBy("point_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("expected_rows").cast("long").alias("expected_rows"),
        F.sum("missing_intervals").cast("long").alias("missing_intervals"))
    return prof.join(gaps, "point_id", "left")


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw data without changing it; returns the per-point report.

    Writes the per-point report, the per-file gap report and the per-area price
    profile below ``<output root>/quality``; the input tables are only read.
    """
    from quarterhour.plans.prices import profile_price

    root = f"{output_root(spark)}/quality"
    parsed = cut_lineage(typed_lines(spark, data_dir))
    write_table(file_gap_report(parsed), f"{root}/file_gap_report")
    write_table(profile_price(spark, data_dir), f"{root}/price_profile")
    write_table(quality_report(spark, data_dir, parsed), f"{root}/quality_report")
    return spark.read.parquet(f"{root}/quality_report")


INGEST_STATUS_COUNTS_SQL = f"""
SELECT kind, source_file, status, count(*) AS lines FROM (
  SELECT 'reading' AS kind, source_file,
         CASE WHEN ts IS NULL THEN 'bad_time' WHEN txt IS NULL OR trim(txt) = '' THEN 'missing_value'
              WHEN v IS NULL THEN 'bad_value' ELSE 'ok' END AS status
  FROM (SELECT source_file, {S.instant('start_time')} AS ts, {S.decimal('value')} AS v, value AS txt
        FROM meter_readings)
  UNION ALL
  SELECT 'price' AS kind, source_file,
         CASE WHEN ts IS NULL THEN 'bad_time' WHEN txt IS NULL OR trim(txt) = '' THEN 'missing_value'
              WHEN v IS NULL THEN 'bad_value' ELSE 'ok' END AS status
  FROM (SELECT source_file, {S.instant('hour')} AS ts, {S.decimal('price')} AS v, price AS txt
        FROM spot_prices))
GROUP BY ALL"""

_PROFILE_BODY = f"""
SELECT point_id, count(*) AS row_count, count(*) FILTER (WHERE ts IS NULL) AS null_start_time,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) - count(DISTINCT ts) - CASE WHEN count(*) FILTER (WHERE ts IS NULL) > 0 THEN 1 ELSE 0 END
         AS duplicate_start_time,
       CASE WHEN bool_and(coalesce(regexp_full_match(trim(txt), '[+-]?[0-9]+'), false)) THEN 'int64'
            WHEN bool_and(txt IS NULL OR txt IN ('', 'NaN', 'n/a')
                          OR regexp_full_match(trim(txt), '{S.POINT_DECIMAL_RE}'))
              THEN 'float64' ELSE 'object' END AS value_dtype,
       {S.round2('min(value)')} AS value_min, {S.round2('max(value)')} AS value_max,
       {S.round2('avg(value)')} AS value_mean, {S.round2('stddev_samp(value)')} AS value_std
FROM parsed
GROUP BY point_id"""

PROFILE_SERIES_SQL = S.with_ctes([S.PARSED_WITH_TEXT], _PROFILE_BODY)

_FILE_GAPS = """file_gaps AS (
  SELECT s.point_id, s.source_file, s.rows,
         CASE WHEN s.lo IS NULL THEN 0 ELSE (s.hi - s.lo) // 900000000 + 1 END AS expected_rows,
         CASE WHEN s.lo IS NULL THEN 0 ELSE (s.hi - s.lo) // 900000000 + 1 END
           - coalesce(h.hits, 0) AS missing_intervals
  FROM (SELECT point_id, source_file, count(*) AS rows, epoch_us(min(ts)) AS lo, epoch_us(max(ts)) AS hi
        FROM parsed GROUP BY ALL) s
  LEFT JOIN (SELECT d.point_id, d.source_file, count(*) AS hits
             FROM (SELECT DISTINCT point_id, source_file, ts FROM parsed WHERE ts IS NOT NULL) d
             JOIN (SELECT point_id, source_file, epoch_us(min(ts)) AS lo FROM parsed GROUP BY ALL) m
               USING (point_id, source_file)
             WHERE (epoch_us(d.ts) - m.lo) % 900000000 = 0 GROUP BY ALL) h
  USING (point_id, source_file))"""

GAP_REPORT_SQL = S.with_ctes([S.PARSED, _FILE_GAPS], "SELECT * FROM file_gaps")

MISSING_SLOTS_SQL = S.with_ctes([S.PARSED], """
SELECT g.point_id, g.source_file, g.ts FROM (
  SELECT point_id, source_file, make_timestamp(lo + k * 900000000) AS ts FROM (
    SELECT point_id, source_file, lo, unnest(generate_series(0, (hi - lo) // 900000000)) AS k
    FROM (SELECT point_id, source_file, epoch_us(min(ts)) AS lo, epoch_us(max(ts)) AS hi
          FROM parsed GROUP BY ALL HAVING min(ts) IS NOT NULL))) g
ANTI JOIN parsed p ON p.point_id = g.point_id AND p.source_file = g.source_file AND p.ts = g.ts""")

LATE_ROWS_REPORT_SQL = S.with_ctes([S.PARSED], """
SELECT point_id, source_file,
       count(*) FILTER (WHERE ts < before) AS late_rows,
       max((epoch_us(before) - epoch_us(ts)) // 60000000) FILTER (WHERE ts < before) AS max_lateness_minutes
FROM (SELECT *, max(ts) OVER (PARTITION BY point_id, source_file ORDER BY line_no
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM parsed)
GROUP BY point_id, source_file""")

RAW_QUALITY_REPORT_SQL = S.with_ctes([S.PARSED_WITH_TEXT, _FILE_GAPS], f"""
SELECT p.*, g.files, g.expected_rows, g.missing_intervals
FROM ({_PROFILE_BODY}) p
LEFT JOIN (SELECT point_id, count(*) AS files, sum(expected_rows)::BIGINT AS expected_rows,
                  sum(missing_intervals)::BIGINT AS missing_intervals
           FROM file_gaps GROUP BY point_id) g USING (point_id)""")
