"""Jobs over the raw metered readings: cleaning, its stages and its audit.

Each job takes a session and the folder holding the input tables and returns a
DataFrame; the cleaning job also writes its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour import tables
from quarterhour.plans import duckdb_sql as S
from quarterhour.operators.dedupe import keep_last
from quarterhour.operators.episodes import flagged_episodes
from quarterhour.operators.fences import approx_iqr_fences as approx_fences
from quarterhour.operators.grid import series_grid, slot_time
from quarterhour.plans.clean import SeriesClean
from quarterhour.session import broadcast_if_small, output_root
from quarterhour.sources.raw import parse_readings, typed_readings
from quarterhour.sources.sinks import write_table

KEYS = ("point_id",)


def series_bound(spark: SparkSession, data_dir: str) -> int:
    """Number of metered series: the row count of the small series dimension."""
    return tables.metering_points(spark, data_dir).count()


def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(tables.meter_readings(spark, data_dir))


def clean_run(spark: SparkSession, data_dir: str, materialize: bool = True,
              parsed: DataFrame | None = None, origins: bool = False, counted: bool = False) -> SeriesClean:
    """The stages of cleaning every metered point of ``data_dir``.

    Jobs that read one stage only need not ``materialize`` it.  ``parsed`` is the parsed
    readings when already at hand.  ``origins`` keeps each reading's file and line, and
    ``counted`` what the audit tells of repeated deliveries.
    """
    return SeriesClean(parsed if parsed is not None else parsed_readings(spark, data_dir), KEYS,
                       series_bound=series_bound(spark, data_dir), materialize=materialize, origins=origins,
                       counted=counted)


def by_point(series: DataFrame) -> DataFrame:
    """``series`` in ranges of point and time, so that reading one point opens few of its files."""
    return series.repartitionByRange("point_id", "ts").sortWithinPartitions("point_id", "ts")


def clean_metered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every point into a gap-free 15-minute series, write it and return it.

    The table is written to ``<output root>/clean_series``, overwriting, and the
    returned DataFrame reads it back, so later use does not recompute the clean.
    The per-point counters of the same run are written beside it as ``cleaning_audit``.
    """
    run = clean_run(spark, data_dir, counted=True)
    root = output_root(spark)
    write_table(run.series(by_point), f"{root}/clean_series")
    write_table(run.audit(), f"{root}/cleaning_audit")
    return spark.read.parquet(f"{root}/clean_series")


def clean_series_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean series as a lazy DataFrame, for measures that build on it."""
    return clean_run(spark, data_dir).series()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-point counters of each cleaning stage."""
    return clean_run(spark, data_dir, counted=True).audit()


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last arrival per point and instant; unusable times form one group per point."""
    out = keep_last(parsed_readings(spark, data_dir), KEYS, carry=("value",))
    return out.select("point_id", "ts", "value", "source_file", "line_no")


def drop_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows with a usable time and value.

    Writes what was dropped per point (``dropped_bad_timestamp``,
    ``dropped_missing_value``) to ``<output root>/drop_counts``.
    """
    run = clean_run(spark, data_dir, origins=True)
    write_table(run.drop_counts(), f"{output_root(spark)}/drop_counts")
    return run.usable.select("point_id", "ts", "value", "source_file", "line_no")


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and fences per point."""
    return clean_run(spark, data_dir, materialize=False).fences


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences from approximate quartiles, for series too long for exact percentiles."""
    return approx_fences(clean_run(spark, data_dir, materialize=False).usable, KEYS)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated usable row, unchanged, with its outlier flag."""
    return clean_run(spark, data_dir).repaired.select(
        "point_id", "ts", F.col("_raw_value").alias("value"), "is_outlier")


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after the first repair pass: non-positive values interpolated by row position."""
    return clean_run(spark, data_dir).repaired.select("point_id", "ts", "value", "is_outlier")


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 15-minute slot of each point from its first to its last usable reading."""
    return series_grid(clean_run(spark, data_dir, materialize=False).usable, KEYS).select("point_id", "ts")


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per point and slot after both repair passes."""
    return clean_run(spark, data_dir).filled


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive missing slots per point, before filling."""
    g = clean_run(spark, data_dir).gaps
    return g.select("point_id", slot_time(F.col("_first_us"), F.col("_gs")).alias("gap_start"),
                    slot_time(F.col("_first_us"), F.col("_ge")).alias("gap_end"),
                    (F.col("_ge") - F.col("_gs") + 1).alias("missing_slots"))


def outlier_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive outliers per point, with the number of other points of the area hit meanwhile.

    An episode that many points share is an event in the grid; one that a single point has
    alone suggests a faulty meter.
    """
    points = tables.metering_points(spark, data_dir).select("point_id", "area_id")
    flagged = clean_run(spark, data_dir).filled.where("is_outlier").select("point_id", "ts", "value")
    flagged = flagged.join(broadcast_if_small(points, series_bound(spark, data_dir)), "point_id")
    return flagged_episodes(flagged, "point_id", "area_id")


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable span, grid size, on-grid readings and coverage of every point."""
    run = clean_run(spark, data_dir)
    step = F.lit(run.step_us)
    first = F.unix_micros(F.col("_first_ts"))
    span = run.repaired.groupBy("point_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if((F.unix_micros(F.col("ts")) - first) % step == 0).alias("on_grid_rows"),
        F.max(F.floor((F.unix_micros(F.col("_last_ts")) - first) / step) + 1).cast("long")
        .alias("grid_slots"))
    files = tables.meter_readings(spark, data_dir).groupBy("point_id").agg(
        F.count_distinct("source_file").alias("files"))
    points = tables.metering_points(spark, data_dir).select("point_id")
    out = points.join(span, "point_id", "left").join(files, "point_id", "left")
    zero = F.lit(0).cast("long")
    slots = F.coalesce(F.col("grid_slots"), zero)
    return out.select(
        "point_id", "first_ts", "last_ts", slots.alias("grid_slots"),
        F.coalesce(F.col("on_grid_rows"), zero).alias("on_grid_rows"),
        F.when(slots > 0, F.lit(100.0) * F.col("on_grid_rows") / slots).alias("coverage_pct"),
        F.coalesce(F.col("files"), zero).alias("files"))


def revised_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants delivered more than once with at least two distinct values."""
    p = parsed_readings(spark, data_dir).where(F.col("ts").isNotNull())
    order = F.struct("source_file", "line_no", "value")
    g = p.groupBy("point_id", "ts").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(order).alias("_first"), F.max(order).alias("_last"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    return g.where(F.col("_lo") != F.col("_hi")).select(
        "point_id", "ts", "versions", F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("last_value"), F.col("_last.source_file").alias("last_file"))


def ingest_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reading lines with a status; bad lines are quarantined with their text.

    The typed table and the quarantine are written below the output root.
    """
    from quarterhour.sources.raw import RAW_READINGS_SCHEMA
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(
        f"{data_dir.rstrip('/')}/meter_readings.parquet")
    typed = typed_readings(raw)
    root = output_root(spark)
    write_table(typed.where(F.col("status") != "ok"), f"{root}/readings_quarantine")
    write_table(typed.drop("start_time", "value_text"), f"{root}/typed_readings")
    return spark.read.parquet(f"{root}/typed_readings")


# DuckDB statements of the same results, over views named after the input tables.

CLEAN_METERED_SERIES_SQL = S.with_ctes(S.CLEAN_CHAIN, "SELECT * FROM clean")

DEDUPE_KEEP_LAST_SQL = S.with_ctes([S.PARSED, S.DEDUPED], "SELECT * FROM deduped")

DROP_BAD_ROWS_SQL = S.with_ctes([S.PARSED, S.DEDUPED, S.USABLE], "SELECT * FROM usable")

IQR_FENCES_SQL = S.with_ctes([S.PARSED, S.DEDUPED, S.USABLE, S.FENCES], "SELECT * FROM fences")

FLAG_OUTLIERS_SQL = S.with_ctes(
    [S.PARSED, S.DEDUPED, S.USABLE, S.FENCES, S.REPAIRED],
    "SELECT point_id, ts, raw_value AS value, is_outlier FROM repaired")

INTERPOLATE_LINEAR_SQL = S.with_ctes(
    [S.PARSED, S.DEDUPED, S.USABLE, S.FENCES, S.REPAIRED],
    "SELECT point_id, ts, value, is_outlier FROM repaired")

TIME_GRID_SQL = S.with_ctes([S.PARSED, S.DEDUPED, S.USABLE, S.GRID],
                            "SELECT point_id, ts FROM grid")

FILL_GAPS_SQL = S.with_ctes(S.CLEAN_CHAIN[:-1], "SELECT point_id, ts, value, is_outlier FROM filled")

GAP_RUNS_SQL = S.with_ctes([S.PARSED, S.DEDUPED, S.USABLE, S.GRID], """,
missing AS (
  SELECT g.point_id, g.k, g.f FROM grid g
  ANTI JOIN usable u ON u.point_id = g.point_id AND u.ts = g.ts),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY point_id ORDER BY k) AS run FROM missing)
SELECT point_id, make_timestamp(any_value(f) + min(k) * 900000000) AS gap_start,
       make_timestamp(any_value(f) + max(k) * 900000000) AS gap_end, count(*) AS missing_slots
FROM runs GROUP BY point_id, run""")

SERIES_COVERAGE_SQL = S.with_ctes([S.PARSED, S.DEDUPED, S.USABLE, S.GRID], """
SELECT m.point_id, s.first_ts, s.last_ts, coalesce(g.n, 0) AS grid_slots,
       coalesce(s.on_grid, 0) AS on_grid_rows,
       CASE WHEN coalesce(g.n, 0) > 0 THEN 100.0 * s.on_grid / g.n END AS coverage_pct,
       coalesce(f.files, 0) AS files
FROM metering_points m
LEFT JOIN (SELECT u.point_id, min(u.ts) AS first_ts, max(u.ts) AS last_ts,
                  count(*) FILTER (WHERE (epoch_us(u.ts) - sp.f) % 900000000 = 0) AS on_grid
           FROM usable u JOIN span sp USING (point_id) GROUP BY u.point_id) s USING (point_id)
LEFT JOIN (SELECT point_id, count(*) AS n FROM grid GROUP BY point_id) g USING (point_id)
LEFT JOIN (SELECT point_id, count(DISTINCT source_file) AS files FROM meter_readings
           GROUP BY point_id) f USING (point_id)""")

REVISED_SLOTS_SQL = S.with_ctes([S.PARSED], """
SELECT point_id, ts, count(*) AS versions,
       arg_min_null(value, (source_file, line_no)) AS first_value,
       arg_max_null(value, (source_file, line_no)) AS last_value,
       max(source_file) AS last_file
FROM parsed WHERE ts IS NOT NULL
GROUP BY point_id, ts HAVING count(DISTINCT value) >= 2""")

INGEST_RAW_READINGS_SQL = f"""
SELECT point_id, source_file, line_no, ts, value,
       CASE WHEN ts IS NULL THEN 'bad_time'
            WHEN txt IS NULL OR trim(txt) = '' THEN 'missing_value'
            WHEN value IS NULL THEN 'bad_value' ELSE 'ok' END AS status,
       epoch_us(ts) % 900000000 = 0 AS on_grid
FROM (SELECT point_id, source_file, line_no, {S.instant('start_time')} AS ts,
             {S.decimal('value')} AS value, value AS txt FROM meter_readings)"""

CLEANING_AUDIT_SQL = S.with_ctes(S.CLEAN_CHAIN[:6], f"""
SELECT r.point_id, r.rows_in, r.rows_in - d.n AS duplicate_timestamps_removed,
       coalesce(mm.n, 0) AS duplicates_with_mismatched_values,
       d.bad_ts AS dropped_bad_timestamp, d.missing AS dropped_missing_value,
       d.bad_ts + d.missing AS rows_dropped_total,
       {S.round2('f.lower_fence')} AS iqr_lower_bound, {S.round2('f.upper_fence')} AS iqr_upper_bound,
       coalesce(v.non_pos, 0) AS values_non_positive, coalesce(v.outliers, 0) AS values_flagged_outlier,
       coalesce(v.off_grid, 0) AS off_grid_rows_dropped,
       coalesce(g.n, 0) - coalesce(v.n, 0) AS missing_intervals_filled, coalesce(g.n, 0) AS rows_out
FROM (SELECT point_id, count(*) AS rows_in FROM parsed GROUP BY point_id) r
JOIN (SELECT point_id, count(*) AS n, count(*) FILTER (WHERE ts IS NULL) AS bad_ts,
             count(*) FILTER (WHERE ts IS NOT NULL AND value IS NULL) AS missing
      FROM deduped GROUP BY point_id) d USING (point_id)
LEFT JOIN (SELECT point_id, count(*) AS n FROM (
             SELECT point_id, ts FROM parsed WHERE ts IS NOT NULL GROUP BY point_id, ts
             HAVING count(DISTINCT value) >= 2) GROUP BY point_id) mm USING (point_id)
LEFT JOIN fences f USING (point_id)
LEFT JOIN (SELECT r.point_id, count(*) AS n, count(*) FILTER (WHERE raw_value <= 0) AS non_pos,
                  count(*) FILTER (WHERE is_outlier) AS outliers,
                  count(*) FILTER (WHERE (epoch_us(r.ts) - sp.f) % 900000000 <> 0) AS off_grid
           FROM repaired r JOIN span sp USING (point_id) GROUP BY r.point_id) v USING (point_id)
LEFT JOIN (SELECT point_id, count(*) AS n FROM grid GROUP BY point_id) g USING (point_id)""")

OUTLIER_EPISODES_SQL = S.with_ctes([*S.CLEAN_CHAIN, """outliers AS (
  SELECT c.point_id, m.area_id, c.ts, c.value,
         epoch_us(c.ts) // 900000000 - row_number() OVER (PARTITION BY c.point_id ORDER BY c.ts) AS run
  FROM clean c JOIN metering_points m USING (point_id) WHERE c.is_outlier),
episodes AS (
  SELECT point_id, area_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS slots,
         min(value) AS min_value, max(value) AS max_value
  FROM outliers GROUP BY point_id, area_id, run)"""], """
SELECT e.point_id, e.start_ts, e.end_ts, e.slots, e.min_value, e.max_value,
       count(DISTINCT f.point_id) AS other_points
FROM episodes e LEFT JOIN outliers f ON f.area_id = e.area_id AND f.point_id <> e.point_id
  AND f.ts BETWEEN e.start_ts AND e.end_ts
GROUP BY ALL""")
