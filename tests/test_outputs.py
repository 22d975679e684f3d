"""The one-version refresh, the dashboard export and the learned forecast."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarterhour import tables
from quarterhour.functions.parsing import text_kind
from quarterhour.plans import exports, forecast, metered, prices, quality, refresh


def test_refresh_publishes_all_outputs_together(spark, tiny_dir):
    first = {r.output: r.rows for r in refresh.refresh_all_outputs(spark, tiny_dir).collect()}
    assert set(first) == set(refresh.OUTPUTS)
    assert first["quality_report"] == quality.raw_quality_report(spark, tiny_dir).count()
    assert first["price_profile"] == prices.profile_price(spark, tiny_dir).count()
    assert first["clean_series"] == metered.clean_series_lazy(spark, tiny_dir).count()
    assert first["monthly_price"] == prices.monthly_prices(spark, tiny_dir).count()
    again = {r.output: r.rows for r in refresh.refresh_all_outputs(spark, tiny_dir).collect()}
    assert again == first


def test_refresh_fails_before_writing_on_empty_input(spark, tiny_dir):
    before = refresh.latest_version(spark, refresh.refresh_root(spark))
    folder = tempfile.mkdtemp(prefix="quarterhour-empty-")
    for name in ("meter_readings", "metering_points", "spot_prices"):
        df = tables.read_table(spark, tiny_dir, name)
        if name == "spot_prices":
            df = df.limit(0)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(refresh.EmptyInputError):
        refresh.refresh_all_outputs(spark, folder)
    assert refresh.latest_version(spark, refresh.refresh_root(spark)) == before


def test_export_round_trip(spark, tiny_dir):
    back = exports.export_dashboard_files(spark, tiny_dir)
    series = metered.clean_series_lazy(spark, tiny_dir)
    kinds = tables.metering_points(spark, tiny_dir).select("point_id", "out_column")
    expected = series.join(kinds, "point_id").select(
        "point_id", F.date_format("local_time", "yyyy-MM-dd HH:mm:ss").alias("startTime_local"),
        F.when(F.col("out_column") == "consumption_mwh_h", F.col("value")).alias("consumption_mwh_h"),
        F.when(F.col("out_column") == "production_mwh_h", F.col("value")).alias("production_mwh_h"),
        "is_outlier", "year", "month", "month_name", "month_year", "month_year_sort", "day", "hour")
    assert back.count() == expected.count() > 0
    # Exact equality, doubles included: the CSV keeps full precision.
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_learned_forecast_recovers_a_linear_trend(spark):
    # Invented daily means on an exact line; without a ridge penalty the fit is exact.
    start = datetime.date(2024, 1, 1)
    rows = [(1, start + datetime.timedelta(days=i), 100.0 + 0.5 * i, 7.0) for i in range(60)]
    daily = spark.createDataFrame(rows, "site_id long, date date, consumption double, production double")
    sums = forecast.weighted_sums(daily, ["site_id"], ["consumption", "production"])
    out = forecast.forecast_from_sums(sums, ["site_id"], {"consumption": "fc", "production": "fp"},
                                      ridge=0.0)
    got = out.orderBy("h").collect()
    assert [r.h for r in got] == list(range(1, 15))
    for r in got:
        i = (r.date - start).days
        assert r.fc == pytest.approx(100.0 + 0.5 * i, rel=1e-9)
        assert r.fp == pytest.approx(7.0, rel=1e-9)
    assert got[0].date == start + datetime.timedelta(days=60)


def test_learned_forecast_beats_simple_baselines_on_held_out_days(spark, small_dir):
    from quarterhour.operators.measures import daily_means
    from quarterhour.plans.sites import pairs
    daily = daily_means(pairs(spark, small_dir)).cache()
    last = daily.groupBy("site_id").agg(F.max("date").alias("_last"))
    d = daily.join(last, "site_id").withColumn("_held", F.col("date") > F.date_sub("_last", 14))
    train = d.where(~F.col("_held")).drop("_held", "_last")
    held = d.where(F.col("_held")).select("site_id", "date", "consumption")
    sums = forecast.weighted_sums(train, ["site_id"], ["consumption"])
    fc = forecast.forecast_from_sums(sums, ["site_id"], {"consumption": "fc"})
    mean = train.groupBy("site_id").agg(F.avg("consumption").alias("mean_c"))
    j = held.join(fc, ["site_id", "date"]).join(mean, "site_id")
    rel = lambda c: F.abs(F.col(c) - F.col("consumption")) / F.col("mean_c")
    err = j.agg(F.avg(rel("fc")).alias("model"), F.avg(rel("mean_c")).alias("mean"),
                F.count(F.lit(1)).alias("n")).first()
    assert err.n > 0
    assert err.model < err.mean


def test_export_moves_rows_without_calendar_fields(spark, tiny_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(exports, "store_rows", lambda df: stored.append(df.columns) or df)
    exports.export_dashboard_files(spark, tiny_dir)
    assert stored == [["point_id", "ts", "value", "is_outlier"]]


def test_kinds_of_typed_lines_equal_those_of_their_texts(spark, tmp_path):
    texts = ["1", "-12", "+3.", ".5", "1.25", " 7 ", "", " ", "NaN", "n/a", "1,5", "-", "1e3", "12\n", None]
    raw = spark.createDataFrame([(1, "a.csv", i, "2024-01-01T00:00:00Z", None, t) for i, t in enumerate(texts)],
                                "point_id long, source_file string, line_no long, start_time string, end_time string, value string")
    raw.write.parquet(str(tmp_path / "meter_readings.parquet"))
    expected = {r.line_no: r.kind for r in raw.select("line_no", text_kind("value").alias("kind")).collect()}
    assert {r.line_no: r._kind for r in quality.typed_lines(spark, str(tmp_path)).collect()} == expected
