"""Incremental stores equal a full run over the files received, in any arrival order."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from quarterhour import tables
from quarterhour.plans import metered, prices
from quarterhour.plans.upserts import CleanSeriesStore, MonthlyPriceStore
from tests.compare import assert_same_rows

def year_of_file():
    return F.regexp_extract("source_file", r"_(20[0-9]{2})[_.]", 1)


class _Frame:
    def __init__(self, df):
        self._df = df

    def df(self):
        return self._df.toPandas()


def test_clean_series_store_any_order_and_idempotent(spark, tiny_dir):
    raw = tables.meter_readings(spark, tiny_dir)
    store = CleanSeriesStore(spark, tempfile.mkdtemp(prefix="quarterhour-store-"), buckets=4)
    # Later files arrive first; a repeated batch changes nothing.
    assert store.apply(raw.where(year_of_file() == "2026"))
    assert store.apply(raw.where(year_of_file() == "2024"))
    assert not store.apply(raw.where(year_of_file() == "2024"))
    assert store.apply(raw.where(year_of_file() == "2025"))
    expected = metered.clean_series_lazy(spark, tiny_dir)
    n = assert_same_rows(store.table().select(*expected.columns), _Frame(expected),
                         ["point_id", "ts"])
    assert n > 0
    applied = store.applied_files().select("source_file").distinct().count()
    assert applied == raw.select("source_file").distinct().count()


def test_clean_series_store_after_first_batch(spark, tiny_dir):
    raw = tables.meter_readings(spark, tiny_dir)
    first = raw.where(year_of_file() == "2024")
    store = CleanSeriesStore(spark, tempfile.mkdtemp(prefix="quarterhour-store-"), buckets=4)
    store.apply(first)
    from quarterhour.plans.clean import SeriesClean
    from quarterhour.sources.raw import parse_readings
    expected = SeriesClean(parse_readings(first)).series()
    assert_same_rows(store.table().select(*expected.columns), _Frame(expected), ["point_id", "ts"])


def test_monthly_price_store_any_order_and_idempotent(spark, tiny_dir):
    raw = tables.spot_prices(spark, tiny_dir)
    store = MonthlyPriceStore(spark, tempfile.mkdtemp(prefix="quarterhour-store-"))
    years = sorted(r[0] for r in raw.select(year_of_file().alias("y")).distinct().collect())
    for y in reversed(years):
        assert store.apply(raw.where(year_of_file() == y))
    assert not store.apply(raw.where(year_of_file() == years[0]))
    expected = prices.monthly_prices(spark, tiny_dir)
    n = assert_same_rows(store.table(), _Frame(expected), ["area_id", "year", "month"])
    assert n > 0


def test_point_emptied_by_a_later_file_disappears(spark):
    from quarterhour.sources.raw import RAW_READINGS_SCHEMA
    # Made-up lines: a later re-pull revises both readings of point 5 to empty.
    first = spark.createDataFrame([
        (5, "x_2024.csv", 2, "2024-01-01T00:00:00Z", None, "1.0"),
        (5, "x_2024.csv", 3, "2024-01-01T00:15:00Z", None, "2.0"),
        (6, "y_2024.csv", 2, "2024-01-01T00:00:00Z", None, "3.0")], RAW_READINGS_SCHEMA)
    later = spark.createDataFrame([
        (5, "x_2024_r2.csv", 2, "2024-01-01T00:00:00Z", None, ""),
        (5, "x_2024_r2.csv", 3, "2024-01-01T00:15:00Z", None, " ")], RAW_READINGS_SCHEMA)
    store = CleanSeriesStore(spark, tempfile.mkdtemp(prefix="quarterhour-store-"), buckets=1)
    store.apply(first)
    assert sorted(r.point_id for r in store.table().collect()) == [5, 5, 6]
    store.apply(later)
    assert [(r.point_id, r.value) for r in store.table().collect()] == [(6, 3.0)]
    # A bucket left with no rows at all is rewritten too.
    alone = CleanSeriesStore(spark, tempfile.mkdtemp(prefix="quarterhour-store-"), buckets=1)
    alone.apply(first.where("point_id = 5"))
    assert alone.table().count() == 2
    alone.apply(later)
    assert alone.table().count() == 0


def _files(folder) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_withdrawn_files_leave_no_trace(spark, tiny_dir, tmp_path):
    raw = tables.meter_readings(spark, tiny_dir)
    pulled = F.col("source_file").endswith("_r2.csv")
    store = CleanSeriesStore(spark, str(tmp_path), buckets=4)
    store.apply(raw)
    everything, before = store.table().toPandas(), _files(tmp_path)
    assert store.withdraw(raw.where(pulled))
    from quarterhour.plans.clean import SeriesClean
    from quarterhour.sources.raw import parse_readings
    expected = SeriesClean(parse_readings(raw.where(~pulled))).series()
    assert assert_same_rows(store.table(), _Frame(expected), ["point_id", "ts"]) > 0
    assert store.table().agg(F.sum("value")).first()[0] != pytest.approx(everything["value"].sum(), rel=1e-9)
    # No file was rewritten, and the new ones hold touched points only.
    after = _files(tmp_path)
    assert before.items() <= after.items()
    touched = {r.point_id for r in raw.where(pulled).select("point_id").distinct().collect()}
    added = [p for p in after if p not in before and "/output/" in p]
    assert {r.point_id for r in spark.read.parquet(*added).select("point_id").distinct().collect()} <= touched
    assert not store.withdraw(raw.where(pulled))
    assert store.apply(raw) and not store.apply(raw)
    restored = store.table()
    assert_same_rows(restored, _Frame(spark.createDataFrame(everything, restored.schema)), ["point_id", "ts"])
    store.fold()
    assert_same_rows(store.table(), _Frame(restored), ["point_id", "ts"])
    assert not store.apply(raw)


def test_withdrawn_price_files_change_their_months_only(spark, tiny_dir, tmp_path):
    raw = tables.spot_prices(spark, tiny_dir)
    pulled = F.col("source_file").endswith("_r2.csv")
    store, other = (MonthlyPriceStore(spark, str(tmp_path / name)) for name in ("all", "without"))
    assert store.apply(raw) and store.withdraw(raw.where(pulled)) and other.apply(raw.where(~pulled))
    assert assert_same_rows(store.table(), _Frame(other.table()), ["area_id", "year", "month"]) > 0
