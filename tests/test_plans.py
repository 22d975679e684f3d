"""Physical plans stay distributed: no Python evaluation, no all-pairs joins, no single task."""

from __future__ import annotations

import re

import pytest

from quarterhour import tables
from quarterhour.operators import measures as M
from quarterhour.plans import metered, prices, quality, sites
from quarterhour.plans.clean import SeriesClean
from quarterhour.plans.forecast import forecast_from_sums, weighted_sums
from quarterhour.sources.raw import parse_readings

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "SinglePartition", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, tiny_dir):
    points = tables.metering_points(spark, tiny_dir)
    return SeriesClean(parse_readings(tables.meter_readings(spark, tiny_dir)),
                       series_bound=points.count()), points


def _frames(spark, tiny_dir, run):
    clean, points = run
    aligned = M.align(clean.filled, M.sites(points))
    daily = M.daily_means(M.paired(aligned))
    return {
        "series": clean.series(),
        "audit": clean.audit(),
        "gaps": clean.gaps,
        "headline": M.headline(M.paired(aligned), ["site_id"]),
        "area_balance": M.area_balance_by_slot(clean.filled, points, 40),
        "forecast": forecast_from_sums(weighted_sums(daily, ["site_id"], ["consumption"]),
                                       ["site_id"], {"consumption": "fc"}),
        "profile": quality.profile_series(spark, tiny_dir),
        "gap_report": quality.gap_report(spark, tiny_dir),
        "late_rows": quality.late_rows_report(spark, tiny_dir),
        "monthly_price": prices.monthly_prices(spark, tiny_dir),
    }


def test_plans_are_distributed(spark, tiny_dir, run):
    for name, df in _frames(spark, tiny_dir, run).items():
        plan = _plan(df)
        bad = [op for op in FORBIDDEN if op in plan]
        assert not bad, f"{name} plan has {bad}"


def test_scans_prune_columns(spark, tiny_dir):
    plan = _plan(quality.gap_report(spark, tiny_dir))
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert schemas
    for read in schemas:
        assert "start_time" in read
        assert "value" not in read and "end_time" not in read


def test_stored_stages_keep_only_what_later_stages_read(spark, tiny_dir):
    raw = tables.meter_readings(spark, tiny_dir)
    clean = SeriesClean(parse_readings(raw), series_bound=1000, materialize=True)
    assert clean.deduped.columns == ["point_id", "_chunk", "ts", "value", "_mismatch"]
    assert set(clean.repaired.columns) == {"point_id", "_chunk", "ts", "value", "_raw_value", "is_outlier", "_pos",
                                           "_first_ts", "_last_ts"}
    assert all("FileScan parquet" in _plan(df) for df in (clean.deduped, clean.repaired))


def test_only_the_audit_counts_deliveries(spark, tiny_dir):
    run = metered.clean_run(spark, tiny_dir)
    assert not {"_versions", "_mismatch"} & set(run._scanned.columns)
    audited = metered.clean_run(spark, tiny_dir, counted=True)
    assert {"_versions", "_mismatch"} <= set(audited._scanned.columns)
    assert audited.filled.exceptAll(run.filled).isEmpty() and run.filled.exceptAll(audited.filled).isEmpty()


def test_measures_for_a_period_pair_the_series_once(spark, tiny_dir):
    pairing = r"keys=\[site_id#\d+L?, ts#"
    assert re.search(pairing, _plan(sites.rolling_average(spark, tiny_dir)))
    assert not re.search(pairing, _plan(sites.measures_for_period(spark, tiny_dir)))
