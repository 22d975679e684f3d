"""Site measures on a few made-up slots and months, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from quarterhour.operators import measures as M
from quarterhour.operators.trends import recurring_above
from quarterhour.plans import metered

MONTHLY = "site_id long, year int, month int, pct double"


def test_recurring_surplus(spark):
    rows = [(site, year, month, 90.0) for site in (1, 2, 3) for year in (2022, 2023, 2024) for month in range(1, 13)]
    # Site 1: May above in all years, June in two, July just at the threshold, August once unknown.
    above = {(1, y, 5): 120.0 for y in (2022, 2023, 2024)} | {(1, 2022, 6): 130.0, (1, 2023, 6): 130.0}
    above |= {(1, y, 7): 100.0 for y in (2022, 2023, 2024)} | {(1, 2022, 8): 101.0, (1, 2023, 8): None, (1, 2024, 8): 101.0}
    # Site 2: 2024 lacks its December, so its low May does not count.  Site 3 has one complete year only.
    above |= {(2, 2022, 5): 110.0, (2, 2023, 5): 111.0} | {(3, y, 5): 200.0 for y in (2022, 2023, 2024)}
    gone = {(2, 2024, 12), (3, 2022, 1), (3, 2023, 1)}
    monthly = spark.createDataFrame([(*r[:3], above.get(r[:3], r[3])) for r in rows if r[:3] not in gone], MONTHLY)
    got = recurring_above(monthly, ["site_id"], "pct").collect()
    assert sorted(map(tuple, got)) == [(1, 5, 3), (2, 5, 2)]


def test_headline_and_monthly_figures(spark):
    # Two slots in January and one in February, local time: 3 of 8 and 1 of 2 MWh/h produced.
    at = [datetime.datetime(2024, 1, 10, 10), datetime.datetime(2024, 1, 31, 21, 45), datetime.datetime(2024, 1, 31, 22)]
    used, made = (6.0, 2.0, 2.0), (1.0, 2.0, 1.0)
    clean = spark.createDataFrame([*((10, t, v) for t, v in zip(at, used)), *((11, t, v) for t, v in zip(at, made)),
                                   (11, datetime.datetime(2024, 2, 1), 9.0)], "point_id long, ts timestamp, value double")
    sites = spark.createDataFrame([(1, 5, 10, 11)], "site_id long, area_id long, consumption_point long, production_point long")
    pairs = M.paired(M.align(clean, sites))
    monthly = {(r.year, r.month): r.self_sufficiency_pct for r in M.monthly_self_sufficiency(pairs, ["site_id"]).collect()}
    assert monthly == pytest.approx({(2024, 1): 37.5, (2024, 2): 50.0})
    head = M.headline(pairs, ["site_id"]).first().asDict()
    assert head["self_sufficiency_pct"] == pytest.approx(40.0)


def test_one_point_lies_in_few_files_of_the_clean_series(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        series = metered.clean_metered_series(spark, small_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = series.select("point_id", F.col("_metadata.file_name").alias("file"))
    files = rows.groupBy("point_id").agg(F.count_distinct("file").alias("n"), F.count(F.lit(1)).alias("rows"))
    assert len(series.inputFiles()) >= 4
    assert max(r.n for r in files.orderBy("rows").limit(10).collect()) <= 2
