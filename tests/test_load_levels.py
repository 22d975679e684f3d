"""Load levels of several periods from stored summaries, against the sorted values of the series."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterhour.functions.calendar import local_date
from quarterhour.plans import load_levels as levels
from quarterhour.plans.metered import clean_run


@pytest.fixture(scope="module")
def series(spark, small_dir):
    run = clean_run(spark, small_dir).filled.where("value is not null")
    return run.withColumn("date", local_date("ts")).select("point_id", "ts", "date", "value").cache()


@pytest.mark.parametrize("days", [1, 45, 4000])
def test_quantiles_of_any_period_are_close_in_rank(spark, series, tmp_path, days):
    levels.store_summaries(levels.daily_summaries(series), str(tmp_path / "days"))
    first = datetime.date(2025, 3, 1) if days < 4000 else datetime.date(2020, 1, 1)
    last = first + datetime.timedelta(days=days - 1)
    values = {r.point_id: np.array(r.v) for r in series.where(F.col("date").between(first, last)).groupBy("point_id").agg(
        F.array_sort(F.collect_list("value")).alias("v")).collect()}
    got = levels.load_levels(spark, str(tmp_path / "days"), first, last).collect()
    assert {r.point_id for r in got} == values.keys() and got
    for r in got:
        v = values[r.point_id]
        assert (r.slots, r.max_value) == (len(v), v[-1])
        for p, q in ((0.5, r.p50), (0.95, r.p95)):
            low, high = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right") - 1
            assert low - 0.01 * len(v) - 1 <= p * (len(v) - 1) <= high + 0.01 * len(v) + 1
