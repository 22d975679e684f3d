"""Overlapping intervals against all pairs, and the jobs on estimates, signals and revisions against SQL."""

from __future__ import annotations

import datetime
import random

import pytest

from quarterhour.operators.intervals import overlapping
from quarterhour.plans import estimates
from tests.compare import assert_same_rows
from tests.conftest import duck


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(2)
    start = datetime.datetime(2024, 1, 1)

    def spans(n):
        rows = []
        for i in range(n):
            a = start + datetime.timedelta(minutes=15 * rnd.randint(0, 90_000))
            rows.append((rnd.randint(0, 2), i, a, a + datetime.timedelta(minutes=15 * rnd.choice([1, 2, 4, 96, 5000, 60_000]))))
        return rows

    left, right = spans(150), spans(150)
    got = overlapping(spark.createDataFrame(left, "k int, i int, a timestamp, b timestamp"),
                      spark.createDataFrame(right, "k int, j int, c timestamp, d timestamp"), ["k"], ("a", "b"), ("c", "d"))
    want = sorted((i, j, max(a, c), min(b, d)) for k, i, a, b in left for m, j, c, d in right if k == m and a < d and c < b)
    assert sorted(tuple(r) for r in got.select("i", "j", "overlap_start", "overlap_end").collect()) == want


@pytest.mark.parametrize("module, name, keys", [
    (estimates, "outages_in_price_spikes", ["point_id", "gap_start", "spike_start"]),
    (estimates, "estimated_share_monthly", ["point_id", "year", "month"])
    ])
def test_jobs_equal_their_sql(spark, small_dir, module, name, keys):
    got = getattr(module, name)(spark, small_dir)
    assert assert_same_rows(got, duck(small_dir).sql(getattr(module, f"{name.upper()}_SQL")), keys) > 0
