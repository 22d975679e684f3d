"""Approximate quartiles are actual values within the allowed rank error."""

from __future__ import annotations

import bisect

from quarterhour.plans import metered


def test_approx_fences_rank_error(spark, small_dir):
    run = metered.clean_run(spark, small_dir)
    values: dict[int, list[float]] = {}
    for r in run.usable.select("point_id", "value").collect():
        values.setdefault(r.point_id, []).append(r.value)
    fences = metered.approx_iqr_fences(spark, small_dir).collect()
    assert len(fences) == len(values)
    for f in fences:
        v = sorted(values[f.point_id])
        n = len(v)
        for q, p in ((f.q1, 0.25), (f.q3, 0.75)):
            lo, hi = bisect.bisect_left(v, q), bisect.bisect_right(v, q) - 1
            assert lo <= hi, "a quartile must be one of the values"
            target = p * (n - 1)
            nearest = min(abs(i - target) for i in (lo, hi, min(max(round(target), lo), hi)))
            assert nearest <= 0.001 * n + 1
        assert f.lower_fence == f.q1 - 3 * (f.q3 - f.q1)
        assert f.upper_fence == f.q3 + 3 * (f.q3 - f.q1)
