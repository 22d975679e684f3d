"""Properties of the clean series on random small extracts (made up by the test)."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarterhour.plans.clean import SeriesClean
from quarterhour.sources.raw import RAW_READINGS_SCHEMA, parse_readings

START = datetime.datetime(2024, 3, 30, 20, 0)

lines = st.lists(
    st.tuples(st.integers(0, 60),                       # slot index of the line
              st.sampled_from(["a.csv", "b.csv"]),
              st.one_of(st.none(), st.floats(-5, 500, allow_nan=False).map(lambda v: f"{v:.3f}"))),
    min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_clean_series_properties(spark, rows):
    raw = [(1, f, i + 2, (START + datetime.timedelta(minutes=15 * k)).strftime("%Y-%m-%dT%H:%M:%SZ"),
            None, v) for i, (k, f, v) in enumerate(rows)]
    run = SeriesClean(parse_readings(spark.createDataFrame(raw, RAW_READINGS_SCHEMA)))
    out = sorted((r.ts, r.value) for r in run.filled.collect())
    # The latest line per slot in (file, line) order.
    latest = {}
    for i, (k, f, v) in sorted(enumerate(rows), key=lambda e: (e[1][1], e[0])):
        latest[k] = None if v is None else float(v)
    usable = {k: v for k, v in latest.items() if v is not None}
    if not usable:
        assert out == []
        return
    lo, hi = min(usable), max(usable)
    assert [t for t, _ in out] == [START + datetime.timedelta(minutes=15 * k) for k in range(lo, hi + 1)]
    positives = [v for v in usable.values() if v > 0]
    for t, v in out:
        k = int((t - START).total_seconds() // 900)
        if k in usable and usable[k] > 0:
            assert v == usable[k]
        elif positives:
            assert min(positives) - 1e-9 <= v <= max(positives) + 1e-9
        else:
            assert v is None
