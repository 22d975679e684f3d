"""The chunked scans give the same clean series whatever the chunk width."""

from __future__ import annotations

from quarterhour import tables
from quarterhour.plans.clean import SeriesClean
from quarterhour.sources.raw import parse_readings

HOUR = 3_600_000_000
DAY = 24 * HOUR


def _clean(spark, data_dir, chunk_micros):
    run = SeriesClean(parse_readings(tables.meter_readings(spark, data_dir)),
                      chunk_micros=chunk_micros)
    return run


def test_chunk_width_does_not_change_results(spark, tiny_dir):
    # One hour, one day and a year: anchors cross many chunks, some, or none.
    runs = {w: _clean(spark, tiny_dir, w) for w in (HOUR, DAY, 366 * DAY)}
    filled = {w: sorted(tuple(r) for r in run.filled.select("point_id", "ts", "value", "is_outlier")
                        .collect()) for w, run in runs.items()}
    repaired = {w: sorted(tuple(r) for r in run.repaired.select("point_id", "ts", "value", "_pos")
                          .collect()) for w, run in runs.items()}
    base = filled[DAY]
    assert base
    for w in (HOUR, 366 * DAY):
        assert len(filled[w]) == len(base)
        for a, b in zip(filled[w], base):
            assert a[:2] == b[:2] and a[3] == b[3]
            assert (a[2] is None and b[2] is None) or abs(a[2] - b[2]) <= 1e-9 * max(1.0, abs(b[2]))
        assert [r[:2] + r[3:] for r in repaired[w]] == [r[:2] + r[3:] for r in repaired[DAY]]
