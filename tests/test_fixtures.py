"""Hand-built extracts with results worked out by hand from the cleaning rules.

All rows here are made up for the tests.  Times are UTC on 2024-01-01 unless
stated; ``junk`` is an unparseable time and an empty string an empty value.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from quarterhour.operators.gaps import file_gap_report
from quarterhour.operators.profile import profile
from quarterhour.plans.clean import SeriesClean, monthly_mean_price
from quarterhour.plans.quality import SERIES_PROFILE_NAMES
from quarterhour.sources.raw import RAW_PRICES_SCHEMA, RAW_READINGS_SCHEMA, parse_prices, parse_readings


def _t(hhmm: str, day: str = "2024-01-01") -> str:
    return hhmm if hhmm == "junk" else f"{day}T{hhmm}:00.000Z"


def _lines(spark, point_id, files):
    rows = []
    for name, lines in files:
        for i, (time, value) in enumerate(lines, start=2):
            rows.append((point_id, name, i, _t(time) if time else time, None, value))
    return spark.createDataFrame(rows, RAW_READINGS_SCHEMA)


DIRTY = [
    ("a.csv", [("00:00", "0"), ("00:15", "100"), ("00:30", "999"), ("00:45", "-5"),
               ("01:30", "140"), ("01:45", "150"), ("junk", "1")]),
    ("b.csv", [("00:30", "110"), ("01:30", "140"), ("01:45", ""), ("02:00", "120"),
               ("02:15", "5000"), ("02:30", "130"), ("02:37", "125"), ("02:45", "0"),
               ("junk", "2")]),
]


def _at(hhmm: str) -> datetime.datetime:
    h, m = map(int, hhmm.split(":"))
    return datetime.datetime(2024, 1, 1, h, m)


@pytest.fixture(scope="module")
def dirty(spark):
    raw = _lines(spark, 1, DIRTY)
    return raw, SeriesClean(parse_readings(raw))


def test_dirty_series_is_cleaned(dirty):
    _, run = dirty
    got = {(r.ts, r.value, r.is_outlier) for r in run.filled.collect()}
    expected = {
        (_at("00:00"), 100.0, False),   # a leading zero takes the nearest valid value
        (_at("00:15"), 100.0, False),
        (_at("00:30"), 110.0, False),   # the later file wins
        (_at("00:45"), 125.0, False),   # midpoint by row position, not by time
        (_at("01:00"), 130.0, False),   # inserted, anchored on the repaired 125
        (_at("01:15"), 135.0, False),
        (_at("01:30"), 140.0, False),
        (_at("01:45"), 130.0, False),   # a later empty value beats 150, then is filled
        (_at("02:00"), 120.0, False),
        (_at("02:15"), 5000.0, True),   # outlier, kept
        (_at("02:30"), 130.0, False),
        (_at("02:45"), 125.0, False),   # a trailing zero takes the off-grid 02:37 value
    }
    assert got == expected


def test_dirty_series_local_calendar(dirty):
    _, run = dirty
    first = run.series().where(F.col("ts") == _at("00:00")).first()
    assert first.local_time == datetime.datetime(2024, 1, 1, 2, 0)
    assert (first.year, first.month, first.day, first.hour) == (2024, 1, 1, 2)
    assert (first.month_name, first.month_year, first.month_year_sort) == ("Jan", "01-2024", 202401)


def test_dirty_series_audit(dirty):
    _, run = dirty
    a = run.audit().first()
    assert (a.rows_in, a.duplicate_timestamps_removed, a.duplicates_with_mismatched_values) == (16, 4, 1)
    assert (a.dropped_bad_timestamp, a.dropped_missing_value, a.rows_dropped_total) == (1, 1, 2)
    assert (a.iqr_lower_bound, a.iqr_upper_bound) == (-286.25, 440.0)
    assert (a.values_non_positive, a.values_flagged_outlier) == (3, 1)
    assert (a.missing_intervals_filled, a.off_grid_rows_dropped, a.rows_out) == (2, 1, 12)
    fences = run.fences.first()
    assert (fences.q1, fences.q3) == (25.0, 128.75)


def test_dirty_series_profile_and_gaps(dirty):
    raw, _ = dirty
    parsed = parse_readings(raw, keep_text=True)
    p = profile(parsed, ["point_id"], "value", "_value_text", SERIES_PROFILE_NAMES).first()
    assert (p.row_count, p.null_start_time, p.null_value, p.duplicate_start_time) == (16, 2, 1, 4)
    assert (p.value_dtype, p.value_min, p.value_max, p.value_mean, p.value_std) == (
        "float64", -5.0, 5000.0, 467.47, 1277.58)
    gaps = {r.source_file: (r.rows, r.expected_rows, r.missing_intervals)
            for r in file_gap_report(parsed).collect()}
    assert gaps == {"a.csv": (7, 8, 2), "b.csv": (9, 10, 3)}


def _values(spark, values, start="00:00"):
    h, m = map(int, start.split(":"))
    lines = [(f"{(h * 60 + m + 15 * i) // 60:02d}:{(m + 15 * i) % 60:02d}", v)
             for i, v in enumerate(values)]
    return SeriesClean(parse_readings(_lines(spark, 7, [("x.csv", lines)])))


def test_equal_quartiles_flag_only_the_different_value(spark):
    run = _values(spark, ["5", "5", "5", "5", "6"])
    f = run.fences.first()
    assert (f.lower_fence, f.upper_fence) == (5.0, 5.0)
    assert [r.value for r in run.filled.where("is_outlier").collect()] == [6.0]


def test_only_non_positive_values_give_a_grid_of_nulls(spark):
    run = _values(spark, ["0", "-1", "0"])
    rows = run.filled.collect()
    assert len(rows) == 3
    assert all(r.value is None and r.is_outlier is False for r in rows)


def test_one_valid_row(spark):
    run = _values(spark, ["42.5"])
    rows = run.filled.collect()
    assert [(r.value, r.is_outlier) for r in rows] == [(42.5, False)]


def test_off_grid_first_row_shifts_the_grid(spark):
    raw = _lines(spark, 3, [("x.csv", [("00:07", "10"), ("00:15", "20"), ("00:30", "30")])])
    run = SeriesClean(parse_readings(raw))
    got = sorted((r.ts, r.value) for r in run.filled.collect())
    assert got == [(_at("00:07"), 10.0), (_at("00:22"), 10.0)]
    assert run.audit().first().missing_intervals_filled == -1


def test_interleaved_series_do_not_mix(spark):
    a = _lines(spark, 1, [("x.csv", [("00:00", "10"), ("00:30", "30")])])
    b = _lines(spark, 2, [("y.csv", [("00:15", "0"), ("00:45", "0"), ("01:00", "100")])])
    run = SeriesClean(parse_readings(a.unionByName(b)))
    got = {(r.point_id, r.ts): r.value for r in run.filled.collect()}
    assert got[(1, _at("00:15"))] == 20.0
    assert got[(2, _at("00:15"))] == 100.0 and got[(2, _at("00:45"))] == 100.0


def test_time_formats(spark):
    raw = spark.createDataFrame([
        (1, "f.csv", 2, "2024-01-01T00:15:00Z", None, "1.5"),
        (1, "f.csv", 3, " 2024-01-01T02:30:00+02:00 ", None, " 2.5 "),
        (1, "f.csv", 4, "2024-01-01t00:45:00z", None, "3,5"),
        (1, "f.csv", 5, "2024-01-01T01:00:00.000z", None, "NaN"),
        (1, "f.csv", 6, "31.12.2024 23:45", None, "4"),
        (1, "f.csv", 7, "2024-13-01T00:00:00Z", None, "5"),
        (1, "f.csv", 8, "2024-01-01 01:15:00", None, "6"),
        (1, "f.csv", 9, None, None, "#VALUE!"),
    ], RAW_READINGS_SCHEMA)
    got = [(r.ts, r.value) for r in parse_readings(raw).orderBy("line_no").collect()]
    assert got == [
        (_at("00:15"), 1.5), (_at("00:30"), 2.5), (None, None), (_at("01:00"), None),
        (None, 4.0), (None, 5.0), (None, 6.0), (None, None)]


def test_monthly_prices(spark):
    rows = [
        (1, "a.csv", 2, "2023-12-31T22:00:00Z", "4"),
        (1, "a.csv", 3, "2024-01-31T21:00:00Z", "-1"),
        (1, "a.csv", 4, "2024-01-31T22:00:00Z", "9"),
        (1, "a.csv", 5, "2024-02-01T00:00:00Z", "0"),
        (1, "a.csv", 6, "2024-02-01T01:00:00Z", ""),
        (1, "b.csv", 2, "2024-01-31T22:00:00Z", "6"),
        (1, "b.csv", 3, "2026-07-31T21:00:00Z", "5"),
    ]
    parsed = parse_prices(spark.createDataFrame(rows, RAW_PRICES_SCHEMA), keep_text=True)
    monthly = monthly_mean_price(parsed, ["area_id"], [(2026, 8)])
    assert sorted((r.year, r.month, r.avg_price_eur_mwh) for r in monthly.collect()) == [
        (2024, 1, 1.5), (2024, 2, 3.0)]
    p = profile(parsed, ["area_id"], "price", "_value_text",
                {"null_time": "null_hour", "null_value": "null_price",
                 "duplicate_time": "duplicate_hour", "dtype": "price_dtype", "min": "price_min",
                 "max": "price_max", "mean": "price_mean", "std": "price_std"}).first()
    assert (p.row_count, p.null_hour, p.null_price, p.duplicate_hour) == (7, 0, 1, 1)
    assert (p.price_min, p.price_max, p.price_mean, p.price_std) == (-1.0, 9.0, 3.83, 3.76)
