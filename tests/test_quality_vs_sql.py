"""Profiles and per-file gap checks against their DuckDB statements, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from quarterhour.plans import quality
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("profile_series", quality.PROFILE_SERIES_SQL, ["point_id"]),
    ("gap_report", quality.GAP_REPORT_SQL, ["source_file"]),
    ("missing_slots", quality.MISSING_SLOTS_SQL, ["source_file", "ts"]),
    ("late_rows_report", quality.LATE_ROWS_REPORT_SQL, ["source_file"]),
    ("raw_quality_report", quality.RAW_QUALITY_REPORT_SQL, ["point_id"]),
    ("ingest_status_counts", quality.INGEST_STATUS_COUNTS_SQL, ["kind", "source_file", "status"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, sql, keys):
    result = getattr(quality, name)(spark, small_dir)
    assert assert_same_rows(result, duck(small_dir).sql(sql), keys) > 0


def test_approx_profile_within_error(spark, small_dir):
    exact = {r.point_id: r for r in quality.profile_series(spark, small_dir).collect()}
    approx = quality.approx_profile_series(spark, small_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.point_id]
        distinct = e.row_count - e.duplicate_start_time - (1 if e.null_start_time else 0)
        assert (r.row_count, r.null_start_time, r.null_value) == (
            e.row_count, e.null_start_time, e.null_value)
        assert abs(r.approx_distinct_start_time - distinct) <= 0.05 * distinct + 1


def test_strict_gap_report_fails_on_bad_time(spark, small_dir):
    with pytest.raises(quality.StrictTimeError):
        quality.gap_report(spark, small_dir, strict=True)
