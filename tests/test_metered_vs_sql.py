"""Cleaning jobs against their DuckDB statements, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from quarterhour.plans import metered
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("dedupe_keep_last", metered.DEDUPE_KEEP_LAST_SQL, ["point_id", "ts"]),
    ("drop_bad_rows", metered.DROP_BAD_ROWS_SQL, ["point_id", "ts"]),
    ("iqr_fences", metered.IQR_FENCES_SQL, ["point_id"]),
    ("flag_outliers", metered.FLAG_OUTLIERS_SQL, ["point_id", "ts"]),
    ("interpolate_linear", metered.INTERPOLATE_LINEAR_SQL, ["point_id", "ts"]),
    ("time_grid", metered.TIME_GRID_SQL, ["point_id", "ts"]),
    ("fill_gaps", metered.FILL_GAPS_SQL, ["point_id", "ts"]),
    ("gap_runs", metered.GAP_RUNS_SQL, ["point_id", "gap_start"]),
    ("series_coverage", metered.SERIES_COVERAGE_SQL, ["point_id"]),
    ("revised_slots", metered.REVISED_SLOTS_SQL, ["point_id", "ts"]),
    ("cleaning_audit", metered.CLEANING_AUDIT_SQL, ["point_id"]),
    ("clean_metered_series", metered.CLEAN_METERED_SERIES_SQL, ["point_id", "ts"]),
    ("ingest_raw_readings", metered.INGEST_RAW_READINGS_SQL, ["source_file", "line_no"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, sql, keys):
    result = getattr(metered, name)(spark, small_dir)
    n = assert_same_rows(result, duck(small_dir).sql(sql), keys)
    assert n > 0
