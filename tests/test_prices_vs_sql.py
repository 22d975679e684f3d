"""Price jobs against their DuckDB statements, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from quarterhour.plans import prices
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("clean_prices_monthly", prices.CLEAN_PRICES_MONTHLY_SQL, ["area_id", "year", "month"]),
    ("dedupe_prices_keep_last", prices.DEDUPE_PRICES_KEEP_LAST_SQL, ["area_id", "ts"]),
    ("profile_price", prices.PROFILE_PRICE_SQL, ["area_id"]),
    ("price_gap_report", prices.PRICE_GAP_REPORT_SQL, ["source_file"]),
    ("price_missing_hours", prices.PRICE_MISSING_HOURS_SQL, ["source_file", "ts"]),
    ("negative_price_hours_monthly", prices.NEGATIVE_PRICE_HOURS_MONTHLY_SQL,
     ["area_id", "year", "month"]),
    ("month_over_month_price", prices.MONTH_OVER_MONTH_PRICE_SQL, ["area_id", "year", "month"]),
    ("extreme_months_price", prices.EXTREME_MONTHS_PRICE_SQL, ["area_id", "period", "extreme"]),
    ("compare_years_price", prices.COMPARE_YEARS_PRICE_SQL, ["area_id", "month"]),
    ("price_cleaning_audit", prices.PRICE_CLEANING_AUDIT_SQL, ["area_id"]),
    ("ingest_raw_prices", prices.INGEST_RAW_PRICES_SQL, ["source_file", "line_no"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, sql, keys):
    result = getattr(prices, name)(spark, small_dir)
    assert assert_same_rows(result, duck(small_dir).sql(sql), keys) > 0


def test_monthly_prices_written_sorted(spark, small_dir):
    rows = [(r.area_id, r.year, r.month) for r in prices.clean_prices_monthly(spark, small_dir).collect()]
    assert rows == sorted(rows)
    assert not any((y, m) == (2026, 8) for _, y, m in rows)
