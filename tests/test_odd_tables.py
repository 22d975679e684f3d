"""Core jobs on the small tables with nulls, repeated lines and repeated keys."""

from __future__ import annotations

import os

import pytest

from quarterhour.plans import metered, prices, quality
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck

CASES = [
    (metered.clean_metered_series, metered.CLEAN_METERED_SERIES_SQL, ["point_id", "ts"]),
    (metered.cleaning_audit, metered.CLEANING_AUDIT_SQL, ["point_id"]),
    (metered.revised_slots, metered.REVISED_SLOTS_SQL, ["point_id", "ts"]),
    (quality.raw_quality_report, quality.RAW_QUALITY_REPORT_SQL, ["point_id"]),
    (prices.clean_prices_monthly, prices.CLEAN_PRICES_MONTHLY_SQL, ["area_id", "year", "month"]),
    (prices.profile_price, prices.PROFILE_PRICE_SQL, ["area_id"]),
]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_sql(spark, odd_dir, job, sql, keys):
    assert assert_same_rows(job(spark, odd_dir), duck(odd_dir).sql(sql), keys) > 0
