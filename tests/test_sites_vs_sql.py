"""Site and area measures against their DuckDB statements, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from quarterhour.plans import sites
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("align_series", sites.ALIGN_SERIES_SQL, ["site_id", "ts"]),
    ("supply_balance", sites.SUPPLY_BALANCE_SQL, ["site_id", "ts"]),
    ("kpi_summary", sites.KPI_SUMMARY_SQL, ["site_id"]),
    ("yearly_kpi_summary", sites.YEARLY_KPI_SUMMARY_SQL, ["site_id", "year"]),
    ("filter_period", sites.FILTER_PERIOD_SQL, ["site_id"]),
    ("weekday_weekend_profile", sites.WEEKDAY_WEEKEND_PROFILE_SQL, ["site_id", "day_type"]),
    ("hourly_profile", sites.HOURLY_PROFILE_SQL, ["site_id", "hour"]),
    ("seasonal_self_sufficiency", sites.SEASONAL_SELF_SUFFICIENCY_SQL, ["site_id", "month"]),
    ("monthly_self_sufficiency", sites.MONTHLY_SELF_SUFFICIENCY_SQL, ["site_id", "year", "month"]),
    ("area_monthly_self_sufficiency", sites.AREA_MONTHLY_SELF_SUFFICIENCY_SQL,
     ["area_id", "year", "month"]),
    ("rolling_average", sites.ROLLING_AVERAGE_SQL, ["site_id", "date"]),
    ("rolling_balance", sites.ROLLING_BALANCE_SQL, ["site_id", "date"]),
    ("month_over_month_self_sufficiency", sites.MONTH_OVER_MONTH_SELF_SUFFICIENCY_SQL,
     ["site_id", "year", "month"]),
    ("largest_swings", sites.LARGEST_SWINGS_SQL, ["site_id", "rank"]),
    ("extreme_months_self_sufficiency", sites.EXTREME_MONTHS_SELF_SUFFICIENCY_SQL,
     ["site_id", "period", "extreme"]),
    ("compare_years_self_sufficiency", sites.COMPARE_YEARS_SQL, ["site_id", "month"]),
    ("recurring_surplus", sites.RECURRING_SURPLUS_SQL, ["site_id", "month"]),
    ("join_monthly_price", sites.JOIN_MONTHLY_PRICE_SQL, ["site_id", "year", "month"]),
    ("price_comovement", sites.PRICE_COMOVEMENT_SQL, ["site_id", "year", "month"]),
    ("monthly_ss_vs_price", sites.MONTHLY_SS_VS_PRICE_SQL, ["site_id", "year", "month"]),
    ("area_balance_by_slot", sites.AREA_BALANCE_BY_SLOT_SQL, ["area_id", "ts"]),
    ("daily_energy", sites.DAILY_ENERGY_SQL, ["point_id", "date"]),
    ("local_day_slot_counts", sites.LOCAL_DAY_SLOT_COUNTS_SQL, ["point_id", "date"]),
    ("forecast_backtest", sites.FORECAST_BACKTEST_SQL, ["site_id", "h"]),
    ("measures_for_period", sites.MEASURES_FOR_PERIOD_SQL, ["site_id", "measure", "period"]),
    ("monthly_point_summary", sites.MONTHLY_POINT_SUMMARY_SQL, ["point_id", "year", "month"]),
]

MAY_BE_EMPTY = {"recurring_surplus", "largest_swings"}


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, sql, keys):
    result = getattr(sites, name)(spark, small_dir)
    n = assert_same_rows(result, duck(small_dir).sql(sql), keys, rel=1e-7, abs_=1e-7)
    assert n > 0 or name in MAY_BE_EMPTY
