"""Batch jobs against their reference SQL, on the shared test tables."""

import pytest

from peerbook.operators import periods
from peerbook.plans import batch_sql, jobs
from compare import assert_same, duck

AS_OF_UTC = "2026-01-15 05:00:00"  # jobs.DEFAULT_AS_OF is 12:00 at UTC+7


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize("job,sql", [
    ("bronze_load", batch_sql.BRONZE_LOAD_SQL),
    ("silver_merge", batch_sql.SILVER_SQL),
    ("trade_time_local", batch_sql.TRADE_TIME_LOCAL_SQL),
    ("dim_fiat", batch_sql.DIM_FIAT_SQL),
    ("dim_asset", batch_sql.DIM_ASSET_SQL),
    ("dim_date", batch_sql.DIM_DATE_SQL),
    ("dim_date_basic", batch_sql.DIM_DATE_BASIC_SQL),
    ("date_profile", batch_sql.DATE_PROFILE_SQL),
    ("gold_daily_fact", batch_sql.DAILY_FACT_SQL),
    ("check_not_null", batch_sql.NULL_COUNTS_SQL),
    ("check_unique_key", batch_sql.DUPLICATE_BATCH_KEYS_SQL),
    ("check_constraints", batch_sql.CONSTRAINT_VIOLATIONS_SQL),
    ("constraint_violation_summary", batch_sql.CONSTRAINT_SUMMARY_SQL),
])
def test_job_matches_sql(spark, mid_dir, con, job, sql):
    df = getattr(jobs, job)(spark, mid_dir)
    assert_same(df, con, sql.replace("{as_of_utc}", AS_OF_UTC))


@pytest.mark.parametrize("job,mode", [
    ("period_today", "latest"), ("period_week_to_date", "latest_week"),
    ("period_month_to_date", "latest_month"), ("period_yesterday", "yesterday"),
    ("period_prev_week", "prev_week"), ("period_prev_month", "prev_month"),
])
def test_periods_match_sql(spark, mid_dir, con, job, mode):
    lo, hi = periods.period_bounds(mode, jobs.DEFAULT_AS_OF)
    df = getattr(jobs, job)(spark, mid_dir)
    assert_same(df, con, batch_sql.time_range_sql(lo, hi))
