"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from refaudit import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["audit_sample_by_verdict", "referrer_rank_by_month"])
def test_top_k_windows_limit_each_task_before_the_shuffle(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert len(re.findall("WindowGroupLimit", plan)) >= 2  # partial (per task) and final


def test_leaderboard_is_a_bounded_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(jobs.referrer_leaderboard(spark, small_dir))


def test_profile_scans_each_table_once(spark, small_dir):
    plan = plan_of(jobs.profile_raw_tables(spark, small_dir))
    assert len(re.findall(r"FileScan parquet", plan)) == 7


@pytest.mark.parametrize("name", [
    "referral_report", "referral_rule_flags", "monthly_referral_funnel", "referral_log_summary",
    "referential_integrity_report", "profile_raw_tables", "cleaning_audit", "referral_latest_state",
])
def test_plans_stay_in_the_jvm_without_pairs(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.timezone_validity_report(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s.count(":") == 1 for s in schemas)
