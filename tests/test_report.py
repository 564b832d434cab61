"""Report rules on hand-built referral programs (all ids and names are made up for the tests)."""

from __future__ import annotations

import pytest

from refaudit import jobs
from refaudit.operators.cleaning import clean_tables
from refaudit.plans.report import enriched_referrals, fan_out_report, referral_report
from refaudit.schemas import RAW_SCHEMAS, TABLES
from tests.oracle import rows_of

STATUSES = [(1, "Menunggu", "2024-03-07T09:00:00Z"), (2, "Berhasil", "2024-03-07T10:07:00Z"),
            (3, "Tidak Berhasil", "2024-03-07T11:00:00Z")]
REWARDS = [(1, "10 days", "2024-03-11T00:00:00Z", 1)]


def referral(rid, *, at="2025-06-10T03:00:00Z", reward=1, source="Draft Transaction", referrer="u1", tx="t1",
             status=2, referee="e1"):
    return (at, rid, referee, "name", "phone", reward, source, referrer, tx, "2025-06-11T00:00:00Z", status)


def program(spark, referrals, *, tx=None, users=None, logs=None, leads=None):
    rows = {
        "user_referrals": referrals,
        "user_referral_statuses": STATUSES,
        "referral_rewards": REWARDS,
        "paid_transactions": tx if tx is not None else [
            ("t1", "PAID", "2025-06-10T05:00:00.250Z", "CLUB", "Asia/Jakarta", "NEW")],
        "user_logs": users if users is not None else [
            (1, "u1", "n", "p", "CLUB", "Asia/Jakarta", "2026-01-01", "false")],
        "user_referral_logs": logs if logs is not None else [(1, "r1", None, "2025-06-10T06:00:00Z", "TRUE")],
        "lead_log": leads if leads is not None else [],
    }
    return clean_tables({n: spark.createDataFrame(rows[n], RAW_SCHEMAS[n]) for n in TABLES})


def verdicts(spark, referrals, **kw):
    rows = enriched_referrals(program(spark, referrals, **kw)).collect()
    return {r.referral_id: r for r in rows}


def test_valid_success_and_each_broken_condition(spark):
    ok = verdicts(spark, [referral("r1")])["r1"]
    assert ok.valid_success and ok.is_business_logic_valid
    broken = {
        "no reward": dict(referrals=[referral("r1", reward=None)]),
        "pending": dict(referrals=[referral("r1", status=1)]),
        "no payment": dict(referrals=[referral("r1", tx=None)]),
        "refunded": dict(referrals=[referral("r1")], tx=[("t1", "REFUNDED", "2025-06-10T05:00:00Z", "C", "Asia/Jakarta", "NEW")]),
        "rejoin": dict(referrals=[referral("r1")], tx=[("t1", "PAID", "2025-06-10T05:00:00Z", "C", "Asia/Jakarta", "REJOIN")]),
        "paid before": dict(referrals=[referral("r1")], tx=[("t1", "PAID", "2025-06-10T01:00:00Z", "C", "Asia/Jakarta", "NEW")]),
        "next month": dict(referrals=[referral("r1")], tx=[("t1", "PAID", "2025-07-10T01:00:00Z", "C", "Asia/Jakarta", "NEW")]),
        "expired": dict(referrals=[referral("r1")], users=[(1, "u1", "n", "p", "C", "Asia/Jakarta", "2025-12-08", "false")]),
        "deleted": dict(referrals=[referral("r1")], users=[(1, "u1", "n", "p", "C", "Asia/Jakarta", "2026-01-01", "true")]),
        "not granted": dict(referrals=[referral("r1")], logs=[(1, "r1", None, "2025-06-10T06:00:00Z", "no")]),
    }
    for why, kw in broken.items():
        row = verdicts(spark, **kw)["r1"]
        assert not row.valid_success, why
        assert row.is_business_logic_valid is False, why


def test_leads_are_looked_up_for_the_log(spark):
    """Referral rows take part in no join by lead, and only lead referrals get their log's lead."""
    leads = [(2, "L1", "Online", "2025-06-02T00:00:00Z", None, "Asia/Makassar", "Deal"), (1, "L1", "Offline", "2025-06-01T00:00:00Z", None, "Asia/Jayapura", "Fresh")]
    logs = [(i, f"r{i}", lead, "2025-06-10T06:00:00Z", "TRUE") for i, lead in enumerate(["L1", "L1", "L2", None])]
    referrals = [referral(f"r{i}", source=s, tx=None) for i, s in enumerate(["Lead", "User Sign Up", "Lead", "Lead"])]
    df = enriched_referrals(program(spark, referrals, logs=logs, leads=leads))
    found = {r.referral_id: (r.referral_source_category, r.lead_found, r.lead_zone, r.source_transaction_id) for r in df.collect()}
    assert found == {"r0": ("Offline", True, "Asia/Jayapura", "L1"), "r1": ("Online", False, None, "L1"), "r2": (None, False, None, "L2"), "r3": (None, False, None, None)}
    plan = df.select("referral_id", "lead_found")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_lead = next(i for i, line in enumerate(plan) if "Join LeftOuter" in line and "isnotnull(source_transaction_id" in line)
    below = [line for line in plan[by_lead:] if line.index(line.lstrip(" :+-")) > plan[by_lead].index("Join")]
    assert below and not [line for line in below if "referral_at" in line]


def test_only_needed_columns_and_repeats_are_shuffled(spark):
    plan = referral_report(program(spark, [referral("r1")]))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # Names and phones tell repeated rows apart; no join needs them.
    assert not [line for line in plan if "referee_phone" in line and ("Join" in line or "xxhash64" in line)]
    # One aggregation for each table: no repeats are removed where a maximum ignores them anyway.
    assert sum("Aggregate [" in line for line in plan) == len(TABLES)


def test_repeated_log_member_and_lead_rows_change_nothing(spark):
    log, user = (1, "r1", "l1", "2025-06-10T06:00:00Z", "TRUE"), (1, "u1", "n", "p", "C", "Asia/Jakarta", "2026-01-01", "false")
    lead = (1, "l1", "Online", "2025-06-01T00:00:00Z", "C", "Asia/Jakarta", "Fresh")
    refs = [referral("r1", source="Lead"), referral("r2", source="Lead", tx=None, referrer=None)]
    once = program(spark, refs, logs=[log], users=[user], leads=[lead])
    twice = program(spark, refs * 2, logs=[log] * 2, users=[user] * 2, leads=[lead] * 2)
    assert rows_of(enriched_referrals(once)) == rows_of(enriched_referrals(twice))


def test_expiry_on_the_as_of_date_is_enough(spark):
    row = verdicts(spark, [referral("r1")], users=[(1, "u1", "n", "p", "C", "Asia/Jakarta", "2025-12-09", "false")])["r1"]
    assert row.is_business_logic_valid


def test_pending_without_payment_is_valid_and_never_null(spark):
    rows = verdicts(spark, [referral("r1", reward=None, status=1, tx=None, referrer=None),
                            referral("r2", reward=None, status=3, tx="t1")])
    assert rows["r1"].is_business_logic_valid is True
    assert rows["r2"].paid_without_reward and rows["r2"].is_business_logic_valid is False


def test_equal_times_flag_nothing(spark):
    rows = verdicts(spark, [referral("r1", reward=None, status=1)],
                    tx=[("t1", "PAID", "2025-06-10T03:00:00Z", "C", "Asia/Jakarta", "NEW")])
    r = rows["r1"]
    assert not r.paid_without_reward and not r.transaction_before_referral and r.is_business_logic_valid


def test_unknown_status_with_reward(spark):
    r = verdicts(spark, [referral("r1", status=9)])["r1"]
    assert r.referral_status is None and r.reward_without_success and not r.is_business_logic_valid


def test_wall_clock_order_can_invert_when_daylight_saving_ends(spark):
    # 05:45 UTC is 01:45 EDT; 06:15 UTC is 01:15 EST on 2024-11-03 in New York.
    rows = verdicts(spark, [referral("r1", at="2024-11-03T05:45:00Z", reward=None, status=1)],
                    tx=[("t1", "PAID", "2024-11-03T06:15:00Z", "C", "America/New_York", "NEW")])
    assert rows["r1"].transaction_before_referral is True


def test_zone_choice_lead_with_null_zone(spark):
    leads = [(1, "L1", "Online", "2024-01-01T00:00:00.000Z", "C", None, "Fresh"),
             (2, "L1", "Offline", "2024-01-01T00:00:00.000Z", "C", "Asia/Makassar", "Warm")]
    logs = [(1, "r1", "L1", "2025-06-10T06:00:00Z", "FALSE")]
    r = verdicts(spark, [referral("r1", source="Lead", tx=None, reward=None, status=1)], logs=logs, leads=leads)["r1"]
    assert r.zone_origin == "lead" and r.effective_timezone is None and r.local_referral_at is None
    assert r.referral_source_category == "Online"


def test_report_has_one_row_per_referral_and_fan_out_multiplies(spark):
    users = [(1, "u1", "n", "p", "C", "Asia/Jakarta", "2026-01-01", "false"),
             (2, "u1", "n", "p", "C", "Asia/Jakarta", "2026-02-01", "false")]
    logs = [(1, "r1", None, "2025-06-10T06:00:00Z", "TRUE"), (2, "r1", "L9", "2025-06-10T06:00:00Z", "FALSE")]
    cleaned = program(spark, [referral("r1")], users=users, logs=logs)
    report = referral_report(cleaned).collect()
    assert len(report) == 1
    assert str(report[0].referrer_membership_expired.date()) == "2026-02-01"
    assert fan_out_report(cleaned).count() == 4


def test_report_plan_stays_in_the_jvm(spark):
    cleaned = program(spark, [referral("r1")])
    plan = referral_report(cleaned)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_the_report_reads_the_referrals_once(spark, small_dir):
    plan = jobs.referral_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet [referral_at") == 1
