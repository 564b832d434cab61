"""Cleaning policies on small tables built here, with repeats and nulls."""

from __future__ import annotations

import datetime as dt

import pytest

from refaudit.operators.cleaning import (
    clean_table, cleaning_audit, column_name_map, duplicate_row_counts, normalize_column_names, split_quarantine,
)
from refaudit.schemas import RAW_SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_rewards_coerce_then_dedupe_then_drop(spark):
    rows = [(2, "14 days", "2024-03-11T00:41:00Z", 1), (2, "14", "2024-03-11T00:41:00Z", 1),
            (4, "none", "2024-03-11T02:03:00Z", 1), (6, "-3 days", "2024-03-11T03:25:00Z", None),
            (5, " 5 Days ", "2024-03-11T02:44:00Z", 2)]
    out = sorted(tuple(r) for r in clean_table(table(spark, "referral_rewards", rows), "referral_rewards").collect())
    assert out == [(2, 14, dt.datetime(2024, 3, 11, 0, 41), 1), (5, 5, dt.datetime(2024, 3, 11, 2, 44), 2)]


def test_referrals_keep_versions_and_drop_missing_keys(spark):
    base = ("2024-05-01T05:17:31Z", "r1", "e1", "n", "p", None, "Lead", "u1", None, "2024-05-02T00:00:00Z", 1)
    same_instant = ("2024-05-01T12:17:31+07:00",) + base[1:]
    later = base[:9] + ("2024-05-03T00:00:00Z", 2)
    no_source = base[:6] + (None,) + base[7:]
    bad_time = ("2024-02-30T00:00:00Z",) + base[1:]
    df = table(spark, "user_referrals", [base, base, same_instant, later, no_source, bad_time])
    out = clean_table(df, "user_referrals").collect()
    assert len(out) == 2
    assert {r.user_referral_status_id for r in out} == {1, 2}


def test_logs_drop_only_when_first_two_columns_null(spark):
    rows = [(None, None, "x", "2024-01-01", "TRUE"), (1, None, None, None, None), (None, "r", None, None, " TRUE")]
    out = clean_table(table(spark, "user_referral_logs", rows), "user_referral_logs").collect()
    assert len(out) == 2
    assert sorted((r.is_reward_granted for r in out), key=str) == [False, True]


def test_user_logs_flag_is_not_trimmed(spark):
    rows = [(1, "u", "n", "p", "C", "Asia/Jakarta", "2025-12-09", " true"),
            (2, "u", "n", "p", "C", "Asia/Jakarta", "2025-12-09T00:00:00Z", "TRUE"),
            (3, "u", "n", "p", "C", "Asia/Jakarta", "09/12/2025", "true")]
    out = {r.id: r for r in clean_table(table(spark, "user_logs", rows), "user_logs").collect()}
    assert set(out) == {1, 2}
    assert out[1].is_deleted is False and out[2].is_deleted is True
    assert out[1].membership_expired_date == dt.datetime(2025, 12, 9)


def test_audit_counts_add_up(spark):
    rows = [(1, "Menunggu", "2024-03-07T09:00:00Z"), (1, "Menunggu", "2024-03-07T09:00:00Z"),
            (2, None, "2024-03-07T09:00:00Z"), (3, "Berhasil", "bad")]
    audit = cleaning_audit({"user_referral_statuses": table(spark, "user_referral_statuses", rows)}).first()
    assert (audit.rows_in, audit.repeats_removed, audit.null_policy_dropped, audit.rows_out) == (4, 1, 2, 1)
    assert audit.rows_in == audit.repeats_removed + audit.null_policy_dropped + audit.rows_out
    dup = duplicate_row_counts({"s": table(spark, "user_referral_statuses", rows)}).first()
    assert (dup.rows, dup.distinct_rows, dup.repeat_rows, dup.max_copies) == (4, 3, 1, 2)


def test_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Reward Value ` int, `reward_value` int, `Other Name` int")
    names = {r.raw_name: (r.clean_name, r.collides) for r in column_name_map(spark, {"t": df}).collect()}
    assert names[" Reward Value "] == ("reward_value", True)
    assert names["Other Name"] == ("other_name", False)
    with pytest.raises(ValueError):
        normalize_column_names(df)


def test_quarantine_reasons_in_order(spark):
    good = ("2024-05-01T05:17:31Z", "r1", None, None, None, None, "Lead", None, None, "2024-05-02T00:00:00Z", 1)
    bad = ("2024-05-03T00:00:00Z", None, None, None, None, None, "lead", None, None, "2024-05-02T00:00:00Z", 9)
    accepted, rejected = split_quarantine(table(spark, "user_referrals", [good, bad, bad]))
    assert accepted.count() == 1
    reasons = [r.reasons for r in rejected.collect()]
    assert reasons == [["missing_referral_id", "unknown_source", "unknown_status", "updated_before_referral"]] * 2
