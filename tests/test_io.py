"""CSV in and out, and declared-schema reads (all values are made up for the tests)."""

from __future__ import annotations

import os

import pytest
from refaudit.sources.tables import SchemaMismatch, ingest_report, read_table
from refaudit.schemas import RAW_SCHEMAS


def test_declared_schema_and_ingest_isolation(spark, scratch):
    folder = f"{scratch}/data"
    spark.createDataFrame([(1, "x", "2024-01-01")], RAW_SCHEMAS["user_referral_statuses"]) \
        .write.parquet(f"{folder}/user_referral_statuses.parquet")
    spark.createDataFrame([("1", "x")], "id string, other string").write.parquet(f"{folder}/referral_rewards.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "referral_rewards", validate=True)
    assert read_table(spark, folder, "lead_log", missing_ok=True).count() == 0
    report = {r.table_name: r for r in ingest_report(spark, folder).collect()}
    assert len(report) == 7
    assert (report["user_referral_statuses"].row_count, report["user_referral_statuses"].error) == (1, None)
    assert report["referral_rewards"].row_count is None and report["referral_rewards"].error
    assert report["user_referrals"].error


def test_a_missing_column_stops_the_job(spark, small_dir, scratch):
    import pytest

    from refaudit import jobs
    from refaudit.sources.tables import SchemaMismatch, read_table

    read_table(spark, small_dir, "user_logs").drop("homeclub").write.parquet(f"{scratch}/user_logs.parquet")
    with pytest.raises(SchemaMismatch, match="homeclub"):
        jobs.member_latest_snapshot(spark, scratch)


def test_written_tables_of_two_inputs_stay_apart(spark, small_dir, scratch):
    from refaudit import jobs
    from refaudit.sources.tables import read_table

    read_table(spark, small_dir, "lead_log").limit(5).write.parquet(f"{scratch}/lead_log.parquet")
    first = jobs.clean_lead_log(spark, small_dir)
    rows = first.count()
    assert jobs.clean_lead_log(spark, scratch).count() <= 5
    assert first.count() == rows
