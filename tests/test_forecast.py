"""Learned scores and grant alerts: who is scored, score ranges, and alerts against a batch answer."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from refaudit.operators.cleaning import clean_tables
from refaudit.operators.versions import version_key
from refaudit.plans import forecast
from refaudit.plans.report import enriched_referrals
from refaudit.schemas import RAW_SCHEMAS
from refaudit.sources.tables import read_tables
from refaudit.streaming import common, grant_alerts


def cleaned(spark, small_dir):
    return clean_tables(read_tables(spark, small_dir))


def test_open_leads_are_scored(spark, small_dir):
    c = cleaned(spark, small_dir)
    scored, auc = forecast.score_open_leads(c["lead_log"], c["user_referral_logs"])
    got = scored.collect()
    assert all(0.0 <= r.deal_probability <= 1.0 for r in got)
    ended = c["lead_log"].where(F.col("current_status").isin("Deal", "Lost")).select("lead_id").distinct()
    open_ids = {r.lead_id for r in c["lead_log"].where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
                .join(ended, "lead_id", "left_anti").collect()}
    assert {r.lead_id for r in got} == open_ids
    assert auc is None or 0.0 <= auc <= 1.0


def test_pending_referrals_are_forecast(spark, small_dir):
    e = enriched_referrals(cleaned(spark, small_dir))
    scored, auc = forecast.forecast_pending(e)
    got = scored.collect()
    assert all(0.0 <= r.success_probability <= 1.0 for r in got)
    assert all(r.predicted_success == (r.success_probability >= 0.5) for r in got)
    latest = e.groupBy("referral_id").agg(F.max_by("referral_status", version_key()).alias("s"))
    still_pending = {r.referral_id for r in latest.where(F.col("s") == "Menunggu").collect()}
    assert {r.referral_id for r in got} == still_pending


def test_referrals_are_looked_up_once_for_the_forecast(spark, small_dir):
    features = forecast.referral_features(enriched_referrals(cleaned(spark, small_dir)))
    plan = features._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation [referral_at" in line for line in plan) == 1


def test_grant_alerts_match_a_batch_join(spark, small_dir, scratch):
    c = cleaned(spark, small_dir)
    e = enriched_referrals(c)
    verdicts = grant_alerts.current_verdicts(e)
    stream = common.table_stream(spark, small_dir, "user_referral_logs")
    alerts = grant_alerts.run(spark, stream, verdicts, f"{scratch}/alerts")
    grants = c["user_referral_logs"].where(F.col("is_reward_granted") & F.col("user_referral_id").isNotNull())
    valid = {r.user_referral_id for r in verdicts.where("is_business_logic_valid").collect()}
    expected = {r.id for r in grants.collect() if r.user_referral_id not in valid}
    assert {r.log_id for r in alerts.collect()} == expected


def test_no_model_without_both_outcomes(spark):
    # Made-up leads for the test: none ever reaches a deal.
    rows = [(1, "L1", "Online", "2024-01-01T00:00:00.000Z", "C", "Asia/Jakarta", "Fresh"),
            (2, "L1", "Online", "2024-01-02T00:00:00.000Z", "C", "Asia/Jakarta", "Lost"),
            (3, "L2", "Offline", "2024-01-01T00:00:00.000Z", "C", "Asia/Jakarta", "Warm")]
    leads = clean_tables({"lead_log": spark.createDataFrame(rows, RAW_SCHEMAS["lead_log"])})["lead_log"]
    logs = spark.createDataFrame([], RAW_SCHEMAS["user_referral_logs"])
    scored, auc = forecast.score_open_leads(leads, logs)
    got = scored.collect()
    assert auc is None and [r.lead_id for r in got] == ["L2"] and got[0].deal_probability is None


def test_scores_in_a_session_that_observed_a_table(spark):
    # Made-up leads for the test: a third each reaches a deal, is lost and stays open.
    rows = [
        (2 * i + step, f"L{i}", "Online", f"2024-01-0{step + 1}T00:00:00.000Z", "C", "Asia/Jakarta", status)
        for i in range(90) for step, status in enumerate(("Fresh", ("Deal", "Lost", "Warm")[i % 3]))
    ]
    leads = clean_tables({"lead_log": spark.createDataFrame(rows, RAW_SCHEMAS["lead_log"])})["lead_log"]
    seen = Observation()
    leads.observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 180}
    scored, auc = forecast.score_open_leads(leads, spark.createDataFrame([], RAW_SCHEMAS["user_referral_logs"]))
    assert auc is not None
    assert {r.lead_id for r in scored.collect() if 0 <= r.deal_probability <= 1} == {f"L{i}" for i in range(2, 90, 3)}


def test_referrals_are_forecast_in_a_session_that_observed_a_table(spark):
    # Made-up referrals for the test: each starts as pending; a third each succeeds, fails and stays pending.
    first = spark.range(90).select(
        F.concat(F.lit("R"), "id").alias("referral_id"), F.lit("Menunggu").alias("referral_status"), F.col("id").alias("n"),
        F.lit("Lead").alias("referral_source"), F.timestamp_seconds(F.col("id")).alias("updated_at"), F.col("id").alias("user_referral_status_id"),
        F.timestamp_seconds(F.lit(0)).alias("referral_at"), F.timestamp_seconds(F.col("id") * 3600).alias("transaction_at"),
        F.lit(True).alias("transaction_matched"), F.lit("PAID").alias("transaction_status"), F.lit("NEW").alias("transaction_type"),
        F.lit(1).alias("referral_reward_id"), F.lit("T").alias("transaction_id"), F.lit("A").alias("referrer_id"), F.lit("B").alias("referee_id"),
        F.lit("N").alias("referee_name"), F.lit("P").alias("referee_phone"),
        F.lit(True).alias("referrer_found"), F.lit(False).alias("referrer_is_deleted"), F.col("id").alias("log_rows"), F.lit(True).alias("lead_found"),
    )
    ended = first.where("n % 3 < 2").withColumns({
        "referral_status": F.when(F.col("n") % 3 == 0, "Berhasil").otherwise("Tidak Berhasil"), "updated_at": F.timestamp_seconds(F.col("n") + 1000),
    })
    seen = Observation()
    first.observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 90}
    scored, auc = forecast.forecast_pending(first.unionByName(ended))
    assert auc is not None
    assert {r.referral_id for r in scored.collect() if 0 <= r.success_probability <= 1} == {f"R{i}" for i in range(2, 90, 3)}
