"""Runnable jobs: one function per result, each taking (spark, data_dir).

`data_dir` is the folder holding the seven raw tables as `<name>.parquet`.
Every function returns a lazy DataFrame; jobs whose purpose includes writing a
table write it into the session's workspace folder (see refaudit.session) and
return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refaudit import session
from refaudit.config import SOURCE_LEAD, STATUS_SUCCESS, AuditConfig
from refaudit.functions.instants import parse_instant
from refaudit.functions.text import title_case
from refaudit.functions.zones import is_valid_zone, utc_offset_minutes
from refaudit.operators import cleaning, drift, lookups, profiling, sketches, versions
from refaudit.operators.graph import connected_components
from refaudit.operators.quantiles import nearest_rank_percentiles
from refaudit.operators.rules import RULE_COLUMNS
from refaudit.plans import activity, analytics, audit_run, backfill, bursts, follow_up, forecast, incremental, refresh
from refaudit.plans import report as report_plan
from refaudit.schemas import RAW_SCHEMAS, TABLES
from refaudit.sources import csv
from refaudit.streaming import common as stream_common
from refaudit.streaming import daily_counts, grant_alerts, log_state, upsert
from refaudit.sources.manifest import run_folder
from refaudit.sources.tables import ingest_report, read_table, read_tables, table_path
from refaudit.tables import output_path, write_table

CONFIG = AuditConfig()
log = logging.getLogger(__name__)


def _raw(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    session.prepare(spark)
    return read_tables(spark, data_dir, names or TABLES)


def _cleaned(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return cleaning.clean_tables(_raw(spark, data_dir, *names))


def _report_config(raw: dict[str, DataFrame]) -> AuditConfig:
    return report_plan.with_hot_referrers(CONFIG, raw["user_referrals"])


def _clean_one(spark: SparkSession, data_dir: str, name: str, job: str) -> DataFrame:
    """Clean one table, write it, and write (and log) how many rows each step removed.

    The counts are taken while the table is written.
    """
    raw = _raw(spark, data_dir, name)[name]
    cleaned, seen = cleaning.clean_counted(raw, name)
    folder = _run_folder(spark, job, data_dir)
    written = write_table(cleaned, f"{folder}/{name}")
    counts = cleaning.removed_counts(seen.get)
    write_table(spark.createDataFrame([counts]), f"{folder}/counts")
    log.info("%s: %s", name, ", ".join(f"{k} {v}" for k, v in counts.items()))
    return written


# --- cleaning ----------------------------------------------------------------

def clean_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned referral rows, written to the workspace (later versions stay separate rows)."""
    return _clean_one(spark, data_dir, "user_referrals", "clean_referrals")


def clean_paid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payments: parsed instant, no repeats, no row with a missing value."""
    return _clean_one(spark, data_dir, "paid_transactions", "clean_paid_transactions")


def clean_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned member snapshots: parsed expiry and deletion flag, complete rows only."""
    return _clean_one(spark, data_dir, "user_logs", "clean_user_logs")


def clean_referral_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned processing log: parsed instants and grant flags, partial nulls kept."""
    return _clean_one(spark, data_dir, "user_referral_logs", "clean_referral_logs")


def clean_lead_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lead history: parsed instants, partial nulls kept."""
    return _clean_one(spark, data_dir, "lead_log", "clean_lead_log")


def clean_referral_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reward catalogue: reward text as days, complete rows only."""
    return _clean_one(spark, data_dir, "referral_rewards", "clean_referral_rewards")


def clean_referral_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned status catalogue: parsed instants, complete rows only."""
    return _clean_one(spark, data_dir, "user_referral_statuses", "clean_referral_statuses")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows in, repeats removed, rows dropped for nulls, rows out, null cells."""
    return cleaning.cleaning_audit(_raw(spark, data_dir))


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored table: exact repeats and the largest number of copies of one row."""
    return cleaning.duplicate_row_counts(_raw(spark, data_dir))


def column_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored column name, its standard form and whether it collides."""
    session.prepare(spark)
    stored = {n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet") for n in TABLES}
    return cleaning.column_name_map(spark, stored)


def instant_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instant column: parsed, missing and failing values with the smallest failure."""
    return cleaning.instant_parse_audit(_raw(spark, data_dir))


def referral_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw referral rows failing a check, each with every reason; accepted rows go to a clean table."""
    raw = _raw(spark, data_dir, "user_referrals")["user_referrals"]
    accepted, rejected = cleaning.split_quarantine(raw)
    write_table(accepted, f"{_run_folder(spark, 'referral_quarantine', data_dir)}/accepted")
    return write_table(rejected, f"{_run_folder(spark, 'referral_quarantine', data_dir)}/quarantined")


def ingest_referral_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: row and declared column counts, or why it failed to load."""
    session.prepare(spark)
    return ingest_report(spark, data_dir)


# --- report ------------------------------------------------------------------

def referral_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned referral: lookups, source category and the rule verdict."""
    raw = _raw(spark, data_dir)
    return report_plan.referral_report(cleaning.clean_tables(raw), _report_config(raw))


def referral_report_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with one row per distinct referrer state and logged source."""
    raw = _raw(spark, data_dir)
    return report_plan.fan_out_report(cleaning.clean_tables(raw), _report_config(raw))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return report_plan.enriched_referrals(cleaning.clean_tables(raw), _report_config(raw))


# --- per-row lookups ---------------------------------------------------------

def referral_status_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned referral row: status label and reward days, keys aligned as integers."""
    c = _cleaned(spark, data_dir, "user_referrals", "user_referral_statuses", "referral_rewards")
    df = lookups.with_status_reward(c["user_referrals"], c["user_referral_statuses"], c["referral_rewards"])
    return df.select(
        "referral_id", "updated_at", "user_referral_status_id", "referral_status", "referral_reward_id",
        "reward_value", "is_rewarded",
    )


def rewarded_without_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral rows that carry a reward although their status is not success."""
    df = referral_status_reward(spark, data_dir)
    return df.where(F.col("is_rewarded") & ~F.col("referral_status").eqNullSafe(STATUS_SUCCESS)).select(
        "referral_id", "user_referral_status_id", "referral_status", "referral_reward_id", "reward_value"
    )


def referral_transaction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned referral row: the fields of the payment it names, if that payment exists."""
    c = _cleaned(spark, data_dir, "user_referrals", "paid_transactions")
    df = lookups.with_transaction(c["user_referrals"], c["paid_transactions"])
    return df.select(
        "referral_id", "transaction_id", "transaction_matched", "transaction_status", "transaction_at",
        "timezone_transaction", "transaction_type",
    )


def member_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every member: the cleaned snapshot with the highest id."""
    return lookups.member_latest(_cleaned(spark, data_dir, "user_logs")["user_logs"])


def referral_referrer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned referral row: the referrer's expiry, deletion flag and zone, strict defaults."""
    c = _cleaned(spark, data_dir, "user_referrals", "user_logs")
    df = lookups.with_referrer(c["user_referrals"], c["user_logs"], CONFIG)
    return df.select(
        "referral_id", "referrer_id", "referrer_found", "referrer_membership_expired", "referrer_is_deleted",
        "referrer_timezone",
    )


def referral_log_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned referral row: the smallest logged source id and the number of distinct ones."""
    c = _cleaned(spark, data_dir, "user_referrals", "user_referral_logs")
    df = lookups.with_log_rollup(c["user_referrals"], c["user_referral_logs"])
    return df.select("referral_id", "source_transaction_id", F.col("distinct_sources").cast("long"))


def referral_grant_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned referral row: its log rows, granted rows and whether the reward was granted."""
    c = _cleaned(spark, data_dir, "user_referrals", "user_referral_logs")
    df = lookups.with_log_rollup(c["user_referrals"], c["user_referral_logs"])
    return df.select(
        "referral_id", F.col("log_rows").cast("long"), F.col("granted_rows").cast("long"), "referee_reward_granted"
    )


def first_lead_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every lead, its lowest-id row and its number of rows."""
    return lookups.first_lead_rows(_cleaned(spark, data_dir, "lead_log")["lead_log"])


def referral_source_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned referral row: Online, Offline, or the category of the lead its log names."""
    c = _cleaned(spark, data_dir, "user_referrals", "user_referral_logs", "lead_log")
    df = lookups.with_log_rollup(c["user_referrals"], c["user_referral_logs"])
    df = lookups.with_first_lead(df, c["lead_log"])
    return df.select(
        "referral_id", "referral_source", "source_transaction_id",
        lookups.source_category().alias("referral_source_category"),
    )


def referral_source_category_by_referee(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source category with a lead referral's lead found by its referee id."""
    c = _cleaned(spark, data_dir, "user_referrals", "lead_log")
    df = lookups.with_first_lead(c["user_referrals"], c["lead_log"], lead_key="referee_id")
    return df.select(
        "referral_id", "referee_id", "referral_source", lookups.source_category().alias("referral_source_category")
    )


def referral_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned referral row: governing zone, its origin, local times and local months."""
    return _enriched(spark, data_dir).select(
        "referral_id", "effective_timezone", "zone_origin", "local_referral_at", "local_transaction_at",
        "referral_month", "transaction_month",
    )


def referee_name_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referee name and phone text in Unicode title case, per cleaned referral row."""
    refs = _cleaned(spark, data_dir, "user_referrals")["user_referrals"]
    return refs.select(
        "referral_id", title_case("referee_name").alias("referee_name"),
        title_case("referee_phone").alias("referee_phone"),
    )


def referral_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report row: every business rule as a flag, and the verdict."""
    return _enriched(spark, data_dir).select("referral_id", *RULE_COLUMNS, "is_business_logic_valid")


# --- analyses of the report ---------------------------------------------------

def monthly_referral_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month and source category: referrals, successes, rewards, valid verdicts, reward days."""
    return analytics.monthly_funnel(_enriched(spark, data_dir))


def referrer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 referrers with the most valid referrals."""
    return analytics.referrer_leaderboard(_enriched(spark, data_dir))


def reward_liability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward days promised per month, split by verdict."""
    return analytics.reward_liability(_enriched(spark, data_dir))


def referrer_reward_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referrer and month: reward days promised, backed by valid referrals, and granted."""
    return analytics.referrer_reward_ledger(_enriched(spark, data_dir))


def club_referral_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club of the matched payment: paid new memberships and valid referrals."""
    return analytics.club_performance(_enriched(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts for a validation run."""
    raw = _raw(spark, data_dir)
    cleaned = cleaning.clean_tables(raw)
    report = report_plan.referral_report(cleaned, _report_config(raw))
    return analytics.validation_summary(raw["user_referrals"], cleaned["user_referrals"], report)


def invalid_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged by each violation rule, and invalid rows no rule explains."""
    return analytics.invalid_reasons(_enriched(spark, data_dir))


def failed_reward_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why rewarded successes are still invalid: each combination of failed conditions."""
    return analytics.failed_conditions(_enriched(spark, data_dir), CONFIG)


def new_membership_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club and month, the new paid memberships that referrals brought and the others."""
    raw = _raw(spark, data_dir)
    cleaned = cleaning.clean_tables(raw)
    return analytics.membership_attribution(cleaned["paid_transactions"], report_plan.referral_report(cleaned, _report_config(raw)))


def expiring_active_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Productive referrers whose membership runs out within 30 days after the audit date."""
    raw = _raw(spark, data_dir)
    cleaned = cleaning.clean_tables(raw)
    members = lookups.member_latest(cleaned["user_logs"])
    report = report_plan.referral_report(cleaned, _report_config(raw))
    return analytics.expiring_referrers(members, report, CONFIG)


def local_vs_utc_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals whose same-month test changes between local time and UTC."""
    return analytics.local_vs_utc_months(_enriched(spark, data_dir))


def referral_zone_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which zone governs referral times, where it came from, and unusable zones."""
    return analytics.zone_mix(_enriched(spark, data_dir))


def audit_sample_by_verdict(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 20251209) -> DataFrame:
    """A reproducible sample of up to k report rows per verdict and source category."""
    enriched = _enriched(spark, data_dir)
    identity = [c for c in enriched.columns if c in RAW_SCHEMAS["user_referrals"].fieldNames()]
    return analytics.stratified_sample(
        enriched, ["is_business_logic_valid", "referral_source_category"], k, seed,
        ["referral_id", "is_business_logic_valid", "referral_source_category", "referral_status", "reward_value"],
        identity,
    )


# --- the report over time -------------------------------------------------------

def monthly_audit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit's counts as they would have stood at the end of every month."""
    return backfill.monthly_audit(_cleaned(spark, data_dir), CONFIG)


def day_first_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals whose report rows change once day-first dates are read as instants."""
    raw = _raw(spark, data_dir)
    config = _report_config(raw)
    before, after = (report_plan.referral_report(cleaning.clean_tables(raw, day_first), config) for day_first in (False, True))
    return refresh.verdict_changes(before, after)


#: Columns that tell when a row of a growing table was new.
ARRIVAL_COLUMNS = {
    "user_referrals": "updated_at", "paid_transactions": "transaction_at", "user_referral_logs": "created_at", "lead_log": "created_at",
}


def report_refresh_changes(spark: SparkSession, data_dir: str, since: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """How the stored report changes by the rows dated `since` or later, judging only referrals they affect."""
    raw = _raw(spark, data_dir)
    recent = {t: F.coalesce(parse_instant(c) >= F.lit(since).cast("timestamp"), F.lit(False)) for t, c in ARRIVAL_COLUMNS.items()}
    root = _resumed_folder(spark, "report_refresh_changes", data_dir, *TABLES)
    earlier = {t: df.where(~recent[t]) if t in recent else df for t, df in raw.items()}
    config = _report_config(raw)
    refresh.apply_load(spark, root, f"before {since}", earlier, config=config)
    return refresh.apply_load(spark, root, f"since {since}", raw, {t: raw[t].where(r) for t, r in recent.items()}, config)


def column_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column and month of the incoming tables: missing and unseen values, and how far the mix moved."""
    times = {"user_referrals": "referral_at", "paid_transactions": "transaction_at", "user_referral_logs": "created_at", "lead_log": "created_at"}
    return drift.tables_drift(_raw(spark, data_dir, *times), times)


# --- referrals over time -------------------------------------------------------

def referrer_busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referrer's 24 hours with the most referrals."""
    refs = _cleaned(spark, data_dir, "user_referrals")["user_referrals"]
    return bursts.busiest_day(versions.latest_versions(refs), CONFIG)


def referrer_rank_by_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per UTC month, the referrers with the most referral rows, ranked with ties, top ten."""
    refs = _cleaned(spark, data_dir, "user_referrals")["user_referrals"]
    per = refs.where(F.col("referrer_id").isNotNull()).groupBy(
        analytics.utc_month("referral_at").alias("month"), "referrer_id"
    ).agg(F.count(F.lit(1)).alias("referrals"))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc("referrals")))
    return per.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)


def _latency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cleaned(spark, data_dir, "user_referrals", "paid_transactions")
    df = lookups.with_transaction(c["user_referrals"], c["paid_transactions"])
    hours = (F.unix_micros("transaction_at") - F.unix_micros("referral_at")) / F.lit(3.6e9)
    return df.where(F.col("transaction_matched")).select("referral_source", hours.alias("hours"))


def referral_to_payment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution of hours from referral to payment per referral source."""
    pairs = _latency_pairs(spark, data_dir)
    basic = pairs.groupBy("referral_source").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("hours") < 0).alias("negative"),
        F.count_if(F.col("hours") == 0).alias("zero"),
        F.avg("hours").alias("mean_hours"),
    )
    pct = nearest_rank_percentiles(pairs, "referral_source", "hours", {"p50_hours": 0.5, "p90_hours": 0.9})
    return basic.join(pct.drop("n"), "referral_source").select(
        "referral_source", "pairs", "negative", "zero", "mean_hours", "p50_hours", "p90_hours"
    )


def approx_payment_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency quantiles per referral source, rank error below 0.0001."""
    pairs = _latency_pairs(spark, data_dir)
    q = sketches.approx_quantiles_by(
        pairs, "referral_source", "hours", {"q50_hours": 0.5, "q90_hours": 0.9, "q99_hours": 0.99}
    )
    return q.select("referral_source", F.col("n").alias("pairs"), "q50_hours", "q90_hours", "q99_hours")


def approx_distinct_referees_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: exact rows and an HLL++ estimate of distinct referees."""
    refs = _cleaned(spark, data_dir, "user_referrals")["user_referrals"]
    monthly = refs.withColumn("month", analytics.utc_month("referral_at"))
    return sketches.approx_distinct_by(monthly, "month", "referee_id").withColumnRenamed(
        "approx_distinct", "approx_referees"
    )


def approx_top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every referrer with at least 1% of referral rows, from one pass of Misra-Gries summaries."""
    refs = _cleaned(spark, data_dir, "user_referrals")["user_referrals"]
    return sketches.heavy_hitters(refs.select("referrer_id"), "referrer_id", support=0.01, error=0.001)


def shared_transaction_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments claimed by more than one referral."""
    c = _cleaned(spark, data_dir, "user_referrals", "paid_transactions")
    return activity.shared_transactions(c["user_referrals"], c["paid_transactions"])


def referral_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per referral: the latest version wins; written as the current-state table.

    The table is written range-partitioned and sorted by referral_id, so each
    file covers a contiguous key range and a lookup by id skips the others.
    """
    refs = _cleaned(spark, data_dir, "user_referrals")["user_referrals"]
    state = versions.latest_versions(refs).repartitionByRange("referral_id").sortWithinPartitions("referral_id")
    return write_table(state, f"{_run_folder(spark, 'referral_latest_state', data_dir)}/current")


def referral_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated version with the status it replaced."""
    refs = _cleaned(spark, data_dir, "user_referrals")["user_referrals"]
    return versions.status_history(refs)


def transaction_sharing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of current referrals linked through shared payments or referees."""
    refs = _cleaned(spark, data_dir, "user_referrals")["user_referrals"]
    current = versions.latest_versions(refs)
    comps = connected_components(current, "referral_id", ("transaction_id", "referee_id"))
    members = current.select("referral_id", "referrer_id").join(comps, "referral_id")
    sizes = members.groupBy("component").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.count_distinct("referrer_id").alias("distinct_referrers")
    )
    return members.join(sizes, "component").select(
        "referral_id", F.col("component").alias("cluster_id"), "cluster_size", "distinct_referrers"
    )


def stale_pending_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals still pending more than 30 days after they were made, with club and source."""
    c = _cleaned(spark, data_dir, "user_referrals", "user_referral_statuses", "user_logs")
    current = versions.latest_versions(c["user_referrals"])
    return follow_up.stale_pending(current, c["user_referral_statuses"], c["user_logs"], CONFIG)


def referrer_churn_after_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referrer, whether the membership lapsed within 90 days after a granted reward."""
    c = _cleaned(spark, data_dir, "user_referrals", "user_referral_logs", "user_logs")
    deletions = read_table(spark, data_dir, "member_deletions")
    current = versions.latest_versions(c["user_referrals"])
    return follow_up.churn_after_reward(current, c["user_referral_logs"], c["user_logs"], deletions, CONFIG)


# --- log, leads, members ----------------------------------------------------------

def grant_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned log rows per grant flag value."""
    return activity.grant_value_counts(_cleaned(spark, data_dir, "user_referral_logs")["user_referral_logs"])


def daily_log_volume_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log events with a seven-day rolling total, every calendar day present."""
    return activity.daily_log_volume(_cleaned(spark, data_dir, "user_referral_logs")["user_referral_logs"])


def orphan_referral_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log activity for referral ids with no cleaned referral row."""
    c = _cleaned(spark, data_dir, "user_referrals", "user_referral_logs")
    return activity.orphan_logs(c["user_referral_logs"], c["user_referrals"])


def referral_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log compacted to one row per referral id; written as a table."""
    c = _cleaned(spark, data_dir, "user_referrals", "user_referral_logs")
    summary = activity.log_summary(c["user_referral_logs"], c["user_referrals"])
    return write_table(summary, f"{_run_folder(spark, 'referral_log_summary', data_dir)}/summary")


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reference between cleaned tables: null, matched and unmatched rows."""
    c = _cleaned(spark, data_dir)
    refs = c["user_referrals"]
    lead_refs = refs.where(F.col("referral_source") == SOURCE_LEAD)
    checks = [
        ("user_referrals.user_referral_status_id", refs, "user_referral_status_id", c["user_referral_statuses"], "id"),
        ("user_referrals.referral_reward_id", refs, "referral_reward_id", c["referral_rewards"], "id"),
        ("user_referrals.transaction_id", refs, "transaction_id", c["paid_transactions"], "transaction_id"),
        ("user_referrals.referrer_id", refs, "referrer_id", c["user_logs"], "user_id"),
        ("user_referral_logs.user_referral_id", c["user_referral_logs"], "user_referral_id", refs, "referral_id"),
        ("user_referrals.referee_id", lead_refs, "referee_id", c["lead_log"], "lead_id"),
    ]
    return reduce(DataFrame.unionByName, [activity.reference_check(*check) for check in checks])


def lead_conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads converting to a deal per category, and leads the log points to."""
    c = _cleaned(spark, data_dir, "lead_log", "user_referral_logs")
    return activity.lead_conversion(c["lead_log"], c["user_referral_logs"])


def lead_referral_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead category and month: leads, referred leads, conversions and valid referrals."""
    raw = _raw(spark, data_dir)
    cleaned = cleaning.clean_tables(raw)
    enriched = report_plan.enriched_referrals(cleaned, _report_config(raw))
    return activity.lead_referral_funnel(cleaned["lead_log"], enriched)


def lead_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each status step between adjacent rows of a lead."""
    return activity.lead_transitions(_cleaned(spark, data_dir, "lead_log")["lead_log"])


def lead_time_to_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every lead that reached a deal, how long it took from its first row."""
    return activity.lead_time_to_deal(_cleaned(spark, data_dir, "lead_log")["lead_log"])


def member_homeclub_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: how often the home club changed across snapshots."""
    return activity.homeclub_changes(_cleaned(spark, data_dir, "user_logs")["user_logs"])


def timezone_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct zone text of the three zone columns, its frequency and validity."""
    raw = _raw(spark, data_dir, "paid_transactions", "user_logs", "lead_log")
    cols = [
        ("paid_transactions", "timezone_transaction"), ("user_logs", "timezone_homeclub"),
        ("lead_log", "timezone_location"),
    ]
    zones = reduce(DataFrame.unionByName, [
        raw[t].select(F.lit(c).alias("column_name"), F.col(c).alias("zone")) for t, c in cols
    ])
    counted = zones.where(F.col("zone").isNotNull()).groupBy("column_name", "zone").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.select(
        "column_name", "zone", "rows", is_valid_zone("zone").alias("is_valid"),
        utc_offset_minutes("zone").alias("utc_offset_minutes"),
    )


# --- profiles ---------------------------------------------------------------------

def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the seven tables as stored."""
    return profiling.profile_tables(_raw(spark, data_dir), typed=False)


def profile_cleaned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the seven cleaned tables, written per table to the workspace."""
    return profiling.write_profiles(spark, _cleaned(spark, data_dir), _run_folder(spark, "profile_cleaned_tables", data_dir))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable profile of the cleaned tables: shares as percent text and `top → count`."""
    return profiling.profile_summary(profiling.profile_tables(_cleaned(spark, data_dir), typed=True))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 30 rows of each cleaned table as text, with the count of rows left out."""
    cleaned = _cleaned(spark, data_dir)
    return reduce(DataFrame.unionByName, [profiling.table_preview(df, n) for n, df in cleaned.items()])


# --- export and the whole run ------------------------------------------------------

def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as CSV (replacing any earlier export) and return it read back as text."""
    raw = _raw(spark, data_dir)
    report = report_plan.referral_report(cleaning.clean_tables(raw), _report_config(raw))
    path = f"{_run_folder(spark, 'report_csv_export', data_dir)}/report"
    csv.write_csv(report, path)
    return csv.read_csv_text(spark, path, list(report_plan.REPORT_COLUMNS))


def referral_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole audit: clean, profile and validate the seven tables, writing every output."""
    session.prepare(spark)
    return audit_run.run_audit(spark, data_dir, _run_folder(spark, "referral_audit_run", data_dir), CONFIG)


# --- versions over time and streams ---------------------------------------------------

def _run_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A workspace folder for a restartable job, one per input folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, job, digest)


def _resumed_folder(spark: SparkSession, job: str, data_dir: str, *tables: str) -> str:
    """The folder in which a job goes on where it stopped; a new one once an input file was replaced or removed."""
    return run_folder(spark, _run_folder(spark, job, data_dir), [table_path(data_dir, t) for t in tables])


def referral_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply referral versions day by day into a current-state table, restart-safe."""
    refs = _cleaned(spark, data_dir, "user_referrals")["user_referrals"]
    return incremental.incremental_merge(refs, _resumed_folder(spark, "referral_incremental_merge", data_dir, "user_referrals"))


def stream_referral_log_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-referral running totals over the log read as a stream, restart-safe."""
    session.prepare(spark)
    stream = stream_common.table_stream(spark, data_dir, "user_referral_logs")
    return log_state.run(spark, stream, _resumed_folder(spark, "stream_referral_log_state", data_dir, "user_referral_logs"))


def stream_daily_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log events per UTC day as a stream with a seven-day lateness allowance."""
    session.prepare(spark)
    stream = stream_common.table_stream(spark, data_dir, "user_referral_logs")
    return daily_counts.run(spark, stream, _resumed_folder(spark, "stream_daily_log_counts", data_dir, "user_referral_logs"))


def stream_referral_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral versions as a stream, merged into a current-state table, restart-safe."""
    session.prepare(spark)
    stream = stream_common.table_stream(spark, data_dir, "user_referrals")
    return upsert.run(spark, stream, _resumed_folder(spark, "stream_referral_upsert", data_dir, "user_referrals"))


def stream_grant_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for rewards granted, as log events stream in, to referrals with an invalid verdict."""
    verdicts = grant_alerts.current_verdicts(_enriched(spark, data_dir))
    stream = stream_common.table_stream(spark, data_dir, "user_referral_logs")
    return grant_alerts.run(spark, stream, verdicts, _resumed_folder(spark, "stream_grant_alerts", data_dir, *TABLES))


# --- learned scores -------------------------------------------------------------------

def lead_conversion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open leads scored by their learned probability of reaching a deal."""
    c = _cleaned(spark, data_dir, "lead_log", "user_referral_logs")
    scored, auc = forecast.score_open_leads(c["lead_log"], c["user_referral_logs"])
    log.info("lead conversion model: held-out AUC %s", auc)
    return scored


def referral_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Still-pending referrals with a learned probability of ending in success."""
    scored, auc = forecast.forecast_pending(_enriched(spark, data_dir))
    log.info("referral outcome model: held-out AUC %s", auc)
    return scored
