"""The referral validation report.

One lazy plan: the cleaned referral rows are joined to their log rollup, first
lead row, payment, status, reward and referrer snapshot, then local times and
the rule flags are projected.  Each dimension is reduced to one row per key
before its join, so the report has exactly one row per cleaned referral row.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refaudit.config import AuditConfig
from refaudit.operators.lookups import (
    REFERRAL_ROW, source_category, with_first_lead, with_local_times, with_log_rollup, with_referrer,
    with_status_reward, with_transaction,
)
from refaudit.operators.rules import with_rule_flags
from refaudit.operators.skew import heaviest_keys, left_join_split_hot

REPORT_COLUMNS = (
    "referral_id", "referrer_id", "referee_id", "referral_at", "referral_status", "transaction_id",
    "transaction_status", "transaction_type", "reward_value", "referee_reward_granted",
    "referrer_membership_expired", "referrer_is_deleted", "referral_source_category",
    "is_business_logic_valid",
)


class MissingReferrals(ValueError):
    """The referral table is missing or has no row left after cleaning."""


def with_hot_referrers(config: AuditConfig, refs: DataFrame) -> AuditConfig:
    """The settings with the heaviest referrers, counted from `refs` unless they are known.

    Raw rows do as well as cleaned ones, and only that one column of them is read.
    """
    if config.hot_referrers is not None:
        return config
    return replace(config, hot_referrers=heaviest_keys(refs, "referrer_id", config.hot_keys))


def enriched_referrals(cleaned: dict[str, DataFrame], config: AuditConfig = AuditConfig()) -> DataFrame:
    """Cleaned referral rows with every looked-up field, local time and rule flag.

    Every cleaned referral row is read once.  Cleaning leaves the rows of a referral
    together, so the log is joined first, with the leads it names and without another
    shuffle of the referrals.  The
    heaviest referrers are spread over many tasks in their join.
    """
    config = with_hot_referrers(config, cleaned["user_referrals"])
    df = with_log_rollup(cleaned["user_referrals"], cleaned["user_referral_logs"], cleaned["lead_log"])
    df = df.withColumn("referral_source_category", source_category())
    df = with_transaction(df, cleaned["paid_transactions"])
    df = with_referrer(df, cleaned["user_logs"], config)
    df = with_status_reward(df, cleaned["user_referral_statuses"], cleaned["referral_rewards"])
    df = with_local_times(df, config)
    return with_rule_flags(df, config)


def referral_report(cleaned: dict[str, DataFrame], config: AuditConfig = AuditConfig()) -> DataFrame:
    """The 14-column report, one row per cleaned referral row."""
    return enriched_referrals(cleaned, config).select(*REPORT_COLUMNS)


def fan_out_report(cleaned: dict[str, DataFrame], config: AuditConfig = AuditConfig()) -> DataFrame:
    """The report in its row-multiplying form.

    Each distinct referrer state (expiry, deletion flag, home zone) of the
    referrer and each distinct logged source of the referral (a null source
    counting as one) gives its own row; category and verdict use that row's
    state and source.  A referral gives max(1, states) x max(1, sources) rows.
    """
    refs, logs = cleaned["user_referrals"], cleaned["user_referral_logs"]
    config = with_hot_referrers(config, refs)
    grants = logs.where(F.col("user_referral_id").isNotNull()).groupBy("user_referral_id").agg(
        F.bool_or("is_reward_granted").alias("__granted")
    )
    pairs = logs.where(F.col("user_referral_id").isNotNull()).select(
        F.col("user_referral_id").alias("__pair_ref"), "source_transaction_id"
    ).distinct()
    df = refs.join(grants, F.col("referral_id") == F.col("user_referral_id"), "left").drop("user_referral_id")
    df = df.withColumn("referee_reward_granted", F.coalesce("__granted", F.lit(False))).drop("__granted")
    df = df.join(pairs, F.col("referral_id") == F.col("__pair_ref"), "left").drop("__pair_ref")
    df = with_first_lead(df, cleaned["lead_log"])
    df = df.withColumn("referral_source_category", source_category())
    df = with_transaction(df, cleaned["paid_transactions"])
    df = with_status_reward(df, cleaned["user_referral_statuses"], cleaned["referral_rewards"])
    states = cleaned["user_logs"].select(
        F.col("user_id").alias("referrer_id"),
        F.col("membership_expired_date").alias("__expiry"),
        F.col("is_deleted").alias("__deleted"),
        F.col("timezone_homeclub").alias("referrer_timezone"),
    ).distinct()
    df = left_join_split_hot(df, states, "referrer_id", config.hot, REFERRAL_ROW)
    df = df.withColumn(
        "referrer_membership_expired",
        F.coalesce("__expiry", F.lit(config.unknown_referrer_expiry).cast("timestamp_ntz")),
    ).withColumn(
        "referrer_is_deleted", F.coalesce("__deleted", F.lit(config.unknown_referrer_deleted))
    ).drop("__expiry", "__deleted")
    df = with_local_times(df, config)
    return with_rule_flags(df, config).select(*REPORT_COLUMNS)


def require_referrals(refs: DataFrame) -> None:
    """Raise MissingReferrals when the cleaned referral table has no row."""
    if refs.isEmpty():
        raise MissingReferrals("user_referrals is missing or has no row left after cleaning")
