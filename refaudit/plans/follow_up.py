"""Lists for following up on members: referrals left pending, and members lost after a reward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.config import STATUS_PENDING, AuditConfig
from refaudit.functions.instants import parse_instant
from refaudit.operators.lookups import member_latest, status_labels
from refaudit.operators.skew import left_join_split_hot

_DAY_MICROS = 24 * 3600 * 1_000_000


def stale_pending(
    current: DataFrame, statuses: DataFrame, users: DataFrame, config: AuditConfig = AuditConfig(), days: int = 30
) -> DataFrame:
    """Current referrals still pending more than `days` times 24 hours after they were made.

    `current` has one row per referral.  Each row names the referrer's present
    home club and how many stale referrals share that club and source; a null
    club or source counts as one of its own.
    """
    pending = status_labels(statuses).where(F.col("referral_status") == STATUS_PENDING).select("__status_id")
    age = F.unix_micros(F.lit(config.as_of).cast("timestamp")) - F.unix_micros("referral_at")
    stale = current.where(age > days * _DAY_MICROS).join(
        pending, F.col("user_referral_status_id") == F.col("__status_id"), "left_semi"
    )
    clubs = member_latest(users).select(F.col("user_id").alias("referrer_id"), "homeclub")
    rows = left_join_split_hot(stale, clubs, "referrer_id", config.hot).select(
        "referral_id", "homeclub", "referral_source", "referrer_id", "referee_id", "referral_at",
        F.floor(age / _DAY_MICROS).cast("long").alias("days_pending"),
    )
    groups = rows.groupBy(F.col("homeclub").alias("__club"), F.col("referral_source").alias("__source")).agg(
        F.count(F.lit(1)).alias("group_referrals")
    )
    same = F.col("homeclub").eqNullSafe(F.col("__club")) & F.col("referral_source").eqNullSafe(F.col("__source"))
    return rows.join(groups, same).drop("__club", "__source")


def churn_after_reward(
    current: DataFrame, logs: DataFrame, users: DataFrame, deletions: DataFrame,
    config: AuditConfig = AuditConfig(), days: int = 90,
) -> DataFrame:
    """Per referrer with a granted reward: whether the membership lapsed within `days` after a grant.

    A membership lapses when it expires before the audit date, or at its last
    deletion if the member is still deleted.  `lapsed_at` is the earliest lapse
    that follows a grant by more than nothing and at most `days` times 24 hours.
    For a referrer without a member snapshot the answer is null.

    The lapse instants are joined to the referrals first, so the log is joined
    once, with its heaviest referrals split off, and then only aggregated.
    """
    deleted = deletions.groupBy("user_id").agg(F.max(parse_instant("deleted_at")).alias("__deleted_at"))
    expiry = F.col("membership_expired_date").cast("timestamp")
    lapses = member_latest(users).join(deleted, "user_id", "left").select(
        F.col("user_id").alias("referrer_id"),
        F.when(expiry < F.lit(config.as_of).cast("timestamp"), expiry).alias("expired_at"),
        F.when(F.col("is_deleted"), F.col("__deleted_at")).alias("deleted_at"),
        F.lit(True).alias("known"),
    )
    referrals = left_join_split_hot(
        current.where(F.col("referrer_id").isNotNull()).select("referral_id", "referrer_id"),
        lapses, "referrer_id", config.hot,
    ).withColumnRenamed("referral_id", "user_referral_id")
    grants = logs.where(F.col("is_reward_granted") & F.col("created_at").isNotNull() & F.col("user_referral_id").isNotNull())
    granted = left_join_split_hot(
        grants.select("user_referral_id", "created_at"), referrals, "user_referral_id", config.hot_keys
    ).where(F.col("referrer_id").isNotNull())

    def after_grant(lapse: str) -> Column:
        gap = F.unix_micros(lapse) - F.unix_micros("created_at")
        return F.min(F.when((gap > 0) & (gap <= days * _DAY_MICROS), F.col(lapse)))

    per_referral = granted.groupBy("referrer_id", "user_referral_id").agg(
        F.least(after_grant("expired_at"), after_grant("deleted_at")).alias("lapsed_at"), F.max("known").alias("known")
    )
    return per_referral.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("granted_referrals"), F.min("lapsed_at").alias("lapsed_at"), F.max("known").alias("known")
    ).select(
        "referrer_id", "granted_referrals", "lapsed_at",
        F.when(F.col("known"), F.col("lapsed_at").isNotNull()).alias("lapsed_after_reward"),
    )
