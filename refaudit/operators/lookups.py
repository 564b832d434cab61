"""Lookups that enrich cleaned referral rows, one left join each.

Every dimension is first reduced to at most one row per join key, so a join
never multiplies referral rows, and heavy keys are aggregated map-side before
any shuffle.  Catalyst picks the join algorithm from the sizes it sees at
runtime: catalogues of a few rows are broadcast, growing tables are
shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.config import (
    CATEGORY_OFFLINE, CATEGORY_ONLINE, SOURCE_DRAFT, SOURCE_LEAD, SOURCE_SIGN_UP, AuditConfig,
)
from refaudit.functions.zones import local_time, month_start
from refaudit.operators.skew import left_join_by_key, left_join_split_hot


#: What tells referral rows apart where they are spread over tasks; every report has these columns anyway.
REFERRAL_ROW = ("referral_id", "referral_at")


# --- statuses and rewards -------------------------------------------------

def status_labels(statuses: DataFrame) -> DataFrame:
    """One label per status id (the greatest, should cleaning leave two)."""
    return statuses.groupBy(F.col("id").alias("__status_id")).agg(
        F.max("description").alias("referral_status")
    )


def reward_days(rewards: DataFrame) -> DataFrame:
    """One reward value per reward id (the greatest, should cleaning leave two)."""
    return rewards.groupBy(F.col("id").alias("__reward_id")).agg(
        F.max("reward_value").alias("__reward_value")
    )


def with_status_reward(refs: DataFrame, statuses: DataFrame, rewards: DataFrame) -> DataFrame:
    """Add `referral_status` (null when unknown), `reward_value` (0 when unknown) and `is_rewarded`.

    Keys are integers on both sides, so `1` and `1.0` can never disagree.
    """
    out = refs.join(
        status_labels(statuses), F.col("user_referral_status_id") == F.col("__status_id"), "left"
    ).join(
        reward_days(rewards), F.col("referral_reward_id") == F.col("__reward_id"), "left"
    )
    reward = F.coalesce(F.col("__reward_value"), F.lit(0)).cast("long")
    kept = [c for c in out.columns if c not in ("__status_id", "__reward_id", "__reward_value")]
    return out.select(*kept, reward.alias("reward_value"), (reward > 0).alias("is_rewarded"))


# --- payments --------------------------------------------------------------

def with_transaction(refs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the named payment's status, instant, zone, type and club, and `transaction_matched`.

    A cleaned payment table has one row per transaction_id, so the join keeps
    one row per referral row.
    """
    tx = transactions.select(
        F.col("transaction_id").alias("__tx_id"),
        "transaction_status", "transaction_at", "timezone_transaction", "transaction_type",
        "transaction_location", F.lit(True).alias("transaction_matched"),
    )
    out = left_join_by_key(refs, tx, "transaction_id", "__tx_id", REFERRAL_ROW)
    return out.withColumn("transaction_matched", F.coalesce("transaction_matched", F.lit(False)))


# --- members ---------------------------------------------------------------

def member_latest(users: DataFrame) -> DataFrame:
    """Per member, the snapshot with the highest id, and the number of snapshots.

    The maximum has a partial step, so a member with many snapshots is reduced
    on the map side before the shuffle.  Repeated rows don't change it, so where
    the number of snapshots isn't used, Spark skips their removal.
    """
    snapshot = F.struct("id", "homeclub", "timezone_homeclub", "membership_expired_date", "is_deleted")
    latest = F.max(F.when(F.col("id").isNotNull(), snapshot))
    return users.groupBy("user_id").agg(
        latest.alias("__s"), F.count(F.lit(1)).alias("snapshot_count")
    ).select(
        "user_id", "__s.id", "__s.homeclub", "__s.timezone_homeclub",
        "__s.membership_expired_date", "__s.is_deleted", "snapshot_count",
    )


def with_referrer(refs: DataFrame, users: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Add the referrer's latest expiry, deletion flag and home zone, with strict defaults.

    The referrer column is heavily skewed (one member can bring a large share
    of all referrals), so the join spreads the rows of the heaviest members.
    """
    latest = member_latest(users).select(
        F.col("user_id").alias("referrer_id"),
        F.col("membership_expired_date").alias("__expiry"),
        F.col("is_deleted").alias("__deleted"),
        F.col("timezone_homeclub").alias("referrer_timezone"),
        F.lit(True).alias("referrer_found"),
    )
    out = left_join_split_hot(refs, latest, "referrer_id", config.hot, REFERRAL_ROW)
    return out.select(
        *[c for c in out.columns if c not in ("__expiry", "__deleted", "referrer_found", "referrer_timezone")],
        F.coalesce("referrer_found", F.lit(False)).alias("referrer_found"),
        F.coalesce("__expiry", F.lit(config.unknown_referrer_expiry).cast("timestamp_ntz"))
        .alias("referrer_membership_expired"),
        F.coalesce("__deleted", F.lit(config.unknown_referrer_deleted)).alias("referrer_is_deleted"),
        "referrer_timezone",
    )


# --- processing log --------------------------------------------------------

def log_rollup(logs: DataFrame) -> DataFrame:
    """One row per non-null user_referral_id of the log.

    log_rows, granted_rows, whether any row is granted, the smallest non-null
    source id, the number of distinct sources and the first and last event
    instants.  Where no counts are used, Spark skips the removal of repeated rows,
    which changes none of the others.  The hot referral
    (a tenth of all log rows) is reduced by the partial aggregation on every
    map task, so no task receives its raw rows.
    """
    return logs.where(F.col("user_referral_id").isNotNull()).groupBy("user_referral_id").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(F.col("is_reward_granted")).alias("granted_rows"),
        F.coalesce(F.bool_or("is_reward_granted"), F.lit(False)).alias("any_granted"),
        F.min("source_transaction_id").alias("source_transaction_id"),
        F.count_distinct("source_transaction_id").alias("distinct_sources"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def with_log_rollup(refs: DataFrame, logs: DataFrame, leads: DataFrame | None = None) -> DataFrame:
    """Add log_rows, granted_rows, source_transaction_id, distinct_sources and referee_reward_granted.

    With `leads`, what `with_first_lead` adds comes along: each lead is looked up for the
    short row of its log, so the much wider referral rows aren't shuffled for it.
    """
    roll = log_rollup(logs).select(
        F.col("user_referral_id").alias("__log_ref"), "log_rows", "granted_rows", "any_granted",
        "source_transaction_id", "distinct_sources",
    )
    if leads is not None:
        roll = left_join_by_key(roll, _lead_fields(leads), "source_transaction_id", "__lead_id", ("__log_ref",))
    out = refs.join(roll, F.col("referral_id") == F.col("__log_ref"), "left").drop("__log_ref")
    if leads is not None:
        is_lead = F.col("referral_source") == SOURCE_LEAD
        out = out.withColumns({
            "lead_category": F.when(is_lead, F.col("lead_category")), "lead_zone": F.when(is_lead, F.col("lead_zone")),
            "lead_found": F.coalesce(is_lead & F.col("lead_found"), F.lit(False)),
        })
    return out.select(
        *[c for c in out.columns if c not in ("log_rows", "granted_rows", "any_granted", "distinct_sources")],
        F.coalesce("log_rows", F.lit(0)).alias("log_rows"),
        F.coalesce("granted_rows", F.lit(0)).alias("granted_rows"),
        F.coalesce("distinct_sources", F.lit(0)).alias("distinct_sources"),
        F.coalesce("any_granted", F.lit(False)).alias("referee_reward_granted"),
    )


# --- leads -----------------------------------------------------------------

def first_lead_rows(leads: DataFrame) -> DataFrame:
    """Per non-null lead_id, the values of its lowest-id row (nulls kept) and its row count."""
    row = F.struct("id", "source_category", "created_at", "timezone_location", "current_status")
    first = F.min(F.when(F.col("id").isNotNull(), row))
    return leads.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        first.alias("__f"), F.count(F.lit(1)).alias("row_count")
    ).select(
        "lead_id", "__f.id", "__f.source_category", "__f.created_at", "__f.timezone_location",
        "__f.current_status", "row_count",
    )


def _lead_fields(leads: DataFrame) -> DataFrame:
    return first_lead_rows(leads).select(
        F.col("lead_id").alias("__lead_id"),
        F.col("source_category").alias("lead_category"),
        F.col("timezone_location").alias("lead_zone"),
        F.lit(True).alias("lead_found"),
    )


def with_first_lead(refs: DataFrame, leads: DataFrame, lead_key: str = "source_transaction_id") -> DataFrame:
    """For `Lead` referrals, add the first row of the lead named by `lead_key`.

    Adds lead_found, lead_category and lead_zone.  Other sources get a null
    join key, so they never match, and their keys are spread over the shuffle
    rather than gathered into one task.
    """
    key = F.when(F.col("referral_source") == SOURCE_LEAD, F.col(lead_key))
    out = left_join_by_key(refs.withColumn("__lead_key", key), _lead_fields(leads), "__lead_key", "__lead_id", REFERRAL_ROW).drop("__lead_key")
    return out.withColumn("lead_found", F.coalesce("lead_found", F.lit(False)))


def source_category() -> Column:
    """Online for sign-ups, Offline for draft transactions, the lead's category for leads."""
    src = F.col("referral_source")
    return (
        F.when(src == SOURCE_SIGN_UP, F.lit(CATEGORY_ONLINE))
        .when(src == SOURCE_DRAFT, F.lit(CATEGORY_OFFLINE))
        .when(src == SOURCE_LEAD, F.col("lead_category"))
    )


# --- zones and local times ------------------------------------------------

def with_local_times(df: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Add the governing zone, where it came from, local times and their months.

    Order of choice: the matched payment's zone; for a lead referral whose lead
    exists, that lead's zone even when null; the referrer's home zone; the
    default zone.  An invalid or null zone gives null local times.
    """
    origin = (
        F.when(F.col("transaction_matched"), F.lit("transaction"))
        .when((F.col("referral_source") == SOURCE_LEAD) & F.col("lead_found"), F.lit("lead"))
        .when(F.col("referrer_timezone").isNotNull(), F.lit("referrer"))
        .otherwise(F.lit("default"))
    )
    zone = (
        F.when(F.col("zone_origin") == "transaction", F.col("timezone_transaction"))
        .when(F.col("zone_origin") == "lead", F.col("lead_zone"))
        .when(F.col("zone_origin") == "referrer", F.col("referrer_timezone"))
        .otherwise(F.lit(config.default_zone))
    )
    with_origin = df.select("*", origin.alias("zone_origin"))
    with_zone = with_origin.select("*", zone.alias("effective_timezone"))
    with_local = with_zone.select(
        "*",
        local_time("referral_at", "effective_timezone").alias("local_referral_at"),
        local_time("transaction_at", "timezone_transaction").alias("local_transaction_at"),
    )
    return with_local.select(
        "*",
        month_start("local_referral_at").alias("referral_month"),
        month_start("local_transaction_at").alias("transaction_month"),
    )


__all__ = [
    "status_labels", "reward_days", "with_status_reward", "with_transaction", "member_latest",
    "with_referrer", "log_rollup", "with_log_rollup", "first_lead_rows", "with_first_lead",
    "source_category", "with_local_times",
]
