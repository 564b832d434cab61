"""Analyses of the processing log, the lead history and member snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refaudit.operators.lookups import first_lead_rows, log_rollup


def grant_value_counts(logs: DataFrame) -> DataFrame:
    """Cleaned log rows per value of is_reward_granted, most frequent first."""
    counts = logs.groupBy("is_reward_granted").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.desc("row_count"), "is_reward_granted")


def daily_log_volume(logs: DataFrame, window_days: int = 7) -> DataFrame:
    """Per UTC date from the first to the last event: rows, granted rows and a rolling total.

    The rolling total is computed without an ordered window over all dates:
    each day's count is copied to the `window_days` dates it contributes to
    and summed per date.  The calendar of dates comes from the min and max
    date (one row exploded into the date range).
    """
    dated = logs.where(F.col("created_at").isNotNull()).withColumn("event_date", F.to_date("created_at"))
    daily = dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("log_rows"), F.count_if("is_reward_granted").alias("granted_rows")
    )
    calendar = daily.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("event_date")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", window_days - 1))).alias("event_date"),
        "log_rows",
    ).groupBy("event_date").agg(F.sum("log_rows").alias("rolling"))
    return calendar.join(daily, "event_date", "left").join(spread, "event_date", "left").select(
        "event_date",
        F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows"),
        F.coalesce("granted_rows", F.lit(0)).cast("long").alias("granted_rows"),
        F.coalesce("rolling", F.lit(0)).cast("long").alias("rolling_7d_rows"),
    )


def referral_ids(refs: DataFrame) -> DataFrame:
    return refs.select(F.col("referral_id").alias("__known_id")).where(F.col("__known_id").isNotNull()).distinct()


def log_summary(logs: DataFrame, refs: DataFrame) -> DataFrame:
    """One row per non-null referral id of the log, whether or not the referral table knows it."""
    roll = log_rollup(logs)
    known = referral_ids(refs)
    out = roll.join(known, roll.user_referral_id == known.__known_id, "left")
    return out.select(
        "user_referral_id", "log_rows", "granted_rows", "distinct_sources", "first_created_at",
        "last_created_at", F.col("__known_id").isNotNull().alias("known_referral"),
    )


def orphan_logs(logs: DataFrame, refs: DataFrame) -> DataFrame:
    """Log activity of referral ids that have no cleaned referral row."""
    roll = log_rollup(logs)
    known = referral_ids(refs)
    return roll.join(known, roll.user_referral_id == known.__known_id, "left_anti").select(
        "user_referral_id", "log_rows", "granted_rows", "first_created_at", "last_created_at"
    )


def lead_conversion(leads: DataFrame, logs: DataFrame) -> DataFrame:
    """Per lead category: leads, converted leads, conversion rate and leads the log points to."""
    first = first_lead_rows(leads).select("lead_id", "source_category")
    converted = leads.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.bool_or(F.coalesce(F.col("current_status") == "Deal", F.lit(False))).alias("converted")
    )
    pointed = logs.where(F.col("source_transaction_id").isNotNull()).select(
        F.col("source_transaction_id").alias("__src")
    ).distinct()
    per_lead = first.join(converted, "lead_id").join(pointed, F.col("lead_id") == F.col("__src"), "left")
    return per_lead.groupBy("source_category").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("converted").alias("converted"),
        F.count_if(F.col("__src").isNotNull()).alias("referred_leads"),
    ).withColumn("conversion_rate", F.col("converted") / F.col("leads")).select(
        "source_category", "leads", "converted", "conversion_rate", "referred_leads"
    )


def lead_transitions(leads: DataFrame) -> DataFrame:
    """Counts of each (from_status, to_status) step between adjacent rows of a lead (by id)."""
    w = Window.partitionBy("lead_id").orderBy("id")
    steps = leads.where(F.col("lead_id").isNotNull()).select(
        "lead_id", F.lag("current_status").over(w).alias("from_status"),
        F.col("current_status").alias("to_status"), F.row_number().over(w).alias("__n"),
    ).where(F.col("__n") > 1)
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("lead_id").alias("leads")
    )


def lead_time_to_deal(leads: DataFrame) -> DataFrame:
    """For each lead that reached 'Deal': first id, first deal id, rows before it and hours taken."""
    known = leads.where(F.col("lead_id").isNotNull())
    is_deal = F.col("current_status") == "Deal"
    per = known.withColumn(
        "__deal_id", F.min(F.when(is_deal, F.col("id"))).over(Window.partitionBy("lead_id"))
    ).where(F.col("__deal_id").isNotNull())
    out = per.groupBy("lead_id").agg(
        F.min("id").alias("first_id"),
        F.max("__deal_id").alias("deal_id"),
        F.count_if(F.col("id") < F.col("__deal_id")).alias("steps_to_deal"),
        F.min_by("created_at", "id").alias("__first_at"),
        F.max(F.when(F.col("id") == F.col("__deal_id"), F.col("created_at"))).alias("__deal_at"),
    )
    hours = (F.unix_micros("__deal_at") - F.unix_micros("__first_at")) / F.lit(3.6e9)
    return out.select("lead_id", "first_id", "deal_id", "steps_to_deal", hours.alias("hours_to_deal"))


def homeclub_changes(users: DataFrame) -> DataFrame:
    """Per member: snapshots, home-club changes between adjacent snapshots, first and latest club."""
    w = Window.partitionBy("user_id").orderBy("id")
    marked = users.withColumn(
        "__changed", F.coalesce(F.lag("homeclub").over(w) != F.col("homeclub"), F.lit(False))
    )
    out = marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if("__changed").alias("homeclub_changes"),
        F.min_by("homeclub", "id").alias("first_homeclub"),
        F.max_by("homeclub", "id").alias("last_homeclub"),
        F.min_by("membership_expired_date", "id").alias("__first_exp"),
        F.max_by("membership_expired_date", "id").alias("__last_exp"),
    )
    return out.select(
        "user_id", "snapshots", "homeclub_changes", "first_homeclub", "last_homeclub",
        F.coalesce(F.col("__last_exp") > F.col("__first_exp"), F.lit(False)).alias("expiry_extended"),
    )


def shared_transactions(refs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Payments named by two or more distinct referrals, with how many of them carry a reward."""
    pairs = refs.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id", "referral_id").agg(
        F.bool_or(F.col("referral_reward_id").isNotNull()).alias("__rewarded")
    )
    per_tx = pairs.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("referral_count"), F.count_if("__rewarded").alias("rewarded_referrals")
    ).where(F.col("referral_count") >= 2)
    known = transactions.select(F.col("transaction_id").alias("__tx")).distinct()
    return per_tx.join(known, per_tx.transaction_id == known.__tx, "left").select(
        "transaction_id", "referral_count", "rewarded_referrals",
        F.col("__tx").isNotNull().alias("transaction_exists"),
    )


def reference_check(name: str, values: DataFrame, value_col: str, targets: DataFrame, target_col: str) -> DataFrame:
    """Counts for one reference: null, matched and unmatched referencing rows, distinct unmatched values.

    Referencing values are counted per value first (a hot value becomes one
    row), then joined to the distinct target keys.
    """
    per_value = values.groupBy(F.col(value_col).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    keys = targets.select(F.col(target_col).alias("__t")).where(F.col("__t").isNotNull()).distinct()
    joined = per_value.join(keys, per_value.__v == keys.__t, "left")
    present = F.col("__v").isNotNull()
    found = F.col("__t").isNotNull()
    return joined.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum(F.when(~present, F.col("__n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(found, F.col("__n"))), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.sum(F.when(present & ~found, F.col("__n"))), F.lit(0)).cast("long").alias("unmatched_rows"),
        F.count_if(present & ~found).alias("distinct_unmatched"),
    )


def lead_referral_funnel(leads: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per lead category and UTC month of the lead's first row: leads, how many were referred
    (some 'Lead' referral names them as referee), converted, both, and referred with a valid
    referral.

    Referrals are reduced to one row per referee before the join, so a lead
    named by many referrals is still one row.
    """
    first = first_lead_rows(leads).select(
        "lead_id", "source_category", F.trunc(F.to_date("created_at"), "month").alias("month")
    )
    converted = leads.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.bool_or(F.coalesce(F.col("current_status") == "Deal", F.lit(False))).alias("converted")
    )
    referred = enriched.where(
        (F.col("referral_source") == "Lead") & F.col("referee_id").isNotNull()
    ).groupBy(F.col("referee_id").alias("lead_id")).agg(
        F.lit(True).alias("referred"), F.bool_or("is_business_logic_valid").alias("valid_referral")
    )
    per_lead = first.join(converted, "lead_id").join(referred, "lead_id", "left")
    is_referred = F.coalesce(F.col("referred"), F.lit(False))
    return per_lead.groupBy("source_category", "month").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(is_referred).alias("referred_leads"),
        F.count_if("converted").alias("converted_leads"),
        F.count_if(is_referred & F.col("converted")).alias("referred_converted"),
        F.count_if(F.coalesce(F.col("valid_referral"), F.lit(False))).alias("valid_referred"),
    )
