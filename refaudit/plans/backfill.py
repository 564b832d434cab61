"""The audit as it would have stood at the end of every month.

Judging the whole history once per month would cost months times referrals.  Instead,
each referral is followed through time: its verdict can only change when a version
of it, its payment or its first grant becomes known, or when the referrer's
membership ends.  These few points cut its history into periods with one verdict
each, and the monthly counts are running totals of what changes at each point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refaudit.config import STATUS_PENDING, STATUS_SUCCESS, AuditConfig
from refaudit.functions.zones import local_time, month_start
from refaudit.operators.lookups import with_referrer, with_status_reward, with_transaction
from refaudit.operators.rules import with_rule_flags
from refaudit.operators.versions import version_key


def monthly_audit(cleaned: dict[str, DataFrame], config: AuditConfig = AuditConfig()) -> DataFrame:
    """One row per UTC month with a referral: what an audit at its end would have counted.

    `as_of` is the first day of the next month.  Known by then are the versions,
    payments and log events of earlier times; statuses, rewards and members
    count as they are today, and memberships must last until `as_of`.

    Columns: as_of, referrals, pending, successful, valid, verdict_changed (since the row before).
    """
    refs = cleaned["user_referrals"]
    # Reports are numbered from 0; there are at most as many as months in the calendar.
    months = [r.month for r in refs.select(month_start("referral_at").alias("month")).distinct().orderBy("month").collect()]
    known = F.array(*map(F.lit, months)).cast("array<date>")

    def report_after(time: Column | str) -> Column:
        """Number of the first report that knows of something at this time."""
        month = month_start(time)
        return F.size(F.filter(known, lambda m: m < month))

    # Per referral, the best version known at each report at which one arrived.
    arrived = refs.select("*", report_after(F.greatest("referral_at", "updated_at")).alias("start"))
    held = ("referral_at", "referral_reward_id", "referrer_id", "transaction_id", "user_referral_status_id")
    best = arrived.groupBy("referral_id", "start").agg(F.max(F.struct(version_key().alias("k"), *held)).alias("best"))
    own = Window.partitionBy("referral_id").orderBy("start")
    versions = best.select(
        "referral_id", "start", F.max("best").over(own).alias("best"),
        F.coalesce(F.lead("start").over(own), F.lit(len(months))).alias("end"),
    ).where(F.col("start") < len(months)).select("referral_id", "start", "end", *[f"best.{c}" for c in held])

    grants = cleaned["user_referral_logs"].where("is_reward_granted AND created_at IS NOT NULL").groupBy(
        F.col("user_referral_id").alias("referral_id")
    ).agg(F.min("created_at").alias("granted_at"))
    df = with_referrer(versions, cleaned["user_logs"], config)
    df = with_transaction(df, cleaned["paid_transactions"]).join(grants, "referral_id", "left")
    df = with_status_reward(df, cleaned["user_referral_statuses"], cleaned["referral_rewards"])
    # A membership ends with the first report whose as_of lies behind the expiry.
    ended = F.size(F.filter(known, lambda m: F.add_months(m, 1).cast("timestamp_ntz") <= F.col("referrer_membership_expired")))
    df = df.select("*", report_after("transaction_at").alias("paid"), report_after("granted_at").alias("granted"), ended.alias("ended"))
    inside = F.filter(F.array("paid", "granted", "ended"), lambda at: (at > F.col("start")) & (at < F.col("end")))
    df = df.withColumn("at", F.explode(F.array_distinct(F.concat(F.array("start"), inside))))

    paid = F.coalesce(F.col("paid") <= F.col("at"), F.lit(False)) & F.col("transaction_matched")
    # Unless the payment is known, no rule looks at local times.
    periods = df.select(
        "referral_id", "at", "referral_status", "reward_value", "transaction_id", "referrer_membership_expired", "referrer_is_deleted",
        *[F.when(paid, F.col(c)).alias(c) for c in ("transaction_status", "transaction_type")],
        F.when(paid, local_time("transaction_at", "timezone_transaction")).alias("local_transaction_at"),
        F.when(paid, local_time("referral_at", "timezone_transaction")).alias("local_referral_at"),
        (F.col("granted_at").isNotNull() & (F.col("granted") <= F.col("at"))).alias("referee_reward_granted"),
    ).select("*", month_start("local_transaction_at").alias("transaction_month"), month_start("local_referral_at").alias("referral_month"))
    judged = with_rule_flags(periods, config, as_of=F.add_months(F.get(known, F.col("at")), 1))

    states = judged.select(
        "referral_id", "at", F.lit(1).alias("referrals"), F.col("referral_status").eqNullSafe(STATUS_PENDING).cast("int").alias("pending"),
        F.col("referral_status").eqNullSafe(STATUS_SUCCESS).cast("int").alias("successful"), F.col("is_business_logic_valid").cast("int").alias("valid"),
    )
    before = Window.partitionBy("referral_id").orderBy("at")
    counts = ("referrals", "pending", "successful", "valid")
    steps = states.select(
        "at", *[(F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in counts],
        (F.lag("valid").over(before) != F.col("valid")).alias("changed"),
    ).groupBy("at").agg(*[F.sum(c).alias(c) for c in counts], F.count_if("changed").alias("verdict_changed"))
    # One row per month from here on.
    reports = refs.sparkSession.createDataFrame(list(enumerate(months)), "at int, month date")
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return reports.join(steps, "at", "left").select(
        F.add_months("month", 1).alias("as_of"), *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("verdict_changed", F.lit(0)).cast("long").alias("verdict_changed"),
    )
