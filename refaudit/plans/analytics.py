"""Analyses built on the enriched referral rows.

All of them are aggregations with a map-side partial step: a referrer or
month holding a large share of the rows is reduced on every task before the
shuffle.  Top-k results use bounded per-task limits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refaudit.config import STATUS_SUCCESS, AuditConfig
from refaudit.functions.zones import is_valid_zone, local_time, month_start
from refaudit.operators.rules import VIOLATIONS


def utc_month(c: str) -> F.Column:
    """First day of the UTC calendar month of an instant."""
    return month_start(F.col(c))


def monthly_funnel(enriched: DataFrame) -> DataFrame:
    """Per UTC month of referral_at and source category: the referral funnel."""
    return enriched.groupBy(utc_month("referral_at").alias("month"), "referral_source_category").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_if(F.col("referral_status") == STATUS_SUCCESS).alias("successful"),
        F.count_if(F.col("reward_value") > 0).alias("rewarded"),
        F.count_if("is_business_logic_valid").alias("valid"),
        F.sum("reward_value").cast("long").alias("reward_days"),
    ).withColumn("valid_share", F.col("valid") / F.col("referrals"))


def referrer_leaderboard(report: DataFrame, top: int = 100) -> DataFrame:
    """The `top` referrers by valid referrals, then referrals, then id."""
    per = report.where(F.col("referrer_id").isNotNull()).groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_if("is_business_logic_valid").alias("valid_referrals"),
        F.count_if(F.col("reward_value") > 0).alias("rewarded"),
        F.sum("reward_value").cast("long").alias("reward_days"),
    )
    order = [F.desc("valid_referrals"), F.desc("referrals"), F.asc("referrer_id")]
    best = per.orderBy(*order).limit(top)
    # The ranking window runs over at most `top` rows.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "referrer_id", "referrals", "valid_referrals", "rewarded", "reward_days",
    )


def reward_liability(report: DataFrame) -> DataFrame:
    """Per UTC month: reward days promised, split by verdict."""
    rewarded = report.where(F.col("reward_value") > 0)
    return rewarded.groupBy(utc_month("referral_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rewarded_rows"),
        F.sum("reward_value").cast("long").alias("reward_days"),
        F.coalesce(F.sum(F.when(F.col("is_business_logic_valid"), F.col("reward_value"))), F.lit(0))
        .cast("long").alias("valid_reward_days"),
        F.coalesce(F.sum(F.when(~F.col("is_business_logic_valid"), F.col("reward_value"))), F.lit(0))
        .cast("long").alias("invalid_reward_days"),
        F.count_if("referee_reward_granted").alias("granted_rows"),
    )


def club_performance(enriched: DataFrame) -> DataFrame:
    """Per club of the matched payment: referrals, paid, paid new, valid and distinct referrers."""
    matched = enriched.where(F.col("transaction_matched"))
    paid = F.col("transaction_status") == "PAID"
    return matched.groupBy("transaction_location").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_if(paid).alias("paid"),
        F.count_if(paid & (F.col("transaction_type") == "NEW")).alias("paid_new"),
        F.count_if("is_business_logic_valid").alias("valid"),
        F.count_distinct("referrer_id").alias("distinct_referrers"),
    )


def failed_conditions(enriched: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Rewarded successes by the combination of reward conditions that they fail.

    The names of the failed conditions are joined by commas in a fixed order; the
    group without any holds the valid ones.  A condition on a missing value fails.
    """
    conditions = {
        "transaction": F.col("transaction_id").isNotNull(),
        "paid": F.col("transaction_status") == "PAID",
        "new": F.col("transaction_type") == "NEW",
        "after_referral": F.col("local_transaction_at") > F.col("local_referral_at"),
        "same_month": F.col("transaction_month") == F.col("referral_month"),
        "membership": F.col("referrer_membership_expired") >= F.lit(config.as_of).cast("timestamp_ntz"),
        "not_deleted": ~F.col("referrer_is_deleted"),
        "granted": F.col("referee_reward_granted"),
    }
    failed = F.concat_ws(",", *[F.when(~F.coalesce(met, F.lit(False)), F.lit(name)) for name, met in conditions.items()])
    rewarded = enriched.where((F.col("referral_status") == STATUS_SUCCESS) & (F.col("reward_value") > 0))
    return rewarded.groupBy(failed.alias("failed_conditions")).agg(
        F.count(F.lit(1)).alias("referrals"), F.sum("reward_value").cast("long").alias("reward_days")
    )


def membership_attribution(transactions: DataFrame, report: DataFrame) -> DataFrame:
    """Per club and local month: paid new memberships, and how many of them a referral (a valid one) names.

    A payment counts once, however many referrals name it.  Payments whose zone is
    invalid have a null month.
    """
    named = report.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.bool_or("is_business_logic_valid").alias("valid")
    )
    new = transactions.where((F.col("transaction_status") == "PAID") & (F.col("transaction_type") == "NEW"))
    month = month_start(local_time("transaction_at", "timezone_transaction"))
    return new.join(named, "transaction_id", "left").groupBy("transaction_location", month.alias("month")).agg(
        F.count(F.lit(1)).alias("new_members"), F.count("valid").alias("referred"), F.count_if("valid").alias("valid_referred")
    ).withColumn("referred_share", F.col("referred") / F.col("new_members"))


def validation_summary(raw_referrals: DataFrame, cleaned_referrals: DataFrame, report: DataFrame) -> DataFrame:
    """One row: referrals read, kept after cleaning, reported, valid, invalid, rewarded and total reward.

    Each count comes from its own table, so a report with more rows than cleaned
    referrals shows.  All are counted in one aggregation over their union.
    """
    empty = (F.lit(None).cast("boolean").alias("__valid"), F.lit(None).cast("long").alias("__reward"))
    rep = report.select(
        F.lit("report").alias("__from"), F.col("is_business_logic_valid").alias("__valid"),
        F.col("reward_value").alias("__reward"),
    )
    both = raw_referrals.select(F.lit("raw").alias("__from"), *empty).unionByName(
        cleaned_referrals.select(F.lit("cleaned").alias("__from"), *empty)
    ).unionByName(rep)
    is_report = F.col("__from") == "report"
    return both.agg(
        F.count_if(F.col("__from") == "raw").alias("raw_referrals"),
        F.count_if(F.col("__from") == "cleaned").alias("cleaned_referrals"),
        F.count_if(is_report).alias("report_rows"),
        F.count_if(is_report & F.col("__valid")).alias("valid_rows"),
        F.count_if(is_report & ~F.col("__valid")).alias("invalid_rows"),
        F.count_if(is_report & (F.col("__reward") > 0)).alias("rewarded_rows"),
        F.coalesce(F.sum("__reward"), F.lit(0)).cast("long").alias("total_reward"),
    )


def invalid_reasons(flags: DataFrame) -> DataFrame:
    """Six rows: rows flagged by each violation rule, and invalid rows no rule explains."""
    any_violation = F.lit(False)
    for col, _ in VIOLATIONS:
        any_violation = any_violation | F.col(col)
    counts = flags.agg(
        *[F.count_if(col).alias(reason) for col, reason in VIOLATIONS],
        F.count_if(~F.col("is_business_logic_valid") & ~any_violation).alias("unexplained"),
        F.count(F.lit(1)).alias("__total"),
    )
    reasons = [reason for _, reason in VIOLATIONS] + ["unexplained"]
    stacked = ", ".join(f"'{r}', `{r}`" for r in reasons)
    long_form = counts.selectExpr(f"stack({len(reasons)}, {stacked}) AS (reason, referral_rows)", "__total")
    return long_form.select(
        "reason", F.col("referral_rows").cast("long").alias("referral_rows"),
        F.try_divide(F.col("referral_rows").cast("double"), F.col("__total")).alias("share"),
    )


def expiring_referrers(
    members: DataFrame, report: DataFrame, config: AuditConfig = AuditConfig(), days: int = 30
) -> DataFrame:
    """Members not deleted whose latest expiry falls from the as-of date through the end of the
    `days`-th day after it, and who brought at least one valid referral."""
    start = config.as_of
    end = start + dt.timedelta(days=days + 1) - dt.timedelta(microseconds=1)
    soon = members.where(
        ~F.col("is_deleted")
        & F.col("membership_expired_date").between(
            F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
        )
    )
    per = report.where(F.col("referrer_id").isNotNull()).groupBy("referrer_id").agg(
        F.count_if("is_business_logic_valid").alias("valid_referrals"),
        F.max("referral_at").alias("last_referral_at"),
    ).where(F.col("valid_referrals") > 0)
    return soon.join(per, soon.user_id == per.referrer_id).select(
        "user_id", "membership_expired_date", "homeclub", "valid_referrals", "last_referral_at"
    )


def local_vs_utc_months(enriched: DataFrame) -> DataFrame:
    """Matched referrals in a valid payment zone whose same-month test differs between local time and UTC."""
    rows = enriched.where(F.col("transaction_matched") & is_valid_zone("timezone_transaction"))
    local = F.coalesce(F.col("referral_month") == F.col("transaction_month"), F.lit(False))
    utc = F.coalesce(utc_month("referral_at") == utc_month("transaction_at"), F.lit(False))
    return rows.select(
        "referral_id", "timezone_transaction", "referral_at", "transaction_at",
        local.alias("same_month_local"), utc.alias("same_month_utc"),
    ).where(F.col("same_month_local") != F.col("same_month_utc"))


def zone_mix(enriched: DataFrame) -> DataFrame:
    """Per zone origin and governing zone: rows, and rows whose zone cannot be used."""
    return enriched.groupBy("zone_origin", "effective_timezone").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_if(~is_valid_zone("effective_timezone")).alias("unusable"),
    )


def stratified_sample(enriched: DataFrame, strata: list[str], k: int, seed: int, columns: list[str],
                      identity: list[str]) -> DataFrame:
    """Up to k rows per stratum, chosen by a seeded hash of each row's identity columns.

    The hash orders rows like a random permutation fixed by the seed, so each
    subset of size k is (close to) equally likely and the same seed gives the
    same rows.  `row_number() <= k` is planned with a per-task group limit,
    so no task receives more than k rows of a stratum from any map task.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    w = Window.partitionBy(*strata).orderBy(draw, *[F.col(c).asc_nulls_first() for c in identity])
    return enriched.withColumn("__pick", F.row_number().over(w)).where(F.col("__pick") <= k).select(*columns)


def referrer_reward_ledger(report: DataFrame) -> DataFrame:
    """Per referrer and UTC month of referral: rewards promised, how many are backed by a valid
    referral, and how many were granted in the log.

    Only report rows with a referrer and a reward count.  `ungranted_valid` flags
    money owed: valid rewarded referrals whose reward the log never granted.
    """
    rewarded = report.where(F.col("referrer_id").isNotNull() & (F.col("reward_value") > 0))
    valid = F.col("is_business_logic_valid")
    granted = F.col("referee_reward_granted")
    return rewarded.groupBy("referrer_id", utc_month("referral_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rewarded_referrals"),
        F.sum("reward_value").cast("long").alias("reward_days"),
        F.coalesce(F.sum(F.when(valid, F.col("reward_value"))), F.lit(0)).cast("long").alias("valid_reward_days"),
        F.count_if(granted).alias("granted_referrals"),
        F.count_if(valid & ~granted).alias("ungranted_valid"),
    )
