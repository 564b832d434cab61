"""Many referrals by one member within a day: a sign of bulk or made-up entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refaudit.config import AuditConfig
from refaudit.operators.skew import left_join_split_hot

DAY = 86_400_000_000  # microseconds


def busiest_day(current: DataFrame, config: AuditConfig = AuditConfig(), slice_days: int = 7) -> DataFrame:
    """Per referrer, the 24 hours with the most referrals, the earliest such if several.

    `current` has one row per referral.  Every referral opens a window of 24 hours.
    Time is cut into slices of `slice_days`, and rows from the first day of a slice
    also count for windows that open in the slice before.  A member with a
    large share of all referrals is thus spread over as many tasks as there are slices.

    Columns: referrer_id, peak_start, peak_referrals, distinct_referees, rewarded.
    """
    rows = current.where(F.col("referrer_id").isNotNull()).select(
        "referrer_id", "referee_id", "referral_reward_id", "referral_at", F.unix_micros("referral_at").alias("at")
    )
    own = F.floor(F.col("at") / F.lit(slice_days * DAY))
    earlier = F.floor((F.col("at") - F.lit(DAY)) / F.lit(slice_days * DAY))
    placed = rows.select("referrer_id", "at", own.alias("own"), F.explode(F.array_distinct(F.array(own, earlier))).alias("slice"))
    ahead = Window.partitionBy("referrer_id", "slice").orderBy("at").rangeBetween(0, DAY - 1)
    opened = placed.withColumn("n", F.count(F.lit(1)).over(ahead)).where(F.col("own") == F.col("slice"))
    peaks = opened.groupBy("referrer_id").agg(F.max(F.struct("n", (-F.col("at")).alias("minus"))).alias("peak")).select(
        "referrer_id", (-F.col("peak.minus")).alias("start"), F.col("peak.n").alias("peak_referrals")
    )
    inside = left_join_split_hot(rows, peaks, "referrer_id", config.hot).where(F.col("at").between(F.col("start"), F.col("start") + F.lit(DAY - 1)))
    return inside.groupBy("referrer_id", "start", "peak_referrals").agg(
        F.count_distinct("referee_id").alias("distinct_referees"), F.count("referral_reward_id").alias("rewarded")
    ).select("referrer_id", F.timestamp_micros("start").alias("peak_start"), "peak_referrals", "distinct_referees", "rewarded")
