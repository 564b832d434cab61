"""Referral versions: the current row per referral and the change history.

A referral can arrive several times as it moves from pending to success or
failure.  Versions are ordered by update time, and ties by the fixed order
below, so "the latest version" is the same whatever the row order of the
input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Version order, most significant first; ascending order with nulls lowest.
# The last columns only break ties between otherwise equal versions.
VERSION_ORDER = (
    "updated_at", "user_referral_status_id", "referral_reward_id", "referral_at", "referee_id",
    "referee_name", "referee_phone", "referral_source", "referrer_id", "transaction_id",
)

STATE_COLUMNS = (
    "referral_id", "referral_at", "referee_id", "referral_reward_id", "referral_source", "referrer_id",
    "transaction_id", "updated_at", "user_referral_status_id",
)


def version_key() -> Column:
    """A struct that orders versions; Spark orders null struct fields lowest."""
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def latest_versions(refs: DataFrame) -> DataFrame:
    """One row per referral_id: the winning version, its version count and first referral time.

    `max(struct(order..., row...))` is an ordinary aggregate with a partial
    step, so each map task keeps only its best version per referral before
    the shuffle.
    """
    payload = F.struct(version_key().alias("k"), *[F.col(c) for c in STATE_COLUMNS if c != "referral_id"])
    best = refs.groupBy("referral_id").agg(
        F.max(payload).alias("__best"),
        F.count(F.lit(1)).alias("version_count"),
        F.min("referral_at").alias("first_referral_at"),
    )
    return best.select(
        "referral_id", *[F.col(f"__best.{c}").alias(c) for c in STATE_COLUMNS if c != "referral_id"],
        "version_count", "first_referral_at",
    )


def winning_versions(rows: DataFrame, keys: tuple[str, ...] = ("referral_id",)) -> DataFrame:
    """The row of each group of `keys` that wins by the version order, with all its columns.

    The winners of several parts, put together and judged again, are the winners of
    the whole, so parts may come in any order and more than once.
    """
    rest = [c for c in rows.columns if c not in keys]
    payload = F.struct(version_key().alias("k"), *[F.col(c) for c in rest])
    best = rows.groupBy(*keys).agg(F.max(payload).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest])


def status_history(refs: DataFrame) -> DataFrame:
    """Each version with a known update time, numbered, with the status it replaced.

    The window is partitioned by referral_id; a referral has a handful of
    versions, so no window partition grows with the data.
    """
    dated = refs.where(F.col("updated_at").isNotNull())
    w = Window.partitionBy("referral_id").orderBy(*[F.col(c).asc_nulls_first() for c in VERSION_ORDER])
    prev_status = F.lag("user_referral_status_id").over(w)
    prev_reward = F.lag("referral_reward_id").over(w)
    prev_time = F.lag("updated_at").over(w)
    number = F.row_number().over(w)
    out = dated.select(
        "referral_id", "updated_at", number.alias("version_number"), "user_referral_status_id",
        prev_status.alias("previous_status_id"), "referral_reward_id",
        prev_reward.alias("__prev_reward"), prev_time.alias("__prev_time"),
    )
    return out.select(
        "referral_id", "updated_at", F.col("version_number").cast("long").alias("version_number"),
        "user_referral_status_id", "previous_status_id",
        F.coalesce(
            F.col("previous_status_id").isNotNull()
            & (F.col("previous_status_id") != F.col("user_referral_status_id")), F.lit(False)
        ).alias("status_changed"),
        ((F.col("version_number") > 1) & F.col("__prev_reward").isNull()
         & F.col("referral_reward_id").isNotNull()).alias("reward_added"),
        ((F.unix_micros("updated_at") - F.unix_micros("__prev_time")) / F.lit(3.6e9)).alias("hours_since_previous"),
    )
