"""Alerts for rewards granted to referrals whose current verdict is invalid.

The current verdict of a referral is the verdict of its latest version in
the batch report.  Each micro-batch of the processing log keeps the rows that
grant a reward, joins them to the current verdicts (the heaviest referral ids
through a broadcast, the rest through a shuffle join) and appends an alert
for every grant whose referral is invalid or unknown to the report.  The
verdicts are computed once per run, when the first micro-batch needs them.
"""

from __future__ import annotations

import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, LongType, StringType, StructField, StructType, TimestampType,
)

from refaudit.operators.cleaning import coerce_columns
from refaudit.operators.skew import left_join_split_hot
from refaudit.operators.versions import version_key
from refaudit.streaming.common import VersionedTable, run_to_end
from refaudit.tables import write_table

ALERT_SCHEMA = StructType([
    StructField("log_id", LongType(), True),
    StructField("user_referral_id", StringType(), True),
    StructField("granted_at", TimestampType(), True),
    StructField("referral_known", BooleanType(), True),
    StructField("referral_status", StringType(), True),
    StructField("reward_value", LongType(), True),
    StructField("is_business_logic_valid", BooleanType(), True),
    StructField("reason", StringType(), True),
])


def current_verdicts(enriched: DataFrame) -> DataFrame:
    """Per referral_id, the report values of its latest version."""
    latest = F.max_by(
        F.struct("referral_status", "reward_value", "is_business_logic_valid"), version_key()
    )
    return enriched.groupBy(F.col("referral_id").alias("user_referral_id")).agg(latest.alias("__v")).select(
        "user_referral_id", "__v.referral_status", "__v.reward_value", "__v.is_business_logic_valid",
        F.lit(True).alias("referral_known"),
    )


def alerts_for(grants: DataFrame, verdicts: DataFrame, hot_keys: int = 16) -> DataFrame:
    joined = left_join_split_hot(grants, verdicts, "user_referral_id", hot_keys)
    known = F.coalesce("referral_known", F.lit(False))
    flagged = joined.where(~known | ~F.col("is_business_logic_valid"))
    return flagged.select(
        F.col("id").alias("log_id"), "user_referral_id", F.col("created_at").alias("granted_at"),
        known.alias("referral_known"), "referral_status", "reward_value", "is_business_logic_valid",
        F.when(~known, F.lit("referral not in report")).otherwise(F.lit("referral invalid")).alias("reason"),
    )


def run(spark: SparkSession, stream: DataFrame, verdicts: DataFrame, root: str) -> DataFrame:
    """Run the stream to the end of its input and return every alert raised."""
    alerts = VersionedTable(spark, f"{root}/alerts", ALERT_SCHEMA)

    @cache
    def stored_verdicts() -> DataFrame:
        return write_table(verdicts, f"{root}/verdicts-{uuid.uuid4().hex}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        grants = coerce_columns(batch).where(
            F.col("is_reward_granted") & F.col("user_referral_id").isNotNull()
        ).dropDuplicates(["id"])
        alerts.write(alerts_for(grants, stored_verdicts()), batch_id)

    run_to_end(stream, handle, f"{root}/checkpoint")
    return alerts.history().dropDuplicates(["log_id"])
