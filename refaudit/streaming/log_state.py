"""Per-referral running totals over the processing log, restart-safe.

Spark's state store holds the ids already applied and the totals per referral,
so a micro-batch costs what its own rows cost: a row whose id was seen before is
ignored, however late it comes, and only the referrals that the batch touches are
written.  Totals never fall, so a referral's present totals are the greatest ones
written for it, and a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from refaudit.operators.cleaning import coerce_columns
from refaudit.streaming.common import VersionedTable, run_to_end

TOTALS_SCHEMA = StructType([
    StructField("user_referral_id", StringType(), True),
    StructField("log_rows", LongType(), True),
    StructField("granted_rows", LongType(), True),
    StructField("last_created_at", TimestampType(), True),
])


def running_totals(log_rows: DataFrame) -> DataFrame:
    """Totals per referral over a log, read as a table or as a stream; each id counts once."""
    rows = coerce_columns(log_rows).dropDuplicates(["id"]).where(F.col("user_referral_id").isNotNull())
    return rows.groupBy("user_referral_id").agg(
        F.count(F.lit(1)).alias("log_rows"), F.count_if("is_reward_granted").alias("granted_rows"),
        F.max("created_at").alias("last_created_at"),
    )


def run(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run the stream to the end of its input and return the final state with `ever_granted`."""
    changes = VersionedTable(spark, f"{root}/totals", TOTALS_SCHEMA)
    run_to_end(running_totals(stream), changes.write, f"{root}/totals-checkpoint", "update")
    greatest = [F.max(c).alias(c) for c in TOTALS_SCHEMA.fieldNames()[1:]]
    final = changes.history().groupBy("user_referral_id").agg(*greatest)
    return final.withColumn("ever_granted", F.col("granted_rows") > 0)
