"""Daily log counts as a stream with a seven-day lateness allowance.

A row is late when its event time is more than the allowance before the
greatest event time among rows with a smaller id.  Because the rule follows
id order rather than micro-batch boundaries, each micro-batch computes, for
every row, the greatest earlier event time with a distributed scan
(refaudit.operators.scan.max_before), seeded with the greatest event time of
all earlier batches.

Outputs (all versioned per micro-batch, so replays are harmless):
* `open`: on-time counts of days that can still receive on-time rows;
* `finished`: append-only, days whose on-time counts can no longer change
  (the day ends before the greatest event time minus the allowance);
* `late`: append-only side table of the late rows themselves;
* `progress`: greatest id and event time applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, LongType, StringType, StructField, StructType, TimestampType,
)

from refaudit.operators.cleaning import coerce_columns
from refaudit.operators.scan import max_before
from refaudit.streaming.common import ID_SCHEMA, VersionedTable, run_to_end, unseen

DAY_SCHEMA = StructType([
    StructField("event_date", DateType(), True),
    StructField("on_time_rows", LongType(), True),
    StructField("on_time_granted", LongType(), True),
])
LATE_SCHEMA = StructType([
    StructField("id", LongType(), True),
    StructField("user_referral_id", StringType(), True),
    StructField("created_at", TimestampType(), True),
    StructField("is_reward_granted", BooleanType(), True),
    StructField("event_date", DateType(), True),
])
PROGRESS_SCHEMA = StructType([
    StructField("max_id", LongType(), True),
    StructField("max_created_at", TimestampType(), True),
])


def classify(rows: DataFrame, carried_max: dt.datetime | None, allowance_days: int) -> DataFrame:
    """Add `late` to rows (unique ids, non-null created_at) of one micro-batch."""
    scanned = max_before(rows, "id", "created_at", "__earlier_max")
    earlier = F.greatest(F.col("__earlier_max"), F.lit(carried_max).cast("timestamp")) if carried_max else F.col(
        "__earlier_max"
    )
    limit = earlier - F.make_dt_interval(F.lit(allowance_days))
    return scanned.withColumn("late", F.coalesce(F.col("created_at") < limit, F.lit(False))).drop("__earlier_max")


def run(spark: SparkSession, stream: DataFrame, root: str, allowance_days: int = 7) -> DataFrame:
    """Run the stream to the end of its input and return one row per date with rows."""
    open_days = VersionedTable(spark, f"{root}/open", DAY_SCHEMA)
    finished = VersionedTable(spark, f"{root}/finished", DAY_SCHEMA)
    late = VersionedTable(spark, f"{root}/late", LATE_SCHEMA)
    progress = VersionedTable(spark, f"{root}/progress", PROGRESS_SCHEMA)
    ids = VersionedTable(spark, f"{root}/ids", ID_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = progress.before(batch_id).first()
        seen_id = seen.max_id if seen else None
        seen_time = seen.max_created_at if seen else None
        rows = unseen(coerce_columns(batch).dropDuplicates(["id"]), seen_id, ids, batch_id)
        ids.write(rows.select("id"), batch_id)
        top_id = rows.agg(F.max("id")).first()[0]
        timed = rows.where(F.col("created_at").isNotNull())
        marked = classify(timed, seen_time, allowance_days).withColumn(
            "event_date", F.to_date("created_at")
        ).persist()
        new_time = marked.agg(F.max("created_at")).first()[0]
        high_time = max([t for t in (seen_time, new_time) if t is not None], default=None)

        counts = marked.where(~F.col("late")).groupBy("event_date").agg(
            F.count(F.lit(1)).alias("d_rows"), F.count_if("is_reward_granted").alias("d_granted")
        )
        merged = open_days.before(batch_id).join(counts, "event_date", "full").select(
            "event_date",
            (F.coalesce("on_time_rows", F.lit(0)) + F.coalesce("d_rows", F.lit(0))).alias("on_time_rows"),
            (F.coalesce("on_time_granted", F.lit(0)) + F.coalesce("d_granted", F.lit(0))).alias("on_time_granted"),
        )
        if high_time is not None:
            # A day is finished once its end is before the greatest time minus the allowance.
            cutoff = F.lit(high_time).cast("timestamp") - F.make_dt_interval(F.lit(allowance_days))
            done = F.date_add("event_date", 1).cast("timestamp") <= cutoff
        else:
            done = F.lit(False)
        merged = merged.withColumn("__done", done).persist()
        finished.write(merged.where("__done").drop("__done"), batch_id)
        open_days.write(merged.where(~F.col("__done")).drop("__done"), batch_id)
        late.write(marked.where("late").select(*LATE_SCHEMA.fieldNames()), batch_id)
        high_id = max([x for x in (seen_id, top_id) if x is not None], default=None)
        progress.write(spark.createDataFrame([(high_id, high_time)], PROGRESS_SCHEMA), batch_id)
        merged.unpersist()
        marked.unpersist()

    run_to_end(stream, handle, f"{root}/checkpoint")
    on_time = finished.history().unionByName(open_days.latest())
    late_counts = late.history().groupBy("event_date").agg(F.count(F.lit(1)).alias("late_rows"))
    return on_time.join(late_counts, "event_date", "full").select(
        "event_date",
        F.coalesce("on_time_rows", F.lit(0)).cast("long").alias("on_time_rows"),
        F.coalesce("on_time_granted", F.lit(0)).cast("long").alias("on_time_granted"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
    )
