"""Approximate answers with stated error bounds, computed in one pass.

* distinct counts: HyperLogLog++ (`approx_count_distinct`) with a 1% target
  relative standard deviation;
* quantiles: Greenwald-Khanna summaries (`percentile_approx`), which return
  actual values of the data with a rank error of 1/accuracy;
* heavy hitters: Misra-Gries summaries built per partition and merged.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Per group: exact row count and an HLL++ estimate of distinct non-null values."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(value, rsd).cast("double").alias("approx_distinct"),
    )


def approx_quantiles_by(
    df: DataFrame, group: str, value: str, probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per group: exact count and approximate quantiles with rank error at most 1/accuracy."""
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    )
    return out.select(group, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


_SUMMARY_SCHEMA = StructType([
    StructField("key", StringType(), True),
    StructField("counter", LongType(), True),
    StructField("seen", LongType(), True),
])


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            keys = batch["key"].dropna()
            seen += len(keys)
            counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest counter from all and keep
                # the positive ones: the mergeable Misra-Gries reduction.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": counters.index.astype(object), "counter": counters.values, "seen": 0})
        total = pd.DataFrame({"key": [None], "counter": [0], "seen": [seen]})
        yield pd.concat([out, total], ignore_index=True).astype({"counter": "int64", "seen": "int64"})
    return summarize


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Every key holding at least `support` of the non-null rows, in one pass.

    Each partition keeps a Misra-Gries summary of ceil(1/error) counters, so a
    key's summed counter underestimates its count by at most error * N.  A key
    is returned when its estimate reaches (support - error) * N: every key at
    or above the support is returned, none below support - error is.  Columns:
    key, approx_rows (the estimate), share (approx_rows / N).  Only the small
    per-partition summaries are shuffled.
    """
    capacity = int(1 / error) + 1
    summaries = df.select(F.col(key).cast("string").alias("key")).mapInPandas(
        _misra_gries(capacity), _SUMMARY_SCHEMA
    )
    merged = summaries.groupBy("key").agg(F.sum("counter").alias("approx_rows"), F.sum("seen").alias("seen"))
    # N arrives as the one summary row with a null key; it is joined to the
    # candidates through a broadcast of that single row.
    total = merged.where(F.col("key").isNull()).select(F.lit(1).alias("__one"), F.col("seen").alias("__n"))
    found = merged.where(F.col("key").isNotNull()).withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    return found.where(F.col("approx_rows") >= F.lit(support - error) * F.col("__n")).select(
        F.col("key").alias(key),
        F.col("approx_rows").cast(DoubleType()).alias("approx_rows"),
        (F.col("approx_rows") / F.col("__n")).alias("share"),
    )
