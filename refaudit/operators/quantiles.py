"""Exact nearest-rank percentiles without gathering a group into one task.

The nearest-rank p-th percentile of a group is the smallest value v with at
least ceil(p * n) of the group's values at or below it.  Collecting a group's
values into one task does not scale when one group holds a third of the data,
so the rank is found with a distributed prefix sum instead:

1. equal values are counted together (a partial aggregation, so a value that
   repeats a billion times is one row);
2. each group's values are cut into contiguous slices at approximate
   quantiles of that group (a row's slice is a pure function of its group
   and value, so recomputation never moves a row to another slice);
3. each slice's total is computed (one row per group and slice), and a
   running total over slices gives each slice's starting rank;
4. inside each slice a window running sum gives every value's rank, and the
   first value reaching the target rank is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, probs: dict[str, float], slices: int | None = None
) -> DataFrame:
    """One row per group: `n` and one column per entry of `probs` (name -> p in (0, 1]).

    Null values are ignored.  `slices` is the number of range partitions
    (default: the session's shuffle partitions).
    """
    spark = df.sparkSession
    slices = max(1, slices or int(spark.conf.get("spark.sql.shuffle.partitions")))
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    cuts = [i / slices for i in range(1, slices)] or [0.5]
    # Per group at most `slices` cut points; the table has one row per group.
    bounds = counted.groupBy(group).agg(F.percentile_approx(value, cuts, 10_000).alias("__bounds"))
    sliced = counted.join(bounds, group).withColumn(
        "__slice", F.size(F.filter("__bounds", lambda b: b < F.col(value))) if slices > 1 else F.lit(0)
    ).drop("__bounds")
    per_slice = sliced.groupBy(group, "__slice").agg(F.sum("__c").alias("__slice_rows"))
    # One row per (group, slice): bounded by the number of groups times slices.
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slice.select(
        group, "__slice",
        F.coalesce(F.sum("__slice_rows").over(before), F.lit(0)).alias("__start"),
        F.sum("__slice_rows").over(Window.partitionBy(group)).alias("__n"),
    )
    within = Window.partitionBy(group, "__slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = sliced.join(starts, [group, "__slice"]).withColumn(
        "__rank", F.col("__start") + F.sum("__c").over(within)
    )
    aggs = [F.max("__n").alias("n")]
    for name, p in probs.items():
        # ceil(p * n) computed in exact integer arithmetic for p given in 1e-9 steps.
        scale = 10**9
        target = F.expr(f"CAST((__n * {int(round(p * scale))} + {scale - 1}) DIV {scale} AS BIGINT)")
        aggs.append(F.min(F.when(F.col("__rank") >= F.greatest(target, F.lit(1)), F.col(value))).alias(name))
    return ranked.groupBy(group).agg(*aggs)


__all__ = ["nearest_rank_percentiles"]
