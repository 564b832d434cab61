"""Running maximum in a global row order, without a single-task window.

`max(v) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)`
has no partition, so Spark would move every row into one task.  Instead the
order column is cut into contiguous slices at approximate quantiles (one
aggregation; at most `slices` boundary values), each row's slice is a pure
function of its own order value, each slice's maximum is computed (one row
per slice), a running maximum over the slices gives the value carried into
each slice (a window over at most `slices` rows, broadcast back), and a
window inside each slice finishes the scan.  Because a row's slice depends
only on its value, recomputing any part of the plan gives the same slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slice_of(value: Column, bounds: Column) -> Column:
    """Index of the slice holding `value`: the number of boundaries strictly below it."""
    return F.size(F.filter(bounds, lambda b: b < value))


def quantile_bounds(df: DataFrame, col: str, slices: int) -> list:
    """Up to `slices - 1` distinct cut points of `col` at evenly spaced approximate quantiles."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    row = df.agg(F.percentile_approx(col, probs, 10_000).alias("b")).first()
    return sorted(set(row.b)) if row and row.b else []


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, slices: int | None = None) -> DataFrame:
    """Add `out_col`: the greatest `value_col` over rows with a smaller `order_col` (null when none).

    `order_col` must be unique and numeric.  Nulls in `value_col` are ignored.
    """
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = F.array(*[F.lit(b) for b in quantile_bounds(df, order_col, slices)]) if slices > 1 else F.array()
    sliced = df.withColumn("__slice", slice_of(F.col(order_col), bounds.cast(f"array<{df.schema[order_col].dataType.simpleString()}>")))
    per_slice = sliced.groupBy("__slice").agg(F.max(value_col).alias("__slice_max"))
    earlier_slices = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select("__slice", F.max("__slice_max").over(earlier_slices).alias("__carry"))
    earlier_rows = Window.partitionBy("__slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.join(F.broadcast(carried), "__slice", "left")
        .withColumn(out_col, F.greatest(F.col("__carry"), F.max(value_col).over(earlier_rows)))
        .drop("__slice", "__carry")
    )
