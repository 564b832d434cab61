"""How the values of incoming tables change from month to month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refaudit.functions.instants import parse_instant
from refaudit.functions.zones import month_start


def column_drift(df: DataFrame, table: str, time_column: str) -> DataFrame:
    """Per month and column: missing values, values never seen before, and how far the mix of values moved.

    A row's month is the UTC month of `time_column`; rows without a valid instant are
    left out.  `shift` is half the sum of the differences between each value's share
    of this month's rows and of those of the month before that occurs in the table:
    0 is the same mix, 1 nothing in common, null the first month.  Null counts as one
    value there.

    The table is read once and counted by column, value and month, so frequent
    values are combined before they are shuffled.
    """
    columns = [c for c in df.columns if c != time_column]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
    dated = df.withColumn("month", month_start(parse_instant(time_column))).where("month IS NOT NULL")
    counts = dated.select("month", F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value", "month").agg(F.count(F.lit(1)).alias("n"))
    # One row per month: how many rows it has, and which month comes next.
    order = Window.orderBy("month")
    months = dated.groupBy("month").agg(F.count(F.lit(1)).alias("row_count")).select(
        "month", "row_count", F.lead("month").over(order).alias("next"), (F.row_number().over(order) == 1).alias("is_first")
    )
    # A value has at most one row per month here, so no group is large.
    of_value = Window.partitionBy("column_name", "value")
    shares = counts.withColumn("unseen", F.col("month") == F.min("month").over(of_value)).join(months, "month").withColumn("share", F.col("n") / F.col("row_count"))
    zero = F.lit(0.0)
    now = shares.select(
        "column_name", "value", "month", F.col("share").alias("now"), zero.alias("before"),
        F.when(F.col("unseen") & F.col("value").isNotNull(), F.col("n")).otherwise(0).alias("unseen"),
    )
    later = shares.where("next IS NOT NULL").select(
        "column_name", "value", F.col("next").alias("month"), zero.alias("now"), F.col("share").alias("before"), F.lit(0).cast("long").alias("unseen")
    )
    values = now.unionByName(later).groupBy("column_name", "value", "month").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"), F.sum("unseen").alias("unseen")
    )
    drift = values.groupBy("column_name", "month").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("now"))), zero).alias("null_share"),
        F.sum("unseen").alias("unseen"), (F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("moved"),
    )
    return drift.join(months, "month").select(
        F.lit(table).alias("table_name"), "column_name", "month", "row_count", "null_share",
        (F.col("unseen") / F.col("row_count")).alias("unseen_share"), F.when(~F.col("is_first"), F.col("moved")).alias("shift"),
    )


def tables_drift(tables: dict[str, DataFrame], time_columns: dict[str, str]) -> DataFrame:
    """`column_drift` of several tables."""
    return reduce(DataFrame.unionByName, [column_drift(tables[t], t, c) for t, c in time_columns.items()])
