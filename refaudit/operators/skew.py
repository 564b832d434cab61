"""Joins that stay balanced when one key holds a large share of the rows.

A referral table can have one member who brings a tenth (or a third) of all
referrals.  In a shuffle join every row of that member lands in one task.
`left_join_split_hot` deals the rows of the heaviest keys into parts and copies
their few matching rows to each part, so that all rows go through one balanced
shuffle join.  Adaptive execution's skew-join splitting stays on as a second line
of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Surrogate keys start with a NUL character, which no id in the tables holds;
# joins also require the original key to be non-null, so a surrogate can never match.
_SURROGATE_PREFIX = "\u0000"


def spread_nulls(key: Column, *identity: Column) -> Column:
    """The key as text, with each null replaced by a distinct value that matches nothing.

    A left outer join keeps rows whose key is null, and a shuffle hashes all
    of them into one partition; a quarter of the referrals without a referrer
    would land in one task.  Replacing the nulls by values derived from the
    row spreads them over all partitions.
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit(_SURROGATE_PREFIX), F.xxhash64(*identity).cast("string")))


def _identity(fact: DataFrame, spread_by: tuple[str, ...]) -> list[Column]:
    """The columns whose values tell rows apart well enough to spread them: `spread_by`, as far as `fact` has them, or all."""
    return [F.col(f"`{c}`") for c in [c for c in spread_by if c in fact.columns] or fact.columns]


def left_join_by_key(
    fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None, spread_by: tuple[str, ...] = ()
) -> DataFrame:
    """`fact LEFT JOIN dim ON fact.key = dim.dim_key`, keeping fact's columns and dim's other columns.

    Rows with a null key are spread over the shuffle by the columns `spread_by` instead
    of piling into one partition.  Without them all columns are used, which then go
    through every earlier shuffle even if nothing else needs them.  `dim` must not share
    column names with `fact` other than the key.
    """
    dim_key = dim_key or key
    identity = _identity(fact, spread_by)
    probe = fact.withColumn("__probe", spread_nulls(F.col(key), *identity))
    right = dim.withColumnRenamed(dim_key, "__dim_key")
    cond = (F.col("__probe") == F.col("__dim_key").cast("string")) & F.col(key).isNotNull()
    return probe.join(right, cond, "left").drop("__probe", "__dim_key")


def heaviest_keys(df: DataFrame, key: str, k: int) -> tuple[str, ...]:
    """The k most frequent non-null values of `key` as text, counted in a job of its own."""
    if k <= 0:
        return ()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    return tuple(str(r[0]) for r in counts.orderBy(F.desc("__rows"), F.asc(key)).limit(k).collect())


#: Parts that the rows of a heavy key are dealt into.
PARTS = 64


def left_join_split_hot(
    fact: DataFrame, dim: DataFrame, key: str, hot: int | tuple[str, ...], spread_by: tuple[str, ...] = ()
) -> DataFrame:
    """`fact LEFT JOIN dim USING (key)` in one pass over `fact`, with the rows of the `hot` keys spread over many tasks.

    `hot` names these keys, or says how many of the heaviest to count in `fact` first.
    Rows with a hot key are dealt into PARTS by a hash of the row (of its columns `spread_by`, if given), and the few `dim` rows
    of these keys are copied to every part.  Rows with a null key are spread as well
    and find no match.
    """
    hot = heaviest_keys(fact, key, hot) if isinstance(hot, int) else hot
    identity = F.xxhash64(*_identity(fact, spread_by))
    name = F.col(key).cast("string")
    part = F.when(name.isin(*hot), F.pmod(identity, F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.when(name.isin(*hot), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    probe = fact.withColumns({"__probe": spread_nulls(F.col(key), identity), "__part": part})
    held = dim.where(F.col(key).isNotNull()).select(name.alias("__dim_key"), F.explode(parts).alias("__dim_part"), *[c for c in dim.columns if c != key])
    match = (F.col("__probe") == F.col("__dim_key")) & (F.col("__part") == F.col("__dim_part"))
    return probe.join(held, match, "left").drop("__probe", "__part", "__dim_key", "__dim_part")
